"""Exploratory profile of the well export, as the tables behind the charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fracstat.operators import profile as P
from fracstat.plans.design import DESIGN_CTE as _DESIGN_CTE
from fracstat.plans.design import cohort_array, design_table
from fracstat.sources.tables import WELL_RECORDS_SCHEMA as _WR

HISTOGRAM_COLUMNS = ("Prod545DayOil", "Norm545DayOil", "Prod60DayOil", "Norm30DayOil", "TotalProppant")
LABEL_COLUMNS = ("Formation", "FluidType1")


def describe_numeric(records: DataFrame) -> DataFrame:
    return P.describe(records)


def histograms(records: DataFrame, columns=HISTOGRAM_COLUMNS, bins: int = 100) -> DataFrame:
    """100-bin histograms of the production and proppant columns, one scan."""
    long = P.melt(records, list(columns))
    h = P.histogram(long, "value", bins, ["column_name"])
    return h.select("column_name", "bin", "lo_edge", "hi_edge", "n")


def category_counts(records: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    return P.value_counts_of(records, list(columns)).select("column_name", "value", F.col("n").cast("long"))


def null_profile(records: DataFrame) -> DataFrame:
    return P.null_profile(records)


def schema_report(records: DataFrame) -> DataFrame:
    return P.schema_report(records)


def cohort_overview(records: DataFrame, bins: int = 20) -> DataFrame:
    """Per fluid cohort: size, rows left out of the log (day545 <= 0) and a
    20-bin histogram of ln(day545)."""
    design = design_table(records)
    rows = design.select(F.explode(cohort_array()).alias("cohort"), "day545")
    sizes = rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("day545") <= 0).cast("long")).alias("n_left_out"),
    )
    logs = rows.where(F.col("day545") > 0).select("cohort", F.log(F.col("day545").cast("double")).alias("x"))
    h = P.histogram(logs, "x", bins, ["cohort"])
    out = h.join(sizes, "cohort")
    return out.select("cohort", "n_rows", F.col("n_left_out").cast("long"), "bin", "lo_edge", "hi_edge", "n")


def export_profile(records: DataFrame) -> DataFrame:
    """One long table holding the numeric summary, the five histograms and the
    two label counts: ``section, column_name, key, stat, value``."""
    d = P.describe(records)
    stats = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    desc = d.select(
        F.lit("describe").alias("section"),
        "column_name",
        F.lit(None).cast("string").alias("key"),
        F.inline(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value")) for s in stats])),
    )
    h = histograms(records).select(
        F.lit("histogram").alias("section"),
        "column_name",
        F.col("bin").cast("string").alias("key"),
        F.inline(
            F.array(
                F.struct(F.lit("lo_edge").alias("stat"), F.col("lo_edge").alias("value")),
                F.struct(F.lit("hi_edge").alias("stat"), F.col("hi_edge").alias("value")),
                F.struct(F.lit("n").alias("stat"), F.col("n").cast("double").alias("value")),
            )
        ),
    )
    c = category_counts(records).select(
        F.lit("labels").alias("section"), "column_name", F.col("value").alias("key"), F.lit("n").alias("stat"),
        F.col("n").cast("double").alias("value"),
    )
    return desc.unionByName(h).unionByName(c)


# ---- reference SQL (DuckDB dialect) over a view named well_records ---------

_NUMERIC = [f.name for f in _WR.fields if f.dataType.simpleString() in ("bigint", "double")]
_NAMES_SQL = "(VALUES " + ", ".join(f"({i}, '{c}')" for i, c in enumerate(_NUMERIC)) + ") nm(pos, column_name)"
_MELT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM well_records" for c in _NUMERIC
)

DESCRIBE_NUMERIC_SQL = f"""
WITH m AS ({_MELT_SQL}),
v AS (SELECT * FROM m WHERE value IS NOT NULL AND NOT isnan(value)),
s AS (SELECT column_name, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
             quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
             max(value) AS max FROM v GROUP BY column_name)
SELECT nm.column_name, COALESCE(s.count, 0) AS count, s.mean, s.std, s.min, s.q25, s.q50, s.q75, s.max
FROM {_NAMES_SQL} LEFT JOIN s USING (column_name) ORDER BY nm.pos"""


def histogram_sql(values: str, keys: str, k: int) -> str:
    """CTEs over ``values`` (keys, x) -> ``hist`` (keys, bin, lo_edge, hi_edge, n),
    with NumPy's edge rule and empty bins kept."""
    on = " AND ".join(f"v.{c} IS NOT DISTINCT FROM r.{c}" for c in keys.split(", "))
    on2 = " AND ".join(f"g.{c} IS NOT DISTINCT FROM c.{c}" for c in keys.split(", "))
    return f"""
vals AS (SELECT * FROM {values} WHERE x IS NOT NULL AND NOT isnan(x)),
rng0 AS (SELECT {keys}, min(x) AS mn, max(x) AS mx FROM vals GROUP BY ALL),
rng AS (SELECT {keys}, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
               CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM rng0),
guess AS (SELECT v.*, r.lo, r.hi, (r.hi - r.lo) / {k} AS w,
                 CAST(least(floor((v.x - r.lo) / (r.hi - r.lo) * {k}), {k - 1}) AS INTEGER) AS g
          FROM vals v JOIN rng r ON {on}),
binned AS (SELECT *, CASE WHEN x < lo + g * w THEN g - 1
                          WHEN g < {k - 1} AND x >= lo + (g + 1) * w THEN g + 1 ELSE g END AS bin FROM guess),
counts AS (SELECT {keys}, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT r.*, b.bin FROM rng r CROSS JOIN range({k}) b(bin)),
hist AS (SELECT g.* EXCLUDE (lo, hi, bin), CAST(g.bin AS INTEGER) AS bin,
                g.lo + g.bin * ((g.hi - g.lo) / {k}) AS lo_edge, g.lo + (g.bin + 1) * ((g.hi - g.lo) / {k}) AS hi_edge,
                COALESCE(c.n, 0) AS n
         FROM grid g LEFT JOIN counts c ON {on2} AND g.bin = c.bin)"""


HISTOGRAM_SQL = "WITH src AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM well_records" for c in HISTOGRAM_COLUMNS
) + f"), {histogram_sql('src', 'column_name', 100)} SELECT column_name, bin, lo_edge, hi_edge, n FROM hist"

CATEGORY_COUNTS_SQL = """
SELECT 'Formation' AS column_name, Formation AS value, count(*) AS n FROM well_records GROUP BY Formation
UNION ALL
SELECT 'FluidType1', FluidType1, count(*) FROM well_records GROUP BY FluidType1"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {f.name} IS NULL) AS n_null, "
    + (f"count(*) FILTER (WHERE isnan({f.name}))" if f.dataType.simpleString() == "double" else "0")
    + f" AS n_nan, count(DISTINCT {f.name}) AS n_distinct FROM well_records"
    for f in _WR.fields
)

COHORT_OVERVIEW_SQL = f"""
WITH {_DESIGN_CTE},
rows AS (SELECT c.cohort, d.day545 FROM design d CROSS JOIN (VALUES ('SLICKWATER'), ('GEL'), ('HYBRID')) c(cohort)
         WHERE (c.cohort = 'SLICKWATER' AND d.slickwater_collect > 0) OR (c.cohort = 'GEL' AND d.gel_collect > 0)
            OR (c.cohort = 'HYBRID' AND d.hybrid_collect > 0)),
sizes AS (SELECT cohort, count(*) AS n_rows, count(*) FILTER (WHERE day545 <= 0) AS n_left_out FROM rows GROUP BY ALL),
logs AS (SELECT cohort, ln(day545) AS x FROM rows WHERE day545 > 0),
{histogram_sql('logs', 'cohort', 20)}
SELECT h.cohort, s.n_rows, s.n_left_out, h.bin, h.lo_edge, h.hi_edge, h.n FROM hist h JOIN sizes s USING (cohort)"""
