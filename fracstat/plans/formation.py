"""Formation study: production curves, proppant spread and top wells.

The median curve counts a record at an age only when that age and every
earlier curve age have production, so the population shrinks with age and the
curve need not rise. Quantiles are exact (see :mod:`fracstat.operators.quantiles`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fracstat.functions.labels import normalized_formation
from fracstat.operators.ordered import null_safe_join
from fracstat.operators.quantiles import box_summary as _box_summary
from fracstat.operators.quantiles import quantiles_long, quantiles_wide
from fracstat.plans.design import CURVE_AGES, colorado, prod_col

STUDY_FORMATIONS = ("NIOBRARA", "CODELL")


def complete_prefix_samples(df: DataFrame, keys: Sequence[str], ages: Sequence[int] = CURVE_AGES) -> DataFrame:
    """One row per record and age at which its series is complete so far:
    ``keys..., day, value``. A gap at an age drops that age and every later one."""
    entries = []
    present = None
    for a in ages:
        c = F.col(prod_col(a))
        present = c.isNotNull() if present is None else present & c.isNotNull()
        entries.append(F.struct(F.lit(a).alias("day"), F.when(present, c.cast("long")).alias("value")))
    out = df.select(*keys, F.inline(F.array(*entries)))
    return out.where(F.col("value").isNotNull())


def median_curve_of(df: DataFrame, keys: Sequence[str], ages: Sequence[int] = CURVE_AGES) -> DataFrame:
    """Median value at each age over records complete to that age:
    ``keys..., day, n_wells, median_oil``, only for ages with n_wells >= 1."""
    samples = complete_prefix_samples(df, keys, ages)
    med = quantiles_wide(samples, "value", {"median_oil": 0.5}, [*keys, "day"])
    return med.select(*keys, F.col("day").cast("int").alias("day"), F.col("n").cast("long").alias("n_wells"), "median_oil")


def study_start_set(records: DataFrame, formations: Sequence[str] = STUDY_FORMATIONS) -> DataFrame:
    """Colorado records whose raw Formation is exactly one of ``formations``
    (case-sensitive) and that have a TotalProppant; duplicates kept."""
    return colorado(records).where(
        F.col("Formation").isin(*formations) & F.col("TotalProppant").isNotNull()
    ).withColumn("formation", F.col("Formation"))


def formation_grid(spark, formations: Sequence[str], ages: Sequence[int]) -> DataFrame:
    return spark.createDataFrame([(f, a) for f in formations for a in ages], "formation string, day int")


def formation_curve(records: DataFrame, formations: Sequence[str] = STUDY_FORMATIONS, ages=CURVE_AGES) -> DataFrame:
    """Curve part of the formation profile: one row per formation and age,
    n_wells 0 and a null median where no record counts."""
    start = study_start_set(records, formations)
    curve = median_curve_of(start, ["formation"], ages)
    grid = formation_grid(records.sparkSession, formations, ages)
    out = null_safe_join(grid, curve, ["formation", "day"], "left")
    return out.select("formation", "day", F.coalesce("n_wells", F.lit(0).cast("long")).alias("n_wells"), "median_oil")


def proppant_box(start: DataFrame, key: str = "formation") -> DataFrame:
    """Box summary of TotalProppant in millions of pounds per ``key``."""
    vals = start.select(key, (F.col("TotalProppant").cast("double") / 1e6).alias("proppant_mlb"))
    return _box_summary(vals, "proppant_mlb", [key])


def formation_profile(records: DataFrame, formations: Sequence[str] = STUDY_FORMATIONS, ages=CURVE_AGES) -> DataFrame:
    """Curve rows of each study formation with its proppant box repeated on each row."""
    curve = formation_curve(records, formations, ages)
    box = proppant_box(study_start_set(records, formations))
    return profile_from(curve, box)


def profile_from(curve: DataFrame, box: DataFrame) -> DataFrame:
    """Join a formation curve with the formations' proppant box figures."""
    box = box.select(
        "formation",
        F.col("n").alias("prop_n"),
        "whisker_lo",
        "q1",
        F.col("median").alias("prop_median"),
        "q3",
        "whisker_hi",
        "n_outliers",
    )
    out = null_safe_join(curve, box, ["formation"], "left")
    return out.select(
        "formation", "day", "n_wells", "median_oil", F.coalesce("prop_n", F.lit(0).cast("long")).alias("prop_n"),
        "whisker_lo", "q1", "prop_median", "q3", "whisker_hi",
        F.coalesce("n_outliers", F.lit(0).cast("long")).alias("n_outliers"),
    )


def top_wells(records: DataFrame, formations: Sequence[str] = STUDY_FORMATIONS, k: int = 20) -> DataFrame:
    """Each study formation's top ``k`` records by 180-day oil (nulls last),
    ties broken by API then ExportedAt. A top-k report: the limit is the feature.

    ``row_number`` over a window with a limit below it lets Spark plan a
    per-partition group limit before the shuffle, so each task keeps only
    its own top ``k`` per formation.
    """
    start = study_start_set(records, formations)
    w = Window.partitionBy("formation").orderBy(
        F.col("Prod180DayOil").desc_nulls_last(), F.col("API").asc_nulls_last(), F.col("ExportedAt").asc_nulls_last()
    )
    ranked = start.select(
        "formation",
        F.row_number().over(w).alias("rank"),
        F.col("API").cast("long").alias("api"),
        F.col("Prod180DayOil").cast("long").alias("day180"),
        F.col("Prod365DayOil").cast("long").alias("day365"),
        F.col("Prod545DayOil").cast("long").alias("day545"),
        F.col("TotalProppant").cast("long").alias("total_proppant"),
    )
    return ranked.where(F.col("rank") <= k).select(
        "formation", F.col("rank").cast("int"), "api", "day180", "day365", "day545", "total_proppant"
    )


def normalized_colorado(records: DataFrame) -> DataFrame:
    return colorado(records).withColumn("formation", normalized_formation(F.col("Formation")))


def median_curve(records: DataFrame, ages=CURVE_AGES) -> DataFrame:
    """Median curve for every normalized formation of Colorado records (null is a group)."""
    return median_curve_of(normalized_colorado(records), ["formation"], ages)


def box_summary(records: DataFrame) -> DataFrame:
    """Proppant box figures (millions of pounds) per normalized Colorado formation."""
    return proppant_box(normalized_colorado(records))


def grouped_quantiles(records: DataFrame, probs=(0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)) -> DataFrame:
    """Exact quantiles of 545-day oil per raw Colorado formation."""
    src = colorado(records).select(F.col("Formation").alias("formation"), F.col("Prod545DayOil").alias("v"))
    q = quantiles_long(src, "v", probs, ["formation"])
    return q.select("formation", "p", F.col("n").cast("long"), "value")


def proppant_outliers(records: DataFrame, fence: float = 3.0) -> DataFrame:
    """Records whose proppant lies beyond ``fence`` IQRs of their formation's quartiles."""
    src = records.select(
        F.col("API").cast("long").alias("api"),
        F.col("ExportedAt").alias("exported_at"),
        normalized_formation(F.col("Formation")).alias("formation"),
        F.col("TotalProppant").cast("long").alias("total_proppant"),
    )
    q = quantiles_wide(src, "total_proppant", {"q1": 0.25, "q3": 0.75}, ["formation"]).drop("n")
    j = null_safe_join(src.where(F.col("total_proppant").isNotNull()), q, ["formation"])
    iqr = F.col("q3") - F.col("q1")
    out = j.where(
        (F.col("total_proppant") > F.col("q3") + fence * iqr) | (F.col("total_proppant") < F.col("q1") - fence * iqr)
    )
    return out.select("api", "exported_at", "formation", "total_proppant", "q1", "q3")


def cohort_median_curve(records: DataFrame, ages=CURVE_AGES) -> DataFrame:
    """Median curve per fluid cohort over the fluid/production join (all ages carried)."""
    from fracstat.plans.design import design_join, fluid_rows, production_side
    from fracstat.functions.labels import SYSTEMS

    prod = production_side(records, {prod_col(a): prod_col(a) for a in ages})
    joined = design_join(fluid_rows(records, keyed=True), prod)
    cohorts = F.filter(
        F.array(*[F.when(F.col(f"{s.lower()}_collect") > 0, F.lit(s)) for s in SYSTEMS]), lambda x: x.isNotNull()
    )
    rows = joined.select(F.explode(cohorts).alias("cohort"), *[prod_col(a) for a in ages])
    curve = median_curve_of(rows, ["cohort"], ages)
    return curve.select("cohort", "day", "n_wells", "median_oil")


def cohort_proppant_summary(records: DataFrame) -> DataFrame:
    """Proppant box figures per stratum and fluid cohort of the design rows."""
    from fracstat.plans.design import cohort_array, design_join, fixed_strata, fluid_rows, production_side

    prod = production_side(records, {"day545": prod_col(545), "TotalProppant": "TotalProppant"})
    prod = prod.where(F.col("day545").isNotNull())
    joined = design_join(fluid_rows(records, keyed=True), prod).where(F.col("TotalProppant").isNotNull())
    rows = joined.select(
        F.explode(fixed_strata()).alias("stratum"), cohort_array().alias("__c"), "TotalProppant"
    ).select("stratum", F.explode("__c").alias("cohort"), (F.col("TotalProppant").cast("double") / 1e6).alias("v"))
    box = _box_summary(rows, "v", ["stratum", "cohort"])
    return box.select("stratum", "cohort", "n", "whisker_lo", "q1", "median", "q3", "whisker_hi", "n_outliers")


# ---- reference SQL (DuckDB dialect) over a view named well_records ---------

def _complete_prefix_sql(source: str, keys: str, ages=CURVE_AGES) -> str:
    """Rows (keys, day, value) at ages where a record's series is complete so far."""
    parts = []
    for i, a in enumerate(ages):
        cond = " AND ".join(f"{prod_col(b)} IS NOT NULL" for b in ages[: i + 1])
        parts.append(f"SELECT {keys}, {a} AS day, {prod_col(a)} AS value FROM {source} WHERE {cond}")
    return " UNION ALL ".join(parts)


_START_SQL = (
    "start AS (SELECT * FROM well_records WHERE State = 'COLORADO' "
    "AND Formation IN ('NIOBRARA', 'CODELL') AND TotalProppant IS NOT NULL)"
)
_GRID_SQL = (
    "grid AS (SELECT f.formation, d.day FROM (VALUES ('NIOBRARA'), ('CODELL')) f(formation) CROSS JOIN "
    "(VALUES " + ", ".join(f"({a})" for a in CURVE_AGES) + ") d(day))"
)


def _box_sql(source: str, keys: str, value: str) -> str:
    """SELECT of box figures per ``keys`` over ``source`` rows with non-null ``value``."""
    return f"""
q AS (SELECT {keys}, count(*) AS n, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
             quantile_cont({value}, 0.75) AS q3 FROM {source} WHERE {value} IS NOT NULL GROUP BY ALL),
w AS (SELECT q.*, min(v.{value}) FILTER (WHERE v.{value} >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lo_obs,
             max(v.{value}) FILTER (WHERE v.{value} <= q.q3 + 1.5 * (q.q3 - q.q1)) AS hi_obs
      FROM q JOIN {source} v ON {' AND '.join(f'v.{k} IS NOT DISTINCT FROM q.{k}' for k in keys.split(', '))}
      WHERE v.{value} IS NOT NULL GROUP BY ALL),
box AS (SELECT w.*, least(q1, lo_obs) AS whisker_lo, greatest(q3, hi_obs) AS whisker_hi,
               (SELECT count(*) FROM {source} v WHERE {' AND '.join(f'v.{k} IS NOT DISTINCT FROM w.{k}' for k in keys.split(', '))}
                  AND (v.{value} < least(w.q1, w.lo_obs) OR v.{value} > greatest(w.q3, w.hi_obs))) AS n_outliers
        FROM w)"""


MEDIAN_CURVE_SQL = f"""
WITH src AS (SELECT * EXCLUDE (Formation), upper(trim(Formation)) AS formation FROM well_records
             WHERE State = 'COLORADO'),
pts AS ({_complete_prefix_sql('src', 'formation')})
SELECT formation, CAST(day AS INTEGER) AS day, count(*) AS n_wells, quantile_cont(value, 0.5) AS median_oil
FROM pts GROUP BY ALL"""

BOX_SUMMARY_SQL = f"""
WITH src AS (SELECT upper(trim(Formation)) AS formation, TotalProppant / 1e6 AS v
             FROM well_records WHERE State = 'COLORADO'),
{_box_sql('src', 'formation', 'v')}
SELECT formation, n, whisker_lo, q1, median, q3, whisker_hi, n_outliers FROM box"""

GROUPED_QUANTILES_SQL = """
WITH src AS (SELECT Formation AS formation, Prod545DayOil AS v FROM well_records
             WHERE State = 'COLORADO' AND Prod545DayOil IS NOT NULL),
g AS (SELECT formation, count(*) AS n,
             quantile_cont(v, [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]) AS qs FROM src GROUP BY ALL)
SELECT formation, unnest([0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]::DOUBLE[]) AS p, n, unnest(qs) AS value FROM g"""

FORMATION_PROFILE_SQL = f"""
WITH {_START_SQL}, {_GRID_SQL},
pts AS ({_complete_prefix_sql('start', 'formation')}),
curve AS (SELECT formation, day, count(*) AS n_wells, quantile_cont(value, 0.5) AS median_oil FROM pts GROUP BY ALL),
src AS (SELECT formation, TotalProppant / 1e6 AS v FROM start),
{_box_sql('src', 'formation', 'v')}
SELECT g.formation, CAST(g.day AS INTEGER) AS day, COALESCE(c.n_wells, 0) AS n_wells, c.median_oil,
       b.n AS prop_n, b.whisker_lo, b.q1, b.median AS prop_median, b.q3, b.whisker_hi, b.n_outliers
FROM grid g LEFT JOIN curve c USING (formation, day) LEFT JOIN box b USING (formation)"""

TOP_WELLS_SQL = f"""
WITH {_START_SQL},
r AS (SELECT formation, row_number() OVER (PARTITION BY formation
               ORDER BY Prod180DayOil DESC NULLS LAST, API ASC NULLS LAST, ExportedAt ASC NULLS LAST) AS rank,
             API AS api, Prod180DayOil AS day180, Prod365DayOil AS day365, Prod545DayOil AS day545,
             TotalProppant AS total_proppant FROM start)
SELECT formation, CAST(rank AS INTEGER) AS rank, api, day180, day365, day545, total_proppant FROM r WHERE rank <= 20"""

PROPPANT_OUTLIERS_SQL = """
WITH src AS (SELECT API AS api, ExportedAt AS exported_at, upper(trim(Formation)) AS formation,
                    TotalProppant AS total_proppant FROM well_records),
q AS (SELECT formation, quantile_cont(total_proppant, 0.25) AS q1, quantile_cont(total_proppant, 0.75) AS q3
      FROM src WHERE total_proppant IS NOT NULL GROUP BY ALL)
SELECT s.api, s.exported_at, s.formation, s.total_proppant, q.q1, q.q3
FROM src s JOIN q ON s.formation IS NOT DISTINCT FROM q.formation
WHERE s.total_proppant > q.q3 + 3 * (q.q3 - q.q1) OR s.total_proppant < q.q1 - 3 * (q.q3 - q.q1)"""
