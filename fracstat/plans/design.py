"""From raw well records to the design table and the cohort samples.

Cleaning order matters, because it decides which rows count as duplicates:

1. keep ``State = 'COLORADO'`` exactly (case-sensitive, untrimmed);
2. upper-case the five fluid labels (no trimming) and drop rows without a
   first label, even when later slots are filled;
3. recode whole labels to fluid systems (no chaining);
4. fill missing labels with '' and missing volumes with 0, then drop rows
   without ``TotalCleanVol``;
5. de-duplicate on (API, State, TotalCleanVol, five label/volume pairs);
6. total each system's slot volumes as ``<system>_collect``.

The production side is every Colorado record (not de-duplicated) with its
upper-cased, untrimmed formation and one production age. The join on API is
many-to-many on purpose: m fluid rows and n production rows of a well give
m x n design rows. Rows without production at the age are dropped, which also
drops null keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fracstat.functions.labels import FLUID_RECODE, SYSTEMS, recode_sql

SLOTS = (1, 2, 3, 4, 5)
# Production ages (days) of the Prod<age>DayOil columns, in order.
ALL_AGES = (30, 60, 90, 180, 365, 545, 730, 1095, 1460, 1825)
# Ages of the median production curve.
CURVE_AGES = (180, 365, 545, 730, 1095, 1460, 1825)
# Strata of the fluid tests: all design rows, then two formations.
STRATA = ("ALL", "NIOBRARA", "CODELL")
# Compared cohort pairs, in report order.
PAIRS = (("SLICKWATER", "GEL"), ("SLICKWATER", "HYBRID"), ("GEL", "HYBRID"))
ALPHA = 0.01
COLORADO = "COLORADO"


def prod_col(age: int) -> str:
    return f"Prod{age}DayOil"


def colorado(records: DataFrame) -> DataFrame:
    """Records whose State is exactly 'COLORADO'."""
    return records.where(F.col("State") == F.lit(COLORADO))


def slot_system_total_sql(system: str, types: Sequence[str], vols: Sequence[str]) -> Column:
    """As :func:`slot_system_total`, for column names, as one SQL expression."""
    terms = [f"CASE WHEN {t} = '{system}' THEN coalesce(CAST({v} AS BIGINT), 0) ELSE 0 END" for t, v in zip(types, vols)]
    return F.expr("CAST(" + " + ".join(terms) + " AS BIGINT)")


def slot_system_total(system: str, types: Sequence[Column], vols: Sequence[Column]) -> Column:
    """Sum of slot volumes whose (already recoded) label equals ``system``."""
    terms = [F.when(t == F.lit(system), F.coalesce(v.cast("long"), F.lit(0))).otherwise(F.lit(0)) for t, v in zip(types, vols)]
    return sum(terms[1:], terms[0]).cast("long")


def cleaned_fluid_records(records: DataFrame, keyed: bool = False) -> DataFrame:
    """Steps 1-5: distinct cleaned Colorado fluid rows (13 columns).

    With ``keyed=True`` rows with a null API are dropped and the rows are
    hash-partitioned by API before de-duplication: the de-duplication then
    needs no shuffle of its own (API is one of its keys), and a later join on
    API reuses the same partitioning -- one exchange instead of two. Null APIs
    are dropped first so they cannot pile up in one partition.
    """
    up = colorado(records).select(
        F.col("API").alias("api"),
        F.col("State"),
        F.col("TotalCleanVol"),
        *[F.upper(F.col(f"FluidType{i}")).alias(f"fluid_type{i}") for i in SLOTS],
        *[F.col(f"FluidVol{i}").cast("long").alias(f"FluidVol{i}") for i in SLOTS],
    )
    kept = up.where(F.col("fluid_type1").isNotNull()).where(F.col("TotalCleanVol").isNotNull())
    filled = kept.select(
        "api",
        "State",
        "TotalCleanVol",
        *[F.expr(f"coalesce({recode_sql(f'fluid_type{i}')}, '')").alias(f"fluid_type{i}") for i in SLOTS],
        *[F.coalesce(F.col(f"FluidVol{i}"), F.lit(0).cast("long")).alias(f"FluidVol{i}") for i in SLOTS],
    )
    if keyed:
        filled = filled.where(F.col("api").isNotNull()).repartition("api")
    return filled.distinct()


def fluid_rows(records: DataFrame, keyed: bool = False) -> DataFrame:
    """Cleaned, de-duplicated fluid rows with per-system totals.

    Columns: api, total_clean_vol, slickwater_collect, gel_collect,
    hybrid_collect. Rows may repeat (rows differing only in other slots give
    equal totals); null APIs stay.
    """
    clean = cleaned_fluid_records(records, keyed)
    types = [f"fluid_type{i}" for i in SLOTS]
    vols = [f"FluidVol{i}" for i in SLOTS]
    return clean.select(
        F.col("api").cast("long").alias("api"),
        F.col("TotalCleanVol").cast("long").alias("total_clean_vol"),
        *[slot_system_total_sql(s, types, vols).alias(f"{s.lower()}_collect") for s in SYSTEMS],
    )


def production_side(records: DataFrame, values: dict[str, str], extra: Sequence[str] = ()) -> DataFrame:
    """Every Colorado record: api, upper-cased untrimmed formation, and the
    named value columns (``values`` maps output name to source column)."""
    return colorado(records).select(
        F.col("API").cast("long").alias("api"),
        F.upper(F.col("Formation")).alias("formation"),
        *[F.col(src).alias(name) for name, src in values.items()],
        *extra,
    )


def design_join(fluid: DataFrame, production: DataFrame) -> DataFrame:
    """Many-to-many join of fluid rows and production rows on non-null API."""
    f = fluid.where(F.col("api").isNotNull()).select("api", *[f"{s.lower()}_collect" for s in SYSTEMS])
    p = production.where(F.col("api").isNotNull())
    return f.join(p, "api", "inner")


def design_table(records: DataFrame, age: int = 545, value_name: str | None = None) -> DataFrame:
    """The design table: api, slickwater_collect, gel_collect, hybrid_collect,
    formation, day<age>. Rows without production at ``age`` are dropped."""
    name = value_name or f"day{age}"
    prod = production_side(records, {name: prod_col(age)}).where(F.col(name).isNotNull())
    joined = design_join(fluid_rows(records, keyed=True), prod)
    return joined.select(
        "api",
        *[F.col(f"{s.lower()}_collect").cast("long").alias(f"{s.lower()}_collect") for s in SYSTEMS],
        "formation",
        F.col(name).cast("long").alias(name),
    )


def cohort_array(systems: Sequence[str] = SYSTEMS) -> Column:
    """Array of cohorts a design row belongs to: every system with a positive total."""
    return F.filter(
        F.array(*[F.when(F.col(f"{s.lower()}_collect") > 0, F.lit(s)) for s in systems]),
        lambda x: x.isNotNull(),
    )


def fixed_strata(strata: Sequence[str] = STRATA) -> Column:
    """Strata of a design row: 'ALL' plus each listed formation it equals exactly."""
    items = [F.lit("ALL") if s == "ALL" else F.when(F.col("formation") == F.lit(s), F.lit(s)) for s in strata]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def formation_strata() -> Column:
    """Strata of a design row: 'ALL' plus its own (non-null) formation."""
    return F.filter(F.array(F.lit("ALL"), F.col("formation")), lambda x: x.isNotNull())


def cohort_samples(design: DataFrame, value: str = "day545", strata: Column | None = None) -> DataFrame:
    """Long sample table: stratum, cohort, api, value.

    A design row yields one sample per stratum and per cohort it is in, so
    cohorts overlap; repeated design rows are kept.
    """
    strata = fixed_strata() if strata is None else strata
    return design.select(
        F.explode(strata).alias("stratum"),
        cohort_array().alias("__cohorts"),
        "api",
        F.col(value).alias("value"),
    ).select("stratum", F.explode("__cohorts").alias("cohort"), "api", "value")


# ---- reference SQL (DuckDB dialect) over a view named well_records ---------
# Used by the tests as an independent statement of each result.

_RECODE_CASE = "CASE {x} " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in FLUID_RECODE.items()) + " ELSE {x} END"


def _slot_sum_sql(system: str) -> str:
    return "CAST(" + " + ".join(f"CASE WHEN t{i} = '{system}' THEN v{i} ELSE 0 END" for i in SLOTS) + " AS BIGINT)"


FLUID_ROWS_CTE = (
    "clean AS (SELECT DISTINCT API AS api, State, TotalCleanVol, "
    + ", ".join(
        f"COALESCE({_RECODE_CASE.format(x=f'upper(FluidType{i})')}, '') AS t{i}, COALESCE(FluidVol{i}, 0) AS v{i}"
        for i in SLOTS
    )
    + " FROM well_records WHERE State = 'COLORADO' AND FluidType1 IS NOT NULL AND TotalCleanVol IS NOT NULL), "
    "fluid AS (SELECT CAST(api AS BIGINT) AS api, CAST(TotalCleanVol AS BIGINT) AS total_clean_vol, "
    + ", ".join(f"{_slot_sum_sql(s)} AS {s.lower()}_collect" for s in SYSTEMS)
    + " FROM clean)"
)

FLUID_ROWS_SQL = f"WITH {FLUID_ROWS_CTE} SELECT * FROM fluid"

DESIGN_CTE = (
    FLUID_ROWS_CTE
    + ", prod AS (SELECT API AS api, upper(Formation) AS formation, Prod545DayOil AS day545 "
    "FROM well_records WHERE State = 'COLORADO'), "
    "design AS (SELECT f.api, f.slickwater_collect, f.gel_collect, f.hybrid_collect, p.formation, "
    "CAST(p.day545 AS BIGINT) AS day545 FROM fluid f JOIN prod p ON f.api = p.api WHERE p.day545 IS NOT NULL)"
)

DESIGN_TABLE_SQL = f"WITH {DESIGN_CTE} SELECT * FROM design"

SAMPLES_CTE = (
    DESIGN_CTE
    + ", samples AS (SELECT s.stratum, c.cohort, d.api, d.day545 AS value FROM design d "
    "CROSS JOIN (VALUES ('ALL'), ('NIOBRARA'), ('CODELL')) s(stratum) "
    "CROSS JOIN (VALUES ('SLICKWATER'), ('GEL'), ('HYBRID')) c(cohort) "
    "WHERE (s.stratum = 'ALL' OR d.formation = s.stratum) AND ("
    "(c.cohort = 'SLICKWATER' AND d.slickwater_collect > 0) OR (c.cohort = 'GEL' AND d.gel_collect > 0) "
    "OR (c.cohort = 'HYBRID' AND d.hybrid_collect > 0)))"
)

COHORT_SAMPLES_SQL = f"WITH {SAMPLES_CTE} SELECT stratum, cohort, CAST(api AS BIGINT) AS api, CAST(value AS BIGINT) AS value FROM samples"
