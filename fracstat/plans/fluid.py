"""The fluid-system study: does production differ by fluid system?

Cohorts overlap (a well using two systems is in both), which the rank tests
accept as the study did; the Bonferroni family is the three pairs of one
stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fracstat.functions.labels import SYSTEMS
from fracstat.operators.ordered import null_safe_join
from fracstat.operators.quantiles import quantiles_wide
from fracstat.operators.ranktest import bonferroni, kruskal_wallis, mann_whitney_counts, mann_whitney_pairs
from fracstat.operators.ranktest import win_counts as _win_counts
from fracstat.plans.design import DESIGN_CTE as _DESIGN_CTE
from fracstat.plans.design import SAMPLES_CTE as _SAMPLES_CTE
from fracstat.plans.design import (
    ALPHA,
    CURVE_AGES,
    PAIRS,
    STRATA,
    cohort_samples,
    design_join,
    design_table,
    fixed_strata,
    fluid_rows,
    formation_strata,
    prod_col,
    production_side,
)

TEST_COLUMNS = [
    "stratum", "a", "b", "n_a", "n_b", "wins_a", "wins_b", "tie_sum", "z", "p_value", "alpha_adj", "significant",
]


def strata_frame(spark: SparkSession, strata=STRATA) -> DataFrame:
    """The fixed strata as a tiny table, so every stratum reports even when empty."""
    return spark.createDataFrame([(s,) for s in strata], "stratum string")


def fluid_tests(design: DataFrame, value: str = "day545", strata=STRATA) -> DataFrame:
    """Nine Mann-Whitney tests (three pairs in three strata) with Bonferroni."""
    spark = design.sparkSession
    samples = cohort_samples(design, value, fixed_strata(strata))
    tests = mann_whitney_pairs(samples, ["stratum"], "cohort", "value", PAIRS, strata_frame(spark, strata))
    return bonferroni(tests, ["stratum"], ALPHA, family_size=len(PAIRS)).select(*TEST_COLUMNS)


def fluid_comparison(records: DataFrame) -> DataFrame:
    return fluid_tests(design_table(records))


def _counted_samples(design: DataFrame, values: dict[int, str], strata: Column, always: list[str]) -> DataFrame:
    """Samples per day, stratum and value, counted for each cohort.

    Design rows are counted by day, formation and value first; only these counts
    are copied to the strata. A row without samples stands for each stratum of
    ``always``, so that it is reported even without design rows.
    """
    cohorts = [s.lower() for s in SYSTEMS]
    at_day = F.array(*[F.struct(F.lit(day).alias("day"), F.col(c).cast("long").alias("value")) for day, c in values.items()])
    member = [(F.coalesce(F.col(f"{c}_collect"), F.lit(0)) > 0).cast("long").alias(c) for c in cohorts]
    rows = design.select("formation", *member, F.inline(at_day)).where("value IS NOT NULL")
    counted = rows.groupBy("day", "formation", "value").agg(*[F.sum(c).alias(c) for c in cohorts])
    placed = counted.select("day", F.explode(strata).alias("stratum"), "value", *cohorts)
    empty = design.sparkSession.createDataFrame(
        [(day, s, 0, *[0] * len(cohorts)) for day in values for s in always],
        "day int, stratum string, value long, " + ", ".join(f"{c} long" for c in cohorts),
    )
    return placed.unionByName(empty).groupBy("day", "stratum", "value").agg(*[F.sum(c).alias(c) for c in cohorts])


def pairwise_tests(records: DataFrame) -> DataFrame:
    """The three pair tests in 'ALL' and in every formation of the design rows."""
    samples = _counted_samples(design_table(records), {545: "day545"}, formation_strata(), ["ALL"])
    tests = mann_whitney_counts(samples, ["stratum"], "value", PAIRS)
    return bonferroni(tests, ["stratum"], ALPHA, family_size=len(PAIRS)).select(*TEST_COLUMNS)


def pairwise_tests_by_age(records: DataFrame, ages=CURVE_AGES) -> DataFrame:
    """The nine fluid tests repeated at every curve age.

    The production side carries all ages, so the fluid rows are joined once.
    """
    joined = design_join(fluid_rows(records, keyed=True), production_side(records, {f"day{a}": prod_col(a) for a in ages}))
    samples = _counted_samples(joined, {a: f"day{a}" for a in ages}, fixed_strata(), list(STRATA))
    tests = mann_whitney_counts(samples, ["day", "stratum"], "value", PAIRS)
    tests = bonferroni(tests, ["day", "stratum"], ALPHA, family_size=len(PAIRS))
    return tests.select(
        F.col("day").cast("int").alias("day"), "stratum", "a", "b", "n_a", "n_b", "wins_a", "tie_sum", "z", "p_value",
        "alpha_adj", "significant",
    )


def win_counts(records: DataFrame) -> DataFrame:
    """U statistics for every ordered pair of cohorts in the three strata."""
    samples = cohort_samples(design_table(records))
    return _win_counts(samples, ["stratum"], "cohort", "value", SYSTEMS, groups=strata_frame(records.sparkSession))


def kruskal_wallis_by_stratum(records: DataFrame) -> DataFrame:
    spark = records.sparkSession
    samples = cohort_samples(design_table(records))
    return kruskal_wallis(samples, ["stratum"], "cohort", "value", SYSTEMS, strata_frame(spark)).select(
        "stratum", "k", "n", "h", "df", "p_value"
    )


def cohort_medians(records: DataFrame) -> DataFrame:
    """Quartiles and mean of the value per stratum and cohort."""
    samples = cohort_samples(design_table(records))
    q = quantiles_wide(samples, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["stratum", "cohort"])
    means = samples.groupBy("stratum", "cohort").agg(F.avg(F.col("value").cast("double")).alias("mean"))
    out = null_safe_join(q, means, ["stratum", "cohort"])
    return out.select("stratum", "cohort", F.col("n").cast("long"), "mean", "q1", "median", "q3")


def cohort_effect_sizes(records: DataFrame) -> DataFrame:
    """Probability of superiority and difference of medians for each test."""
    design = design_table(records)
    spark = records.sparkSession
    samples = cohort_samples(design)
    tests = mann_whitney_pairs(samples, ["stratum"], "cohort", "value", PAIRS, strata_frame(spark))
    med = quantiles_wide(samples, "value", {"median": 0.5}, ["stratum", "cohort"])
    ma = med.select("stratum", F.col("cohort").alias("a"), F.col("median").alias("median_a"))
    mb = med.select("stratum", F.col("cohort").alias("b"), F.col("median").alias("median_b"))
    out = null_safe_join(null_safe_join(tests, ma, ["stratum", "a"], "left"), mb, ["stratum", "b"], "left")
    prod = F.col("n_a").cast("double") * F.col("n_b").cast("double")
    return out.select(
        "stratum", "a", "b", "n_a", "n_b",
        F.when(prod > 0, F.col("wins_a") / prod).alias("prob_superiority"),
        "median_a", "median_b",
        (F.col("median_a") - F.col("median_b")).alias("median_diff"),
    )


def fluid_system_mix(records: DataFrame) -> DataFrame:
    """Design rows per combination of fluid systems and stratum, with the median."""
    design = design_table(records)
    parts = [F.when(F.col(f"{s.lower()}_collect") > 0, F.lit(s)) for s in SYSTEMS]
    combo = F.concat_ws("+", *parts)
    rows = design.select(
        F.explode(fixed_strata()).alias("stratum"),
        F.when(combo == "", F.lit("NONE")).otherwise(combo).alias("combo"),
        "day545",
    )
    counts = rows.groupBy("stratum", "combo").agg(F.count(F.lit(1)).alias("n_rows"))
    med = quantiles_wide(rows, "day545", {"median_day545": 0.5}, ["stratum", "combo"])
    out = null_safe_join(counts, med.drop("n"), ["stratum", "combo"], "left")
    return out.select("stratum", "combo", "n_rows", "median_day545")


# ---- reference SQL (DuckDB dialect) over a view named well_records ---------
# U is computed from mid-ranks here (R_a - n_a (n_a + 1) / 2), a different
# route from the library's counts-below sums, so the two do not share a mistake.

def erfc_sql(x: str) -> str:
    """erfc in DuckDB SQL, by the same series / continued fraction split at 2."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} < 2 THEN 1 - 2 / sqrt(pi()) * exp(-({x}) * ({x})) * ({x}) * "
        f"list_reduce(range(60, 0, -1), lambda s, k: 1 + s * 2 * ({x}) * ({x}) / (2 * k + 1), 1.0) "
        f"ELSE exp(-({x}) * ({x})) / (sqrt(pi()) * list_reduce(range(60, 0, -1), lambda f, k: ({x}) + (k / 2) / f, ({x}))) END"
    )


def mann_whitney_sql(pooled: str, groups: str, pairs: str, keys: str) -> str:
    """CTEs ``pooled`` (keys, a, b, is_a, value) -> ``mw`` (keys, a, b, ord, n_a,
    n_b, wins_a, wins_b, tie_sum, z, p_value) for every row of groups x pairs."""
    return f"""
ranked AS (
  SELECT *, rank() OVER (PARTITION BY {keys}, a, b ORDER BY value)
            + (count(*) OVER (PARTITION BY {keys}, a, b, value) - 1) / 2.0 AS mr
  FROM {pooled}),
tie_groups AS (SELECT {keys}, a, b, value, CAST(count(*) AS HUGEINT) AS t FROM {pooled} GROUP BY ALL),
ties AS (SELECT {keys}, a, b, SUM(t * t * t - t) AS tie_sum FROM tie_groups GROUP BY ALL),
agg AS (
  SELECT {keys}, a, b, count(*) FILTER (WHERE is_a) AS n_a, count(*) FILTER (WHERE NOT is_a) AS n_b,
         SUM(mr) FILTER (WHERE is_a) AS r_a
  FROM ranked GROUP BY ALL),
tests AS (
  SELECT g.*, p.a, p.b, p.ord, COALESCE(agg.n_a, 0) AS n_a, COALESCE(agg.n_b, 0) AS n_b,
         COALESCE(agg.r_a - agg.n_a * (agg.n_a + 1) / 2.0, 0) AS wins_a, COALESCE(ties.tie_sum, 0) AS tie_sum
  FROM {groups} g CROSS JOIN {pairs} p
  LEFT JOIN agg USING ({keys}, a, b) LEFT JOIN ties USING ({keys}, a, b)),
var AS (
  SELECT *, CASE WHEN n_a > 0 AND n_b > 0 THEN
            n_a * n_b / 12.0 * ((n_a + n_b) + 1 - CAST(tie_sum AS DOUBLE) / ((n_a + n_b) * (n_a + n_b - 1.0))) END AS v
  FROM tests),
zs AS (SELECT *, CASE WHEN v > 0 THEN greatest(abs(wins_a - n_a * n_b / 2.0) - 0.5, 0) / sqrt(v) END AS z FROM var),
mw AS (
  SELECT * EXCLUDE (v, z, tie_sum), CAST(n_a * n_b - wins_a AS DOUBLE) AS wins_b,
         CAST(tie_sum AS DECIMAL(38, 0)) AS tie_sum, z, {erfc_sql('z / sqrt(2)')} AS p_value
  FROM zs)"""


_PAIRS_SQL = "(VALUES ('SLICKWATER', 'GEL', 1), ('SLICKWATER', 'HYBRID', 2), ('GEL', 'HYBRID', 3)) p(a, b, ord)"
_STRATA_SQL = "(VALUES ('ALL'), ('NIOBRARA'), ('CODELL')) s(stratum)"
_POOLED_SQL = (
    "pooled AS (SELECT x.stratum, p.a, p.b, x.cohort = p.a AS is_a, x.value FROM samples x "
    f"JOIN {_PAIRS_SQL} ON x.cohort = p.a OR x.cohort = p.b)"
)

FLUID_COMPARISON_SQL = f"""
WITH {_SAMPLES_CTE}, {_POOLED_SQL},
groups AS (SELECT * FROM {_STRATA_SQL}), pairs AS (SELECT * FROM {_PAIRS_SQL}),
{mann_whitney_sql('pooled', 'groups', 'pairs', 'stratum')}
SELECT stratum, a, b, CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b, CAST(wins_a AS DOUBLE) AS wins_a,
       wins_b, tie_sum, z, p_value, 0.01 / 3 AS alpha_adj,
       CASE WHEN p_value IS NOT NULL THEN p_value < 0.01 / 3 END AS significant
FROM mw"""

PAIRWISE_TESTS_SQL = f"""
WITH {_DESIGN_CTE},
samples AS (
  SELECT s.stratum, c.cohort, d.day545 AS value FROM design d
  CROSS JOIN (SELECT 'ALL' AS stratum UNION SELECT DISTINCT formation FROM design WHERE formation IS NOT NULL) s
  CROSS JOIN (VALUES ('SLICKWATER'), ('GEL'), ('HYBRID')) c(cohort)
  WHERE (s.stratum = 'ALL' OR d.formation = s.stratum) AND (
    (c.cohort = 'SLICKWATER' AND d.slickwater_collect > 0) OR (c.cohort = 'GEL' AND d.gel_collect > 0)
    OR (c.cohort = 'HYBRID' AND d.hybrid_collect > 0))),
{_POOLED_SQL},
groups AS (SELECT 'ALL' AS stratum UNION SELECT DISTINCT formation FROM design WHERE formation IS NOT NULL),
pairs AS (SELECT * FROM {_PAIRS_SQL}),
{mann_whitney_sql('pooled', 'groups', 'pairs', 'stratum')}
SELECT stratum, a, b, CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b, CAST(wins_a AS DOUBLE) AS wins_a,
       wins_b, tie_sum, z, p_value, 0.01 / 3 AS alpha_adj,
       CASE WHEN p_value IS NOT NULL THEN p_value < 0.01 / 3 END AS significant
FROM mw"""

WIN_COUNTS_SQL = f"""
WITH {_SAMPLES_CTE},
opairs AS (SELECT x.c AS a, y.c AS b FROM (VALUES ('SLICKWATER'), ('GEL'), ('HYBRID')) x(c)
           CROSS JOIN (VALUES ('SLICKWATER'), ('GEL'), ('HYBRID')) y(c) WHERE x.c <> y.c),
pairs AS (SELECT a, b, 0 AS ord FROM opairs),
pooled AS (SELECT x.stratum, p.a, p.b, x.cohort = p.a AS is_a, x.value FROM samples x
           JOIN opairs p ON x.cohort = p.a OR x.cohort = p.b),
groups AS (SELECT * FROM {_STRATA_SQL}),
{mann_whitney_sql('pooled', 'groups', 'pairs', 'stratum')}
SELECT stratum, a, b, CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b, CAST(wins_a AS DOUBLE) AS wins
FROM mw"""

MANN_WHITNEY_SQL = f"""
WITH pooled AS (
  SELECT 'ALL' AS g, 'NIOBRARA' AS a, 'CODELL' AS b, upper(Formation) = 'NIOBRARA' AS is_a, Prod545DayOil AS value
  FROM well_records
  WHERE State = 'COLORADO' AND upper(Formation) IN ('NIOBRARA', 'CODELL') AND Prod545DayOil IS NOT NULL),
groups AS (SELECT 'ALL' AS g), pairs AS (SELECT 'NIOBRARA' AS a, 'CODELL' AS b, 1 AS ord),
{mann_whitney_sql('pooled', 'groups', 'pairs', 'g')}
SELECT CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b, CAST(wins_a AS DOUBLE) AS wins_a, wins_b,
       tie_sum, z, p_value
FROM mw"""

COHORT_MEDIANS_SQL = f"""
WITH {_SAMPLES_CTE}
SELECT stratum, cohort, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
FROM samples GROUP BY ALL"""

COHORT_EFFECT_SIZES_SQL = f"""
WITH {_SAMPLES_CTE}, {_POOLED_SQL},
groups AS (SELECT * FROM {_STRATA_SQL}), pairs AS (SELECT * FROM {_PAIRS_SQL}),
{mann_whitney_sql('pooled', 'groups', 'pairs', 'stratum')},
med AS (SELECT stratum, cohort, quantile_cont(value, 0.5) AS m FROM samples GROUP BY ALL)
SELECT mw.stratum, mw.a, mw.b, CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b,
       CASE WHEN n_a > 0 AND n_b > 0 THEN wins_a / (n_a * n_b) END AS prob_superiority,
       ma.m AS median_a, mb.m AS median_b, ma.m - mb.m AS median_diff
FROM mw LEFT JOIN med ma ON ma.stratum = mw.stratum AND ma.cohort = mw.a
        LEFT JOIN med mb ON mb.stratum = mw.stratum AND mb.cohort = mw.b"""

KRUSKAL_WALLIS_SQL = f"""
WITH {_SAMPLES_CTE},
ranked AS (
  SELECT *, rank() OVER (PARTITION BY stratum ORDER BY value)
            + (count(*) OVER (PARTITION BY stratum, value) - 1) / 2.0 AS mr
  FROM samples),
per AS (SELECT stratum, cohort, count(*) AS n_i, SUM(mr) AS r_i FROM ranked GROUP BY ALL),
tot AS (SELECT stratum, count(*) AS k, SUM(n_i) AS n FROM per GROUP BY ALL),
ties AS (SELECT stratum, SUM(CAST(t AS DOUBLE) * t * t - t) AS ts
         FROM (SELECT stratum, value, count(*) AS t FROM samples GROUP BY ALL) GROUP BY ALL),
h AS (
  SELECT t.stratum, t.k, t.n,
         (12.0 / (t.n * (t.n + 1)) * SUM(p.r_i * p.r_i / p.n_i) - 3 * (t.n + 1)) AS h_raw,
         1 - ANY_VALUE(ties.ts) / (CAST(t.n AS DOUBLE) * t.n * t.n - t.n) AS denom
  FROM tot t JOIN per p USING (stratum) JOIN ties USING (stratum) GROUP BY t.stratum, t.k, t.n),
res AS (SELECT *, CASE WHEN k >= 2 AND denom > 0 THEN h_raw / denom END AS hh FROM h)
SELECT s.stratum, CAST(COALESCE(res.k, 0) AS INTEGER) AS k, CAST(COALESCE(res.n, 0) AS BIGINT) AS n,
       res.hh AS h, CAST(COALESCE(res.k, 0) - 1 AS INTEGER) AS df,
       CASE WHEN res.hh IS NULL THEN NULL WHEN res.k = 2 THEN {erfc_sql('sqrt(res.hh / 2)')}
            WHEN res.k = 3 THEN exp(-res.hh / 2) END AS p_value
FROM {_STRATA_SQL} LEFT JOIN res USING (stratum)"""

FLUID_SYSTEM_MIX_SQL = f"""
WITH {_DESIGN_CTE},
rows AS (
  SELECT s.stratum,
         COALESCE(NULLIF(concat_ws('+', CASE WHEN slickwater_collect > 0 THEN 'SLICKWATER' END,
                                        CASE WHEN gel_collect > 0 THEN 'GEL' END,
                                        CASE WHEN hybrid_collect > 0 THEN 'HYBRID' END), ''), 'NONE') AS combo,
         day545
  FROM design d CROSS JOIN {_STRATA_SQL} WHERE s.stratum = 'ALL' OR d.formation = s.stratum)
SELECT stratum, combo, count(*) AS n_rows, quantile_cont(day545, 0.5) AS median_day545 FROM rows GROUP BY ALL"""


def _tests_at_age_sql(age: int) -> str:
    sql = FLUID_COMPARISON_SQL.replace("Prod545DayOil", f"Prod{age}DayOil")
    return (
        f"SELECT CAST({age} AS INTEGER) AS day, stratum, a, b, n_a, n_b, wins_a, tie_sum, z, p_value, alpha_adj, "
        f"significant FROM ({sql})"
    )


PAIRWISE_TESTS_BY_AGE_SQL = " UNION ALL ".join(_tests_at_age_sql(a) for a in CURVE_AGES)
