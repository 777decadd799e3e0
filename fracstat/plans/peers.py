"""Wells and operators held against their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fracstat.functions.labels import normalized_formation, normalized_operator
from fracstat.operators.ordered import null_safe_join, value_counts, with_counts_below
from fracstat.operators.quantiles import quantiles_wide
from fracstat.operators.ranktest import kendall
from fracstat.plans.design import COLORADO, CURVE_AGES, prod_col
from fracstat.plans.fluid import erfc_sql
from fracstat.plans.spacing import PLACED_WELLS_CTE, cohorts_of_wells
from fracstat.plans.studies import greatest_of_each
from fracstat.session import job_dir
from fracstat.sources.sinks import write_and_read


def refracture_candidates(records: DataFrame, from_day: int = 545, lowest_share: int = 10) -> DataFrame:
    """Wells in the lowest tenth of their formation and fluid system, and the oil they miss.

    A well is judged at the last age to which its series is complete, per 1,000
    ft of lateral, against all wells that got as far.
    """
    wells = greatest_of_each(records, ["State", "Formation", "LateralLength", *map(prod_col, CURVE_AGES)])
    wells = wells.where((F.col("State") == COLORADO) & F.col("Formation").isNotNull() & (F.col("LateralLength") > 0))
    known = [F.lit(True)]
    for age in CURVE_AGES:
        known.append(known[-1] & F.col(prod_col(age)).isNotNull())
    ages = [F.when(k, F.struct(F.lit(age).alias("day"), (F.col(prod_col(age)) * 1000 / F.col("LateralLength")).alias("value"))) for k, age in zip(known[1:], CURVE_AGES, strict=True)]
    ages = F.filter(F.array(*ages), lambda a: a.isNotNull())
    curves = wells.select("api", normalized_formation(F.col("Formation")).alias("formation"), "LateralLength", ages.alias("ages")).join(cohorts_of_wells(records), "api")
    each = curves.select("api", "formation", "LateralLength", F.explode("cohorts").alias("cohort"), F.size("ages").alias("last"), F.posexplode("ages").alias("i", "at"))
    each = each.select("api", "formation", "LateralLength", "cohort", (F.col("i") + 1 == F.col("last")).alias("last"), "at.*").where(F.col("day") >= from_day)
    each = write_and_read(each, job_dir(records.sparkSession, "well_curves", fresh=True))

    by = ["formation", "cohort", "day"]
    ranks = with_counts_below(value_counts(each, by, "value"), by, "value", ["cnt"])
    up_to = ranks.select(*by, "value", (F.col("cnt_below") + F.col("cnt")).alias("up_to"))
    typical = quantiles_wide(each, "value", {"type_value": 0.5}, by)
    low = each.where("last").join(up_to, [*by, "value"]).join(typical, by).where(F.col("up_to") * lowest_share <= F.col("n"))
    shortfall = (F.col("type_value") - F.col("value")) * F.col("LateralLength") / 1000
    return low.select("api", "formation", "cohort", "day", F.col("n").cast("long").alias("n_wells"), "value", "type_value", shortfall.alias("shortfall_bbl"))


def operator_learning_curve(records: DataFrame) -> DataFrame:
    """Does normalized 545-day oil rise with an operator's experience?

    A well's experience is the number of wells that its operator completed
    before. The test is Kendall's, with its correction for ties.
    """
    wells = greatest_of_each(records, ["Operator", "CompletionDate", "Norm545DayOil"]).where("CompletionDate IS NOT NULL")
    wells = wells.select(normalized_operator(F.col("Operator")).alias("operator"), F.unix_date("CompletionDate").alias("day"), F.col("Norm545DayOil").alias("oil"))
    wells = write_and_read(wells, job_dir(records.sparkSession, "operator_wells", fresh=True))
    before = with_counts_below(value_counts(wells, ["operator"], "day"), ["operator"], "day", ["cnt"])
    known = null_safe_join(wells.where("oil IS NOT NULL"), before.select("operator", "day", F.col("cnt_below").alias("experience")), ["operator", "day"])
    tests = kendall(known, ["operator"], "experience", "oil")
    sizes = wells.groupBy("operator").agg(F.count(F.lit(1)).alias("n_wells"))
    return null_safe_join(tests, sizes, ["operator"]).select("operator", "n_wells", "n", "rises", "falls", "tau", "p_value")


# ---- reference SQL (DuckDB dialect) over views of the raw tables ----

_AGES = ", ".join(f"max(Prod{a}DayOil) AS p{a}" for a in CURVE_AGES)
_COUNTED = " UNION ALL ".join(
    f"SELECT *, {a} AS day, p{a} * 1000 / feet AS value, {f'p{later} IS NULL' if later else 'true'} AS last FROM c WHERE "
    + " AND ".join(f"p{e} IS NOT NULL" for e in CURVE_AGES if e <= a)
    for a, later in zip(CURVE_AGES, [*CURVE_AGES[1:], None], strict=True)
)

REFRACTURE_CANDIDATES_SQL = f"""WITH {PLACED_WELLS_CTE},
o AS (SELECT API AS api, upper(trim(max(Formation))) AS formation, max(State) AS state, max(LateralLength) AS feet, {_AGES} FROM cur GROUP BY API),
c AS (SELECT * FROM o JOIN used USING (api) WHERE state = 'COLORADO' AND formation IS NOT NULL AND feet > 0),
v AS ({_COUNTED}),
j AS (SELECT *, count(*) OVER g AS n_wells, median(value) OVER g AS type_value,
             count(*) OVER (PARTITION BY formation, cohort, day ORDER BY value RANGE UNBOUNDED PRECEDING) AS up_to
      FROM v WINDOW g AS (PARTITION BY formation, cohort, day))
SELECT api, formation, cohort, day, n_wells, value, type_value, (type_value - value) * feet / 1000 AS shortfall_bbl
FROM j WHERE last AND day >= 545 AND 10 * up_to <= n_wells"""

OPERATOR_LEARNING_CURVE_SQL = f"""WITH {PLACED_WELLS_CTE},
w AS (SELECT API AS api, trim(regexp_replace(regexp_replace(upper(max(Operator)), '[,.]', '', 'g'), '\\s+', ' ', 'g')) AS operator, max(CompletionDate) AS done,
             max(CASE WHEN NOT isnan(Norm545DayOil) THEN Norm545DayOil END) AS oil FROM cur GROUP BY API HAVING done IS NOT NULL),
e AS (SELECT *, rank() OVER (PARTITION BY operator ORDER BY done) - 1 AS seen, count(*) OVER (PARTITION BY operator) AS n_wells FROM w),
k AS (SELECT * FROM e WHERE oil IS NOT NULL),
d AS (SELECT x.operator, count(*) FILTER (WHERE x.oil < y.oil) AS rises, count(*) FILTER (WHERE x.oil > y.oil) AS falls
      FROM k x JOIN k y ON x.operator = y.operator AND x.seen < y.seen GROUP BY 1),
t AS (SELECT operator, sum(t * (t - 1)) AS t2, sum(t * (t - 1) * (2 * t + 5)) AS tv, sum(t * (t - 1) * (t - 2)) AS t3
      FROM (SELECT operator, count(*)::DOUBLE AS t FROM k GROUP BY operator, seen) GROUP BY 1),
u AS (SELECT operator, sum(t * (t - 1)) AS u2, sum(t * (t - 1) * (2 * t + 5)) AS uv, sum(t * (t - 1) * (t - 2)) AS u3
      FROM (SELECT operator, count(*)::DOUBLE AS t FROM k GROUP BY operator, oil) GROUP BY 1),
n AS (SELECT operator, any_value(n_wells) AS n_wells, count(*) AS n FROM k GROUP BY 1),
a AS (SELECT n.*, coalesce(rises, 0) AS rises, coalesce(falls, 0) AS falls, n * (n - 1.0::DOUBLE) AS p2, t2, u2,
             (n * (n - 1.0::DOUBLE) * (2 * n + 5) - tv - uv) / 18 + t2 * u2 / nullif(2 * n * (n - 1.0::DOUBLE), 0)
             + CASE WHEN n > 2 THEN t3 * u3 / (9.0::DOUBLE * n * (n - 1) * (n - 2)) ELSE 0 END AS v
      FROM n JOIN t USING (operator) JOIN u USING (operator) LEFT JOIN d USING (operator))
SELECT operator, n_wells, n, rises, falls, CASE WHEN p2 > t2 AND p2 > u2 THEN (rises - falls) / sqrt((p2 - t2) / 2 * ((p2 - u2) / 2)) END AS tau,
       CASE WHEN p2 > t2 AND p2 > u2 THEN {erfc_sql('greatest(0, abs(rises - falls) - 1) / sqrt(2 * v)')} END AS p_value FROM a"""
