"""Follow-up studies: is the fluid effect real, and does it last?

They repeat the fluid comparison with what could confound it held equal (lateral
length, proppant), look at decline and monthly production instead of one
cumulative figure, and check the export against the state's reports.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fracstat.functions.labels import SYSTEMS
from fracstat.operators.ordered import null_safe_join
from fracstat.operators.quantiles import quantiles_wide
from fracstat.operators.ranktest import bonferroni, mann_whitney_pairs
from fracstat.plans import production as PR
from fracstat.plans.design import (
    ALL_AGES,
    ALPHA,
    PAIRS,
    STRATA,
    cohort_array,
    colorado,
    design_join,
    fixed_strata,
    fluid_rows,
    prod_col,
    production_side,
)
from fracstat.plans.fluid import fluid_tests, strata_frame
from fracstat.plans.quality import well_record_upsert
from fracstat.session import job_dir
from fracstat.sources.sinks import write_and_read


def normalized_fluid_comparison(records: DataFrame) -> DataFrame:
    """The nine fluid tests on 545-day oil per 1,000 ft of lateral."""
    value = production_side(records, {"norm545": "Norm545DayOil"})
    value = value.where(F.col("norm545").isNotNull() & ~F.isnan("norm545"))
    return fluid_tests(design_join(fluid_rows(records, keyed=True), value), "norm545")


def proppant_adjusted_effects(records: DataFrame) -> DataFrame:
    """Fluid effect on ln(545-day oil) beside ln(proppant) and ln(lateral length)."""
    columns = {"y": "Prod545DayOil", "proppant": "TotalProppant", "lateral": "LateralLength"}
    design = design_join(fluid_rows(records, keyed=True), production_side(records, columns))
    design = design.where("y > 0 AND proppant > 0 AND lateral > 0")
    logs = [F.log(F.col(c).cast("double")).alias(c) for c in columns]
    samples = design.select(F.explode(fixed_strata()).alias("stratum"), cohort_array().alias("cohorts"), *logs)
    return adjusted_effects(samples.select("stratum", F.explode("cohorts").alias("cohort"), *columns), ["proppant", "lateral"])


def adjusted_effects(samples: DataFrame, controls: list[str]) -> DataFrame:
    """Effect of the first cohort of each pair on ``y``, with the ``controls`` held equal.

    One least-squares fit per stratum and pair over samples (stratum, cohort, y
    and controls). Spark sums each fit's means and covariances in one pass; only
    these nine rows reach the driver.
    """
    spark = samples.sparkSession
    sides = [(a, b, c, float(c == a)) for a, b in PAIRS for c in (a, b)]
    sides = F.broadcast(spark.createDataFrame(sides, "a string, b string, cohort string, fluid double"))
    xs = ["fluid", *controls, "y"]
    k = range(len(xs))
    sums = samples.join(sides, "cohort").groupBy("stratum", "a", "b").agg(
        F.sum("fluid").cast("long").alias("n_a"),
        F.sum(1 - F.col("fluid")).cast("long").alias("n_b"),
        *[F.covar_pop(xs[i], xs[j]).alias(f"c{i}{j}") for i in k for j in k if i <= j],
    )
    found = {(r["stratum"], r["a"], r["b"]): r for r in sums.collect()}
    rows = []
    for stratum in STRATA:
        for a, b in PAIRS:
            r = found.get((stratum, a, b))
            n_a, n_b = (r["n_a"], r["n_b"]) if r else (0, 0)
            fit = _fit(np.array([[r[f"c{min(i, j)}{max(i, j)}"] for j in k] for i in k]), n_a + n_b) if r else None
            effect, error, *others = fit or (None,) * len(xs)
            p = math.erfc(abs(effect) / error / math.sqrt(2)) if error else None
            rows.append((stratum, a, b, n_a, n_b, effect, error, *others, p, ALPHA / 3, None if p is None else p < ALPHA / 3))
    coefficients = ", ".join(f"{c}_coef double" for c in controls)
    schema = (
        f"stratum string, a string, b string, n_a long, n_b long, effect double, std_error double, {coefficients}, "
        "p_value double, alpha_adj double, significant boolean"
    )
    return spark.createDataFrame(rows, schema)


def _fit(covariance: np.ndarray, n: int) -> tuple[float, ...] | None:
    """(effect, its standard error, other coefficients) from a covariance matrix with y last."""
    k = len(covariance) - 1
    if n <= k + 1:
        return None
    scale = np.sqrt(np.diag(covariance)[:k])
    if (scale < 1e-12).any() or np.linalg.cond(covariance[:k, :k] / np.outer(scale, scale)) > 1e12:
        return None
    inverse = np.linalg.inv(covariance[:k, :k])
    slopes = inverse @ covariance[:k, k]
    residual = max(n * (covariance[k, k] - slopes @ covariance[:k, k]), 0.0) / (n - k - 1)
    return float(slopes[0]), math.sqrt(residual * inverse[0, 0] / n), *map(float, slopes[1:])


def water_cut_by_formation_month(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Share of water in each formation's monthly liquids, over well-months with both volumes known."""
    known = PR.volumes_by_formation(lines, records).where("oil_bbl IS NOT NULL AND water_bbl IS NOT NULL")
    totals = known.groupBy("formation", "report_month").agg(
        F.count("api").alias("n_wells"), F.sum("oil_bbl").alias("oil_bbl"), F.sum("water_bbl").alias("water_bbl")
    )
    liquid = F.col("oil_bbl") + F.col("water_bbl")
    return totals.withColumn("water_cut", F.when(liquid > 0, F.col("water_bbl") / liquid))


def well_cohorts(records: DataFrame) -> DataFrame:
    """One row per API, stratum and cohort it belongs to, however many records it has."""
    totals = [F.max(f"{s.lower()}_collect").alias(f"{s.lower()}_collect") for s in SYSTEMS]
    cohorts = fluid_rows(records).where("api IS NOT NULL").groupBy("api").agg(*totals)
    formation = colorado(records).select(F.col("API").cast("long").alias("api"), F.upper("Formation").alias("stratum"))
    strata = formation.where(F.col("stratum").isin(*STRATA[1:])).distinct().unionByName(cohorts.select("api", F.lit("ALL").alias("stratum")))
    return cohorts.select("api", F.explode(cohort_array()).alias("cohort")).join(strata, "api")


def decline_by_fluid(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Rank tests on wells' monthly decline rates between the fluid cohorts; a win is a faster decline.

    The tests and medians go over the samples several times, so these are written
    once: some rows per well, where the report lines have one per well and month.
    """
    rates = PR.exponential_decline_fit(lines).select("api", F.round("decline_per_month", 9).alias("value")).where("value IS NOT NULL")
    samples = rates.join(well_cohorts(records), "api").select("stratum", "cohort", "value")
    samples = write_and_read(samples, job_dir(records.sparkSession, "decline_samples", fresh=True))
    tests = mann_whitney_pairs(samples, ["stratum"], "cohort", "value", PAIRS, strata_frame(records.sparkSession))
    tests = bonferroni(tests, ["stratum"], ALPHA, family_size=len(PAIRS))
    medians = quantiles_wide(samples, "value", {"median": 0.5}, ["stratum", "cohort"])
    for side in ("a", "b"):
        own = medians.select("stratum", F.col("cohort").alias(side), F.col("median").alias(f"median_{side}"))
        tests = null_safe_join(tests, own, ["stratum", side], "left")
    return tests.select(
        "stratum", "a", "b", "n_a", "n_b", "median_a", "median_b", "wins_a", "wins_b", "tie_sum", "z", "p_value", "alpha_adj", "significant"
    )


def greatest_of_each(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per API: the greatest value of each column among its latest records, null and NaN aside."""
    kinds = dict(records.dtypes)
    value = lambda c: F.when(~F.isnan(c), F.col(c)) if kinds[c] in ("double", "float") else F.col(c)
    return well_record_upsert(records).groupBy(F.col("API").cast("long").alias("api")).agg(*[F.max(value(c)).alias(c) for c in columns])


def _completed_in_reports(lines: DataFrame, records: DataFrame, columns: list[str]) -> DataFrame:
    """Wells completed since the first reported month, so that their first months are in the reports."""
    first = lines.agg(F.min("ReportMonth")).first()[0]
    return greatest_of_each(records, ["CompletionDate", *columns]).where(F.col("CompletionDate") >= F.lit(first))


def fluid_type_curves(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Spread of monthly oil by producing month, per formation and fluid system.

    A well counts as long as its months are complete from the first with oil on.
    """
    months = PR.well_month_volumes(lines).select("api", "report_month", "oil_bbl")
    by_month = Window.partitionBy("api").orderBy("report_month")
    begun = F.min(F.when(F.col("oil_bbl") > 0, F.col("report_month"))).over(Window.partitionBy("api"))
    known = months.withColumn("begun", begun).where("report_month >= begun AND oil_bbl IS NOT NULL")
    age = (PR.month_index(F.col("report_month")) - PR.month_index(F.col("begun")) + 1).cast("int")
    complete = known.select("api", "oil_bbl", age.alias("producing_month"), F.row_number().over(by_month).alias("nth")).where("nth = producing_month")
    wells = _completed_in_reports(lines, records, []).select("api").join(well_cohorts(records), "api")
    keys = ["stratum", "cohort", "producing_month"]
    curves = quantiles_wide(complete.join(wells, "api"), "oil_bbl", {"q10": 0.1, "q50": 0.5, "q90": 0.9}, keys)
    return curves.select(*keys, F.col("n").cast("long").alias("n_wells"), "q10", "q50", "q90")


def production_reconciliation(lines: DataFrame, records: DataFrame) -> DataFrame:
    """The export's cumulative oil at each age beside what was reported to the state by then."""
    wells = _completed_in_reports(lines, records, [prod_col(a) for a in ALL_AGES])
    reported = PR.cumulative_oil_at_ages(lines).select("api", *[f"cum_{m}m" for m in PR.CUM_MONTHS])
    sides = [
        F.struct(F.lit(a).alias("day"), F.col(prod_col(a)).cast("long").alias("export_oil"), F.col(f"cum_{m}m").alias("state_oil"))
        for a, m in zip(ALL_AGES, PR.CUM_MONTHS, strict=True)
    ]
    rows = wells.join(reported, "api", "left").select("api", F.inline(F.array(*sides)))
    return rows.where("export_oil IS NOT NULL OR state_oil IS NOT NULL").select(
        "api", "day", "export_oil", "state_oil", (F.col("export_oil") - F.col("state_oil")).alias("difference"),
        F.when(F.col("state_oil") > 0, F.col("export_oil") / F.col("state_oil")).alias("ratio"),
    )
