"""Approximate counterparts of the exact reports, for very large inputs.

Each bounds its error: quantiles by rank (at most n / 10,000, well inside the
1% the reports allow), distinct wells by HyperLogLog++ relative error, and
probabilities of superiority by the resolution of 1,000-point sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fracstat.operators.approx import approx_quantiles, approx_win_probability
from fracstat.operators.ordered import null_safe_join
from fracstat.plans.design import CURVE_AGES, PAIRS, STRATA, cohort_samples, design_table
from fracstat.plans.fluid import strata_frame
from fracstat.plans.formation import STUDY_FORMATIONS, complete_prefix_samples, formation_grid, study_start_set


def approx_median_curve(records: DataFrame, formations=STUDY_FORMATIONS, ages=CURVE_AGES) -> DataFrame:
    start = study_start_set(records, formations)
    samples = complete_prefix_samples(start, ["formation"], ages)
    med = approx_quantiles(samples, "value", {"median_oil": 0.5}, ["formation", "day"])
    grid = formation_grid(records.sparkSession, formations, ages)
    out = null_safe_join(grid, med, ["formation", "day"], "left")
    return out.select(
        "formation", F.col("day").cast("int"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_wells"), "median_oil"
    )


def approx_cohort_quantiles(records: DataFrame) -> DataFrame:
    samples = cohort_samples(design_table(records))
    q = approx_quantiles(samples, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}, ["stratum", "cohort"])
    return q.select("stratum", "cohort", F.col("n").cast("long"), "q25", "q50", "q75", "q90")


def approx_distinct_wells(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    return lines.groupBy(F.col("ReportMonth").alias("report_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("API", rsd).cast("long").alias("approx_wells"),
    )


def approx_win_counts(records: DataFrame) -> DataFrame:
    samples = cohort_samples(design_table(records))
    spark = records.sparkSession
    return approx_win_probability(samples, ["stratum"], "cohort", "value", PAIRS, strata_frame(spark, STRATA))
