"""Approximate summaries with bounded error, for when exact answers cost too much.

Spark's ``percentile_approx`` keeps a Greenwald-Khanna style summary per group
with rank error at most n / accuracy, merged map-side like any partial
aggregate; ``approx_count_distinct`` is HyperLogLog++.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fracstat.operators.ordered import null_safe_join
from fracstat.operators.quantiles import usable

ACCURACY = 10_000


def approx_quantiles(
    df: DataFrame, value: str, named_probs: dict[str, float], by: Sequence[str] = (), accuracy: int = ACCURACY
) -> DataFrame:
    """``by..., n, <name>...`` with rank error at most n / accuracy; n is exact."""
    names = list(named_probs)
    vals = df.where(usable(F.col(value)))
    agg = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), [float(named_probs[k]) for k in names], accuracy).alias("__q"),
    )
    return agg.select(*by, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])


def quantile_sketch(df: DataFrame, value: str, by: Sequence[str], points: int = 1000, accuracy: int = ACCURACY) -> DataFrame:
    """Each group's distribution as ``points`` equal-mass mid-quantiles:
    ``by..., n, sketch`` (a sorted array)."""
    probs = [(i + 0.5) / points for i in range(points)]
    vals = df.where(usable(F.col(value)))
    return vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), probs, accuracy).alias("sketch"),
    )


def superiority_from_sketches(sa, sb):
    """P(X > Y) + P(X = Y) / 2 from two equal-mass quantile sketches.

    Each point stands for 1/points of its sample, so the error is at most
    about 2 / points plus the sketches' own rank error.
    """
    wins = F.aggregate(
        sa,
        F.lit(0.0),
        lambda acc, x: acc
        + F.size(F.filter(sb, lambda y: y < x)).cast("double")
        + F.size(F.filter(sb, lambda y: y == x)).cast("double") * 0.5,
    )
    return wins / (F.size(sa).cast("double") * F.size(sb).cast("double"))


def approx_win_probability(
    samples: DataFrame,
    by: Sequence[str],
    cohort_col: str,
    value_col: str,
    pairs: Sequence[tuple[str, str]],
    groups: DataFrame | None = None,
    points: int = 1000,
) -> DataFrame:
    """Approximate probability of superiority for each group and cohort pair:
    ``by..., a, b, n_a, n_b, prob_superiority`` (null when a sample is empty)."""
    by = list(by)
    sk = quantile_sketch(samples, value_col, [*by, cohort_col], points)
    spark = samples.sparkSession
    pair_df = spark.createDataFrame(list(pairs), "a string, b string")
    base = groups.select(*by).distinct() if groups is not None else sk.select(*by).distinct()
    grid = base.crossJoin(F.broadcast(pair_df))
    ska = sk.select(*by, F.col(cohort_col).alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("sa"))
    skb = sk.select(*by, F.col(cohort_col).alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sb"))
    j = null_safe_join(null_safe_join(grid, ska, [*by, "a"], "left"), skb, [*by, "b"], "left")
    n_a = F.coalesce(F.col("n_a"), F.lit(0)).cast("long")
    n_b = F.coalesce(F.col("n_b"), F.lit(0)).cast("long")
    prob = F.when((n_a > 0) & (n_b > 0), superiority_from_sketches(F.col("sa"), F.col("sb")))
    return j.select(*by, "a", "b", n_a.alias("n_a"), n_b.alias("n_b"), prob.alias("prob_superiority"))
