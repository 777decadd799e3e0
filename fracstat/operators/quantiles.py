"""Exact quantiles, medians and box summaries per group.

Quantiles interpolate linearly at the zero-based position ``(n - 1) * p`` of
the sorted values, as NumPy, pandas and Spark's ``percentile`` do (not
``DataFrame.summary()``, which picks an observed value). The two order
statistics around each position are found with the bucketed running counts of
:mod:`fracstat.operators.ordered`, so no group is gathered into one task and
no approximate sketch is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fracstat.operators.ordered import null_safe_join, value_counts, with_counts_below


def usable(c: Column) -> Column:
    """Non-null and, for floating columns, not NaN."""
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def _ranked(
    df: DataFrame, value: str, by: Sequence[str], weight: str | None = None
) -> tuple[DataFrame, DataFrame]:
    vals = df.where(usable(F.col(value)))
    if weight:
        # zero weights are dropped before counting, so every count is positive
        vals = vals.where(F.col(weight) > 0)
    w = F.col(weight) if weight else F.lit(1)
    vals = vals.select(*by, F.col(value).alias("__v"), w.alias("__w"))
    vc = value_counts(vals, by, "__v", {"cnt": F.col("__w")})
    ranked = with_counts_below(vc, by, "__v", ["cnt"])
    sizes = vc.groupBy(*by).agg(F.sum("cnt").alias("n"))
    return ranked, sizes


def quantiles_long(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles as rows ``(by..., p, n, value)``; groups without values are absent.

    With ``weight``, each row counts that many times (a non-negative integer
    column), as in a bootstrap resample.
    """
    by = list(by)
    ranked, sizes = _ranked(df, value, by, weight)
    targets = sizes.select(
        *by, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    )
    pos = (F.col("n") - 1).cast("double") * F.col("p")
    targets = targets.select(
        *by,
        "n",
        "p",
        F.floor(pos).cast("long").alias("__r_lo"),
        F.ceil(pos).cast("long").alias("__r_hi"),
        (pos - F.floor(pos)).alias("__frac"),
    )
    j = null_safe_join(ranked, targets, by)
    lo_hit = (F.col("cnt_below") <= F.col("__r_lo")) & (F.col("__r_lo") < F.col("cnt_below") + F.col("cnt"))
    hi_hit = (F.col("cnt_below") <= F.col("__r_hi")) & (F.col("__r_hi") < F.col("cnt_below") + F.col("cnt"))
    j = j.where(lo_hit | hi_hit)
    agg = j.groupBy(*by, "p", "n", "__frac").agg(
        F.max(F.when(lo_hit, F.col("__v").cast("double"))).alias("__lo"),
        F.max(F.when(hi_hit, F.col("__v").cast("double"))).alias("__hi"),
    )
    val = F.col("__lo") + (F.col("__hi") - F.col("__lo")) * F.col("__frac")
    val = F.when(F.col("__lo") == F.col("__hi"), F.col("__lo")).otherwise(val)
    return agg.select(*by, "p", "n", val.alias("value"))


def quantiles_wide(
    df: DataFrame,
    value: str,
    named_probs: dict[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Exact quantiles as one row per group: ``(by..., n, <name>...)``."""
    by = list(by)
    names = list(named_probs)
    probs = sorted(set(named_probs.values()))
    long = quantiles_long(df, value, probs, by, weight)
    aggs = [F.max(F.when(F.col("p") == float(named_probs[name]), F.col("value"))).alias(name) for name in names]
    return long.groupBy(*by, "n").agg(*aggs)


def median(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median") -> DataFrame:
    """Exact median per group (mean of the middle two for even n)."""
    return quantiles_wide(df, value, {name: 0.5}, by)


def box_summary(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    whisker: float = 1.5,
) -> DataFrame:
    """Box-plot figures per group.

    Returns ``by..., n, whisker_lo, q1, median, q3, whisker_hi, n_outliers``.
    Whiskers are the most extreme observed values within ``whisker * IQR`` of
    the quartiles, clamped so they never fall inside the box; outliers still
    count toward the quartiles.
    """
    by = list(by)
    stats = quantiles_wide(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    vals = df.where(usable(F.col(value))).select(*by, F.col(value).cast("double").alias("__v"))
    vc = value_counts(vals, by, "__v")
    iqr = F.col("q3") - F.col("q1")
    lo_f = F.col("q1") - whisker * iqr
    hi_f = F.col("q3") + whisker * iqr
    j = null_safe_join(vc, stats, by)
    agg = j.groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("__v") >= lo_f, F.col("__v"))).alias("__lo_obs"),
        F.max(F.when(F.col("__v") <= hi_f, F.col("__v"))).alias("__hi_obs"),
        F.sum(F.when((F.col("__v") < lo_f) | (F.col("__v") > hi_f), F.col("cnt")).otherwise(0)).alias("n_outliers"),
    )
    return agg.select(
        *by,
        "n",
        F.least(F.col("q1"), F.col("__lo_obs")).alias("whisker_lo"),
        "q1",
        "median",
        "q3",
        F.greatest(F.col("q3"), F.col("__hi_obs")).alias("whisker_hi"),
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )
