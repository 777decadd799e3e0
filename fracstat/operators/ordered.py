"""Order statistics per group without sending a whole group to one task.

Rank tests and exact quantiles both need, for every distinct value of a
group, how many values of the group lie below it. A window partitioned by the
group alone would put a whole group (for instance the overall stratum, which
holds every row) into a single task. Instead:

1. Collapse the input to distinct ``(group, value)`` rows with counts; map-side
   partial aggregation absorbs ties before anything is shuffled.
2. Cut each group's value range into buckets and take running counts inside
   ``(group, bucket)`` -- each bucket is its own window partition, so a group's
   values spread over many tasks. Approximate quantiles cut the range into 64
   slices, so that no cluster of values fills one bucket, and each slice is cut
   into equal parts, as many as the group's number of values asks for.
3. Total each bucket and take running bucket totals per group; that table has
   one row for some thousand distinct values.
4. Add the two to get the exact count below each value.

Where the cuts lie only affects balance, never the answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 64
# Distinct values a bucket should hold before a group is split further.
VALUES_PER_BUCKET = 4096


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where null matches null; keeps one copy of keys.

    The keys are packed into one struct column: struct equality treats null
    fields as equal, so null groups join, and the optimizer sees a single
    ordinary equi-join key (hash, sort-merge or size-checked broadcast).
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    lk = left.select("*", F.struct(*[F.col(k) for k in keys]).alias("__key"))
    rk = right.select(
        F.struct(*[F.col(k) for k in keys]).alias("__key"),
        *[c for c in right.columns if c not in keys],
    )
    return lk.join(rk, "__key", how).drop("__key")


def value_counts(
    df: DataFrame, keys: Sequence[str], value: str, counts: dict[str, Column] | None = None
) -> DataFrame:
    """Distinct ``(keys, value)`` rows with counts.

    ``counts`` maps output names to per-row 0/1 (or weight) expressions; by
    default one column ``cnt`` counts rows.
    """
    counts = counts or {"cnt": F.lit(1)}
    aggs = [F.sum(expr.cast("long")).alias(name) for name, expr in counts.items()]
    return df.groupBy(*keys, value).agg(*aggs)


def _bucket_expr(value: str) -> Column:
    """Which bucket a value is in: first its slice of the group's quantiles, then an equal part of that slice."""
    v, cuts = F.col(value).cast("double"), F.col("__cuts")
    part = F.size(F.filter(F.slice(cuts, 2, SLICES - 1), lambda cut: cut <= v))
    low, high = F.get(cuts, part), F.get(cuts, part + 1)
    parts = F.ceil(F.col("__nb") / SLICES)
    inside = F.least(F.greatest(F.floor(F.try_divide(v - low, high - low) * parts), F.lit(0)), parts - 1)
    return F.when(F.col("__nb") > 1, part * parts + F.coalesce(inside, F.lit(0))).otherwise(0).cast("int")


def bucketed(vc: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add each row's ``__bucket``: consecutive ranges of its group's values."""
    rng = vc.groupBy(*keys).agg(
        F.percentile_approx(F.col(value).cast("double"), [i / SLICES for i in range(SLICES + 1)], 10_000).alias("__cuts"),
        F.ceil(F.count(F.lit(1)) / VALUES_PER_BUCKET).alias("__nb"),
    )
    return null_safe_join(vc, rng, keys).withColumn("__bucket", _bucket_expr(value)).drop("__cuts", "__nb")


def with_counts_below(
    vc: DataFrame,
    keys: Sequence[str],
    value: str,
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``<c>_below`` for each count column: the sum of ``c`` over rows of
    the same key group whose ``value`` is strictly smaller.

    ``vc`` must be distinct on ``(keys, value)`` (see :func:`value_counts`) and
    ``value`` must be non-null and not NaN.
    """
    keys = list(keys)
    count_cols = list(count_cols)
    xb = bucketed(vc, keys, value)
    inside = Window.partitionBy(*keys, "__bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1
    )
    x = xb.select(
        "*",
        *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"__in_{c}") for c in count_cols],
    )

    totals = xb.groupBy(*keys, "__bucket").agg(*[F.sum(c).alias(f"__bt_{c}") for c in count_cols])
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *keys,
        "__bucket",
        *[F.coalesce(F.sum(f"__bt_{c}").over(before), F.lit(0)).alias(f"__pre_{c}") for c in count_cols],
    )

    out = null_safe_join(x, totals, keys + ["__bucket"])
    return out.select(
        *vc.columns,
        *[(F.col(f"__pre_{c}") + F.col(f"__in_{c}")).alias(f"{c}_below") for c in count_cols],
    )
