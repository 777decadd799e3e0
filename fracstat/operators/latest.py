"""Keep-the-latest merges (upserts) of versioned records.

``latest(df, keys, ts)`` keeps, for each key, the rows with the greatest
timestamp, each distinct row once. It is idempotent, commutative and
associative over unions -- ``latest(latest(A) U B) == latest(A U B)`` -- so
batches can be merged in any order, and a batch merged twice changes nothing.

Plan: one shuffle. The window is partitioned by the key; the following
whole-row de-duplication needs rows clustered by a superset of the key, which
that shuffle already provides, so Spark adds no second exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows carrying each key's greatest ``ts``; exact duplicates kept once.

    Rows whose ``ts`` is null never win unless every row of the key has a
    null ``ts`` (then all of them are kept, de-duplicated).
    """
    cols = df.columns
    w = Window.partitionBy(*keys)
    marked = df.select("*", F.max(ts).over(w).alias("__max_ts"))
    keep = (F.col(ts) == F.col("__max_ts")) | (F.col("__max_ts").isNull() & F.col(ts).isNull())
    return marked.where(keep).select(*cols).dropDuplicates()


def upsert(current: DataFrame, batch: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Merge a batch of records into the current table by key."""
    return latest(current.unionByName(batch), keys, ts)
