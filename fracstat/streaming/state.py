"""State of streaming and upsert jobs: one folder of rows per batch, never rewritten.

A batch writes its rows to ``<table>/batch=<id>`` and touches nothing else. A
batch that was stopped half-way is replayed by Spark with the same id and rows
and replaces its own folder, so rows are neither lost nor counted twice. What
is current is decided when the table is read: the latest row of each key wins,
whatever the order in which batches arrived.

Structured Streaming's checkpoint records which input files each micro-batch
read, so a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` if none was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write a batch's rows to its own folder; a replay replaces just that."""
    rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches."""
    return read_or_empty(spark, table, schema).select(*schema.names)


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    ``process(batch_df, batch_id)`` must be idempotent per batch id: after a
    failure Spark replays the unfinished batch with the same id and rows.
    """
    q = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
