"""Continuous ingest of CSV export lines.

Lines of a file may arrive in any order and across micro-batches. A file's
header (line 1) is stored in a small header table as soon as it arrives;
lines whose header is not known yet wait in a pending table and are judged in
a later batch. Judged lines go to per-batch folders of the typed table and of
the quarantine, written in overwrite mode, so a replayed batch rewrites the
same folder instead of appending twice. The pending table of batch k is
derived only from batch k's input and batch k-1's pending table, which keeps
replays deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fracstat.sources import export_csv as X
from fracstat.sources.tables import EXPORT_LINES, EXPORT_LINES_SCHEMA, table_stream
from fracstat.streaming.state import read_or_empty, run_available

HEADER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("names", T.ArrayType(T.StringType())),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def ingest_batch(batch: DataFrame, state_dir: str, batch_id: int) -> None:
    spark = batch.sparkSession
    pending_prev = read_or_empty(spark, _batch_path(f"{state_dir}/pending", batch_id - 1), EXPORT_LINES_SCHEMA)
    lines = batch.select(*EXPORT_LINES_SCHEMA.names).unionByName(pending_prev).persist()
    X.header_table(lines).write.mode("overwrite").parquet(_batch_path(f"{state_dir}/headers", batch_id))
    headers = read_or_empty(spark, f"{state_dir}/headers", HEADER_SCHEMA).select(*HEADER_SCHEMA.names)
    headers = headers.dropDuplicates(["file_name"])
    known = lines.join(headers.select("file_name"), "file_name", "left_semi")
    waiting = lines.join(headers.select("file_name"), "file_name", "left_anti")
    judged = X.judged_lines(known, headers).persist()
    X.good_of(judged).write.mode("overwrite").parquet(_batch_path(f"{state_dir}/good", batch_id))
    X.failures_of(judged).write.mode("overwrite").parquet(_batch_path(f"{state_dir}/quarantine", batch_id))
    judged.unpersist()
    waiting.write.mode("overwrite").parquet(_batch_path(f"{state_dir}/pending", batch_id))
    lines.unpersist()


def stream_export_ingest(spark: SparkSession, source: DataFrame, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run the ingest over everything available; return (typed rows, quarantine)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, state_dir, batch_id)

    run_available(source, process, f"{state_dir}/checkpoint")
    good = read_or_empty(spark, f"{state_dir}/good", X.TYPED_SCHEMA).select(*X.TYPED_SCHEMA.names)
    bad = read_or_empty(spark, f"{state_dir}/quarantine", QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.names)
    return good, bad


def export_source(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, data_dir, EXPORT_LINES, max_files)
