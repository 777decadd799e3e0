"""Streaming production reports: corrections, late lines, running totals.

Report lines arrive as Parquet files in a folder. Each micro-batch is merged into
the corrected production table (see :mod:`fracstat.streaming.current`), which is
compacted at the end of a run, so a read touches each line once. Running totals
and basin totals are derived from that table when they are read. No month is ever
closed: a line for any month counts whenever it arrives. Wells' formations are
joined when reading too, so a changed well table shows in all months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fracstat.plans import production as PR
from fracstat.sources.tables import PRODUCTION_MONTHLY, PRODUCTION_MONTHLY_SCHEMA, table_stream
from fracstat.streaming.current import CurrentTable
from fracstat.streaming.state import read_or_empty, run_available

ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("api", T.LongType()),
        T.StructField("report_month", T.DateType()),
        T.StructField("lease_line", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("days_late", T.IntegerType()),
    ]
)


def received_lines(spark: SparkSession, source: DataFrame, state_dir: str) -> DataFrame:
    """Take in all lines that have arrived and return the corrected production table.

    Every batch is merged into the table; taking one in again changes nothing.
    """
    table = CurrentTable(spark, f"{state_dir}/lines", PRODUCTION_MONTHLY_SCHEMA, PR.monthly_report_upsert)
    run_available(source, lambda batch, _: table.add(batch), f"{state_dir}/checkpoint")
    table.compact()
    return table.read()


def stream_monthly_upsert(spark: SparkSession, source: DataFrame, state_dir: str) -> DataFrame:
    """Keep the corrected production table current as lines stream in."""
    return received_lines(spark, source, state_dir)


def stream_cumulative_oil(spark: SparkSession, source: DataFrame, state_dir: str) -> DataFrame:
    """Running cumulative oil, gas and water per well; corrections replace the
    earlier line's contribution, duplicates count once, late lines count."""
    months = PR.well_month_volumes(received_lines(spark, source, state_dir))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return months.groupBy("api").agg(
        F.count(F.lit(1)).alias("months"),
        F.max("report_month").alias("last_month"),
        *[total(c) for c in ("oil_bbl", "gas_mcf", "water_bbl")],
    )


def stream_formation_month_totals(spark: SparkSession, source: DataFrame, records: DataFrame, state_dir: str) -> DataFrame:
    """Live basin production by formation and month, with each well's latest formation in ``records``."""
    return PR.monthly_production_by_formation(received_lines(spark, source, state_dir), records)


def stream_late_report_alerts(spark: SparkSession, source: DataFrame, state_dir: str, threshold_days: int = 180) -> DataFrame:
    """Append an alert for every arriving line more than ``threshold_days`` late.

    Stateless, so it uses Spark's file sink directly; the sink's own log makes
    the appends exactly-once across restarts.
    """
    alerts = PR.late_reports(source, threshold_days)
    q = (
        alerts.writeStream.format("parquet")
        .option("path", f"{state_dir}/alerts")
        .option("checkpointLocation", f"{state_dir}/checkpoint/alerts")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_or_empty(spark, f"{state_dir}/alerts", ALERTS_SCHEMA)


def production_source(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The production_monthly files of a data folder, as a stream."""
    return table_stream(spark, data_dir, PRODUCTION_MONTHLY, max_files)
