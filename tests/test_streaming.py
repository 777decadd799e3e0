"""Streaming and incremental jobs: several batches, a stop and a restart.

Input files are slices of the sf0.001 tables written by the test into its own
folder, so arrival order and batch boundaries are under the test's control.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fracstat.plans import design as D
from fracstat.plans import production as PR
from fracstat.sources.tables import PRODUCTION_MONTHLY_SCHEMA, WELL_RECORDS_SCHEMA, read_stream
from fracstat.streaming import design as SD
from fracstat.streaming import production as SP


def _split(table, n, order):
    table = table.sort_by(order)
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_monthly_upsert_survives_restart(spark, sf0001, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    os.makedirs(src)
    parts = _split(pq.read_table(f"{sf0001}/production_monthly.parquet"), 4, [("ReportedAt", "descending")])
    for i, part in enumerate(parts[:2]):
        pq.write_table(part, f"{src}/lines_{i}.parquet")
    def stream():
        return read_stream(spark, src, PRODUCTION_MONTHLY_SCHEMA, max_files=1)

    SP.stream_monthly_upsert(spark, stream(), state)
    for i, part in enumerate(parts[2:], start=2):
        pq.write_table(part, f"{src}/lines_{i}.parquet")
    got = SP.stream_monthly_upsert(spark, stream(), state)
    expected = PR.monthly_report_upsert(spark.read.parquet(f"{sf0001}/production_monthly.parquet"))
    assert _rows(got) == _rows(expected)
    again = SP.stream_monthly_upsert(spark, stream(), state)
    assert _rows(again) == _rows(expected)


def test_cumulative_oil_and_alerts_over_batches(spark, sf0001, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    os.makedirs(src)
    for i, part in enumerate(_split(pq.read_table(f"{sf0001}/production_monthly.parquet"), 3, [("ReportedAt", "ascending")])):
        pq.write_table(part, f"{src}/lines_{i}.parquet")
    lines = spark.read.parquet(f"{sf0001}/production_monthly.parquet")
    got = SP.stream_cumulative_oil(spark, read_stream(spark, src, PRODUCTION_MONTHLY_SCHEMA, max_files=1), state)
    wmv = PR.well_month_volumes(lines)
    expected = wmv.groupBy("api").agg(
        F.count(F.lit(1)).alias("months"), F.max("report_month").alias("last_month"),
        F.coalesce(F.sum("oil_bbl"), F.lit(0)).cast("long"), F.coalesce(F.sum("gas_mcf"), F.lit(0)).cast("long"),
        F.coalesce(F.sum("water_bbl"), F.lit(0)).cast("long"),
    )
    assert _rows(got) == _rows(expected)
    alerts = SP.stream_late_report_alerts(spark, read_stream(spark, src, PRODUCTION_MONTHLY_SCHEMA, max_files=1), f"{scratch}/alerts")
    assert _rows(alerts) == _rows(PR.late_reports(lines))


def test_incremental_design_refresh_equals_batch(spark, sf0001, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    os.makedirs(src)
    parts = _split(pq.read_table(f"{sf0001}/well_records.parquet"), 3, [("ExportedAt", "ascending")])
    for i, part in enumerate(parts[:2]):
        pq.write_table(part, f"{src}/records_{i}.parquet")
    SD.refresh_design(spark, read_stream(spark, src, WELL_RECORDS_SCHEMA, max_files=1), state)
    pq.write_table(parts[2], f"{src}/records_2.parquet")
    got = SD.refresh_design(spark, read_stream(spark, src, WELL_RECORDS_SCHEMA, max_files=1), state)
    expected = D.design_table(spark.read.parquet(f"{sf0001}/well_records.parquet"))
    assert _rows(got) == _rows(expected)
    # replaying a committed batch changes nothing
    SD.refresh_batch(spark.read.parquet(f"{src}/records_1.parquet"), state, 1)
    assert _rows(SD.refresh_design(spark, read_stream(spark, src, WELL_RECORDS_SCHEMA), state)) == _rows(expected)


def test_batch_stopped_between_two_writes_is_replayed_whole(spark, sf0001, scratch, monkeypatch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    os.makedirs(src)
    for i, part in enumerate(_split(pq.read_table(f"{sf0001}/well_records.parquet"), 2, [("ExportedAt", "ascending")])):
        pq.write_table(part, f"{src}/records_{i}.parquet")

    def stream():
        return read_stream(spark, src, WELL_RECORDS_SCHEMA, max_files=1)

    write, calls = SD.write_batch, []

    def stops_at_the_fourth(rows, table, batch_id):
        calls.append(table)
        if len(calls) == 4:
            raise RuntimeError("stopped")
        write(rows, table, batch_id)

    monkeypatch.setattr(SD, "write_batch", stops_at_the_fourth)
    with pytest.raises(StreamingQueryException):
        SD.refresh_design(spark, stream(), state)
    monkeypatch.setattr(SD, "write_batch", write)
    expected = D.design_table(spark.read.parquet(f"{sf0001}/well_records.parquet"))
    assert _rows(SD.refresh_design(spark, stream(), state)) == _rows(expected)


def test_formation_totals_follow_the_well_table(spark, sf0001, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    os.makedirs(src)
    parts = _split(pq.read_table(f"{sf0001}/production_monthly.parquet"), 2, [("ReportedAt", "ascending")])
    records = spark.read.parquet(f"{sf0001}/well_records.parquet")
    moved = records.withColumn("Formation", F.lit("J SAND"))
    pq.write_table(parts[0], f"{src}/lines_0.parquet")
    SP.stream_formation_month_totals(spark, read_stream(spark, src, PRODUCTION_MONTHLY_SCHEMA), records, state)
    pq.write_table(parts[1], f"{src}/lines_1.parquet")
    got = SP.stream_formation_month_totals(spark, read_stream(spark, src, PRODUCTION_MONTHLY_SCHEMA), moved, state)
    lines = spark.read.parquet(f"{sf0001}/production_monthly.parquet")
    assert _rows(got) == _rows(PR.monthly_production_by_formation(lines, moved))


def test_alerts_before_any_input(spark, scratch):
    os.makedirs(f"{scratch}/in")
    stream = read_stream(spark, f"{scratch}/in", PRODUCTION_MONTHLY_SCHEMA)
    alerts = SP.stream_late_report_alerts(spark, stream, f"{scratch}/state")
    assert (alerts.count(), alerts.columns) == (0, ["api", "report_month", "lease_line", "reported_at", "days_late"])


def test_table_stream_reads_file_and_folder_layouts(spark, sf0001, scratch):
    from fracstat.sources.tables import table_stream

    folder = f"{scratch}/data"
    spark.read.parquet(f"{sf0001}/production_monthly.parquet").repartition(3).write.parquet(
        f"{folder}/production_monthly.parquet"
    )
    n = spark.read.parquet(f"{sf0001}/production_monthly.parquet").count()
    for data_dir in (sf0001, folder):
        got = []
        q = (
            table_stream(spark, data_dir, "production_monthly")
            .writeStream.foreachBatch(lambda df, _bid: got.append(df.count()))
            .option("checkpointLocation", f"{scratch}/ck-{len(data_dir)}")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        assert sum(got) == n
