"""Current tables over several deliveries: each run merges what its source holds now."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from fracstat import jobs
from fracstat.operators.latest import latest
from fracstat.operators.profile import null_profile
from fracstat.plans import production as PR
from fracstat.streaming import current as CURRENT
from fracstat.streaming.current import CurrentTable


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _deliveries(table: pa.Table, stamp: str) -> dict[str, pa.Table]:
    """An older delivery of most rows, and a newer one that corrects some of them and adds the rest."""
    cut = table.num_rows // 3
    last = pc.max(table[stamp])
    newer = table.slice(0, 2 * cut).set_column(table.schema.get_field_index(stamp), table.schema.field(stamp), pa.repeat(last, 2 * cut))
    return {"older": table.slice(cut), "newer": newer}


@pytest.mark.parametrize(
    "job,current,name,stamp",
    [
        (jobs.monthly_report_upsert, PR.monthly_report_upsert, "production_monthly", "ReportedAt"),
    ],
)
def test_later_deliveries_are_merged_in_any_order(spark, sf0001, scratch, job, current, name, stamp):
    parts = _deliveries(pq.read_table(f"{sf0001}/{name}.parquet"), stamp)
    for part, rows in parts.items():
        pq.write_table(rows, f"{scratch}/{part}.parquet")
    expected = _rows(current(spark.read.parquet(*[f"{scratch}/{part}.parquet" for part in parts])))
    for order in (("older", "newer", "newer"), ("newer", "older")):
        source = f"{scratch}/{'-'.join(order)}"
        os.makedirs(source)
        for part in order:
            pq.write_table(parts[part], f"{source}/{name}.parquet")
            got = _rows(job(spark, source))
            if part == order[0]:
                assert got != expected
        assert got == expected


def lines(spark, *rows):
    """(key, value, version) rows."""
    return spark.createDataFrame(rows, SCHEMA)


SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("k", "v", "at")])


@pytest.fixture()
def table(spark, scratch):
    return CurrentTable(spark, scratch, SCHEMA, lambda rows: latest(rows, ["k"], "at"))


def test_readers_see_whole_versions_while_others_write(spark, table, monkeypatch):
    table.add(lines(spark, (1, 1, 1), (2, 1, 1)))
    table.add(lines(spark, (1, 2, 2), (3, 1, 2)))
    before, want = table.read(), [(1, 2, 2), (2, 1, 1), (3, 1, 2)]
    write = table._write

    def while_compacting(rows):
        monkeypatch.setattr(table, "_write", write)
        assert _rows(table.read()) == want
        folder = write(rows)
        table.add(lines(spark, (2, 5, 5)))
        return folder

    monkeypatch.setattr(table, "_write", while_compacting)
    table.compact()
    assert _rows(before) == want and len(table.version()[1]) == 2
    assert _rows(table.read()) == [(1, 2, 2), (2, 5, 5), (3, 1, 2)]


@pytest.mark.parametrize("step", ["_write", "_publish"])
def test_a_stop_at_any_write_loses_nothing(spark, table, monkeypatch, step):
    table.add(lines(spark, (1, 1, 1)))
    table.add(lines(spark, (2, 1, 1)))

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(table, step, stopped)
        for job in (table.compact, lambda: table.add(lines(spark, (1, 9, 9)))):
            with pytest.raises(KeyboardInterrupt):
                job()
            assert _rows(table.read()) == [(1, 1, 1), (2, 1, 1)]
    table.compact()
    assert _rows(table.read()) == [(1, 1, 1), (2, 1, 1)] and len(table.version()[1]) == 1
    assert not table._publish(table.version()[0], [])


def test_repeated_deliveries_store_nothing_and_many_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(CURRENT, "MOST_FOLDERS", 3)
    for i in range(6):
        table.add_new(lines(spark, (i, 1, 1), (0, i, i)))
    assert len(table.version()[1]) < 5
    assert _rows(table.read()) == [(0, 5, 5), *[(i, 1, 1) for i in range(1, 6)]]
    version = table.version()
    table.add_new(lines(spark, (0, 5, 5), (3, 1, 1)))
    assert table.version() == version


def test_a_delivery_is_merged_once(spark, table):
    merge, merged = table.merge, []
    table.merge = lambda rows: merged.append(rows) or merge(rows)
    rows = lines(spark, (1, 1, 1), (1, 1, 1), (1, 2, 2), (1, 3, 2), (None, 4, 1), (None, 5, None), (2, None, None))
    table.add_new(rows)
    assert len(merged) == 1
    want = _rows(lines(spark, (1, 2, 2), (1, 3, 2), (None, 4, 1), (2, None, None)))
    assert _rows(table.read()) == want
    table.add_new(lines(spark, (1, 3, 2), (2, 6, 1)))
    assert len(merged) == 2
    assert _rows(table.read()) == _rows(lines(spark, (1, 2, 2), (1, 3, 2), (None, 4, 1), (2, 6, 1)))


def test_result_sink_overwrites_its_folder(spark, sf0001):
    first, second = jobs.result_sink(spark, sf0001).inputFiles(), jobs.result_sink(spark, sf0001)
    assert {os.path.dirname(f) for f in first} == {os.path.dirname(f) for f in second.inputFiles()}
    assert second.count() == 9


def test_null_profile_tells_repeated_hours_apart(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        # Both are 01:30 on the day that summer time ends.
        hours = spark.sql("SELECT timestamp_seconds(t) AS t FROM VALUES (1604215800), (1604219400) AS v(t)")
        assert null_profile(hours).first()["n_distinct"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
