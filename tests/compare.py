"""Comparing a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duck(data_dir: str, sql: str, tables=("well_records", "production_monthly", "export_lines")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float) and not math.isnan(v):
            out.append(f"{v:.5g}")
        else:
            out.append(repr(v))
    return tuple(out)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool) and not isinstance(y, bool):
        x, y = float(x), float(y)
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return x == y


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-9):
    """Spark rows equal the reference rows: same column names in order, and
    the same multiset of rows, floats to a relative tolerance."""
    cols, ref = duck(data_dir, sql)
    got = spark_df.collect()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref), key=_sort_key)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, bad[:3]
