"""Operators on small inputs built here, against hand-worked values and brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fracstat.functions.stats import chi2_sf, erfc
from fracstat.operators.latest import latest, upsert
from fracstat.operators.ordered import with_counts_below, value_counts
from fracstat.operators import ordered
from fracstat.operators.profile import bin_index, describe, histogram
from fracstat.operators.quantiles import box_summary, quantiles_long, quantiles_wide
from fracstat.operators.ranktest import kruskal_wallis, mann_whitney_pairs, win_counts


def _values(spark, vals, group="g"):
    return spark.createDataFrame([(group, float(v) if v is not None else None) for v in vals], "k string, v double")


def test_quartiles_interpolate_like_numpy(spark):
    q = quantiles_wide(_values(spark, [1, 2, 3, 10]), "v", {"q1": 0.25, "m": 0.5, "q3": 0.75}, ["k"]).collect()[0]
    assert (q["n"], q["q1"], q["m"], q["q3"]) == (4, 1.75, 2.5, 4.75)


def test_quantiles_skip_null_and_nan(spark):
    q = quantiles_wide(_values(spark, [1, None, float("nan"), 3]), "v", {"m": 0.5}, ["k"]).collect()[0]
    assert (q["n"], q["m"]) == (2, 2.0)


def test_box_whiskers_clamp_to_box(spark):
    b = box_summary(_values(spark, [1, 2, 3, 10]), "v", ["k"]).collect()[0]
    assert (b["whisker_lo"], b["q1"], b["median"], b["q3"], b["whisker_hi"], b["n_outliers"]) == (1.0, 1.75, 2.5, 4.75, 4.75, 1)


def test_describe_small_vector(spark):
    d = describe(_values(spark, [1, 2, 3, 10]), ["v"]).collect()[0]
    assert d["count"] == 4 and d["mean"] == 4.0 and d["q25"] == 1.75 and d["q75"] == 4.75
    assert math.isclose(d["std"], 4.0824829046, rel_tol=1e-9)


def test_describe_all_null_column_keeps_a_row(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    d = describe(df, ["v"]).collect()[0]
    assert d["count"] == 0 and d["mean"] is None and d["q50"] is None


def test_histogram_constant_column_widens(spark):
    h = histogram(_values(spark, [5, 5]), "v", 4, ["k"]).orderBy("bin").collect()
    assert [r["n"] for r in h] == [0, 0, 2, 0]
    assert h[0]["lo_edge"] == 4.5 and h[-1]["hi_edge"] == 5.5


def test_histogram_matches_numpy_on_edges(spark):
    vals = [i / 100 for i in range(101)]
    h = histogram(_values(spark, vals), "v", 100, ["k"]).orderBy("bin").collect()
    expected, _ = np.histogram(vals, bins=100)
    assert [r["n"] for r in h] == list(expected)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60), st.integers(2, 30))
def test_histogram_matches_numpy_property(spark, vals, bins):
    h = histogram(_values(spark, vals), "v", bins, ["k"]).orderBy("bin").collect()
    expected, _ = np.histogram([float(v) for v in vals], bins=bins) if len(set(vals)) > 1 else (None, None)
    got = [r["n"] for r in h]
    assert sum(got) == len(vals)
    if expected is not None:
        assert got == list(expected)


def test_erfc_against_math(spark):
    xs = [0.0, 0.1, 0.5, 1.0, 1.9999, 2.0, 2.5, 5.0, 10.0, 20.0, 26.0, -0.7]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(erfc(F.col("x"))).collect()]
    for x, g in zip(xs, got):
        assert math.isclose(g, math.erfc(x), rel_tol=1e-12), (x, g, math.erfc(x))


def test_chi2_tail_small_df(spark):
    df = spark.createDataFrame([(3.0, 1), (3.0, 2), (3.0, 3), (7.5, 4)], "h double, d int")
    got = [r[0] for r in df.select(chi2_sf(F.col("h"), F.col("d"))).collect()]
    exact = [math.erfc(math.sqrt(1.5)), math.exp(-1.5),
             math.erfc(math.sqrt(1.5)) + math.exp(-1.5) * math.sqrt(1.5) / math.gamma(1.5),
             math.exp(-3.75) * (1 + 3.75)]
    for g, e in zip(got, exact):
        assert math.isclose(g, e, rel_tol=1e-12)


def _brute_u(a, b):
    return sum((x > y) + 0.5 * (x == y) for x in a for y in b)


def _samples(spark, a, b):
    rows = [("s", "A", float(v)) for v in a] + [("s", "B", float(v)) for v in b]
    return spark.createDataFrame(rows, "g string, cohort string, value double")


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.integers(0, 12), min_size=0, max_size=25),
    st.lists(st.integers(0, 12), min_size=0, max_size=25),
)
def test_win_counts_equal_brute_force(spark, a, b):
    out = {(r["a"], r["b"]): r for r in win_counts(_samples(spark, a, b), ["g"], "cohort", "value", ["A", "B"]).collect()}
    if not a and not b:
        assert not out
        return
    assert out[("A", "B")]["wins"] == _brute_u(a, b)
    assert out[("A", "B")]["wins"] + out[("B", "A")]["wins"] == len(a) * len(b)


def test_mann_whitney_matches_formula_and_swaps(spark):
    rng = random.Random(5)
    a = [rng.randint(0, 40) for _ in range(70)]
    b = [rng.randint(5, 45) for _ in range(55)]
    t = mann_whitney_pairs(_samples(spark, a, b), ["g"], "cohort", "value", [("A", "B"), ("B", "A")]).collect()
    wins = _brute_u(a, b)
    vals, cnt = np.unique(a + b, return_counts=True)
    ties = int((cnt**3 - cnt).sum())
    n = len(a) + len(b)
    var = len(a) * len(b) / 12 * (n + 1 - ties / (n * (n - 1)))
    z = max(0.0, abs(wins - len(a) * len(b) / 2) - 0.5) / math.sqrt(var)
    ab = [r for r in t if r["a"] == "A"][0]
    ba = [r for r in t if r["a"] == "B"][0]
    assert ab["wins_a"] == wins and int(ab["tie_sum"]) == ties
    assert math.isclose(ab["p_value"], math.erfc(z / math.sqrt(2)), rel_tol=1e-12)
    assert math.isclose(ab["p_value"], ba["p_value"], rel_tol=1e-12)


def test_mann_whitney_all_tied_gives_null(spark):
    r = mann_whitney_pairs(_samples(spark, [7, 7], [7, 7]), ["g"], "cohort", "value", [("A", "B")]).collect()[0]
    assert (r["wins_a"], r["wins_b"], r["z"], r["p_value"]) == (2.0, 2.0, None, None)


def test_kruskal_wallis_matches_midrank_formula(spark):
    rng = random.Random(9)
    groups = {c: [rng.randint(0, 20) for _ in range(rng.randint(5, 30))] for c in ("A", "B", "C")}
    rows = [("s", c, float(v)) for c, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, cohort string, value double")
    r = kruskal_wallis(df, ["g"], "cohort", "value", ["A", "B", "C"]).collect()[0]
    pooled = sorted(v for vs in groups.values() for v in vs)
    n = len(pooled)
    rank = {}
    for v in set(pooled):
        lo = pooled.index(v)
        t = pooled.count(v)
        rank[v] = lo + (t + 1) / 2
    h = 12 / (n * (n + 1)) * sum(sum(rank[v] for v in vs) ** 2 / len(vs) for vs in groups.values()) - 3 * (n + 1)
    ties = sum(pooled.count(v) ** 3 - pooled.count(v) for v in set(pooled))
    h /= 1 - ties / (n**3 - n)
    assert r["k"] == 3 and r["n"] == n and r["df"] == 2
    assert math.isclose(r["h"], h, rel_tol=1e-9)
    assert math.isclose(r["p_value"], math.exp(-h / 2), rel_tol=1e-9)


@pytest.mark.parametrize("per_bucket", [1, 4, 4096])
def test_counts_below_independent_of_buckets(spark, per_bucket, monkeypatch):
    monkeypatch.setattr(ordered, "VALUES_PER_BUCKET", per_bucket)
    rng = random.Random(per_bucket)
    rows = [(rng.choice("xy"), float(rng.randint(0, 30))) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, v double")
    vc = value_counts(df, ["k"], "v")
    got = {(r["k"], r["v"]): r["cnt_below"] for r in with_counts_below(vc, ["k"], "v", ["cnt"]).collect()}
    for (k, v), below in got.items():
        assert below == sum(1 for kk, vv in rows if kk == k and vv < v)


def test_null_group_is_its_own_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 10.0)], "k string, v double")
    got = {r["k"]: r["m"] for r in quantiles_wide(df, "v", {"m": 0.5}, ["k"]).collect()}
    assert got == {None: 2.0, "a": 10.0}


def test_weighted_quantile_repeats_rows(spark):
    df = spark.createDataFrame([("g", 1.0, 3), ("g", 5.0, 1), ("g", 9.0, 0)], "k string, v double, w int")
    r = quantiles_long(df, "v", [0.5, 1.0], ["k"], weight="w").orderBy("p").collect()
    assert [(x["n"], x["value"]) for x in r] == [(4, 1.0), (4, 5.0)]


def _records(spark, rows):
    return spark.createDataFrame(rows, "API long, ts long, val double")


def test_latest_keeps_ties_once_and_is_order_free(spark):
    a = [(1, 1, 1.0), (1, 2, 2.0), (1, 2, 2.0), (1, 2, 3.0), (2, 5, float("nan")), (2, 5, float("nan"))]
    b = [(1, 1, 9.0), (2, 6, 0.0), (3, 1, 1.0)]
    one = sorted(map(tuple, latest(_records(spark, a + b), ["API"], "ts").collect()), key=repr)
    ab = upsert(latest(_records(spark, a), ["API"], "ts"), _records(spark, b), ["API"], "ts")
    ba = upsert(latest(_records(spark, b), ["API"], "ts"), _records(spark, a), ["API"], "ts")
    twice = upsert(ab, _records(spark, b), ["API"], "ts")
    for other in (ab, ba, twice):
        assert sorted(map(tuple, other.collect()), key=repr) == one
    assert sorted(one) == [(1, 2, 2.0), (1, 2, 3.0), (2, 6, 0.0), (3, 1, 1.0)]


def test_bin_index_last_edge_goes_to_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (0.5,)], "x double")
    got = [r[0] for r in df.select(bin_index(F.col("x"), F.lit(0.0), F.lit(1.0), 2)).collect()]
    assert got == [0, 1, 1]


def test_erfc_sql_matches_column_version(spark):
    from fracstat.functions.stats import erfc_sql

    xs = [0.0, 0.3, 1.99, 2.0, 4.5, 12.0, -1.5, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select(F.expr(erfc_sql("x")).alias("a"), erfc(F.col("x")).alias("b")).collect()
    for x, r in zip(xs, got):
        if x is None:
            assert r["a"] is None and r["b"] is None
        else:
            assert math.isclose(r["a"], math.erfc(x), rel_tol=1e-12) and math.isclose(r["a"], r["b"], rel_tol=1e-14)


def test_buckets_stay_even_when_values_cluster(spark, monkeypatch):
    monkeypatch.setattr(ordered, "VALUES_PER_BUCKET", 20)
    values = spark.range(9000).selectExpr("'k' AS k", "CAST(5e11 + 1e9 * (id % 3) + id AS DOUBLE) AS v")
    sizes = [r["count"] for r in ordered.bucketed(values, ["k"], "v").groupBy("__bucket").count().collect()]
    assert len(sizes) > 300
    assert max(sizes) < 0.02 * 9000


def test_counts_below_exact_with_heavy_tails_and_signs(spark, monkeypatch):
    monkeypatch.setattr(ordered, "VALUES_PER_BUCKET", 2)
    rng = random.Random(3)
    vals = [rng.uniform(-5, 5) for _ in range(200)] + [0.0, 0.0, -1e12, 3e15, 1e-9, -1e-9]
    rows = [("k", v) for v in vals]
    df = spark.createDataFrame(rows, "k string, v double")
    vc = value_counts(df, ["k"], "v")
    got = {r["v"]: r["cnt_below"] for r in with_counts_below(vc, ["k"], "v", ["cnt"]).collect()}
    for v, below in got.items():
        assert below == sum(1 for x in vals if x < v)


def test_cleaning_operators(spark):
    from fracstat.operators.cleaning import drop_missing, fill_missing, patch_values

    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, None), (104.8865041, "c")], "x double, s string")
    assert drop_missing(df, "x").count() == 2
    assert drop_missing(df, ["x", "s"]).count() == 2
    filled = fill_missing(df, {"x": 0.0, "s": ""}).collect()
    assert [r["x"] for r in filled] == [1.0, 0.0, 0.0, 104.8865041] and filled[2]["s"] == ""
    patched = patch_values(df, 104.8865041, -104.8865041).collect()
    assert patched[3]["x"] == -104.8865041 and patched[0]["x"] == 1.0


def test_schema_report_lists_stored_columns(spark, sf0001):
    from fracstat.plans.profile import schema_report

    df = spark.read.parquet(f"{sf0001}/well_records.parquet")
    rows = schema_report(df).orderBy("position").collect()
    assert [r["name"] for r in rows] == df.columns
    kinds = {r["name"]: r["type"] for r in rows}
    assert (kinds["API"], kinds["State"], kinds["Latitude"], kinds["CompletionDate"], kinds["ExportedAt"]) == (
        "bigint", "string", "double", "date", "timestamp"
    )
    assert rows[0]["position"] == 1
