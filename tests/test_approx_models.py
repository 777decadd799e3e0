"""Reports without reference SQL, checked against exact or brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fracstat import jobs
from fracstat.plans import approx as AP
from fracstat.plans import design as D
from fracstat.plans import fluid as FL
from fracstat.plans import formation as FM
from fracstat.plans import models as MD
from fracstat.sources.tables import production_monthly, well_records


def test_approx_win_counts_within_bound(spark, sf001):
    rec = well_records(spark, sf001)
    exact = {(r["stratum"], r["a"], r["b"]): r for r in FL.fluid_comparison(rec).collect()}
    for r in AP.approx_win_counts(rec).collect():
        e = exact[(r["stratum"], r["a"], r["b"])]
        assert (r["n_a"], r["n_b"]) == (e["n_a"], e["n_b"])
        assert abs(r["prob_superiority"] - e["wins_a"] / (e["n_a"] * e["n_b"])) <= 0.005


def _rank_ok(values, v, p, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    above = sum(1 for x in values if x > v)
    return below <= (p + slack) * n and above <= (1 - p + slack) * n


def test_approx_cohort_quantiles_rank_error(spark, sf001):
    rec = well_records(spark, sf001)
    samples = D.cohort_samples(D.design_table(rec)).toPandas()
    for r in AP.approx_cohort_quantiles(rec).collect():
        vals = samples[(samples.stratum == r["stratum"]) & (samples.cohort == r["cohort"])].value.tolist()
        assert r["n"] == len(vals)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)):
            assert _rank_ok(vals, r[name], p)


def test_approx_median_curve_rank_error(spark, sf001):
    rec = well_records(spark, sf001)
    start = FM.study_start_set(rec)
    pts = FM.complete_prefix_samples(start, ["formation"]).toPandas()
    for r in AP.approx_median_curve(rec).collect():
        vals = pts[(pts.formation == r["formation"]) & (pts.day == r["day"])].value.tolist()
        assert r["n_wells"] == len(vals)
        assert (r["median_oil"] is None) == (len(vals) == 0)
        if vals:
            assert _rank_ok(vals, r["median_oil"], 0.5)


def test_approx_distinct_wells_within_five_percent(spark, sf001):
    lines = production_monthly(spark, sf001)
    exact = {r[0]: r[1] for r in lines.groupBy("ReportMonth").agg(F.count_distinct("API")).collect()}
    for r in AP.approx_distinct_wells(lines).collect():
        assert abs(r["approx_wells"] - exact[r["report_month"]]) <= 0.05 * exact[r["report_month"]]


def test_regression_matches_numpy(spark, sf001):
    rec = well_records(spark, sf001)
    got = {r["term"]: r for r in MD.fluid_design_regression(rec).collect()}
    d = D.design_table(rec).where("day545 > 0").toPandas()
    x = np.column_stack([
        np.ones(len(d)), np.log1p(d.slickwater_collect), np.log1p(d.gel_collect), np.log1p(d.hybrid_collect),
        (d.formation == "NIOBRARA").astype(float), (d.formation == "CODELL").astype(float),
    ])
    y = np.log(d.day545.astype(float))
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    s2 = resid @ resid / (len(d) - 6)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * s2)
    for i, t in enumerate(MD.REGRESSION_TERMS):
        assert got[t]["n"] == len(d)
        assert math.isclose(got[t]["coefficient"], beta[i], rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[t]["std_error"], se[i], rel_tol=1e-6)


def test_forecast_held_out_accuracy(spark, sf001):
    out = MD.production_forecast(well_records(spark, sf001), production_monthly(spark, sf001))
    held = out.where("holdout AND abs_pct_error IS NOT NULL").toPandas()
    assert len(held) > 20
    # the fit never saw these wells; the early-production model should be close
    assert held.abs_pct_error.median() < 0.25
    assert out.where("predicted_1825 IS NULL").isEmpty()


def test_clusters_assign_nearest_center(spark, sf001):
    out = MD.well_clusters(well_records(spark, sf001)).toPandas()
    centers = out.groupby("cluster")[["center_lat", "center_lon"]].first()
    cos0 = math.cos(math.radians(40.0))
    for _, r in out.sample(200, random_state=1).iterrows():
        d = ((centers.center_lat - r.latitude) ** 2 + ((centers.center_lon - r.longitude) * cos0) ** 2)
        assert d.idxmin() == r.cluster or math.isclose(d.min(), d[r.cluster], rel_tol=1e-9)


@pytest.mark.parametrize(("b", "di"), [(0.8, 0.1), (3.0, 4.0), (0.5, 0.0008)])
def test_arps_fit_recovers_a_known_curve(spark, b, di):
    # a made-up well whose oil follows a known hyperbolic decline
    t = np.arange(0, 36, dtype=float)
    q = 1_000_000.0 / (1 + b * di * t) ** (1 / b)
    rows = [(7, pd.Timestamp("2020-01-01") + pd.DateOffset(months=int(i)), 0, int(round(v)), 0, 0, 30,
             pd.Timestamp("2021-01-01", tz="UTC")) for i, v in zip(t, q)]
    lines = spark.createDataFrame(
        pd.DataFrame(rows, columns=["API", "ReportMonth", "LeaseLine", "OilBbl", "GasMcf", "WaterBbl", "DaysProduced",
                                    "ReportedAt"]).assign(ReportMonth=lambda x: x.ReportMonth.dt.date),
        "API long, ReportMonth date, LeaseLine long, OilBbl long, GasMcf long, WaterBbl long, DaysProduced int, ReportedAt timestamp",
    )
    r = MD.arps_decline_fit(lines).collect()[0]
    assert r["n_points"] == 36 and r["r2"] > 0.999
    assert r["qi"] == pytest.approx(1_000_000, rel=1e-3)
    assert r["di"] == pytest.approx(di, rel=0.05)


def test_resampling_reports_are_consistent(spark, sf0001):
    boot = jobs.bootstrap_median_difference(spark, sf0001).collect()
    assert len(boot) == 9
    for r in boot:
        if r["ci_lo"] is not None:
            assert r["ci_lo"] <= r["ci_hi"] and 0 < r["replicates"] <= 200
            if min(r["n_a"], r["n_b"]) >= 20:
                assert r["replicates"] == 200
                assert r["ci_lo"] <= r["median_diff"] <= r["ci_hi"]
    perm = jobs.permutation_test(spark, sf0001).collect()
    for r in perm:
        assert 0 < r["p_value"] <= 1 and r["permutations"] == 200
