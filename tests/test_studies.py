"""Follow-up studies against plain Python over rows read with DuckDB."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from fracstat.plans import design as D
from fracstat.plans import production as PR
from fracstat.plans import studies as ST


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return spark.read.parquet(f"{sf001}/production_monthly.parquet"), spark.read.parquet(f"{sf001}/well_records.parquet")


@pytest.fixture(scope="module")
def samples(sf001):
    """(stratum, cohort) -> joined design rows, repeats kept."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW well_records AS SELECT * FROM '{sf001}/well_records.parquet'")
    rows = con.execute(
        f"WITH {D.FLUID_ROWS_CTE} SELECT f.slickwater_collect, f.gel_collect, f.hybrid_collect, upper(p.Formation), f.api, "
        "p.Norm545DayOil, p.Prod545DayOil, p.TotalProppant, p.LateralLength "
        "FROM fluid f JOIN well_records p ON f.api = p.API AND p.State = 'COLORADO'"
    ).fetchall()
    found = defaultdict(list)
    for *collected, formation, api, norm, oil, proppant, lateral in rows:
        for stratum in ("ALL", formation):
            for cohort, volume in zip(("SLICKWATER", "GEL", "HYBRID"), collected, strict=True):
                if volume > 0:
                    found[stratum, cohort].append((api, norm, oil, proppant, lateral))
    return found


def _wins(x, y):
    x, y = np.array(x, float), np.array(y, float)
    return float((x[:, None] > y).sum() + 0.5 * (x[:, None] == y).sum()) if len(x) and len(y) else 0.0


def test_normalized_comparison(tables, samples):
    got = ST.normalized_fluid_comparison(tables[1]).collect()
    assert len(got) == 9
    for r in got:
        x, y = ([v[1] for v in samples[r["stratum"], r[c]] if v[1] is not None and not math.isnan(v[1])] for c in "ab")
        assert (r["n_a"], r["n_b"], r["wins_a"]) == (len(x), len(y), _wins(x, y))


def test_proppant_adjusted_effects(tables, samples):
    got = ST.proppant_adjusted_effects(tables[1]).collect()
    assert len(got) == 9
    for r in got:
        rows = [(1.0, side, *map(math.log, v[2:])) for side, c in ((1.0, "a"), (0.0, "b")) for v in samples[r["stratum"], r[c]] if all(u and u > 0 for u in v[2:])]
        data = np.array([(i, s, p, ll, y) for i, s, y, p, ll in rows])
        x, y = data[:, :4], data[:, 4]
        beta, (rss,), *_ = np.linalg.lstsq(x, y, rcond=None)
        error = math.sqrt(rss / (len(y) - 4) * np.linalg.inv(x.T @ x)[1, 1])
        assert [r["effect"], r["proppant_coef"], r["lateral_coef"], r["std_error"]] == pytest.approx([*beta[1:], error], rel=1e-6)
        assert r["p_value"] == pytest.approx(math.erfc(abs(beta[1]) / error / math.sqrt(2)), rel=1e-5)
    empty = ST.proppant_adjusted_effects(tables[1].limit(0)).collect()
    assert {(r["n_a"], r["effect"], r["significant"]) for r in empty} == {(0, None, None)}


def test_decline_by_fluid(tables, samples):
    rates = {r["api"]: round(r["decline_per_month"], 9) for r in PR.exponential_decline_fit(tables[0]).collect() if r["decline_per_month"] is not None}
    got = ST.decline_by_fluid(*tables).collect()
    assert len(got) == 9
    for r in got:
        x, y = ([rates[api] for api in {v[0] for v in samples[r["stratum"], r[c]]} if api in rates] for c in "ab")
        assert (r["n_a"], r["n_b"]) == (len(x), len(y))
        assert r["wins_a"] == pytest.approx(_wins(x, y), abs=len(x))  # ninth decimals may round apart
        assert r["median_a"] == pytest.approx(np.median(x), abs=1e-8)


def test_months_count_from_the_earliest_peak(spark):
    months = {
        1: [("2020-01-01", 5), ("2020-02-01", 9), ("2020-03-01", None), ("2020-04-01", 9), ("2020-05-01", 0)],
        2: [(None, 7), ("2020-03-01", 7), ("2020-04-01", 1)],
        3: [(None, 8), ("2020-03-01", 7)],
        None: [("2020-03-01", 2), ("2020-04-01", 1)],
    }
    rows = [(api, month, 1, oil, 0, 0, 30, "2021-01-01") for api, each in months.items() for month, oil in each] * 2
    lines = spark.createDataFrame(rows, "API long, ReportMonth string, LeaseLine long, OilBbl long, GasMcf long, WaterBbl long, DaysProduced int, ReportedAt string")
    lines = lines.withColumns({"ReportMonth": lines["ReportMonth"].cast("date"), "ReportedAt": lines["ReportedAt"].cast("timestamp")})
    found = {tuple(r) for r in PR.months_after_peak(lines).collect()}
    assert found == {(1, 0.0, 9), (1, 2.0, 9), (2, 0.0, 7), (2, 1.0, 1), (None, 0.0, 2), (None, 1.0, 1)}
    assert PR.months_after_peak(lines.limit(0)).isEmpty()


def test_water_cut_type_curves_and_reconciliation(tables):
    months = PR.well_month_volumes(tables[0]).collect()
    known = [r for r in months if r["oil_bbl"] is not None and r["water_bbl"] is not None]
    cuts = ST.water_cut_by_formation_month(*tables).collect()
    assert sum(r["oil_bbl"] for r in cuts) == sum(r["oil_bbl"] for r in known)
    assert sum(r["n_wells"] for r in cuts) == len(known)
    assert all(r["water_cut"] == pytest.approx(r["water_bbl"] / (r["oil_bbl"] + r["water_bbl"])) for r in cuts if r["water_cut"])
    curves = defaultdict(dict)
    for r in ST.fluid_type_curves(*tables).collect():
        curves[r["stratum"], r["cohort"]][r["producing_month"]] = r
    for curve in curves.values():
        sizes = [curve[m]["n_wells"] for m in range(1, len(curve) + 1)]
        assert sizes == sorted(sizes, reverse=True)
        assert all(r["q10"] <= r["q50"] <= r["q90"] for r in curve.values())
    state = {r["api"]: r for r in PR.cumulative_oil_at_ages(tables[0]).collect()}
    for r in ST.production_reconciliation(*tables).collect():
        month = dict(zip(D.ALL_AGES, PR.CUM_MONTHS, strict=True))[r["day"]]
        assert r["state_oil"] == (state[r["api"]][f"cum_{month}m"] if r["api"] in state else None)
        assert r["export_oil"] is not None or r["state_oil"] is not None
