"""Plan shape of the core reports: what a large cluster run depends on."""

from __future__ import annotations

import pytest

from fracstat.plans import design as D
from fracstat.plans import fluid as FL
from fracstat.plans import formation as FM
from fracstat.plans import models as MD
from fracstat.plans import production as PR
from fracstat.plans import studies as ST
from fracstat.sources.tables import production_monthly, well_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: FL.fluid_comparison(well_records(s, d)),
        lambda s, d: FL.kruskal_wallis_by_stratum(well_records(s, d)),
        lambda s, d: FM.median_curve(well_records(s, d)),
        lambda s, d: FM.box_summary(well_records(s, d)),
        lambda s, d: PR.monthly_production_by_formation(production_monthly(s, d), well_records(s, d)),
    ],
    ids=["fluid_comparison", "kruskal_wallis", "median_curve", "box_summary", "monthly_by_formation"],
)
def test_core_plans_stay_in_the_jvm_and_partitioned(spark, sf0001, no_broadcast, build):
    plan = _plan(build(spark, sf0001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan


def test_design_scan_prunes_and_pushes_filters(spark, sf0001, no_broadcast):
    plan = D.design_table(well_records(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(State,COLORADO)" in plan
    assert "IsNotNull(API)" in plan
    assert "Prod1825DayOil" not in plan and "WellName" not in plan


def test_design_join_shares_the_api_partitioning(spark, sf0001, no_broadcast):
    plan = _plan(D.design_table(well_records(spark, sf0001)))
    # one exchange per side of the join; the de-duplication reuses the fluid side's
    assert plan.count("Exchange hashpartitioning") == 2


def test_decline_fit_reads_the_report_lines_once(spark, sf0001, no_broadcast):
    plan = _plan(MD.arps_decline_fit(production_monthly(spark, sf0001)))
    assert plan.count("FileScan parquet") == 1


def test_decline_tests_start_from_written_samples(spark, sf0001):
    tests = ST.decline_by_fluid(production_monthly(spark, sf0001), well_records(spark, sf0001))
    files = tests.inputFiles()
    assert files and not any("production_monthly" in f or "well_records" in f for f in files)


def test_peak_months_are_found_without_shuffling_structs(spark, sf0001):
    assert "struct(" not in _plan(PR.months_after_peak(production_monthly(spark, sf0001)))


def test_more_report_lines_are_merged_by_more_tasks(spark, sf0001, monkeypatch):
    lines = production_monthly(spark, sf0001)
    monkeypatch.setattr(PR, "LINES_PER_TASK", lines.count() // 40)
    assert PR.well_month_volumes(lines).rdd.getNumPartitions() >= 40
