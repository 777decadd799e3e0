"""Reports return every row they promise, also for missing strata, empty inputs and very long fields."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fracstat.functions.stats import chi2_sf
from fracstat.plans import fluid as FL
from fracstat.plans import formation as FM
from fracstat.plans.resampling import poisson
from fracstat.sources.tables import WELL_RECORDS_SCHEMA


@pytest.fixture()
def no_records(spark):
    return spark.createDataFrame([], WELL_RECORDS_SCHEMA)


def test_strata_without_samples_have_rows(spark, sf0001, no_records):
    records = spark.read.parquet(f"{sf0001}/well_records.parquet")
    without_codell = records.where(F.coalesce(F.upper("Formation"), F.lit("")) != "CODELL")
    codell = [r for r in FL.win_counts(without_codell).collect() if r["stratum"] == "CODELL"]
    assert sorted((r["a"], r["b"], r["n_a"], r["n_b"], r["wins"]) for r in codell) == [
        (a, b, 0, 0, 0.0) for a in ("GEL", "HYBRID", "SLICKWATER") for b in ("GEL", "HYBRID", "SLICKWATER") if a != b
    ]
    empty = FL.pairwise_tests(no_records).collect()
    assert sorted((r["stratum"], r["a"], r["b"], r["n_a"], r["p_value"]) for r in empty) == [
        ("ALL", "GEL", "HYBRID", 0, None), ("ALL", "SLICKWATER", "GEL", 0, None), ("ALL", "SLICKWATER", "HYBRID", 0, None)
    ]
    profile = FM.formation_profile(no_records).collect()
    assert {(r["n_wells"], r["prop_n"], r["n_outliers"], r["q1"]) for r in profile} == {(0, 0, 0, None)}


@pytest.mark.parametrize("mean", [1, 10, 49, 51, 5000])
def test_poisson_moments(spark, mean):
    n = 20_000
    drawn = spark.range(n).select(poisson(F.lit(mean), (F.col("id") + 0.5) / n).alias("k"))
    avg, var = drawn.agg(F.avg("k"), F.var_pop("k")).first()
    assert abs(avg - mean) < 0.02 * math.sqrt(mean)
    assert abs(var / mean - 1) < 0.02


def test_chi_square_tail_at_many_degrees_of_freedom(spark):
    got = spark.range(1).select(chi2_sf(F.lit(100.0), F.lit(100)), chi2_sf(F.lit(124.342), F.lit(100)), chi2_sf(F.lit(123.225), F.lit(99))).first()
    assert got[0] == pytest.approx(0.4811, abs=2e-3)
    assert got[1] == pytest.approx(0.05, abs=1e-4)
    assert got[2] == pytest.approx(0.05, abs=1e-4)
