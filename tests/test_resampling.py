"""Resampling helpers and the two resampling reports, on inputs built here."""

from __future__ import annotations

import numpy as np
import pyspark.sql.functions as F

from fracstat.plans.resampling import medians_of_draws, poisson, uniform


def test_poisson_draws_have_poisson_moments(spark):
    for mean in (0.5, 3.0, 80.0):
        df = spark.range(20000).select(F.lit(mean).alias("m"), F.col("id"))
        r = df.select(poisson(F.col("m"), uniform(F.col("id"), F.lit(1))).alias("k")).agg(F.avg("k"), F.var_samp("k"), F.min("k")).collect()[0]
        assert abs(r[0] - mean) < 0.05 * mean + 0.05
        assert abs(r[1] - mean) < 0.1 * mean + 0.1
        assert r[2] >= 0


def test_uniform_is_deterministic_and_spread(spark):
    df = spark.range(5000).select(uniform(F.col("id"), F.lit(7)).alias("u"))
    a = [r[0] for r in df.collect()]
    b = [r[0] for r in df.collect()]
    assert a == b and 0 <= min(a) and max(a) < 1 and abs(sum(a) / len(a) - 0.5) < 0.02


def test_medians_of_draws_vary_as_those_of_single_samples(spark):
    rng = np.random.default_rng(4)
    samples = np.sort(rng.integers(0, 900, 3001) ** 2)
    value, cnt = np.unique(samples, return_counts=True)
    counts = spark.createDataFrame(list(zip(["g"] * len(value), value.tolist(), cnt.tolist(), strict=True)), "g string, value long, cnt long")
    for again, size in ((True, 3001), (False, 1000)):
        draws = spark.range(600).select(F.lit("g").alias("g"), F.col("id").cast("int").alias("rep"), F.lit(size).cast("long").alias("size"))
        got = medians_of_draws(counts, ["g"], draws, again, 5).toPandas()
        for drawn in (True,) if again else (True, False):
            single = []
            for _ in range(600):
                order = rng.integers(0, 3001, size) if again else rng.permutation(3001)
                single.append(np.median(samples[order[:size] if drawn else order[size:]]))
            found = got[got["drawn"] == drawn]["median"]
            assert len(found) == 600
            assert abs(found.mean() - np.mean(single)) < 5 * np.std(single) / 600**0.5 * 2**0.5
            assert 0.85 < found.std() / np.std(single) < 1.17


def test_a_permutation_splits_every_value(spark):
    # Two samples: whichever is drawn, the other one is left.
    counts = spark.createDataFrame([("g", 1, 1), ("g", 5, 1)], "g string, value long, cnt long")
    draws = spark.range(50).select(F.lit("g").alias("g"), F.col("id").cast("int").alias("rep"), F.lit(1).cast("long").alias("size"))
    sums = medians_of_draws(counts, ["g"], draws, False, 5).groupBy("rep").agg(F.sum("median"), F.count("*")).collect()
    assert {(r[1], r[2]) for r in sums} == {(6.0, 2)}
