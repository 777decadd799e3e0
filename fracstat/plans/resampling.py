"""Resampling inference on the difference of median 545-day oil between cohorts.

A replicate draws some of the samples: the bootstrap with replacement, the
permutation test without, so that those left form the other cohort. Only the
medians of a replicate are needed, and equal values needn't be told apart. So
each cohort's values are cut into some ``PARTS`` ranges of about equal size. A
replicate first draws how many samples come from each range, which also shows
in which ranges its medians lie. Only those ranges are then drawn value by
value. The result is distributed just as if each sample were drawn by itself,
but the work for a replicate hardly grows with the number of samples.

Random draws are seeded by a hash of the cohort, the replicate number and a
seed, so results are reproducible and independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fracstat.operators.ordered import null_safe_join, with_counts_below
from fracstat.operators.quantiles import quantiles_wide
from fracstat.plans.design import PAIRS, cohort_samples, design_table

PARTS = 1000
_MASK = (1 << 53) - 1


def uniform(*cols: Column) -> Column:
    """Deterministic uniform [0, 1) draw from a hash of ``cols``."""
    return (F.xxhash64(*cols).bitwiseAND(F.lit(_MASK))).cast("double") / float(1 << 53)


def log_factorial(k: Column) -> Column:
    """ln(k!) of a non-negative integer column, by Stirling's series shifted up by 10."""
    x = k.cast("double") + 11.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    shifted = F.lit(1.0)
    for i in range(1, 11):
        shifted = shifted * (k.cast("double") + i)
    return series - F.log(shifted)


def poisson(mean: Column, u: Column) -> Column:
    """A Poisson(mean) draw from one uniform, by the same inversion for every mean.

    Probabilities are laid out from the most likely count outwards, by turns
    above and below it, and the draw is the count in whose stretch ``u`` falls.
    Neighbouring probabilities follow from each other, so nothing under- or
    overflows; 12 standard deviations and 30 counts are looked at, beyond which
    less than double precision is left.
    """
    m = mean.cast("double")
    mode = F.floor(m)
    top = F.exp(mode * F.log(m) - m - log_factorial(mode))
    reach = F.ceil(F.sqrt(m) * 12 + 30).cast("int")

    def step(acc: Column, i: Column) -> Column:
        up = acc["up"] * m / (mode + i)
        down = F.when(mode - i >= 0, acc["down"] * (mode - i + 1) / m).otherwise(0.0)
        first = acc["c"] + up
        both = first + down
        k = F.when(first > u, mode + i).when(both > u, mode - i)
        return F.when(acc["k"].isNotNull(), acc).otherwise(
            F.struct(k.cast("long").alias("k"), up.alias("up"), down.alias("down"), both.alias("c"))
        )

    start = F.struct(F.when(top > u, mode).cast("long").alias("k"), top.alias("up"), top.alias("down"), top.alias("c"))
    drawn = F.aggregate(F.sequence(F.lit(1), reach), start, step)["k"]
    return F.when(m > 0, F.coalesce(drawn, mode)).otherwise(0).cast("long")


def _pairs_frame(spark) -> DataFrame:
    return spark.createDataFrame(list(PAIRS), "a string, b string")


def _value_counts_checkpointed(records: DataFrame) -> DataFrame:
    """Cohort samples collapsed to (stratum, cohort, value, count), checkpointed."""
    from fracstat.session import shared_dir

    shared_dir(records.sparkSession)
    samples = cohort_samples(design_table(records))
    return samples.groupBy("stratum", "cohort", "value").agg(F.count(F.lit(1)).alias("cnt")).checkpoint()


def _drawn(rng: np.random.Generator, counts: np.ndarray, size: int, again: bool) -> np.ndarray:
    """How many of ``size`` draws fall on each of the values that occur ``counts`` times."""
    return rng.multinomial(size, counts / counts.sum()) if again else rng.multivariate_hypergeometric(counts, size)


def medians_of_draws(counts: DataFrame, by: Sequence[str], draws: DataFrame, again: bool, seed: int) -> DataFrame:
    """The median of every draw, and without replacement that of the samples left.

    ``counts`` has distinct (by, value) with ``cnt``; ``draws`` has one row per
    (by, rep) with the number of samples to draw, ``size``. ``again`` draws with
    replacement. Returns by, rep, ``drawn`` (false for the samples left) and
    ``median``; there is no row where no sample is.
    """
    by = list(by)
    ranked = with_counts_below(counts, by, "value", ["cnt"]).join(counts.groupBy(*by).agg(F.sum("cnt").alias("n")), by)
    part = F.floor(F.col("cnt_below") * PARTS / F.col("n")).cast("int").alias("part")
    parts = ranked.groupBy(*by, part).agg(
        F.array_sort(F.collect_list(F.struct(F.col("value").cast("double").alias("value"), "cnt"))).alias("v"), F.sum("cnt").alias("cnt")
    ).checkpoint()
    ranges = parts.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("part", "cnt"))).alias("p"))
    draws = draws.join(ranges, by).select(*by, "rep", "size", F.xxhash64(*by, "rep", F.lit(seed)).bitwiseAND(F.lit(_MASK)).alias("source"), "p.part", "p.cnt")
    keys = [counts.schema[c] for c in by]

    def middles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The ranges that hold the middle samples, how many are drawn there and the middle's place among them."""
        for frame in frames:
            found = []
            for *group, rep, size, source, part, cnt in frame.itertuples(index=False, name=None):
                got = _drawn(np.random.default_rng([source, 0]), cnt, size, again)
                for drawn, chosen in ((True, got), (False, cnt - got)):
                    n, ends = int(chosen.sum()), np.cumsum(chosen)
                    if n <= 0 or (again and not drawn):
                        continue
                    for place in {(n - 1) // 2, n // 2}:
                        i = int(np.searchsorted(ends, place, "right"))
                        found.append((*group, int(part[i]), rep, source, int(got[i]), drawn, place - int(ends[i] - chosen[i])))
            yield pd.DataFrame(found, columns=[*by, "part", "rep", "source", "size", "drawn", "place"])

    asked = T.StructType([*keys]).add("part", "integer").add("rep", "integer").add("source", "long").add("size", "long").add("drawn", "boolean").add("place", "long")
    wanted = draws.mapInPandas(middles, asked).groupBy(*by, "part")
    wanted = wanted.agg(F.sort_array(F.collect_list(F.struct("rep", "source", "size", "drawn", "place"))).alias("w"))
    wanted = wanted.join(parts, [*by, "part"]).select(*by, "part", *[f"w.{c}" for c in ("rep", "source", "size", "drawn", "place")], "v.value", "v.cnt")

    def values(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for *group, part, reps, sources, sizes, sides, places, value, cnt in frame.itertuples(index=False, name=None):
                last = None
                for rep, source, size, drawn, place in zip(reps, sources, sizes, sides, places, strict=True):
                    if rep != last:
                        got, last = _drawn(np.random.default_rng([source, part + 1]), cnt, size, again), rep
                    at = np.searchsorted(np.cumsum(got if drawn else cnt - got), place, "right")
                    found.append((*group, int(rep), bool(drawn), float(value[at])))
            yield pd.DataFrame(found, columns=[*by, "rep", "drawn", "value"])

    middle = wanted.mapInPandas(values, T.StructType([*keys]).add("rep", "integer").add("drawn", "boolean").add("value", "double"))
    return middle.groupBy(*by, "rep", "drawn").agg(F.avg("value").alias("median"))


def bootstrap_median_difference(records: DataFrame, replicates: int = 200, seed: int = 17, level: float = 0.95) -> DataFrame:
    """Percentile confidence interval for median(a) - median(b) per stratum and
    pair, by the Poisson bootstrap.

    Each sample is drawn Poisson(1) times per replicate, independently per
    cohort. So a cohort of n samples draws Poisson(n) in all, each of them any
    sample with the same chance. ``replicates`` counts the
    replicates in which both resampled cohorts are non-empty (a cohort of a
    few samples can draw all-zero weights).
    """
    vc = _value_counts_checkpointed(records)
    cohort = ["stratum", "cohort"]
    reps = vc.groupBy(*cohort).agg(F.sum("cnt").alias("n")).select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("rep"))
    draws = reps.select(*cohort, "rep", poisson(F.col("n"), uniform(*cohort, F.col("rep"), F.lit(seed))).alias("size"))
    rep_med = medians_of_draws(vc, cohort, draws, again=True, seed=seed)
    obs = quantiles_wide(vc, "value", {"median": 0.5}, ["stratum", "cohort"], weight="cnt")
    pairs = F.broadcast(_pairs_frame(records.sparkSession))
    ra = rep_med.select("stratum", "rep", F.col("cohort").alias("a"), F.col("median").alias("ma"))
    rb = rep_med.select("stratum", "rep", F.col("cohort").alias("b"), F.col("median").alias("mb"))
    diffs = ra.join(pairs, "a").join(rb, ["stratum", "rep", "b"]).select(
        "stratum", "a", "b", "rep", (F.col("ma") - F.col("mb")).alias("diff")
    )
    alpha = (1.0 - level) / 2.0
    ci = quantiles_wide(diffs, "diff", {"ci_lo": alpha, "ci_hi": 1.0 - alpha}, ["stratum", "a", "b"]).withColumnRenamed(
        "n", "replicates"
    )
    oa = obs.select("stratum", F.col("cohort").alias("a"), F.col("n").alias("n_a"), F.col("median").alias("median_a"))
    ob = obs.select("stratum", F.col("cohort").alias("b"), F.col("n").alias("n_b"), F.col("median").alias("median_b"))
    base = oa.join(pairs, "a").join(ob, ["stratum", "b"])
    out = null_safe_join(base, ci, ["stratum", "a", "b"], "left")
    return out.select(
        "stratum", "a", "b", F.col("n_a").cast("long"), F.col("n_b").cast("long"),
        (F.col("median_a") - F.col("median_b")).alias("median_diff"), "ci_lo", "ci_hi",
        F.col("replicates").cast("long"),
    )


def permutation_test(records: DataFrame, permutations: int = 200, seed: int = 23) -> DataFrame:
    """Two-sided permutation p-value for median(a) - median(b) per stratum and pair.

    Each permutation shuffles the pooled labels keeping both sample sizes:
    n_a of the pooled samples, drawn without replacement, form group a.
    p = (1 + #{|diff_r| >= |observed|}) / (R + 1).
    """
    vc = _value_counts_checkpointed(records)
    pair = ["stratum", "a", "b"]
    both = vc.join(F.broadcast(_pairs_frame(records.sparkSession)), F.col("cohort").isin(F.col("a"), F.col("b")))
    both = both.withColumn("grp", F.col("cohort") == F.col("a"))
    obs = quantiles_wide(both, "value", {"m": 0.5}, [*pair, "grp"], weight="cnt")
    obs_diff = obs.groupBy(*pair).agg(
        (F.max(F.when(F.col("grp"), F.col("m"))) - F.max(F.when(~F.col("grp"), F.col("m")))).alias("observed_diff")
    )
    sizes = both.where("grp").groupBy(*pair).agg(F.sum("cnt").alias("size"))
    draws = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(permutations - 1))).alias("rep"))
    pool = both.groupBy(*pair, "value").agg(F.sum("cnt").alias("cnt"))
    med = medians_of_draws(pool, pair, draws, again=False, seed=seed)
    perm = med.groupBy(*pair, "rep").agg(
        (F.max(F.when(F.col("drawn"), F.col("median"))) - F.max(F.when(~F.col("drawn"), F.col("median")))).alias("d")
    )
    j = perm.join(obs_diff, ["stratum", "a", "b"])
    res = j.groupBy("stratum", "a", "b", "observed_diff").agg(
        F.count(F.lit(1)).alias("permutations"),
        F.sum((F.abs(F.col("d")) >= F.abs(F.col("observed_diff")) - 1e-9).cast("long")).alias("n_extreme"),
    )
    return res.select(
        "stratum", "a", "b", "observed_diff", F.col("permutations").cast("long"), F.col("n_extreme").cast("long"),
        ((F.col("n_extreme") + 1) / (F.col("permutations") + 1)).alias("p_value"),
    )
