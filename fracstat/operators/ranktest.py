"""Distributed rank tests: Mann-Whitney U (pairwise) and Kruskal-Wallis.

Both start from one table of counts per ``(group, value)`` with one count
column per cohort, so ties are absorbed map-side and nothing is paired
sample-by-sample. For cohorts a and b with counts ``a(v)``, ``b(v)`` and
``B(v)`` values of b below v:

    wins_a  = sum_v a(v) * (B(v) + b(v) / 2)          (the U statistic)
    tie_sum = sum_v (t^3 - t),  t = a(v) + b(v)
    sigma^2 = n_a n_b / 12 * (N + 1 - tie_sum / (N (N - 1)))
    z       = max(0, |wins_a - n_a n_b / 2| - 0.5) / sigma
    p       = erfc(z / sqrt 2)

This is the normal approximation with tie and continuity corrections
(Mann and Whitney, 1947). Twice the wins and the tie sum are exact
``decimal(38,0)`` sums, so nothing overflows a long at any realistic size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fracstat.functions.stats import chi2_sf, normal_p_of
from fracstat.operators.ordered import null_safe_join, value_counts, with_counts_below

DEC = T.DecimalType(38, 0)


def _cname(cohort: str) -> str:
    return "__c_" + "".join(ch if ch.isalnum() else "_" for ch in cohort)


def cohort_counts_below(
    samples: DataFrame,
    by: Sequence[str],
    cohort_col: str,
    value_col: str,
    cohorts: Sequence[str],
) -> DataFrame:
    """Rows ``(by..., value, <count per cohort>, <count below per cohort>)``."""
    vals = samples.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col).cast("double")))
    counts = {_cname(c): (F.col(cohort_col) == F.lit(c)).cast("long") for c in cohorts}
    vc = value_counts(vals.select(*by, cohort_col, F.col(value_col).alias("__v")), by, "__v", counts)
    return with_counts_below(vc, by, "__v", list(counts))


def _pair_aggs(a: str, b: str, tag: str) -> list[Column]:
    ca, cb = F.col(_cname(a)), F.col(_cname(b))
    below_b = F.col(_cname(b) + "_below")
    twice = ca.cast(DEC) * (below_b.cast(DEC) * 2 + cb.cast(DEC))
    t = (ca + cb).cast(DEC)
    return [
        F.sum(ca).alias(f"{tag}_na"),
        F.sum(cb).alias(f"{tag}_nb"),
        F.sum(twice).alias(f"{tag}_w2"),
        F.sum(t * t * t - t).alias(f"{tag}_ties"),
    ]


def _mw_columns(n_a: Column, n_b: Column, w2: Column, ties: Column) -> list[Column]:
    n_a = F.coalesce(n_a, F.lit(0)).cast("long")
    n_b = F.coalesce(n_b, F.lit(0)).cast("long")
    w2 = F.coalesce(w2, F.lit(0).cast(DEC))
    ties = F.coalesce(ties, F.lit(0).cast(DEC)).cast(DEC)
    prod = n_a.cast(DEC) * n_b.cast(DEC)
    wins_a = (w2.cast("double") / 2.0)
    wins_b = ((prod * 2 - w2).cast("double") / 2.0)
    big_n = (n_a + n_b).cast("double")
    na_d, nb_d = n_a.cast("double"), n_b.cast("double")
    var = na_d * nb_d / 12.0 * (big_n + 1.0 - F.try_divide(ties.cast("double"), big_n * (big_n - 1.0)))
    ok = (n_a > 0) & (n_b > 0) & (var > 0)
    sigma = F.sqrt(var)
    z = F.when(ok, F.try_divide(F.greatest(F.abs(wins_a - na_d * nb_d / 2.0) - 0.5, F.lit(0.0)), sigma))
    return [
        n_a.alias("n_a"),
        n_b.alias("n_b"),
        wins_a.alias("wins_a"),
        wins_b.alias("wins_b"),
        ties.alias("tie_sum"),
        z.alias("z"),
    ]


def mann_whitney_pairs(
    samples: DataFrame,
    by: Sequence[str],
    cohort_col: str,
    value_col: str,
    pairs: Sequence[tuple[str, str]],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Mann-Whitney tests for each group in ``by`` and each cohort pair.

    ``samples`` holds one row per sample: group columns, a cohort label and a
    numeric value (a row may appear under several cohorts). ``groups``, when
    given, lists the groups that must appear even without samples.

    Returns ``by..., a, b, n_a, n_b, wins_a, wins_b, tie_sum, z, p_value``;
    z and p_value are null when a sample is empty or the variance is 0.
    """
    cohorts = sorted({c for pair in pairs for c in pair})
    return _tests_of(cohort_counts_below(samples, by, cohort_col, value_col, cohorts), by, pairs, groups)


def mann_whitney_counts(counts: DataFrame, by: Sequence[str], value_col: str, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Mann-Whitney tests from samples that are counted already.

    ``counts`` has one row per group and value, and a column with the number of
    samples for each cohort, named like it in lower case. Every group of the
    table is reported, also those whose counts are all 0.
    """
    cohorts = sorted({c for pair in pairs for c in pair})
    named = counts.select(*by, F.col(value_col).alias("__v"), *[F.col(c.lower()).alias(_cname(c)) for c in cohorts])
    return _tests_of(with_counts_below(named, by, "__v", [_cname(c) for c in cohorts]), by, pairs)


def _tests_of(ranked: DataFrame, by: Sequence[str], pairs: Sequence[tuple[str, str]], groups: DataFrame | None = None) -> DataFrame:
    """The tests of each group from its counts per value and below it."""
    by = list(by)
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += _pair_aggs(a, b, f"__p{i}")
    per_group = ranked.groupBy(*by).agg(*aggs)
    if groups is not None:
        per_group = null_safe_join(groups.select(*by).distinct(), per_group, by, "left")
    entries = [
        F.struct(
            F.lit(a).alias("a"),
            F.lit(b).alias("b"),
            F.col(f"__p{i}_na").alias("na"),
            F.col(f"__p{i}_nb").alias("nb"),
            F.col(f"__p{i}_w2").alias("w2"),
            F.col(f"__p{i}_ties").alias("ties"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    long = per_group.select(*by, F.inline(F.array(*entries)))
    tests = long.select(*by, "a", "b", *_mw_columns(F.col("na"), F.col("nb"), F.col("w2"), F.col("ties")))
    return tests.withColumn("p_value", normal_p_of("z"))


def win_counts(
    samples: DataFrame,
    by: Sequence[str],
    cohort_col: str,
    value_col: str,
    cohorts: Sequence[str],
    groups: DataFrame | None = None,
) -> DataFrame:
    """U statistic for every ordered pair of different cohorts in each group.

    ``groups``, when given, lists the groups that must appear even without samples.
    Returns ``by..., a, b, n_a, n_b, wins``; ``wins(a,b) + wins(b,a) = n_a n_b``.
    """
    pairs = [(a, b) for a in cohorts for b in cohorts if a != b]
    tests = mann_whitney_pairs(samples, by, cohort_col, value_col, pairs, groups)
    return tests.select(*by, "a", "b", "n_a", "n_b", F.col("wins_a").alias("wins"))


def bonferroni(tests: DataFrame, family: Sequence[str], alpha: float = 0.01, family_size: int | None = None) -> DataFrame:
    """Add ``alpha_adj`` (alpha over the family size) and ``significant``.

    The family is the set of tests sharing the ``family`` columns; its size is
    counted from the table unless ``family_size`` fixes it.
    """
    if family_size is not None:
        size = F.lit(float(family_size))
        out = tests.withColumn("alpha_adj", F.lit(alpha) / size)
    else:
        sizes = tests.groupBy(*family).agg(F.count(F.lit(1)).alias("__fam"))
        out = null_safe_join(tests, sizes, list(family)).withColumn(
            "alpha_adj", F.lit(alpha) / F.col("__fam").cast("double")
        ).drop("__fam")
    sig = F.when(F.col("p_value").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("p_value") < F.col("alpha_adj"))
    return out.withColumn("significant", sig)


def kruskal_wallis(
    samples: DataFrame,
    by: Sequence[str],
    cohort_col: str,
    value_col: str,
    cohorts: Sequence[str],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Kruskal-Wallis H test across cohorts per group, with mid-ranks for ties.

    Returns ``by..., k, n, h, df, p_value``; h and p_value are null when fewer
    than two cohorts have samples or the tie correction's denominator is 0.
    """
    by = list(by)
    ranked = cohort_counts_below(samples, by, cohort_col, value_col, cohorts)
    names = [_cname(c) for c in cohorts]
    t = sum((F.col(c) for c in names[1:]), F.col(names[0]))
    below = sum((F.col(c + "_below") for c in names[1:]), F.col(names[0] + "_below"))
    # twice the mid-rank: 2 * below + t + 1 (exact integers)
    mid2 = (below * 2 + t + 1).cast(DEC)
    aggs = []
    for c in names:
        aggs += [F.sum(F.col(c)).alias(f"{c}_n"), F.sum(F.col(c).cast(DEC) * mid2).alias(f"{c}_r2")]
    tt = t.cast(DEC)
    aggs.append(F.sum(tt * tt * tt - tt).alias("__ties"))
    per = ranked.groupBy(*by).agg(*aggs)
    if groups is not None:
        per = null_safe_join(groups.select(*by).distinct(), per, by, "left")
    ns = [F.coalesce(F.col(f"{c}_n"), F.lit(0)) for c in names]
    big_n = sum(ns[1:], ns[0]).cast("double")
    k = sum((F.when(n > 0, 1).otherwise(0) for n in ns[1:]), F.when(ns[0] > 0, 1).otherwise(0))
    # H = 12 / (N (N + 1)) * sum n_i (Rbar_i - (N + 1) / 2)^2, then tie correction
    terms = [
        F.when(n > 0, n.cast("double") * F.pow(F.try_divide(F.col(f"{c}_r2").cast("double") / 2.0, n.cast("double")) - (big_n + 1.0) / 2.0, 2)).otherwise(0.0)
        for c, n in zip(names, ns)
    ]
    ssq = sum(terms[1:], terms[0])
    denom = F.lit(1.0) - F.try_divide(F.coalesce(F.col("__ties"), F.lit(0)).cast("double"), big_n * big_n * big_n - big_n)
    h_raw = F.try_divide(F.lit(12.0), big_n * (big_n + 1.0)) * ssq
    ok = (k >= 2) & (denom > 0)
    h = F.when(ok, F.try_divide(h_raw, denom))
    out = per.select(*by, k.cast("int").alias("k"), big_n.cast("long").alias("n"), h.alias("h"), (k - 1).cast("int").alias("df"))
    return out.withColumn("p_value", F.when(F.col("h").isNotNull(), chi2_sf(F.col("h"), F.col("df"))))


def kendall(samples: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Kendall's rank correlation of ``x`` (whole numbers from 0) and ``y``, per group, with ties.

    Pairs that rise or fall together are counted without forming them. Two
    values of ``x`` first differ at one of their bits; there, the rows with a 0
    are ranked by ``y`` against those with a 1, among the rows whose higher bits
    agree. Every row is ranked once for each bit, and no group is kept together.

    Returns ``by``, n, rises, falls, tau and p_value (normal approximation with
    continuity correction); the last two are null if x or y doesn't vary.
    """
    by = list(by)
    pairs = value_counts(samples, [*by, x], y)
    highest = (samples.agg(F.max(x)).first()[0] or 0).bit_length()
    at = pairs.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(highest - 1, 0)))).alias("__bit"))
    side = F.expr(f"shiftright({x}, __bit) & 1")
    at = at.select(*by, "__bit", F.expr(f"shiftright({x}, __bit + 1)").alias("__above"), F.col(y).alias("__y"), side.alias("__side"), "cnt")
    keys = [*by, "__bit", "__above"]
    sides = at.groupBy(*keys, "__y").agg(*[F.sum(F.when(F.col("__side") == s, F.col("cnt")).otherwise(0)).alias(f"__s{s}") for s in (0, 1)])
    below = with_counts_below(sides, keys, "__y", ["__s0", "__s1"])
    moves = below.groupBy(*by).agg(F.sum(F.expr("__s1 * __s0_below")).alias("rises"), F.sum(F.expr("__s0 * __s1_below")).alias("falls"))

    def ties(column: str, tag: str) -> DataFrame:
        t = F.col("t").cast("double")
        terms = {"2": t * (t - 1), "v": t * (t - 1) * (2 * t + 5), "3": t * (t - 1) * (t - 2)}
        return pairs.groupBy(*by, column).agg(F.sum("cnt").alias("t")).groupBy(*by).agg(F.sum("t").alias(f"{tag}n"), *[F.sum(v).alias(tag + k) for k, v in terms.items()])

    every = null_safe_join(null_safe_join(moves, ties(x, "x"), by), ties(y, "y"), by).withColumn("n", F.col("xn").cast("double"))
    variance = (
        "(n * (n - 1) * (2 * n + 5) - xv - yv) / 18 + try_divide(x2 * y2, 2 * n * (n - 1)) + IF(n > 2, try_divide(x3 * y3, 9 * n * (n - 1) * (n - 2)), 0)"
    )
    varies = "n * (n - 1) > x2 AND n * (n - 1) > y2"
    return (
        every.withColumn("tau", F.expr(f"IF({varies}, (rises - falls) / (sqrt(n * (n - 1) - x2) / 2 * sqrt(n * (n - 1) - y2)), NULL)"))
        .withColumn("z", F.expr(f"IF({varies}, greatest(0, abs(rises - falls) - 1) / sqrt({variance}), NULL)"))
        .withColumn("p_value", normal_p_of("z"))
        .select(*by, F.col("xn").alias("n"), "rises", "falls", "tau", "p_value")
    )
