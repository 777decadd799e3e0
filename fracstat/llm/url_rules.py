"""Allow and block rules for URLs, looked up in a cascade of Bloom filters.

A rule is a host and a path prefix, such as ``example.org/en/``. It fits its
host and all subdomains, for URLs whose path starts with the rule's path, and
the longest fitting rule decides. Each URL therefore has a small set of keys:
its host suffixes combined with its path prefixes. Which keys are listed is
asked of a Bloom filter cascade instead of a join. Level 0 encodes the listed
keys. Level 1 encodes those keys of the corpus that level 0 takes for listed
and that aren't, level 2 the listed keys that level 1 takes for unlisted, and
so on until a level makes no mistake. Since the levels are built over every key
of the corpus, an answer for any of its URLs is exact.

All steps are Spark SQL expressions. The filters travel as constants of the
plan; their size follows the number of rules, not that of the URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fracstat.sources.tables import read_table

RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
BITS_PER_KEY = 12
HASHES = 4
MOST_RULES = 1_000_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(
        F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def url_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every ``host suffix + path prefix`` of a URL, for the given prefix lengths."""
    labels = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.greatest(F.size(labels) - i + 1, F.lit(0))), "."),
    )
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.concat(h, path.substr(F.lit(1), n)))))


def _positions(key: Column, level: int, n_bits: int) -> Column:
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(n_bits)) for i in range(HASHES)])


def _filter_bits(keys: DataFrame, level: int, n_bits: int) -> list[int]:
    """The filter's 64-bit words, set on the executors."""
    at = keys.select(F.explode(_positions(F.col("key"), level, n_bits)).alias("at"))
    bit = F.expr("shiftleft(1L, CAST(at % 64 AS INT))")
    words = [0] * (n_bits // 64)
    for i, word in at.groupBy(F.expr("CAST(at div 64 AS INT)").alias("i")).agg(F.bit_or(bit)).collect():
        words[i] = word
    return words


def _passes(level: int, words: list[int]) -> callable:
    """A test of a key against one level."""
    held = F.from_json(F.lit(str(words)), "array<bigint>")
    n_bits = 64 * len(words)

    def test(key: Column) -> Column:
        hit = F.lit(True)
        for i in range(HASHES):
            at = F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(n_bits))
            word = F.get(held, F.floor(at / 64).cast("int"))
            hit = hit & (F.getbit(word, (at % 64).cast("int")) == 1)
        return hit

    return test


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[list[int]]:
    """Filter words of each level for the ``key`` column of ``listed``, exact over ``universe``.

    Keys of the universe shrink to those that every level so far has passed
    before anything is shuffled. An empty list gives no levels.
    """
    keep = listed.distinct()
    others = universe
    levels: list[list[int]] = []
    inside, outside = keep, None
    while True:
        n = inside.count()
        if not n:
            return levels
        n_bits = 64 * -(-n * BITS_PER_KEY // 64)
        levels.append(_filter_bits(inside, len(levels), n_bits))
        passes = _passes(len(levels) - 1, levels[-1])
        if outside is None:
            outside = others.where(passes(F.col("key"))).distinct().join(keep, "key", "left_anti")
        else:
            outside = outside.where(passes(F.col("key")))
        inside, outside = outside, inside


def is_listed(key: Column, levels: list[list[int]]) -> Column:
    """Whether the cascade lists a key: the first level that doesn't know it decides."""
    found = F.lit(len(levels) % 2 == 1)
    for i in range(len(levels) - 1, -1, -1):
        found = F.when(_passes(i, levels[i])(key), found).otherwise(F.lit(i % 2 == 1))
    return found


def _fitting(levels: list[list[int]], verdict: Column) -> Column:
    """The listed ones among a row's ``keys``, longest last when sorted."""
    fits = F.filter("keys", lambda key: is_listed(key, levels))
    return F.transform(fits, lambda key: F.struct(F.length(key).alias("n"), key.alias("rule"), verdict.alias("verdict")))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` by (verdict, host, path) rules.

    Returns page_id, host, path, rule and verdict. A URL whose keys the cascade
    doesn't list is allowed and has a null rule; so are null, empty and
    malformed URLs. Of two rules for one host and path, ``block`` wins. More
    than ``MOST_RULES`` rules are refused, since filters travel in the plan.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules; the filters are sized for up to {MOST_RULES}")
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    lengths = sorted({len(p) for _, _, p in rules})
    blocked = {h + p for verdict, h, p in rules if verdict == "block"}
    lists = {"block": blocked, "allow": {h + p for verdict, h, p in rules if verdict != "block"} - blocked}
    keyed = parts.withColumn("keys", url_keys(F.col("host"), F.col("path"), lengths) if lengths else F.array().cast("array<string>"))
    universe = keyed.select(F.explode("keys").alias("key"))
    longest = []
    for verdict, keys in lists.items():
        levels = build_cascade(spark.createDataFrame([(k,) for k in sorted(keys)], "key string"), universe)
        longest.append(_fitting(levels, F.lit(verdict)))
    best = F.array_max(F.concat(*longest))
    return keyed.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge(read_table(spark, data_dir, "pages"))
