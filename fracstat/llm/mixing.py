"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. A document of the source should
then be taken ``target / source size`` times, which is rarely whole. Pivotal
rounding makes it whole without losing the target: two documents exchange
probability mass, weighted by their sizes, until one of them is certain to be
taken or left out; the other goes on to the next pair. Documents are paired
inside small buckets, each bucket's single undecided document goes up to the
next level, and so on like a reduction tree, until one document per source is
left, which is decided by a draw. A source therefore misses its target by less
than the size of one document.

All steps are Spark SQL expressions. Random draws are hashes of document ids,
so reruns agree. A source of any size is spread over buckets of about
``BUCKET`` documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fracstat.llm.store import written
from fracstat.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
BUCKET = 64


def word_count(text: Column) -> Column:
    """Number of words between white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights=WEIGHTS, total: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: ``source_size``, ``n_docs`` and ``target`` words.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``total`` times all words. No target exceeds ``most`` times its source; what
    is above is shared again by weight. That is the same as a common level L
    with target = min(most * size, L * weight), found by sorting the sources by
    the level at which each is full. The windows run over one row per source.
    """
    per_source = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("n_docs")
    )
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_from = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (
        per_source.withColumn("weight", weight)
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (total * F.sum("source_size").over(everything) - full_before) / weight_from)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "n_docs", "target")
    )


# One step of the pairing inside a bucket. a is the undecided document so far,
# x the next one; t holds the words that may move to a, those that may move to
# x, and a draw. The document that becomes whole is appended to a.done.
_PAIR = """
(a, x) -> IF(a.at IS NULL,
  named_struct('at', x, 'p', x.p, 'done', a.done),
  transform(array(named_struct(
      'to_a', least((1 - a.p) * a.at.size, x.p * x.size),
      'to_x', least(a.p * a.at.size, (1 - x.p) * x.size),
      'draw', shiftrightunsigned(xxhash64(a.at.draw, x.draw), 11) / 9007199254740992D)),
    t -> CASE
      WHEN t.draw * (t.to_a + t.to_x) < t.to_x AND (1 - a.p) * a.at.size <= x.p * x.size THEN
        named_struct('at', x, 'p', x.p - t.to_a / x.size, 'done', concat(a.done, array(named_struct('doc', a.at, 'up', 1))))
      WHEN t.draw * (t.to_a + t.to_x) < t.to_x THEN
        named_struct('at', a.at, 'p', a.p + t.to_a / a.at.size, 'done', concat(a.done, array(named_struct('doc', x, 'up', 0))))
      WHEN a.p * a.at.size <= (1 - x.p) * x.size THEN
        named_struct('at', x, 'p', x.p + t.to_x / x.size, 'done', concat(a.done, array(named_struct('doc', a.at, 'up', 0))))
      ELSE
        named_struct('at', a.at, 'p', a.p - t.to_x / a.at.size, 'done', concat(a.done, array(named_struct('doc', x, 'up', 1))))
    END)[0])
"""
_DOC = "struct<size:bigint,draw:bigint,doc_id:bigint,p:double>"
_START = f"named_struct('at', CAST(NULL AS {_DOC}), 'p', 0D, 'done', CAST(array() AS array<struct<doc:{_DOC},up:int>>))"


def _paired(undecided: DataFrame, level: int) -> DataFrame:
    """One level of the tree: per bucket, the decided documents and the one left over."""
    bucket = F.pmod(F.xxhash64("draw", F.lit(level)), F.ceil(F.col("n") / BUCKET))
    return (
        undecided.groupBy("source", "source_size", "target", F.ceil(F.col("n") / BUCKET).alias("n"), bucket.alias("bucket"))
        .agg(F.sort_array(F.collect_list(F.struct("size", "draw", "doc_id", "p")), asc=False).alias("docs"))
        .withColumn("made", F.expr(f"aggregate(docs, {_START}, {_PAIR})"))
        .drop("docs", "bucket")
    )


def taken_words(sized: DataFrame, weights=WEIGHTS, total: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How many words the mix takes of each row of (doc_id, source, size).

    Returns doc_id, size, source_size, target, copies and taken = copies * size,
    one row per input row. Rows without words are taken 0 times. Repeated rows
    are separate documents. An empty table gives an empty result.
    """
    shares = source_targets(sized, weights, total, most)
    times = F.col("target") / F.col("source_size")
    docs = (
        sized.join(shares, sized["source"].eqNullSafe(shares["source"]))
        .drop(shares["source"])
        .withColumn("whole", F.when(F.col("size") > 0, F.floor(times)).otherwise(0))
        .withColumn("p", F.when(F.col("size") > 0, times - F.floor(times)).otherwise(0.0))
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("n", F.col("n_docs"))
    )
    out = ["doc_id", "size", "source_size", "target", "copies"]
    decided = docs.where("p = 0").withColumn("copies", F.col("whole")).select(*out)
    undecided = docs.where("p > 0")
    largest = shares.agg(F.max("n_docs")).first()[0] or 0
    whole = F.floor(F.col("target") / F.col("source_size"))
    for level in range(max(1, math.ceil(math.log(max(largest, 2), BUCKET)) + 1)):
        made = written(_paired(undecided, level), "mixing")
        decided = decided.unionByName(
            made.select("source_size", "target", F.explode("made.done").alias("d")).select(
                "d.doc.doc_id", "d.doc.size", "source_size", "target", (whole + F.col("d.up")).alias("copies")
            )
        )
        undecided = made.select(
            "source", "source_size", "target", "n", "made.at.size", "made.at.draw", "made.at.doc_id", "made.p"
        )
    draw = F.shiftrightunsigned(F.xxhash64("draw", F.lit(-1)), 11) / F.lit(float(1 << 53))
    last = undecided.withColumn("copies", whole + F.when(draw < F.col("p"), 1).otherwise(0)).select(*out)
    return decided.unionByName(last).withColumn("taken", F.col("copies") * F.col("size"))


def sizes(docs: DataFrame) -> DataFrame:
    """Word counts of a documents table, kept as a small table so that texts are read once."""
    return written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row as often as it is taken, columns unchanged.

    Rows that share a doc_id share one decision, the largest of theirs; so do those without one.
    """
    copies = taken_words(sizes(docs), **options).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    taken = rows.join(copies, rows["doc_id"].eqNullSafe(copies["doc_id"])).select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when all sources are mixed to their target weights."""
    mix = taken_words(sizes(read_table(spark, data_dir, "documents")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")
