"""Which quality filter removes what, for every order in which filters can run.

Filters overlap: what the first one removes, a later one would often have
removed too. The audit measures every text once, counts how many documents fail
which set of filters, and works out each order from those counts.

Texts are measured by a transducer over their UTF-8 bytes, given as two tables:
the state after a byte (in a word or not) and what a byte emits in a state (a
word's start or end, a character, a capital, a symbol). As a byte alone decides
the next state, whole arrays of bytes run through the tables at once. The spans
of words go into a hash table of open addresses, where a span counts as known
only if its bytes equal those of the one stored there.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fracstat.llm.store import written
from fracstat.llm.wordbytes import mixed, pieces, text_bytes
from fracstat.sources.tables import read_table

# What a document must not be, by letter; the last filter drops later copies of a text.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_characters",
    "D": "n_symbols > 0",
}
COPIES = "E"

BEGIN, END, CHARACTER, CAPITAL, SYMBOL = 1, 2, 4, 8, 16
STATE = np.ones(256, np.uint8)
STATE[[0x20, *range(0x09, 0x0E)]] = 0
_byte = np.arange(256)
_counted = (
    CHARACTER * ((_byte & 0xC0) != 0x80) + CAPITAL * ((_byte >= ord("A")) & (_byte <= ord("Z"))) + SYMBOL * np.isin(_byte, list(b"#$%&*|"))
)
# Rows: the state before the byte.
EMITTED = np.stack([_counted + BEGIN * STATE, _counted + END * (1 - STATE)]).astype(np.uint8)
# Keeps the first n bytes of a little-endian number.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

MEASURES = ("n_words", "n_distinct", "n_capitals", "n_characters", "n_symbols")


def transduced(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What every byte emits, and the start and end of every word; each text starts between words."""
    after = STATE[data]
    before = np.zeros(len(data), np.uint8)
    before[1:] = after[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = 0
    emitted = EMITTED.ravel()[before.astype(np.uint16) << 8 | data]
    closed = np.zeros(len(data) + 1, bool)
    closed[:-1] = emitted & END
    last = bounds[1:][bounds[1:] > 0]
    closed[last] |= after[last - 1] == 1
    return emitted, np.flatnonzero(emitted & BEGIN), np.flatnonzero(closed)


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """How many different words each text has; ``text`` numbers every word's text."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    at = np.ndarray(len(data) + 9, np.uint64, padded, 0, (1,))
    size = ends - starts
    head = at[starts] & FIRST_BYTES[np.minimum(size, 8)]
    tail = at[starts + np.minimum(size, 8)] & FIRST_BYTES[np.clip(size - 8, 0, 8)]
    raw = data.tobytes()
    key = mixed(head + mixed(tail + mixed(text.astype(np.uint64) << np.uint64(32) | size.astype(np.uint64))))
    long = np.flatnonzero(size > 16)
    key[long] ^= np.fromiter((zlib.crc32(raw[a:b]) for a, b in zip(starts[long], ends[long], strict=True)), np.uint64, len(long))

    table = np.full(1 << (2 * len(starts)).bit_length(), -1, np.int64)
    waiting = np.arange(len(starts))
    slot = (key & np.uint64(len(table) - 1)).astype(np.int64)
    while len(waiting):
        free = table[slot] < 0
        table[slot[free]] = waiting[free]
        holder = table[slot]
        same = (head[holder] == head[waiting]) & (tail[holder] == tail[waiting]) & (size[holder] == size[waiting]) & (text[holder] == text[waiting])
        for i in np.flatnonzero(same & (size[waiting] > 16) & (holder != waiting)):
            a, b = holder[i], waiting[i]
            same[i] = raw[starts[a] : ends[a]] == raw[starts[b] : ends[b]]
        waiting, slot = waiting[~same], (slot[~same] + 1) & (len(table) - 1)
    return np.bincount(text[table[table >= 0]], minlength=n_texts)


def text_measures(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The columns ``MEASURES`` for the texts between ``bounds``."""
    n = len(bounds) - 1
    emitted, starts, ends = transduced(data, bounds)
    of_text = np.searchsorted(starts, bounds)
    text = np.repeat(np.arange(n), np.diff(of_text))
    filled = np.flatnonzero(np.diff(bounds))

    def total(flag: int) -> np.ndarray:
        found = np.zeros(n, np.int64)
        if len(filled):
            found[filled] = np.add.reduceat((emitted & flag) != 0, bounds[filled], dtype=np.int64)
        return found

    return [np.diff(of_text), distinct_words(data, starts, ends, text, n), total(CAPITAL), total(CHARACTER), total(SYMBOL)]


def _measured_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            data, bounds = text_bytes(piece.column("text"))
            digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [piece.column("doc_id"), piece.column("part"), pa.array(digests, pa.binary()), *map(pa.array, text_measures(data, bounds))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "digest", *MEASURES])


def measured(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, part (its source, '' for null), digest of its text, and ``MEASURES``.

    Null texts count as empty.
    """
    schema = "doc_id long, part string, digest binary, " + ", ".join(f"{m} long" for m in MEASURES)
    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(_measured_batches, schema)


def failures(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS, copies: str = COPIES) -> DataFrame:
    """How many documents of a part fail which set of filters.

    Returns part, failed (one bit per filter, ``copies`` last), n, good and
    toxic. Copies fail all filters but the last together, so each group of
    copies is counted per part first, and then its document with the smallest
    id is taken out of those that fail as copies. No group meets in one task.
    Of rows that share the smallest id one counts as the first; null ids come last.
    """
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(0) for i, condition in enumerate(filters.values())]
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        *[F.max((F.col(c) == 1).cast("long")).alias(kind) for c, kind in (("quality", "good"), ("toxic", "toxic"))]
    )
    one = measured(docs).select("doc_id", "part", "digest", sum(bits, F.lit(0)).cast("int").alias("failed"))
    one = one.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "good", "toxic")).alias("first")
    sums = [F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    groups = written(one.groupBy("digest", "part", "failed").agg(*sums, first), "filter-audit")

    copy_bit = F.lit(1 << len(filters))
    firsts = groups.groupBy("digest").agg(F.min(F.struct("first", "part", "failed")).alias("d")).select("d.*")
    counted = ["part", "failed", "n", "good", "toxic"]
    kept = firsts.select("part", "failed", F.lit(1).alias("n"), "first.good", "first.toxic")
    not_copies = kept.select("part", F.col("failed").bitwiseOR(copy_bit).alias("failed"), *[(-F.col(c)).alias(c) for c in counted[2:]])
    every = groups.select("part", F.col("failed").bitwiseOR(copy_bit).alias("failed"), "n", "good", "toxic")
    return every.unionByName(kept).unionByName(not_copies).groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in counted[2:]])


def interactions(failed: DataFrame, letters: str) -> DataFrame:
    """Every order of the filters, step by step, from the table of :func:`failures`.

    Returns part, filter_order, step and document counts: kept after the step,
    removed by it, redundant (failing its filter but gone before), unique_fails
    (failing no other filter), good_lost and toxic_lost (removed and labelled so)
    and shapley (removed by its filter, summed over all orders). A document that
    fails k filters is removed by each of them in one k-th of the orders. A part
    has at most 2^filters rows, which are kept together while its orders are run.
    """
    steps = []
    orders = ["".join(order) for order in permutations(letters)]
    for order in orders:
        bits = [1 << letters.index(c) for c in order]
        steps += [{"filter_order": order, "step": i + 1, "own": bits[i], "gone": sum(bits[:i])} for i in range(len(order))]
    cells = failed.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    form = "array<struct<filter_order:string,step:int,own:int,gone:int>>"
    run = cells.select("part", "cells", F.inline(F.from_json(F.lit(json.dumps(steps)), form)))

    def total(condition: str, value: str = "c.n") -> Column:
        return F.expr(f"aggregate(cells, 0L, (s, c) -> s + IF({condition}, {value}, 0L))")

    removed = "c.failed & own != 0 AND c.failed & gone = 0"
    return run.select(
        "part", "filter_order", "step",
        total("c.failed & (own | gone) = 0").alias("kept"),
        total(removed).alias("removed"),
        total("c.failed & own != 0 AND c.failed & gone != 0").alias("redundant"),
        total("c.failed = own").alias("unique_fails"),
        total(removed, "c.good").alias("good_lost"),
        total(removed, "c.toxic").alias("toxic_lost"),
        total("c.failed & own != 0", f"c.n * {len(orders)} div bit_count(c.failed)").alias("shapley"),
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all five filters over the documents of every source."""
    failed = failures(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return interactions(failed, "".join(FILTERS) + COPIES)
