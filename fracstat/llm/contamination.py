"""Benchmark phrases in training documents, found with an FM-index per shard.

A benchmark item is looked for by every run of 13 words in a row, an item of
fewer words as a whole. Each task cuts its documents into shards and indexes a
shard's words. Words that no item holds can't be part of a match, so they only
separate the runs that are indexed. All phrases are searched at once; what they
cover in a document is merged into spans. Documents aren't shuffled.

Phrases travel to the executors in blocks of bounded size, each searched on its
own, so a benchmark of any size passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fracstat.llm.fmindex import FMIndex
from fracstat.llm.wordbytes import NOT_ALPHANUMERIC, pieces, text_bytes, words
from fracstat.sources.tables import read_table

WINDOW = 13
SHARD_BYTES = 1 << 22
#: Benchmark text that is searched at a time.
BLOCK_BYTES = 1 << 25
#: A document is contaminated when at least one word in so many is part of a match.
ONE_IN = 20

FOUND = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"


class Phrases:
    """The distinct phrases of some benchmark items, by numbered words."""

    def __init__(self, item_ids: list[str], texts: pa.Array):
        data, bounds = text_bytes(texts)
        hashes, _, _, at = words(data, bounds, NOT_ALPHANUMERIC)
        self.words, codes = np.unique(hashes, return_inverse=True)
        self.items = np.array(item_ids, object)
        rows, owner = [], []
        for item, (first, last) in enumerate(zip(at[:-1], at[1:], strict=True)):
            own = codes[first:last] + 1
            if len(own) >= WINDOW:
                rows.append(np.lib.stride_tricks.sliding_window_view(own, WINDOW))
            elif len(own):
                rows.append(np.concatenate((np.zeros(WINDOW - len(own), own.dtype), own))[None])
            owner.append(np.full(len(rows[-1]) if len(own) else 0, item))
        stacked = np.concatenate(rows) if rows else np.zeros((0, WINDOW), np.int64)
        self.phrases, which = np.unique(stacked, axis=0, return_inverse=True)
        self.lengths = (self.phrases > 0).sum(axis=1)
        pairs = np.unique(np.column_stack([which.ravel(), np.concatenate(owner)]), axis=0) if rows else np.zeros((0, 2), np.int64)
        self.owner = pairs[:, 1].astype(np.int64)
        self.owner_from = np.searchsorted(pairs[:, 0], np.arange(len(self.phrases) + 1))
        self.known = np.zeros(1 << 20, bool)
        self.known[self.words >> np.uint64(44)] = True

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, 0 for words that no phrase has."""
        maybe = np.flatnonzero(self.known[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
        same = self.words[place] == hashes[maybe]
        numbers = np.zeros(len(hashes), np.int64)
        numbers[maybe[same]] = place[same] + 1
        return numbers

    def search(self, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matches in a shard: phrase number, first word, and which words are covered."""
        none = np.zeros(0, np.int64)
        covered = np.zeros(len(hashes) + 1, np.int64)
        if not len(self.phrases) or not len(hashes):
            return none, none, covered[:-1] > 0
        numbers = self.number(hashes)
        same_text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        cut = np.flatnonzero(np.concatenate(([True], ((numbers[1:] > 0) != (numbers[:-1] > 0)) | (same_text[1:] != same_text[:-1]), [True])))
        length = np.diff(cut)
        kept = (numbers[cut[:-1]] > 0) & (length >= self.lengths.min())
        start, length = cut[:-1][kept], length[kept]
        if not len(start):
            return none, none, covered[:-1] > 0
        ends = np.cumsum(length + 1)
        word = np.arange(ends[-1]) + np.repeat(start - (ends - length - 1), length + 1)
        text = numbers[np.minimum(word, len(numbers) - 1)]
        text[ends - 1] = 0
        phrase, place = FMIndex(text, len(self.words) + 1).find(self.phrases, self.lengths)
        first = word[place]
        np.add.at(covered, first, 1)
        np.add.at(covered, first + self.lengths[phrase], -1)
        return phrase, first, np.cumsum(covered)[:-1] > 0

    def items_of(self, phrase: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs of some matches."""
        pairs = np.unique(np.column_stack([text, phrase]), axis=0)
        count = self.owner_from[pairs[:, 1] + 1] - self.owner_from[pairs[:, 1]]
        which = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.owner_from[pairs[:, 1]], count)
        return np.unique(np.column_stack([np.repeat(pairs[:, 0], count), self.owner[which]]), axis=0)


def _matches(blocks: list, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Per shard: its rows, their numbers of words and of covered words, item ids and spans."""
    for batch in batches:
        for piece in pieces(batch, "text", SHARD_BYTES):
            data, bounds = text_bytes(piece.column("text"))
            hashes, starts, ends, at = words(data, bounds, NOT_ALPHANUMERIC)
            hit = np.zeros(len(hashes), bool)
            items: dict[int, set] = {}
            for block in blocks:
                phrases = block.value
                phrase, first, covered = phrases.search(hashes, at)
                hit |= covered
                if len(phrase):
                    for doc, item in phrases.items_of(phrase, np.searchsorted(at, first, "right") - 1):
                        items.setdefault(int(doc), set()).add(phrases.items[item])
            hits = np.concatenate(([0], np.cumsum(hit)))
            spans = {i: _spans(hit[at[i] : at[i + 1]], starts[at[i] : at[i + 1]] - bounds[i], ends[at[i] : at[i + 1]] - bounds[i]) for i in items}
            yield piece, np.diff(at), hits[at[1:]] - hits[at[:-1]], items, spans


def _spans(hit: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Merged runs of covered words as byte ranges of their text."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(edge[::2], edge[1::2], strict=True)]


def _blocks(items: DataFrame) -> list:
    """The items' phrases in broadcast blocks of bounded size."""
    stated = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    size = stated.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // BLOCK_BYTES)
    blocks = []
    for k in range(n_blocks):
        part = stated.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).toArrow()
        phrases = Phrases(part.column("item_id").to_pylist(), part.column("text").combine_chunks())
        blocks.append(items.sparkSession.sparkContext.broadcast(phrases))
    return blocks


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where benchmark ``items`` (item_id, text) occur in ``docs`` (doc_id, text).

    Returns per row of ``docs``: doc_id, n_words, n_hit (words inside a match),
    items (ids of the items that occur, sorted as strings) and spans (merged
    byte ranges of the text to remove). Null and empty texts have no words.
    Items without words or without an id never occur; repeated ids count once.
    """
    blocks = _blocks(items)
    ids = pa.list_(pa.string())
    ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, n_words, n_hit, found, spans in _matches(blocks, batches):
            rows = range(piece.num_rows)
            lists = [pa.array([sorted(found.get(i, ())) for i in rows], ids), pa.array([spans.get(i, []) for i in rows], ranges)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(n_words), pa.array(n_hit), *lists], ["doc_id", "n_words", "n_hit", "items", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, FOUND)


def is_contaminated(n_hit, n_words):
    """Whether covered words make up enough of a text; for columns and arrays alike."""
    return (n_hit > 0) & (ONE_IN * n_hit >= n_words)


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, unchanged; judged in one pass without a shuffle."""
    blocks = _blocks(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, n_words, n_hit, _, _ in _matches(blocks, batches):
            yield piece.filter(pa.array(~is_contaminated(n_hit, n_words)))

    return docs.mapInArrow(run, docs.schema)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in every document, with a digest of their ids."""
    found = find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "spans",
    )
