"""Fill-in-the-middle examples: a text cut in three, with the middle moved to its end.

A model that learns from ``<P>prefix<S>suffix<M>middle`` can later fill gaps.
Cuts fall between units, which are characters or words, so both cuts are asked
for as ranks: "after the 812th unit". An indexable skip list answers that. Its
bottom lane links blocks of bytes, every lane above links ``FANOUT`` links of
the lane below, and each link carries how many units and how many characters it
spans. Going down the lanes and adding up widths reaches any rank exactly, after
a few steps even in very long texts, and tells the cut's place in characters too.

Draws come from a hash of the document's id, so reruns agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fracstat.llm.wordbytes import WHITE_SPACE, pieces, text_bytes
from fracstat.sources.tables import read_table

BLOCK = 64
FANOUT = 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def character_starts(data: np.ndarray) -> np.ndarray:
    """Where a character of UTF-8 text begins."""
    return (data & 0xC0) != 0x80


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where a word begins; white space belongs to the word before it, or to the first one."""
    starts = ~WHITE_SPACE[data]
    starts[1:] &= WHITE_SPACE[data[:-1]]
    if starts.any():
        starts[np.argmax(starts)] = False
    starts[:1] = True
    return starts


UNITS = {"character": character_starts, "word": word_starts}


class SkipList:
    """A text's bytes under express lanes, found by unit rank."""

    def __init__(self, data: np.ndarray, unit: str = "character"):
        self.size = len(data)
        self.characters = character_starts(data)
        self.units = self.characters if unit == "character" else UNITS[unit](data)
        links = np.arange(0, self.size, BLOCK)
        lane = np.stack([np.add.reduceat(flags, links, dtype=np.int64) for flags in (self.units, self.characters)], 1) if self.size else np.zeros((0, 2), np.int64)
        self.lanes = [lane]
        while len(lane) > FANOUT:
            lane = np.add.reduceat(lane, np.arange(0, len(lane), FANOUT), axis=0)
            self.lanes.append(lane)
        self.n_units, self.n_characters = (int(n) for n in lane.sum(0))

    def find(self, rank: int) -> tuple[int, int]:
        """The byte offset after the first ``rank`` units, and the characters before it."""
        if rank >= self.n_units:
            return self.size, self.n_characters
        at, left, characters = 0, rank, 0
        for lane in reversed(self.lanes):
            at *= FANOUT
            while lane[at, 0] <= left:
                left -= int(lane[at, 0])
                characters += int(lane[at, 1])
                at += 1
        first = at * BLOCK
        inside = int(np.flatnonzero(self.units[first : first + BLOCK])[left])
        return first + inside, characters + int(np.count_nonzero(self.characters[first : first + inside]))


def _infilled(doc_id: int | None, data: np.ndarray, unit: str, rate: int, suffix_first: int, seed: int) -> tuple:
    """One row of the result."""
    lanes, text = SkipList(data, unit), data.tobytes()
    draws = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h = [int.from_bytes(draws[i : i + 4]) for i in range(0, 16, 4)]
    if not text or h[2] % 100 >= rate or PREFIX in text or SUFFIX in text or MIDDLE in text:
        return doc_id, lanes.n_units, "plain", None, None, text
    (a, before), (b, within) = (lanes.find(r) for r in sorted(x % (lanes.n_units + 1) for x in h[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < suffix_first:
        return doc_id, lanes.n_units, "spm", before, within - before, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return doc_id, lanes.n_units, "psm", before, within - before, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def _infilled_batches(batches: Iterator[pa.RecordBatch], **options) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in COLUMNS.split(", ")]
    for batch in batches:
        for piece in pieces(batch, "text"):
            data, bounds = text_bytes(piece.column("text"))
            ids = piece.column("doc_id").to_pylist()
            rows = [_infilled(i, data[a:b], **options) for i, a, b in zip(ids, bounds[:-1], bounds[1:], strict=True)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].cast(pa.string())], names)


def fill_in_middle(docs: DataFrame, unit: str = "character", rate: int = 90, suffix_first: int = 20, seed: int = 1) -> DataFrame:
    """One example per row of ``docs`` (doc_id, text).

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars
    (characters) and output. ``rate`` percent of the texts are cut, and of these
    ``suffix_first`` percent have the suffix before the prefix (form ``spm``,
    else ``psm``). The others keep their text: form ``plain``, and null lengths.
    So do texts that are empty or hold a mark themselves, since they couldn't be
    told apart again. Null texts count as empty. Rows with equal ids are cut at
    the same draws; a null id is one more id.
    """
    cut = partial(_infilled_batches, unit=unit, rate=rate, suffix_first=suffix_first, seed=seed)
    return docs.select("doc_id", "text").mapInArrow(cut, COLUMNS)


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join(m.decode() for m in (PREFIX, SUFFIX, MIDDLE)))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's example, as digests of its output and of the text restored from that."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    back = restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )
