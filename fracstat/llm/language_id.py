"""Language identification in two steps: family first, then the language within it.

A text is the histogram of its letter trigrams (UTF-8 bytes, lower-cased
ASCII) over hashed buckets, square-rooted and scaled to length one. Families
are not given but found: languages whose average histograms are most alike are
joined until about the square root of their number is left. One-versus-one
linear support vector machines choose the family, and others, trained only on
its languages, choose among those.

The model learns from a bounded sample of labelled rows, spread evenly over the
languages; every text is then judged whole, in one pass without a shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fracstat.llm.wordbytes import LOWER, pieces, text_bytes
from fracstat.sources.tables import read_table

BUCKETS = 4096
#: About as many labelled rows are fitted in all, the same number for each language.
SAMPLE = 3000
UNKNOWN = "und"


def is_held_out(doc_id: Column) -> Column:
    """The third of all documents that models never learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def trigram_histograms(column: pa.Array) -> np.ndarray:
    """One row of ``BUCKETS`` scaled trigram counts for each text."""
    data, bounds = text_bytes(column)
    n = len(bounds) - 1
    letters = LOWER[data].astype(np.uint32)
    letters[(letters < 97) | ((letters > 122) & (letters < 128))] = 32
    counts = np.zeros((n, BUCKETS), np.float32)
    if len(letters) > 2:
        code = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
        bucket = ((code * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
        text = np.repeat(np.arange(n), np.diff(bounds))
        whole = (text[:-2] == text[2:]) & (code != 0x202020)
        counts = np.bincount((text[:-2] * BUCKETS + bucket)[whole], minlength=n * BUCKETS).reshape(n, BUCKETS).astype(np.float32)
    np.sqrt(counts, out=counts)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    data, bounds = text_bytes(column)
    ascii_letter = np.concatenate(([0], np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122))))
    found = ascii_letter[bounds[1:]] > ascii_letter[bounds[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, column[i].as_py() or ""))
    return found


def fit_margin(x: np.ndarray, y: np.ndarray, weight: float = 1e-4, turns: int = 150) -> np.ndarray:
    """Weights and bias of a linear support vector machine (squared hinge loss) for y = +1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for turn in range(turns):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead + 0.25 * (x.T @ (2 * share * slack * y) - weight * ahead)
        ahead = step + turn / (turn + 3) * (step - w)
        w = step
    return w


@dataclass
class Chooser:
    """One-versus-one machines over a few labels; the label with most wins is chosen, ties by margin."""

    labels: list
    machines: dict

    @classmethod
    def fit(cls, x: np.ndarray, of: np.ndarray, labels: list) -> Chooser:
        machines = {}
        for a, b in itertools.combinations(range(len(labels)), 2):
            rows = (of == a) | (of == b)
            machines[a, b] = fit_margin(x[rows], np.where(of[rows] == a, 1, -1).astype(np.float32))
        return cls(labels, machines)

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each row's label and how sure the choice is (0 to 1)."""
        wins = np.zeros((len(x), len(self.labels)), np.float32)
        least = np.full((len(x), len(self.labels)), 9, np.float32)
        for (a, b), w in self.machines.items():
            margin = x @ w[:-1] + w[-1]
            for side, m in ((a, margin), (b, -margin)):
                wins[:, side] += (m > 0) + 0.01 * np.tanh(m)
                np.minimum(least[:, side], m, out=least[:, side])
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * least[np.arange(len(x)), best]))


@dataclass
class LanguageModel:
    """Predicts one of the languages it has learned."""

    families: Chooser
    languages: list[Chooser]

    @classmethod
    def fit(cls, x: np.ndarray, labels: list[str]) -> LanguageModel | None:
        """From histograms and their labels; None without rows."""
        names = sorted(set(labels))
        if not names:
            return None
        of = np.searchsorted(np.array(names), np.array(labels))
        centres = np.stack([x[of == i].mean(axis=0) for i in range(len(names))])
        centres -= centres.mean(axis=0)
        groups = [[i] for i in range(len(names))]
        alike = lambda p: float(np.mean([centres[i] @ centres[j] for i in p[0] for j in p[1]]))
        while len(groups) ** 2 > len(names) and len(groups) > 1 and len(names) > 2:
            a, b = max(itertools.combinations(groups, 2), key=alike)
            groups = [g for g in groups if g not in (a, b)] + [a + b]
        family = np.array([next(k for k, g in enumerate(groups) if i in g) for i in range(len(names))])
        inside = []
        for group in groups:
            rows = np.isin(of, group)
            inside.append(Chooser.fit(x[rows], np.searchsorted(np.sort(group), of[rows]), [names[i] for i in sorted(group)]))
        return cls(Chooser.fit(x, family[of], groups), inside)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self.families.choose(x)
        names = np.empty(len(x), object)
        for k, chooser in enumerate(self.languages):
            rows = np.flatnonzero(family == k)
            if len(rows):
                best, how_sure = chooser.choose(x[rows])
                names[rows] = np.array(chooser.labels, object)[best]
                sure[rows] = sure[rows] * how_sure
        return names, sure.astype(np.float64)


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from the ``text`` and ``lang`` of documents that aren't held out.

    Languages share the sample evenly; rows are drawn by a hash of their id.
    """
    labelled = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null").where(~is_held_out(F.col("doc_id")))
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return None
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, sample / len(counts) / n))) for k, n in counts.items()])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < share * (1 << 20))

    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows = [row.tobytes() for row in trigram_histograms(piece.column("text")).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([piece.column("lang"), pa.array(rows, pa.binary())], ["lang", "x"])

    rows = sorted(map(tuple, drawn.select("text", "lang").mapInArrow(histograms, "lang string, x binary").collect()))
    x = np.stack([np.frombuffer(r[1], np.float16).astype(np.float32) for r in rows])
    return LanguageModel.fit(x, [r[0] for r in rows])


def predictions(model: LanguageModel | None) -> Callable:
    """A pass over Arrow batches that names each text's language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                names, sure = np.full(piece.num_rows, UNKNOWN, object), np.zeros(piece.num_rows)
                rows = np.flatnonzero(has_letter(piece.column("text")))
                if model and len(rows):
                    names[rows], sure[rows] = model.predict(trigram_histograms(piece.column("text").take(pa.array(rows))))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(names, pa.string()), pa.array(sure)], ["doc_id", "lang_pred", "score"])

    return run


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text when there was nothing to learn from. Repeated rows stay.
    """
    return docs.select("doc_id", "text").mapInArrow(predictions(model), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    return identify(docs, fit_languages(docs)).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
