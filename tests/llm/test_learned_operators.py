"""Operators judged by accuracy on rows that they didn't learn from, and by recall."""

from __future__ import annotations

import random

import numpy as np
from fracstat.llm import language_id, neighbours
from pyspark.sql import functions as F

from .conftest import SCHEMA, prose

TONGUES = {"aa": "ka to mi re su", "ab": "ka to mi lu go", "ba": "schen ich ung der", "bb": "schen ich ung est"}


def _corpus(spark, n: int):
    """Invented languages; 'grubak' and 'grubon' mark toxic texts."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(n):
        lang = list(TONGUES)[i % 4]
        words = prose(rng, rng.randrange(20, 80), TONGUES[lang]).split()
        if i % 5 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["grubak", "grubon", "Grubak,"])
        rows.append((i, " ".join(words), lang, "s", None, None))
        labels.append((i, int(i % 5 == 0) if i % 11 else None))
    rows += [(n, None, None, None, None, None), (n + 1, "", "aa", None, None, None), (n + 2, "123 !?", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_languages_of_held_out_texts(spark):
    docs, _ = _corpus(spark, 1200)
    got = language_id.identify(docs, language_id.fit_languages(docs)).join(docs.select("doc_id", "lang", "text"), "doc_id")
    held = got.where(language_id.is_held_out(F.col("doc_id")) & (F.length("text") > 20)).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.95
    odd = got.where("text IS NULL OR length(text) < 20").collect()
    assert len(odd) == 3
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in odd)
    assert all(0 <= r["score"] <= 1 for r in held)
    assert {r["lang_pred"] for r in language_id.identify(docs, language_id.fit_languages(docs.limit(0))).collect()} == {"und"}


def test_neighbours_match_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 500)
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.standard_normal(12).astype(np.float32)]) for i in range(1500)]
    vectors += [(2000 + i, vectors[0][1]) for i in range(60)]  # one vector many times
    odd = [(3000, None), (3020, [0.0] * 12), (3040, [None] + [1.0] * 11), (3060, [float("nan")] * 12), (3080, [float("inf")] * 12), (3100, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = {}
    for query, rank, vec, score in sorted(map(tuple, neighbours.nearest(table, table.where("vec_id % 20 = 0"), 20).collect())):
        got.setdefault(query, []).append((rank, vec, score))
    ids, points = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], np.float64)
    assert set(got) == {i for i, _ in vectors if i % 20 == 0}
    hits = 0
    for query, rows in got.items():
        scores = points @ points[np.flatnonzero(ids == query)[0]]
        best = [int(ids[k]) for k in np.lexsort((ids, -scores)) if ids[k] != query][:20]
        assert [r[0] for r in rows] == list(range(1, 21))
        hits += len(set(best) & {r[1] for r in rows})
        assert all(abs(scores[ids == v][0] - s) < 1e-9 for _, v, s in rows)
    assert hits / (20 * len(got)) > 0.95
    few = table.where("vec_id < 3")
    assert neighbours.nearest(few, few.where("vec_id = 0")).count() == 2
    assert neighbours.nearest(table.limit(0), table).count() == 0
