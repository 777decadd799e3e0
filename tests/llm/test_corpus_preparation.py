"""Filter audit, fill-in-the-middle examples and resharding against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from fracstat.llm import filter_audit, infill, mixing, near_copies, resharding

LABELS = [(i, i % 2, i % 3 % 2) for i in range(0, 60, 2)] + [(4, 1, 1), (None, 1, 1)]


def failed_filters(rows: list[tuple]) -> list[tuple]:
    """(part, letters of failed filters, good, toxic) of every row."""
    first, marks = {}, {}
    for i, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    for i, good, toxic in LABELS:
        marks[i] = tuple(map(max, marks.get(i, (0, 0)), (good, toxic)))
    found = []
    for i, text, _, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i,
        }
        found.append((source or "", {k for k, v in fails.items() if v}, *marks.get(i, (0, 0))))
    return found


def test_filter_audit_matches_running_every_order(spark, docs, rows, no_docs):
    want, removals = {}, Counter()
    fails = failed_filters(rows)
    for part in {f[0] for f in fails}:
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in fails if f[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                again = sum(f[0] == part and letter in f[1] for f in fails) - len(gone)
                only = sum(f[:2] == (part, {letter}) for f in fails)
                left = [f for f in left if letter not in f[1]]
                removals[part, letter] += len(gone)
                want[part, order, step] = [len(left), len(gone), again, only, sum(f[2] for f in gone), sum(f[3] for f in gone)]
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    failed = filter_audit.failures(docs, labels)
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.interactions(failed, "ABCDE").collect()}
    assert got == {k: [*v, removals[k[0], k[1][k[2] - 1]]] for k, v in want.items()}
    assert filter_audit.interactions(filter_audit.failures(no_docs, labels), "ABCDE").count() == 0


def test_distinct_words_survive_equal_keys(monkeypatch):
    """With all keys alike, only comparing the words themselves tells them apart."""
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["a", "b", "ab", "x" * 16, "x" * 17, "x" * 16 + "y", "é" * 9]) for _ in range(40)) for _ in range(6)] + ["", " "]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    bounds = np.cumsum([0, *(len(t.encode()) for t in texts)])
    monkeypatch.setattr(filter_audit, "mixed", lambda h: h & np.uint64(0))
    monkeypatch.setattr(filter_audit.zlib, "crc32", lambda _: 0)
    assert filter_audit.text_measures(data, bounds)[1].tolist() == [len(set(t.split())) for t in texts]


@pytest.mark.parametrize("unit,pattern", [("character", r"(?s)."), ("word", r"\s*\S+\s*|\s+")])
def test_skip_list_finds_every_rank(unit, pattern):
    rng = random.Random(3)
    for n in (0, 1, 63, 64, 65, 5000, 70000):
        text = "".join(rng.choice("aé中😀 \n") for _ in range(n))
        ends = [0, *(m.end() for m in re.finditer(pattern, text))]
        lanes = infill.SkipList(np.frombuffer(text.encode(), np.uint8), unit)
        assert (lanes.n_units, lanes.n_characters) == (len(ends) - 1, n)
        for rank in {0, 1, len(ends) // 2, len(ends) - 1, *(rng.randrange(len(ends)) for _ in range(20))} & set(range(len(ends))):
            assert lanes.find(rank) == (len(text[: ends[rank]].encode()), ends[rank])


@pytest.mark.parametrize("unit", ["character", "word"])
def test_infilled_texts_come_back(spark, docs, rows, no_docs, unit):
    marked = spark.createDataFrame([(None, "a < b"), (500, "a <M> mark"), (501, "<S<P"), (501, "<S<P")], "doc_id long, text string")
    table = docs.select("doc_id", "text").unionByName(marked)
    made = infill.fill_in_middle(table, unit, rate=95)
    found = made.select("*", infill.restored(made.output, made.form).alias("text")).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r.doc_id, r.text or "") for r in table.collect())
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        if r.form == "plain":
            assert r.output == r.text and r.prefix_chars is None and r.middle_chars is None
        else:
            assert r.output.endswith("<M>" + r.text[r.prefix_chars :][: r.middle_chars])
            assert "<P>" + r.text[: r.prefix_chars] + ("<M>" if r.form == "spm" else "<S>") in r.output
    assert next(r for r in found if r.doc_id == 500).form == "plain"
    assert infill.fill_in_middle(no_docs).count() == 0


def test_transfers_move_only_what_is_above_its_share():
    rng = random.Random(5)
    for _ in range(50):
        n = rng.randrange(1, 9)
        held = {i: rng.randrange(1000) for i in range(-1, rng.randrange(1, 12))}
        room = resharding.even_room(sum(held.values()), [rng.choice([0, 0, 400]) for _ in range(n)])
        found = resharding.transfers(held, room)
        assert {i: sum(t.values()) for i, t in found.items()} == held
        got = [sum(t.get(j, 0) for t in found.values()) for j in range(n)]
        assert all(a <= b for a, b in zip(got, room, strict=True))
        stay = sum(t.get(i, 0) for i, t in found.items())
        assert stay == sum(min(held.get(j, 0), room[j]) for j in range(n))


def placed(table) -> dict:
    found = defaultdict(list)
    for r in table.collect():
        found[r.shard].append(r)
    return found


def test_reshard_evens_out_and_leaves_even_shards_alone(spark, docs, no_docs):
    rng = random.Random(6)
    short = [(i, "x" * rng.randrange(300), "a", i % 3 or None, None) for i in range(400)] + [(None, None, "a", 0, None), (3, "x", "a", 0, None)]
    table = spark.createDataFrame(short, "doc_id long, text string, block string, shard int, slot long")
    first = resharding.reshard(table, 5)
    shards = placed(first)
    sizes = {j: sum(len(r.text or "") + 16 for r in found) for j, found in shards.items()}
    assert first.columns == table.columns and set(shards) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) < 60
    assert all(sorted(r.slot for r in found) == list(range(len(found))) for found in shards.values())
    assert Counter((r.doc_id, r.text) for f in shards.values() for r in f) == Counter(r[:2] for r in short)

    same = resharding.reshard(first, 5)
    assert placed(same) == shards and set(same.inputFiles()) == set(first.inputFiles())
    grown = placed(resharding.reshard(first, 6))
    was = {(r.doc_id, r.text): r.shard for f in shards.values() for r in f}
    moved = [r for f in grown.values() for r in f if r.shard != was[r.doc_id, r.text]]
    assert {r.shard for r in moved} == {5} and len(grown) == 6

    odd = docs.selectExpr("*", "null as shard", "null as slot").selectExpr("doc_id", "text", "source hash", "cast(shard as int) shard", "cast(slot as long) slot")
    assert resharding.reshard(odd, 4).count() == docs.count()
    assert resharding.reshard(odd.limit(0), 4).count() == 0


def test_pipeline_filters_take_clashing_columns_and_null_ids(spark, rows):
    """Columns named like those that the filters use inside, and rows without an id."""
    clashing = ["copies", "_copy", "row", "size", "leader", "component", "kept", "band"]
    table = spark.createDataFrame([(*r[:2], r[3], *clashing) for r in [*rows, (None, "one more text", None, "a")]], ["doc_id", "text", "source", *clashing])
    kept = near_copies.without_near_copies(table)
    mixed = mixing.mixed_documents(table, total=2.0)
    assert kept.columns == mixed.columns == table.columns
    assert kept.where("doc_id IS NULL").count() == 1 and mixed.where("doc_id IS NULL").count() == 2
    assert {tuple(r)[3:] for r in mixed.collect()} == {tuple(clashing)}


def test_a_crowd_below_the_threshold_keeps_its_few_links(spark):
    """All pairs of a crowd are nearly alike, and a handful of them are linked."""
    rng = random.Random(12)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(150):
        words = list(base)
        for at in rng.sample(range(300), 11):
            words[at] = f"own{i}-{at}"
        texts.append(words)
    texts += [[*texts[i][:-2], "end"] for i in range(0, 20, 5)]
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(sets)))

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                first, last = sorted((root(i), root(j)))
                group[last] = first
    found = near_copies.near_copies(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: root(i) for i in range(len(sets))}
    assert 4 <= sum(root(i) != i for i in range(len(sets))) < 100
