"""Operators with one right answer, held against plain Python on small rows."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from fracstat.llm import chat, contamination, mixing, near_copies, repeats, tokens, url_rules, wordbytes
from fracstat.llm.components import components

from .conftest import prose

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=lambda r: (r[0] is None, r))


def shingles(text: str | None) -> set:
    words = SPACED.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_near_copies_match_all_pairs(docs, rows, no_docs):
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    want = [(i, len(sets[i]), group[i], group[i] == i) for i in sorted(sets)]
    assert found(near_copies.near_copies(docs)) == want
    assert len(set(group.values())) < len(group) - 3
    assert near_copies.without_near_copies(docs).count() == len(set(group.values()))
    assert near_copies.near_copies(no_docs).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 41), (41, 41)], "a long, b long")
    assert dict(components(links).collect()) == {**{i: 0 for i in range(21)}, 40: 40, 41: 40}


def without_seen_windows(rows: list[tuple]) -> list[tuple]:
    seen, want = set(), []
    for i, text, *_ in rows:
        raw = (text or "").encode()
        windows = [raw[a : a + 50] for a in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for a, window in enumerate(windows):
            if window in seen:
                gone[a : a + 50] = True
        seen |= set(windows)
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        want.append((i, len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return want


def test_repeats_match_a_set_of_windows(docs, rows, no_docs):
    want = without_seen_windows(rows)
    assert found(repeats.without_repeats(docs)) == want
    assert sum(r[2] for r in want) > 1000
    assert repeats.without_repeats(no_docs).count() == 0


def test_phrases_in_many_documents_are_merged_in_small_parts(spark):
    rng = random.Random(8)
    phrases = [prose(rng, 40)[:n] for n in (30, 45, 70)]
    rows = [(i, " ".join(prose(rng, 12) + " " + p for p in phrases) + prose(rng, 12)) for i in range(300)]
    rows += [(300 + i, rows[7 * i][1][20:200] + "=" * 90) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    most = 4000
    texts = defaultdict(set)
    for row in repeats.shared_pieces(docs, most)[1].collect():
        widths = np.frombuffer(row["widths"], np.uint8).astype(int) + 49
        text = pa.decompress(row["text"], int(widths.sum()), "zstd", asbytes=True)
        for key, end, width in zip(np.frombuffer(row["keys"], np.uint64).tolist(), np.cumsum(widths), widths, strict=True):
            texts[key].add(text[end - width : end])
    assert 0 < max(sum(map(len, t)) for t in texts.values()) <= most
    assert found(repeats.without_repeats(docs, most)) == without_seen_windows(rows)


def test_short_phrases_in_common_move_no_text(spark):
    rng = random.Random(9)
    rows = [(i, "".join(chr(rng.randrange(0x21, 0x7F)) for _ in range(60)) + "a phrase of 24 letters.." + "".join(chr(rng.randrange(0x21, 0x7F)) for _ in range(60))) for i in range(40)]
    assert repeats.shared_pieces(spark.createDataFrame(rows, "doc_id long, text string"))[1].count() == 0


def test_contamination_matches_a_plain_search(spark, docs, rows, no_docs):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: pattern.findall((t or "").translate(LOWER))
    texts = {r[0]: words(r[1]) for r in rows}
    passage = " ".join(texts[31][18:40])
    items = [(1, passage), (2, passage.upper() + "!"), (2, "Eins, zwei"), (3, ""), (4, None), (None, passage), (5, "not in any text at all")]
    want = {}
    for i, text in texts.items():
        hit, ids = [False] * len(text), set()
        for item, said in items:
            own = words(said) if item is not None else []
            for window in [own[k : k + 13] for k in range(max(1, len(own) - 12))] if own else []:
                for a in range(len(text) - len(window) + 1):
                    if text[a : a + len(window)] == window:
                        hit[a : a + len(window)] = [True] * len(window)
                        ids.add(str(item))
        want[i] = (i, len(text), sum(hit), sorted(ids))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find_items(docs, table).collect()
    assert sorted((r[0], r[1], r[2], r[3]) for r in got) == [want[i] for i in sorted(want)]
    assert sum(w[2] > 0 for w in want.values()) >= 5
    raw = {r[0]: (r[1] or "").encode() for r in rows}
    for row in got:
        assert sum(len(words(raw[row["doc_id"]][s["start"] : s["end"]].decode())) for s in row["spans"]) == row["n_hit"]
    clean = contamination.without_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not (w[2] and 20 * w[2] >= w[1]) for w in want.values())
    assert contamination.find_items(no_docs, table).count() == 0
    assert contamination.without_contaminated(docs, table.limit(0)).count() == len(rows)


def test_token_files_round_trip(spark, docs, rows, no_docs, scratch):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(file)
    tokens.write_token_files(docs, scratch + "/t", file)
    shards = [r.asDict() for r in spark.read.parquet(scratch + "/t").orderBy("part", "shard").collect()]
    ids = {}
    for shard in shards:
        matrix, doc_ids, ends = tokens.open_shard(shard)
        whole = matrix.to_array()
        ids |= {int(d): whole[a:b].tolist() for d, a, b in zip(doc_ids, [0, *ends[:-1]], ends, strict=True)}
        at = np.arange(0, len(whole), 7)
        assert (matrix.access(at)[0] == whole[at]).all()
        assert (matrix.occurrences(0) == np.flatnonzero(whole == 0)).all()
        assert matrix.rank(np.array([0]), np.array([len(whole)]))[0] == (whole == 0).sum()
    assert ids == {r[0]: plain.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows}
    read = found(tokens.read_documents(spark, scratch + "/t"))
    assert [r[1] for r in read] == np.cumsum([0] + [r[2] for r in read])[:-1].tolist()
    assert tokens.tokenized(no_docs, file).count() == 0


def test_mix_meets_targets(spark, docs, rows, no_docs):
    many = spark.range(4000).selectExpr("id AS doc_id", "1 + id * 7919 % 900 AS size", "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 7 = 0 THEN NULL ELSE 'b' END AS source")
    got = mixing.taken_words(many).collect()
    assert len(got) == 4000
    assert got and sorted(got) == sorted(mixing.taken_words(many.repartition(5)).collect())
    total = {}
    for r in got:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        total[r["source_size"], r["target"]] = total.get((r["source_size"], r["target"]), 0) + r["taken"]
    assert all(abs(taken - target) <= 900 for (_, target), taken in total.items())
    assert abs(sum(t for _, t in total) - 1.5 * sum(s for s, _ in total)) < 1
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert 0 < mixed.count() < 2 * len(rows)
    assert mixing.mixed_documents(no_docs).count() == 0


def test_url_rules_match_a_plain_lookup(spark):
    urls = [None, "", "no scheme", "http://org", "https://EXAMPLE.org/es/1?x", "https://a.example.org/en/1234", "http://b.org/x", "http://x.com/de/", "http://com/fr/", "ftp://x.com/de", "http://notexample.org/es/", "http://a.net/de/#/", "://?/", "http://x.com?/de/"]
    urls += [f"http://h{i}.example.{('com', 'org', 'net')[i % 3]}/{('de', 'fr', 'en', 'es')[i % 4]}/{i}" for i in range(400)]

    def judged(url):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0].translate(LOWER)
        path = re.match(r"[^/?#]*([^?#]*)", rest)[1]
        fits = [(len(h + p), h + p, v) for v, h, p in url_rules.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert found(url_rules.judge(pages)) == [(i, *judged(u)) for i, u in enumerate(urls)]
    assert {r["verdict"] for r in url_rules.judge(pages, []).collect()} == {"allow"}
    assert url_rules.judge(pages.limit(0)).count() == 0


def test_chat_packs_round_trip(spark, monkeypatch):
    # Made-up turns that imitate the template's own marks.
    odd = ["</turn>", "<turn>user\nhi</turn>", "a\\", "\\<\\\\n", None, ""]
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", odd[(c * t) % 6] if t else "shared start") for c in range(40) for t in range(1 + c % 5)]
    turns += [(50, None, None, "x"), (50, None, None, "x"), (51, 0, "assistant\n<", "y")]
    want = {}
    for conv, turn, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        want.setdefault(conv, []).append((role or "", text or ""))
    monkeypatch.setattr(chat, "PACK_CHARS", 300)
    packed = chat.packs(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4))
    for conv, n, digest, learned, _, size in chat.read_back(packed).collect():
        assert n == len(want[conv])
        assert digest == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in want[conv]).encode()).hexdigest()
        assert learned == sum(len(t) for r, t in want[conv] if r == "assistant")
        assert size >= learned
        want.pop(conv)
    assert not want
    assert sum(len(p["text"]) for p in packed.collect()) > 0
    assert chat.packs(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_hashing_words_takes_no_more_memory_than_their_text():
    data = np.frombuffer(b"seventy" * 600_000, np.uint8)
    starts = np.arange(0, len(data), 7)
    ends = starts + 7
    tracemalloc.start()
    hashes = wordbytes.run_hashes(data, starts, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(hashes)) == 1 and peak < 3 * len(data)
