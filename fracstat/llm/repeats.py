"""Passages that repeat across documents, found by merging sorted suffixes.

Every byte inside a 50-byte string that also starts in a document with a smaller
id is removed. Sorting all suffixes of a corpus in one place is out of the
question, so the work is cut into pieces that can't miss a repeat:

1. Each 50-byte window has a key, the smallest hash among its 32-byte strings.
   Equal windows have equal keys. Consecutive windows with one key form a piece.
   Documents are stored in chunks. Each chunk sends its distinct keys to the
   buckets they hash to and learns which of them other documents have too.
   Shorter strings would give fewer keys, but the larger a corpus, the more of
   them stand in it by chance, and their pieces would all have to be merged.
   A phrase shorter than 50 bytes that stands in many documents gives one key to
   many different pieces. Windows with such a crowded key get a new one, from all
   their 50 bytes.
2. Pieces with such keys go to their key's bucket, equal ones of a chunk once,
   with the smallest id that holds them.
3. In a bucket, equal pieces are folded again. Where one key has different
   pieces, the suffixes of shards of them are sorted, and the sorted shards are
   merged. Their interleaving is refined
   some characters at a time, only where it is still undecided, until it is
   sorted by 50 characters. Rows whose common prefix is that long form an
   interval, and the smallest id in it is the first document to hold the string.
4. Every chunk gets back a few bits for each of its pieces and removes what they
   cover.

Texts are written once and never shuffled whole: chunks are bucketed by their
number, so only keys, pieces and answers move.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fracstat.llm.store import written
from fracstat.llm.wordbytes import BACK, EXACT_VALUES, STEP, mixed, pieces, power, run_hashes, text_bytes
from fracstat.session import job_dir
from fracstat.sources.tables import read_table

LENGTH, GRAMS = 50, (32, 50)
CHUNK_BYTES = 1 << 22
# Text is hashed in blocks whose numbers fit into a processor's cache.
BLOCK_BYTES = 1 << 16
BUCKET_BYTES = 1 << 24
MERGE_BYTES, SHARDS = 1 << 19, 2
PIECE_WINDOWS = 32
KEY_BYTES = 1 << 21

CHUNK = "chunk long, doc_ids binary, bounds binary, text binary, size int"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for piece in pieces(batch, "text", CHUNK_BYTES):
            data, bounds = text_bytes(piece.column("text"))
            ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
            packed = pa.compress(data.tobytes(), "zstd", asbytes=True)
            values = (number, ids.astype("<i8").tobytes(), bounds.astype("<i8").tobytes(), packed, len(data))
            types = (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], ["chunk", "doc_ids", "bounds", "text", "size"])
            number += 1


def _window_keys(data: np.ndarray, gram: int) -> np.ndarray:
    """For each 50-byte window, the smallest hash among its strings of ``gram`` bytes."""
    keys = np.empty(max(0, len(data) - LENGTH + 1), np.uint64)
    for first in range(0, len(keys), BLOCK_BYTES):
        block = data[first : first + BLOCK_BYTES + LENGTH - 1]
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(EXACT_VALUES[block] * power(STEP, len(block)), out=total[1:])
        least = mixed((total[gram:] - total[:-gram]) * power(BACK, len(block))[: len(block) - gram + 1])
        width, step = LENGTH - gram + 1, 1
        while 2 * step <= width:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        keys[first : first + BLOCK_BYTES] = np.minimum(least[: len(least) - (width - step)], least[width - step :])
    return keys


def _contents(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``data``; starts ascend."""
    cuts = np.unique(np.searchsorted(start, np.arange(BLOCK_BYTES, len(data), BLOCK_BYTES)))
    parts = [(a, z) for a, z in zip(np.split(start, cuts), np.split(end, cuts), strict=True) if len(a)]
    return np.concatenate([np.zeros(0, np.uint64)] + [run_hashes(data[a[0] : z.max()], a - a[0], z - a[0]) for a, z in parts])


class Chunk:
    """A chunk's texts and their pieces."""

    def __init__(self, row: dict):
        self.number = row["chunk"]
        self.doc_ids, self.bounds = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["bounds"], "<i8")
        self.data = np.frombuffer(pa.decompress(row["text"], row["size"], "zstd", asbytes=True), np.uint8) if row["size"] else np.zeros(0, np.uint8)
        self.settled = []
        size = np.diff(self.bounds)
        self._cut(GRAMS[0], self.bounds[:-1][size >= LENGTH], self.bounds[1:][size >= LENGTH] - LENGTH + 1)

    def _cut(self, gram: int, first: np.ndarray, last: np.ndarray) -> None:
        """Pieces are runs of at most 32 windows with one key; windows come in stretches within a document."""
        size = last - first
        whole = 2 * (size + LENGTH).sum() > len(self.data)
        # Few stretches are laid end to end, so that only they are hashed.
        shift = np.zeros(len(first), np.int64) if whole else first - np.cumsum(size + LENGTH - 1) + size + LENGTH - 1
        keys = _window_keys(self.data if whole else _texts(self.data, first, size + LENGTH - 1), gram)
        new = np.ones(len(keys), bool)
        np.not_equal(keys[1:], keys[:-1], out=new[1:])
        edge = np.zeros(len(keys) + 1, bool)
        edge[first - shift] = edge[last - shift] = True
        at = np.append(np.flatnonzero(new | edge[:-1]), len(keys))
        stretch = np.searchsorted(first - shift, at[:-1], "right") - 1
        kept = (stretch >= 0) & (at[:-1] < (last - shift)[stretch]) if len(first) else np.zeros(len(at) - 1, bool)
        start, end, stretch = at[:-1][kept], at[1:][kept], stretch[kept]
        parts = -(-(end - start) // PIECE_WINDOWS)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, end, stretch = np.repeat(start, parts) + PIECE_WINDOWS * within, np.repeat(end, parts), np.repeat(stretch, parts)
        # Smallest hashes are small; mixed again, they spread evenly over the buckets.
        self.key = mixed(keys[start])
        self.start = start + shift[stretch]
        self.end = np.minimum(start + PIECE_WINDOWS, end) + shift[stretch]
        self.doc = np.searchsorted(self.bounds, self.start, "right") - 1
        self.keys, self.key_of = np.unique(self.key, return_inverse=True)

    def settle(self, answers: list[dict], buckets: int, longer: int) -> None:
        """Keep pieces whose key other documents have; cut those with crowded keys anew, by longer strings."""
        at = _bucket_bounds(self.keys, buckets)
        shared, crowded = np.zeros((2, len(self.keys)), bool)
        for answer in answers:
            x, y = at[answer["bucket"]], at[answer["bucket"] + 1]
            shared[x:y], crowded[x:y] = np.unpackbits(np.frombuffer(answer["bits"], np.uint8).reshape(2, -1), axis=1, count=y - x)
        again = crowded[self.key_of]
        kept = shared[self.key_of] & ~again
        self.settled.append([a[kept] for a in (self.start, self.end, self.key, self.doc)])
        first, last = self.start[again], self.end[again]
        apart = first[1:] != last[:-1]
        self._cut(longer, first[np.append(True, apart)[: len(first)]], last[np.append(apart, True)[: len(last)]])

    def fold(self) -> None:
        """Go on with the settled pieces; number the distinct ones by key."""
        content = np.concatenate([_contents(self.data, start, end + LENGTH - 1) for start, end, _, _ in self.settled])
        self.start, self.end, self.key, self.doc = map(np.concatenate, zip(*self.settled, strict=True))
        ids = self.doc_ids[self.doc]
        order = np.lexsort((ids, content, self.key))
        new = np.ones(len(order), bool)
        new[1:] = (self.key[order][1:] != self.key[order][:-1]) | (content[order][1:] != content[order][:-1])
        self.distinct = order[new]  # the one with the smallest doc_id
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1

    def cleaned(self, masks: np.ndarray) -> Iterator[tuple]:
        """Each document without the windows that an earlier one holds."""
        later = self.doc_ids[self.doc] > self.doc_ids[self.doc[self.distinct]][self.which] if len(self.which) else np.zeros(0, bool)
        mask = np.where(later, np.uint32(0xFFFFFFFF), masks[self.which] if len(self.which) else np.uint32(0))
        hit = np.flatnonzero(mask)
        bits = np.unpackbits(mask[hit].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little").astype(bool)
        bits &= np.arange(PIECE_WINDOWS) < (self.end - self.start)[hit][:, None]
        found = (self.start[hit][:, None] + np.arange(PIECE_WINDOWS))[bits]
        cover = np.bincount(found, minlength=len(self.data) + 1) - np.bincount(found + LENGTH, minlength=len(self.data) + 1)[: len(self.data) + 1]
        gone = np.cumsum(cover)[:-1] > 0
        for doc, a, b in zip(self.doc_ids.tolist(), self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True):
            part = gone[a:b]
            spans = int(part[:1].sum() + (part[1:] & ~part[:-1]).sum())
            yield doc, b - a, int(part.sum()), spans, hashlib.sha256(self.data[a:b][~part].tobytes()).hexdigest()


def _bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts among sorted keys; a bucket is an equal share of the key space."""
    edges = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_KEYS = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("many", pa.binary()), ("pieces", pa.binary())])
_SHARED = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("bits", pa.binary()), ("crowded", pa.bool_())])
_ANSWER = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("bits", pa.binary())])
_PIECES = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("docs", pa.binary()), ("widths", pa.binary()), ("text", pa.binary())])


def _send_keys(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = _settled_chunk(batch.slice(i, 1).to_pylist()[0], buckets)
                first = np.full(len(chunk.keys), len(chunk.doc_ids))
                np.minimum.at(first, chunk.key_of, chunk.doc)
                many = np.zeros(len(chunk.keys), bool)
                many[chunk.key_of[chunk.doc > first[chunk.key_of]]] = True
                count = np.minimum(np.bincount(chunk.key_of, minlength=len(chunk.keys)), 0xFFFF).astype("<u2")
                at = _bucket_bounds(chunk.keys, buckets)
                yield _batch([(b, chunk.number, chunk.keys[x:y].tobytes(), np.packbits(many[x:y]).tobytes(), count[x:y].tobytes()) for b, (x, y) in enumerate(zip(at[:-1], at[1:], strict=True)) if x < y], _KEYS)

    return run


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of sorted batches, one bucket at a time."""
    rows: list[dict] = []
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if rows and rows[0]["bucket"] != row["bucket"]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def _find_shared(most: float) -> Callable:
    """For each chunk's keys, whether other documents have them, and if so, whether in more than ``most`` pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_bucket(batches):
            keys = [np.frombuffer(r["keys"], np.uint64) for r in rows]
            many = np.concatenate([np.unpackbits(np.frombuffer(r["many"], np.uint8), count=len(k)) for r, k in zip(rows, keys, strict=True)])
            _, which, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
            shared = (count >= 2) | (np.bincount(which, many) > 0)
            crowded = shared & (np.bincount(which, np.concatenate([np.frombuffer(r["pieces"], "<u2") for r in rows])) > most)
            found = np.stack((shared, crowded))[:, which]
            ends = np.cumsum([len(k) for k in keys])
            parts = [found[:, e - len(k) : e] for k, e in zip(keys, ends, strict=True)]
            yield _batch([(r["bucket"], r["chunk"], np.packbits(p, axis=1).tobytes(), bool(p[1].any())) for r, p in zip(rows, parts, strict=True)], _SHARED)

    return run


def _settled_chunk(row: dict, buckets: int) -> Chunk:
    chunk = Chunk(row)
    for gram, longer in zip(GRAMS, (*GRAMS[1:], LENGTH), strict=True):
        if f"shared_{gram}" in row:
            chunk.settle(row[f"shared_{gram}"] or [], buckets, longer)
    return chunk


def _texts(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Some stretches of ``data``, end to end."""
    ends = np.cumsum(size)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)]


def _send_pieces(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = _settled_chunk(batch.slice(i, 1).to_pylist()[0], buckets)
                chunk.fold()
                own = chunk.distinct
                keys, docs = chunk.key[own], chunk.doc_ids[chunk.doc[own]]
                start, width = chunk.start[own], (chunk.end - chunk.start)[own]
                rows = []
                at = _bucket_bounds(keys, buckets)
                for b, (x, y) in enumerate(zip(at[:-1], at[1:], strict=True)):
                    if x < y:
                        text = _texts(chunk.data, start[x:y], width[x:y] + LENGTH - 1).tobytes()
                        rows.append((b, chunk.number, keys[x:y].tobytes(), docs[x:y].tobytes(), width[x:y].astype(np.uint8).tobytes(), pa.compress(text, "zstd", asbytes=True)))
                yield _batch(rows, _PIECES)

    return run


def _refined(rows: np.ndarray, code: np.ndarray, bits: int, chars: int, depth: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` numbers, of which ``code`` holds ``chars`` from each position on.

    Returns them with the interval of equal ones that each is in. Only rows that
    still share their interval are looked at again.
    """
    rows, block = rows.copy(), np.zeros(len(rows), np.int64)
    undecided, done = np.arange(len(rows)), 0
    while done < depth and len(undecided):
        taken = min(chars, depth - done)
        number = block[undecided] << bits * chars | code[rows[undecided] + done] >> bits * (chars - taken)
        order = np.argsort(number, kind=kind)
        number, rows[undecided] = number[order], rows[undecided[order]]
        new = np.concatenate(([True], number[1:] != number[:-1]))
        block[undecided] = undecided[new][np.cumsum(new) - 1]
        undecided, done = undecided[~(new & np.append(new[1:], True))], done + taken
    return rows, block


def merged_order(shards: list[np.ndarray], depth: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of several texts, each for itself, and merge them.

    Each text holds strings of numbers from 1 to 255, closed by 0. Returns the
    positions of all suffixes (texts end to end) sorted by their first ``depth``
    numbers, and the number of the interval of equal ones each is in. Suffixes
    that a 0 cuts shorter come in no particular order.
    """
    text = np.concatenate([*shards, np.zeros(depth + 64, np.uint8)]).astype(np.int64)
    bits = max(1, int(text.max()).bit_length())
    chars = (63 - len(text).bit_length()) // bits
    code = np.zeros(len(text) - chars, np.int64)
    for i in range(chars):
        code = code << bits | text[i : i + len(code)]
    ends = np.cumsum([len(t) for t in shards])
    ordered = [_refined(np.arange(end - len(t), end), code, bits, chars, depth, "quicksort")[0] for t, end in zip(shards, ends, strict=True)]
    # A stable sort takes what is in order already as runs and merges them.
    return _refined(np.concatenate(ordered), code, bits, chars, depth, "stable")


def first_holders(text: np.ndarray, size: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each 50-byte window of some pieces, the smallest of ``docs`` whose piece holds it."""
    shards = []
    # The fewer different numbers, the more of them are compared at once.
    used = np.bincount(text, minlength=256) > 0
    number = np.cumsum(used)
    cuts = np.searchsorted(np.cumsum(size), np.linspace(0, size.sum(), SHARDS + 1)[1:-1])
    for part in np.split(np.arange(len(size)), np.unique(cuts)):
        if len(part):
            first = size[: part[0]].sum()
            stretch = number[text[first : first + size[part].sum()]]
            shards.append(np.insert(stretch, np.cumsum(size[part]), 0))
    position, block = merged_order(shards)
    owner = np.repeat(np.arange(len(size)), size + 1)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(size + 1) - size - 1, size + 1)
    window = within[position] <= (size - LENGTH)[owner[position]]
    position, block = position[window], block[window]
    start = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
    least = np.minimum.reduceat(docs[owner[position]], start)
    holders = np.empty(len(owner), np.int64)
    holders[position] = np.repeat(least, np.diff(np.append(start, len(position))))
    return holders[within <= (size - LENGTH)[owner]]


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk's pieces, the windows that a document with a smaller id holds."""
    for rows in _by_bucket(batches):
        keys, docs = (np.concatenate([np.frombuffer(r[c], t) for r in rows]) for c, t in (("keys", np.uint64), ("docs", "<i8")))
        widths = [np.frombuffer(r["widths"], np.uint8).astype(np.int64) for r in rows]
        counts = [len(w) for w in widths]
        text = np.concatenate([np.frombuffer(pa.decompress(r["text"], int(w.sum() + len(w) * (LENGTH - 1)), "zstd", asbytes=True), np.uint8) for r, w in zip(rows, widths, strict=True)])
        width = np.concatenate(widths)
        size = width + LENGTH - 1
        start = np.cumsum(size) - size
        content = _contents(text, start, start + size)
        order = np.lexsort((docs, content, keys))
        key, body = keys[order], content[order]
        new_key = np.concatenate(([True], key[1:] != key[:-1]))
        new = new_key | np.concatenate(([True], body[1:] != body[:-1]))
        fold = np.empty(len(order), np.int64)
        fold[order] = np.cumsum(new) - 1
        distinct = order[new]
        key_of = (np.cumsum(new_key) - 1)[new]
        mixed_key = np.flatnonzero(np.bincount(key_of)[key_of] > 1)
        # Windows are held by each distinct piece's own first document, or by that of an equal window.
        holder = np.repeat(docs[distinct][:, None], PIECE_WINDOWS, axis=1)
        filled = np.arange(PIECE_WINDOWS) < width[distinct][:, None]
        for part in _key_groups(mixed_key, key_of, size[distinct]):
            own = distinct[part]
            found = holder[part]
            found[filled[part]] = first_holders(_texts(text, start[own], size[own]), size[own], docs[own])
            holder[part] = found
        earlier = (holder[fold] < docs[:, None]) & filled[fold]
        masks = np.packbits(earlier, axis=1, bitorder="little").view("<u4").ravel()
        ends = np.cumsum(counts)
        yield _batch([(r["bucket"], r["chunk"], masks[e - n : e].tobytes()) for r, n, e in zip(rows, counts, ends, strict=True)], _ANSWER)


def _key_groups(pieces_: np.ndarray, key_of: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    """Pieces in groups of about ``MERGE_BYTES``, never parting those of one key, which have ``KEY_BYTES`` at most."""
    if len(pieces_):
        group = np.cumsum(size[pieces_]) // MERGE_BYTES
        first = np.concatenate(([True], key_of[pieces_][1:] != key_of[pieces_][:-1]))
        group = group[np.flatnonzero(first)][np.cumsum(first) - 1]
        yield from np.split(pieces_, np.flatnonzero(np.diff(group)) + 1)


def _clean(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = _settled_chunk(row, buckets)
                chunk.fold()
                masks = b"".join(a["bits"] for a in sorted(row["masks"] or (), key=lambda a: a["bucket"]))
                yield _batch(list(chunk.cleaned(np.frombuffer(masks, "<u4"))), schema)

    return run


def _by_bucket_number(sent: DataFrame, judge: Callable, buckets: int, schema: str = "bucket int, chunk long, bits binary") -> DataFrame:
    # By hash, since cutting ranges would compute the rows twice; more parts than buckets keep these apart.
    dealt = sent.repartition(4 * buckets, "bucket").sortWithinPartitions("bucket", "chunk")
    return written(dealt.mapInArrow(judge, schema), "repeat-answers")


def _answered(chunks: DataFrame, found: DataFrame, column: str) -> DataFrame:
    answers = found.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "bits")).alias(column))
    return chunks.join(answers.hint("merge"), "chunk", "left")


def shared_pieces(docs: DataFrame, key_bytes: int = KEY_BYTES) -> tuple[DataFrame, DataFrame, int]:
    """The chunks of ``docs`` with what is known of their keys, the pieces to compare, and the number of buckets.

    Different pieces with one key have at most ``key_bytes`` together.
    """
    spark = docs.sparkSession
    name = f"repeat_chunks_{uuid.uuid4().hex}"
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(_chunks, CHUNK)
    chunks.write.bucketBy(files, "chunk").option("path", job_dir(spark, "repeat-chunks", fresh=True)).saveAsTable(name)
    known = spark.table(name)
    buckets = max(1, -(-(known.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES))
    for gram in GRAMS:
        # Windows that are equal as a whole are folded, however many there are.
        most = key_bytes // (PIECE_WINDOWS + LENGTH - 1) if gram < LENGTH else float("inf")
        keys = known.mapInArrow(_send_keys(buckets), "bucket int, chunk long, keys binary, many binary, pieces binary")
        found = _by_bucket_number(keys, _find_shared(most), buckets, "bucket int, chunk long, bits binary, crowded boolean")
        known = _answered(known, found, f"shared_{gram}")
        if found.where("crowded").isEmpty():
            break
    sent = known.mapInArrow(_send_pieces(buckets), "bucket int, chunk long, keys binary, docs binary, widths binary, text binary")
    return known, sent, buckets


def without_repeats(docs: DataFrame, key_bytes: int = KEY_BYTES) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) the passages that a document with a smaller id holds.

    Returns per row: doc_id, n_bytes (UTF-8), n_removed, n_spans (maximal
    removed runs) and kept_sha256 of what is left. Null and empty texts have no
    bytes; texts under 50 bytes lose nothing. Rows with one doc_id don't remove
    each other's passages. Rows without a doc_id are left out. ``key_bytes``
    bounds the text that has to be merged in one place.
    """
    known, sent, buckets = shared_pieces(docs, key_bytes)
    masks = _by_bucket_number(sent, _judge, buckets)
    return _answered(known, masks, "masks").mapInArrow(_clean(buckets), RESULT)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of earlier documents are removed."""
    return without_repeats(read_table(spark, data_dir, "documents"))
