"""Token files: every document's token ids in one wavelet matrix per shard.

Texts are encoded whole with a tokenizer of the ``tokenizers`` library, each
document ends with an end id, and ids are laid out in ascending doc_id order.
A shard is a run of documents with about ``SHARD_TOKENS`` ids. Its record holds
the documents' ids and ends, and the bit-planes of a wavelet matrix with their
block counts, so that single tokens, counts and occurrences can be read without
decoding the shard. Records are written by Spark's Parquet writer, which
compresses them and commits only the files of tasks that succeeded.

Byte-level BPE never merges across the start of a white-space run. Texts are
cut there, and each task encodes every distinct piece only once.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fracstat.llm.wavelet import WaveletMatrix
from fracstat.llm.wordbytes import WHITE_SPACE, pieces, run_hashes, text_bytes
from fracstat.session import job_dir
from fracstat.sources.tables import read_table

SHARD_TOKENS = 1 << 20
MOST_KEPT = 3_000_000
SHARD = (
    "part int, shard int, first_token long, n_tokens long, n_bits int, doc_ids binary, doc_ends binary, "
    "zeros array<long>, planes array<binary>, counts array<binary>"
)


class PieceEncoder:
    """Encodes texts piece by piece and remembers the pieces' ids."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.n_ids = self.tokenizer.get_vocab_size()
        stated = json.loads(tokenizer_json)
        before = stated.get("pre_tokenizer") or {}
        self.by_piece = (
            stated.get("normalizer") is None
            and stated["model"]["type"] == "BPE"
            and before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in stated["added_tokens"])
        )
        # A byte-level token has one character for each byte of text.
        self.widths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.n_ids)], np.int64)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts and each text's bounds in them."""
        if not self.by_piece:
            ids = [e.ids for e in self.tokenizer.encode_batch_fast([t or "" for t in column.to_pylist()], add_special_tokens=False)]
            return np.array([i for one in ids for i in one], np.uint32), np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int64)
        data, bounds = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        starts, ends = self._cut(data, bounds)
        hashes, where, which = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = self.known[place] != hashes if len(self.known) else np.ones(len(hashes), bool)
        if new.any():
            self._learn(data, hashes[new], starts[where[new]], ends[where[new]])
            place = np.searchsorted(self.known, hashes)
        first, count = self.first[place][which], self.count[place][which]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.arange(total[-1]) + np.repeat(first - total[:-1], count)]
        if len(self.known) > MOST_KEPT:
            self.forget()
        return ids, total[np.searchsorted(starts, bounds)]

    @staticmethod
    def _cut(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut before white space that follows an ASCII or Latin-1 letter, sign or digit.

        Other characters before it are left alone, since they may be white space too.
        """
        space = WHITE_SPACE[data]
        sure = ~space & (data < 0x80)
        sure[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & sure[:-1]
        cut[bounds] = True
        at = np.flatnonzero(cut)
        return at[:-1], at[1:]

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new pieces in one text: a line feed goes before those that don't start with white space.

        Pieces that start or end with what may be other white space are encoded alone.
        """
        alone = WHITE_SPACE[data[ends - 1]] | (data[ends - 1] >= 0x80) & (data[np.maximum(ends - 2, 0)] != 0xC3)
        alone |= (data[starts] >= 0x80) & (data[starts] != 0xC3)
        raw = data.tobytes()
        texts = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        led = ~WHITE_SPACE[data[starts]]
        count = np.zeros(len(texts), np.int64)
        together = np.flatnonzero(~alone)
        joined = b"".join(b"\n" + texts[i] if led[i] else texts[i] for i in together)
        ids = np.array(self.tokenizer.encode_batch_fast([joined.decode()], add_special_tokens=False)[0].ids, np.uint32)
        after = np.cumsum(self.widths[ids])
        sizes = (ends - starts + led)[together]
        last = np.searchsorted(after, np.cumsum(sizes)) + 1
        first = np.concatenate(([0], last[:-1])) + led[together]
        count[together] = last - first
        begin = np.zeros(len(texts), np.int64)
        begin[together] = first
        for i in np.flatnonzero(alone):
            own = self.tokenizer.encode_batch_fast([texts[i].decode()], add_special_tokens=False)[0].ids
            begin[i], count[i] = len(ids), len(own)
            ids = np.concatenate((ids, np.array(own, np.uint32)))
        known = np.concatenate((self.known, hashes))
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.first = np.concatenate((self.first, begin + len(self.ids)))[order]
        self.count = np.concatenate((self.count, count))[order]
        self.ids = np.concatenate((self.ids, ids))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """A worker's encoder; what it has learned serves the worker's next tasks too."""
    return PieceEncoder(tokenizer_json)


def _shard(part: int, number: int, first_token: int, docs: list, ends: list, ids: list, n_bits: int) -> pa.RecordBatch:
    """One shard's record."""
    values = np.concatenate(ids)
    matrix = WaveletMatrix.build(values.astype(np.uint16 if n_bits <= 16 else np.uint32), n_bits)
    ends = np.cumsum(np.concatenate(ends))
    row = {
        "part": part, "shard": number, "first_token": first_token, "n_tokens": len(values), "n_bits": n_bits,
        "doc_ids": np.concatenate(docs).astype("<i8").tobytes(), "doc_ends": ends.astype("<i8").tobytes(),
        "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes], "counts": [c.tobytes() for c in matrix.counts],
    }
    return pa.RecordBatch.from_pylist([row], schema=_SHARD_ARROW)


_SHARD_ARROW = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("n_bits", pa.int32())]
    + [("doc_ids", pa.binary()), ("doc_ends", pa.binary()), ("zeros", pa.list_(pa.int64()))]
    + [("planes", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary()))]
)


def _write_shards(tokenizer_json: str, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        n_bits = max(1, int(max(encoder.n_ids - 1, end_id)).bit_length())
        part, number, first, held = TaskContext.get().partitionId(), 0, 0, 0
        docs, ends, ids = [], [], []
        for batch in batches:
            for piece in pieces(batch, "text"):
                found, bounds = encoder.encode(piece.column("text"))
                docs.append(piece.column("doc_id").to_numpy(zero_copy_only=False))
                ends.append(np.diff(bounds) + 1)
                ids.append(np.insert(found, bounds[1:], end_id))
                held += len(ids[-1])
                if held >= SHARD_TOKENS:
                    yield _shard(part, number, first, docs, ends, ids, n_bits)
                    number, first, held, docs, ends, ids = number + 1, first + held, 0, [], [], []
        if docs:
            yield _shard(part, number, first, docs, ends, ids, n_bits)

    return run


def open_shard(row: dict) -> tuple[WaveletMatrix, np.ndarray, np.ndarray]:
    """A shard record's matrix, doc_ids and each document's end."""
    planes = [np.frombuffer(p, np.uint64) for p in row["planes"]]
    counts = [np.frombuffer(c, np.uint32) for c in row["counts"]]
    matrix = WaveletMatrix(row["n_tokens"], planes, counts, row["zeros"])
    return matrix, np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["doc_ends"], "<i8")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode ``docs`` (doc_id, text) into shard files below ``folder``.

    Null and empty texts hold the end id alone. Rows that share a doc_id stand
    next to each other, sorted by text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    ordered = docs.select("doc_id", "text").where("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_write_shards(tokenizer_json, end_id), SHARD).write.option("compression", "zstd").parquet(folder)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            matrix, doc_ids, ends = open_shard(row)
            ids = matrix.to_array(np.uint16 if row["n_bits"] <= 16 else np.uint32).astype("<u4")
            starts = np.concatenate(([0], ends[:-1]))
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            part = pa.array(np.full(len(ends), row["part"], np.int32))
            columns = [part, pa.array(doc_ids), pa.array(starts + row["first_token"]), pa.array(ends - starts), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of some token files: doc_id, start, n_tokens and a checksum of its ids.

    Where a file part begins is summed over one row per part.
    """
    shards = spark.read.schema(SHARD).parquet(folder)
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = shards.mapInArrow(_digests, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(sizes.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` to token files in the shared folder and read their documents back."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = job_dir(docs.sparkSession, "tokens", fresh=True)
    write_token_files(docs, folder, tokenizer_file)
    return read_documents(docs.sparkSession, folder)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's tokens in the token files."""
    return tokenized(read_table(spark, data_dir, "documents"))
