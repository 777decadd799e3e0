"""Near-duplicate documents by MinHash, odd sketches and exact confirmation.

A document is the set of its 5-word shingles; two documents are linked when
their sets overlap by 75% or more (Jaccard). Steps:

1. One pass over the texts gives each document a set digest, 640 MinHash
   samples, 40 bands of four of them each, and an odd sketch: every sample flips
   one of 2048 bits, so the XOR of two sketches has few bits for similar sets.
2. Documents with equal sets become one class, stood for by its smallest id.
3. Classes that agree on a band meet in a bucket. Each is compared with the
   bucket's smallest member: first by sketch, then, if that is close enough, on
   the full sets. A bucket of any size costs one comparison a member.
4. Connected classes form components. Documents that met one leader but are
   still in different components may yet be linked with each other. They meet
   in blocks of bounded size, each document once per pair of blocks instead of
   once per pair of documents: sketches first, then full sets. Documents in the
   leader's own component aren't compared with each other, and those so near to
   the leader that no outsider can be linked with them stay away (the triangle
   inequality). Components are computed again.

A pair at exactly 75% fails to share any of 40 bands once in some 4 million.
The sketch's threshold lies four standard deviations beyond that similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fracstat.llm.components import components
from fracstat.llm.store import written
from fracstat.llm.wordbytes import WHITE_SPACE, mixed, pieces, text_bytes, words
from fracstat.sources.tables import read_table

SHINGLE = 5
BANDS, BAND_ROWS = 40, 4
SAMPLES, SKETCH_BITS = 640, 2048
#: Most XOR bits of a pair worth confirming; 275 are expected at a similarity of 0.75, 363 at 0.65, 731 at 0.
SKETCH_MOST = 363
#: Distance (1 - similarity) that pairs beyond it have at least.
SKETCH_DISTANCE = 0.3
#: Comparisons against one document that one task gets at a time.
PER_LEADER = 512
#: About as many documents, and shingles, are in one block.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1 << 19

_rng = np.random.default_rng(5)
_XOR = _rng.integers(0, 1 << 32, (SAMPLES, 1), dtype=np.uint32)
_ODD = _rng.integers(0, 1 << 31, (SAMPLES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACE = _rng.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; fewer words than five make one shingle."""
    data, bounds = text_bytes(column)
    hashes, _, _, at = words(data, bounds, WHITE_SPACE)
    n = len(hashes)
    rolled = np.zeros(max(n - SHINGLE + 1, 0), np.uint64)
    for i in range(SHINGLE if len(rolled) else 0):
        rolled += hashes[i : n - SHINGLE + 1 + i] * _PLACE[i]
    rolled = mixed(rolled)
    for first, last in zip(at[:-1], at[1:], strict=True):
        if last - first >= SHINGLE:
            found = np.sort(rolled[first : last - SHINGLE + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif last > first:
            yield mixed(np.array([(hashes[first:last] * _PLACE[: last - first]).sum() + np.uint64(last - first)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def _samples(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 256):
        np.minimum(least, ((short[i : i + 256] ^ _XOR) * _ODD).min(axis=1), out=least)
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64)
    sample = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
    place = _rng_places()
    for batch in batches:
        for piece in pieces(batch, "text"):
            n = piece.num_rows
            sizes, digests = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            least = np.zeros((n, SAMPLES), np.uint32)
            for i, shingles in enumerate(shingle_sets(piece.column("text"))):
                sizes[i] = len(shingles)
                if len(shingles):
                    digests[i] = shingles.sum(), np.bitwise_xor.reduce(shingles * np.uint64(0x9E3779B97F4A7C15))
                    least[i] = _samples(shingles)
            keys = (least[:, : BANDS * BAND_ROWS].reshape(n, BANDS, BAND_ROWS).astype(np.uint64) * place).sum(axis=2, dtype=np.uint64)
            keys = mixed(keys + band * np.uint64(0xC2B2AE3D27D4EB4F))
            bits = mixed(least.astype(np.uint64) | sample) % np.uint64(SKETCH_BITS)
            flips = np.bincount((bits + np.arange(n, dtype=np.uint64)[:, None] * np.uint64(SKETCH_BITS)).ravel().astype(np.int64), minlength=n * SKETCH_BITS)
            sketch = np.packbits((flips & 1).astype(bool).reshape(n, SKETCH_BITS), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(sizes), *(pa.array(digests[:, k].view(np.int64)) for k in (0, 1)), _lists(keys.view(np.int64)), _lists(sketch)],
                ["doc_id", "n_shingles", "d1", "d2", "bands", "sketch"],
            )


def _rng_places() -> np.ndarray:
    return np.random.default_rng(6).integers(1, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * np.int32(width)), pa.array(values.ravel()))


def signatures(docs: DataFrame) -> DataFrame:
    """Set size, set digest, band keys and odd sketch of every document."""
    schema = "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>, sketch array<long>"
    return docs.select("doc_id", "text").mapInArrow(_signatures, schema)


def odd_bits(a: Column, b: Column) -> Column:
    """Number of bits in which two sketches differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(1, SKETCH_BITS // 64)), F.bit_count(a[0].bitwiseXOR(b[0])))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts that follow a leader's row with the leader's set."""
    leader, chosen = None, None
    for batch in batches:
        for piece in pieces(batch, "text"):
            a, b, distance = [], [], []
            rows = zip(piece.column("leader").to_pylist(), piece.column("doc_id").to_pylist(), shingle_sets(piece.column("text")), strict=True)
            for top, doc, shingles in rows:
                if top == doc:
                    leader, chosen = top, shingles
                elif top == leader:
                    both = np.concatenate((chosen, shingles))
                    both.sort(kind="stable")
                    common = int((both[1:] == both[:-1]).sum())
                    a.append(doc)
                    b.append(top)
                    distance.append((100 * common >= 75 * (len(both) - common), 1 - common / (len(both) - common)))
            linked, distance = zip(*distance, strict=True) if distance else ((), ())
            columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(linked, pa.bool_()), pa.array(distance, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "linked", "distance"])


def compared(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Compare distinct (doc_id, leader) pairs on their full sets: a, b, linked and distance.

    Texts meet by leader. A leader with many partners is copied to several
    tasks; each streams its share of the partners past the leader's set. Pairs
    grow with the corpus, so the join with the texts never broadcasts them.
    """
    shares = pairs.groupBy("leader").agg(F.ceil(F.count("*") / PER_LEADER).alias("shares"))
    members = pairs.join(shares, "leader").select("leader", "doc_id", F.pmod(F.xxhash64("doc_id"), "shares").alias("share"))
    leaders = shares.select("leader", F.col("leader").alias("doc_id"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    texts = docs.select("doc_id", "text").where("text is not null")
    return (
        members.unionByName(leaders)
        .join(texts.hint("merge"), "doc_id")
        .repartition("leader", "share")
        .sortWithinPartitions("leader", "share", F.col("doc_id") != F.col("leader"))
        .select("leader", "doc_id", "text")
        .mapInArrow(_compare, "a long, b long, linked boolean, distance double")
    )


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link documents of two blocks that are in different components, once for each merger."""
    unit, rows = None, []
    for batch in batches:
        for piece in pieces(batch, "text"):
            names = zip(*(piece.column(name).to_pylist() for name in ("leader", "i", "j")), strict=True)
            values = zip(*(piece.column(name).to_pylist() for name in ("doc_id", "component", "block", "sketch")), strict=True)
            for name, value, shingles in zip(names, values, shingle_sets(piece.column("text")), strict=True):
                if name != unit:
                    yield _mergers(rows, unit)
                    unit, rows = name, []
                rows.append((*value, shingles))
    yield _mergers(rows, unit)


def _mergers(rows: list[tuple], unit: tuple | None) -> pa.RecordBatch:
    found: list[tuple[int, int]] = []
    if len(rows) > 1:
        ids, component, block, sketch, sets = zip(*rows, strict=True)
        component, block = np.array(component), np.array(block)
        sketch = np.array(sketch, np.int64).view(np.uint64)
        size = np.array([len(s) for s in sets])
        codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(size)[:-1])
        chosen = np.zeros(size.sum(), bool)
        later = np.arange(len(rows))
        for k in np.flatnonzero(block == unit[1]):
            partners = np.flatnonzero((block == unit[2]) & (component != component[k]) & ((later > k) | (unit[1] != unit[2])))
            partners = partners[np.bitwise_count(sketch[partners] ^ sketch[k]).sum(axis=1) <= SKETCH_MOST]
            chosen[codes[k]] = True
            for other in partners:
                if component[other] != component[k]:
                    common = int(np.count_nonzero(chosen[codes[other]]))
                    if 100 * common >= 75 * (size[k] + size[other] - common):
                        found.append((ids[k], ids[other]))
                        component[component == component[other]] = component[k]
            chosen[codes[k]] = False
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def links_between_members(members: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that join components among the documents that met one leader.

    ``members`` has leader, doc_id, n_shingles, component and distance (from the
    leader, or a lower bound), the leader's own row included.
    """
    home = members.where("doc_id = leader").select("leader", F.col("component").alias("home"))
    others = members.where("doc_id <> leader").join(home, "leader").withColumn("outside", F.col("component") != F.col("home"))
    blocks = lambda chosen: F.ceil(
        F.greatest(F.count_if(chosen) / BLOCK_DOCS, F.coalesce(F.sum(F.when(chosen, F.col("n_shingles"))), F.lit(0)) / BLOCK_SHINGLES)
    )
    split = (
        others.groupBy("leader")
        .agg(
            F.min(F.when(F.col("outside"), F.col("distance"))).alias("nearest"),
            blocks(F.col("outside")).alias("n_outside"),
            blocks(~F.col("outside")).alias("n_inside"),
            F.min("component").alias("m"),
            F.max("component").alias("n"),
        )
        .where("m < n")
    )
    place = F.xxhash64("doc_id")
    units = (
        others.join(split, "leader")
        .where(F.col("outside") | (F.col("distance") >= F.col("nearest") - 0.25 - 1e-9))
        .withColumn("block", F.when(F.col("outside"), F.pmod(place, "n_outside")).otherwise(F.col("n_outside") + F.pmod(place, "n_inside")))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_outside") + F.when(F.col("outside"), F.col("n_inside")).otherwise(0) - 1)))
        .select("leader", "doc_id", "component", "block", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"))
    )
    return (
        units.join(sketches, "doc_id")
        .join(docs.select("doc_id", "text").where("text is not null").hint("merge"), "doc_id")
        .repartition("leader", "i", "j")
        .sortWithinPartitions("leader", "i", "j")
        .select("leader", "i", "j", "doc_id", "component", "block", "sketch", "text")
        .mapInArrow(_compare_blocks, "a long, b long")
    )


def near_copies(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) into components of near-duplicates.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest
    doc_id reachable over links) and kept (whether that is the row's own). Null
    and empty texts have no shingles, are linked with nothing and are kept.
    Equal texts are always linked. Other columns are ignored.
    """
    signed = written(signatures(docs), "near-copies-signatures")
    filled = signed.where("n_shingles > 0")
    classes = written(
        filled.groupBy("n_shingles", "d1", "d2").agg(
            F.min("doc_id").alias("doc_id"), F.min_by(F.struct("bands", "sketch"), "doc_id").alias("s")
        ).select("n_shingles", "d1", "d2", "doc_id", "s.bands", "s.sketch"),
        "near-copies-classes",
    )
    banded = classes.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    met = written(banded.join(buckets.select("band", "leader"), "band").select("leader", "doc_id", "n_shingles").distinct(), "near-copies-met")
    sketches = classes.select("doc_id", "sketch")
    close = lambda pairs: (
        pairs.join(sketches, "doc_id")
        .join(sketches.select(F.col("doc_id").alias("leader"), F.col("sketch").alias("other")), "leader")
        .where(odd_bits(F.col("sketch"), F.col("other")) <= SKETCH_MOST)
        .select("doc_id", "leader")
    )
    stars = met.where("doc_id <> leader").select("doc_id", "leader")
    tested = written(compared(written(close(stars), "near-copies-pairs"), docs), "near-copies-links")
    links = tested.where("linked").select("a", "b")
    groups = components(links)
    members = written(
        met.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .join(tested.select(F.col("a").alias("doc_id"), F.col("b").alias("leader"), "distance"), ["doc_id", "leader"], "left")
        .select(
            "leader",
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component"),
            F.coalesce("distance", F.lit(SKETCH_DISTANCE)).alias("distance"),
        ),
        "near-copies-members",
    )
    late = written(links_between_members(members, sketches, docs), "near-copies-links")
    if not late.isEmpty():
        groups = components(links.unionByName(late))
    named = classes.select("n_shingles", "d1", "d2", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "n_shingles", "d1", "d2", F.coalesce("component", "doc_id").alias("component_id")
    )
    return (
        signed.select("doc_id", "n_shingles", "d1", "d2")
        .join(named, ["n_shingles", "d1", "d2"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id. Rows without an id stay."""
    copies = near_copies(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_copies(read_table(spark, data_dir, "documents"))
