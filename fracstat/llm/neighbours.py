"""Nearest neighbours by inner product in pruned neighbour graphs.

Vectors are dealt into shards of bounded size, and each shard gets a directed
graph. A greedy search for every vector proposes its neighbours. Pruning goes
through them from near to far and drops those that an edge already kept leads
to closely enough; a relaxation factor keeps some longer edges too. Queries run
through each shard's graph with a beam of the best vectors so far, and the
shards' answers are merged. Searches of a batch advance together as array
operations.

The largest inner product becomes the smallest distance when every vector gets
one more component that brings all to the same length. Equal vectors are one
node, which stands for its smallest ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fracstat.llm.store import written
from fracstat.sources.tables import read_table

SHARD_VECTORS = 8192
QUERY_BLOCK = 512
DEGREE = 32
BUILD_BEAM, SEARCH_BEAM = 48, 96
RELAXED = 1.2
AT_ONCE = 4  # vectors of the beam that are followed in one step

INDEX = "dims int, shard int, n int, lengths binary, vectors binary, edges binary, ids array<array<long>>"


def _take_best(ids: np.ndarray, far: np.ndarray, width: int, *more: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(far, axis=1, kind="stable")[:, :width]
    return [np.take_along_axis(a, order, axis=1) for a in (ids, far, *more)]


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points found for every query, nearest first, and their distances.

    Unused places hold -1 at an infinite distance.
    """
    n = len(points)
    squares = (points**2).sum(axis=1)
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, [entry, n]] = True
    ids = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, np.float32)
    ids[:, 0], far[:, 0] = entry, squares[entry] - 2 * queries @ points[entry]
    followed = np.isinf(far)
    while not followed.all():
        going = np.flatnonzero(~followed.all(axis=1))
        next_ = np.argsort(followed[going], axis=1, kind="stable")[:, :AT_ONCE]
        fresh = ~np.take_along_axis(followed[going], next_, axis=1)
        followed[going[:, None], next_] = True
        found = np.where(fresh[:, :, None], edges[ids[going[:, None], next_]], n).reshape(len(going), -1)
        found = np.where(found < 0, n, found)
        found.sort(axis=1)
        known = seen[going[:, None], found]
        known[:, 1:] |= found[:, 1:] == found[:, :-1]
        seen[going[:, None], found] = True
        found = np.where(known, 0, found)
        away = squares[found] - 2 * np.einsum("qkd,qd->qk", points[found], queries[going], optimize=True)
        away = np.where(known, np.inf, away).astype(np.float32)
        best = _take_best(np.hstack([ids[going], found]), np.hstack([far[going], away]), beam, np.hstack([followed[going], known]))
        ids[going], far[going], followed[going] = best
        followed[going] |= np.isinf(far[going])
    return np.where(np.isinf(far), -1, ids), far


def pruned(points: np.ndarray, of: np.ndarray, candidates: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each point of ``of`` among its candidates (-1: none)."""
    void = (candidates < 0) | (candidates == of[:, None])
    at = points[np.where(void, 0, candidates)]
    far = ((at - points[of][:, None]) ** 2).sum(axis=2)
    far[void] = np.inf
    between = (at**2).sum(axis=2)
    between = between[:, :, None] + between[:, None, :] - 2 * at @ at.transpose(0, 2, 1)
    kept = np.full((len(of), degree), -1)
    each = np.arange(len(of))
    for k in range(degree):
        best = far.argmin(axis=1)
        open_ = np.isfinite(far[each, best])
        if not open_.any():
            break
        kept[open_, k] = candidates[each, best][open_]
        reached = relaxed**2 * between[each, best] <= far
        reached[each, best] = True
        far[reached] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, relaxed: float = RELAXED, seed: int = 1) -> tuple[np.ndarray, int]:
    """Edges of every point (-1: none) and the point where searches enter."""
    n = len(points)
    rng = np.random.default_rng(seed)
    edges = rng.integers(0, n, (n, degree)) if n > degree else np.tile(np.arange(degree), (n, 1))
    edges = np.where((edges >= n) | (edges == np.arange(n)[:, None]), -1, edges)
    entry = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    if n <= degree:
        return edges, entry
    for turn, factor in enumerate((1.0, relaxed)):
        for part in np.array_split(rng.permutation(n), max(1, n // 512)):
            found, _ = beam_search(points, edges, entry, points[part], beam)
            edges[part] = pruned(points, part, np.hstack([found, edges[part]]) if turn else found, degree, factor)
            source, target = np.repeat(part, degree), edges[part].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            to, first, count = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(to), int(count.max())), -1)
            back[np.repeat(np.arange(len(to)), count), np.arange(len(target)) - np.repeat(first, count)] = source
            both = np.hstack([edges[to], back])
            twice = (back[:, :, None] == edges[to][:, None, :]).any(axis=2)
            both[:, degree:][twice] = -1
            full = (both >= 0).sum(axis=1) > degree
            room = np.sort(both[~full], axis=1)[:, ::-1][:, :degree]
            edges[to[~full]] = room
            for some in np.array_split(np.flatnonzero(full), max(1, full.sum() * both.shape[1] ** 2 // (1 << 22))):
                if len(some):
                    edges[to[some]] = pruned(points, to[some], both[some], degree, factor)
    return edges, entry


def _vectors(column: pa.Array) -> np.ndarray:
    return np.stack([np.asarray(v, np.float32) for v in column.to_numpy(zero_copy_only=False)])


def _index(longest: float) -> Callable:
    def record(key: tuple, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        vectors = np.concatenate([_vectors(b.column("embedding")) for b in rows])
        ids = [i for b in rows for i in b.column("ids").to_pylist()]
        lift = np.sqrt(np.maximum(longest - (vectors.astype(np.float64) ** 2).sum(axis=1), 0)).astype(np.float32)
        edges, entry = build_graph(np.hstack([vectors, lift[:, None]]))
        edges = np.vstack([edges, np.full((1, edges.shape[1]), entry)])  # the last row names the entry
        fields = (key[0], key[1], len(vectors), lift.tobytes(), vectors.tobytes(), edges.astype("<i4").tobytes(), ids)
        types = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.list_(pa.int64())))
        names = ["dims", "shard", "n", "lengths", "vectors", "edges", "ids"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(fields, types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            keys = np.column_stack([batch.column("dims").to_numpy(), batch.column("shard").to_numpy()])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a < b:
                    if key is not None and tuple(keys[a]) != key:
                        yield record(key, rows)
                        rows = []
                    key = tuple(keys[a])
                    rows.append(batch.slice(a, b - a))
        if rows:
            yield record(key, rows)

    return run


def _search(k: int, beam: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                vectors = np.frombuffer(row["vectors"], np.float32).reshape(row["n"], -1)
                edges = np.frombuffer(row["edges"], "<i4").reshape(row["n"] + 1, -1)
                points = np.hstack([vectors, np.frombuffer(row["lengths"], np.float32)[:, None]])
                queries = np.array([q["embedding"] for q in row["queries"]], np.float32)
                own = np.array([q["vec_id"] for q in row["queries"]])
                flat = np.hstack([queries, np.zeros((len(queries), 1), np.float32)])
                found, _ = beam_search(points, edges, int(edges[-1, 0]), flat, max(beam, k + 1))
                scores = np.einsum("qkd,qd->qk", vectors[found].astype(np.float64), queries.astype(np.float64))
                scores[found < 0] = -np.inf
                found, scores = (np.take_along_axis(a, np.argsort(-scores, axis=1, kind="stable")[:, : 2 * k + 1], axis=1) for a in (found, scores))
                out = []
                for q, query in enumerate(own.tolist()):
                    pairs = [(-s, v) for node, s in zip(found[q].tolist(), scores[q].tolist(), strict=True) if node >= 0 for v in row["ids"][node] if v != query]
                    out += [(query, v, -s) for s, v in sorted(pairs)[:k]]
                columns = zip(*out, strict=True) if out else [[]] * 3
                types = (pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query_id", "vec_id", "score"])

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors that aren't null, zero or partly null or not finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """One record per shard of ``usable`` vectors: the vectors, their graph and the ids they stand for."""
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    nodes = vectors.withColumn("nth", first).where(F.col("nth") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = written(nodes.withColumn("dims", F.size("embedding")), "neighbour-nodes")
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, longest = nodes.agg(F.count("*"), F.max(length)).first()
    shards = max(1, -(-count // SHARD_VECTORS))
    placed = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    dealt = placed.repartitionByRange(shards, "dims", "shard").sortWithinPartitions("dims", "shard", F.col("ids")[0])
    return dealt.select("dims", "shard", "embedding", "ids").mapInArrow(_index(longest or 0.0), INDEX)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own row aside.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and score, ties to the smaller vec_id; all candidates where there are
    fewer than k. Vectors that are null, zero, or hold null or non-finite
    components take no part; those of another length than the query aren't
    compared with it. Queries are sent to the shards in blocks.
    """
    index = written(build_index(usable(vectors), k), "neighbour-index")
    asked = usable(queries).withColumn("dims", F.size("embedding"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    packed = asked.groupBy("dims", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    shards = index.groupBy("dims").agg(F.collect_set("shard").alias("shards"))
    sent = packed.join(shards, "dims").select("dims", F.explode("shards").alias("shard"), "queries")
    work = sent.join(index, ["dims", "shard"]).repartition(blocks * max(1, index.count()))
    found = work.select("n", "lengths", "vectors", "edges", "ids", "queries").mapInArrow(_search(k, beam), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
