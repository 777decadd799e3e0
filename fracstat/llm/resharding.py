"""Evening out shards while moving the fewest bytes.

A corpus that grew file by file has shards of all sizes. Dealing every document
anew would rewrite everything. Here a minimum-cost flow decides instead: bytes
may stay in their shard for nothing or move for a cost of one each, and every
shard has room for its share. The flow is solved on shard sizes alone. Whole
blocks of documents then carry it out, the largest first, and what is still
uneven is settled by further flows over the shards as they are by then.

A block is a bounded share of a shard, told by a hash. The number of blocks
depends on the number of shards, not on that of documents, so the plan is small
at every size. Only shards that give or get blocks are written anew.
"""

from __future__ import annotations

from collections import defaultdict, deque
from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fracstat.llm.store import written
from fracstat.session import job_dir
from fracstat.sources.tables import read_table

# Bytes that a document takes beside its text.
ROW_BYTES = 16
# Blocks in an even shard; a finer cut evens out better and makes the plan longer.
BLOCKS = 128
# Marks documents that are in no shard yet.
NOWHERE = -1


class FlowNetwork:
    """Directed edges with room and cost; :meth:`fill` finds the cheapest greatest flow."""

    def __init__(self) -> None:
        self.edges: list[list[int]] = []  # to, room left, cost; each edge's reverse follows it
        self.leaving: dict = defaultdict(list)

    def add(self, a, b, room: int, cost: int = 0) -> int:
        """Add an edge and return its number. An edge also costs a trifle, so that short ways come first."""
        cost *= 1 << 32
        self.leaving[a].append(len(self.edges))
        self.leaving[b].append(len(self.edges) + 1)
        self.edges += [[b, room, cost + 1], [a, 0, 1 - cost]]
        return len(self.edges) - 2

    def sent(self, edge: int) -> int:
        return self.edges[edge ^ 1][1]

    def distances(self, source) -> dict:
        """The least cost from the source to every node that has a way with room."""
        least, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for e in self.leaving[a]:
                b, room, cost = self.edges[e]
                if room and (b not in least or least[a] + cost < least[b]):
                    least[b] = least[a] + cost
                    queue.append(b)
        return least

    def fill(self, source, sink) -> None:
        """Send as much as fits, all of the cheapest ways at a time."""
        while sink in (least := self.distances(source)):
            tried: dict = defaultdict(int)
            way, at = [], source
            while way or tried[source] < len(self.leaving[source]):
                if at == sink:
                    amount = min(self.edges[e][1] for e in way)
                    for e in way:
                        self.edges[e][1] -= amount
                        self.edges[e ^ 1][1] += amount
                    way, at = [], source
                elif tried[at] == len(self.leaving[at]):
                    at = self.edges[way.pop() ^ 1][0]
                    tried[at] += 1
                else:
                    e = self.leaving[at][tried[at]]
                    b, room, cost = self.edges[e]
                    if room and least.get(b) == least[at] + cost:
                        way.append(e)
                        at = b
                    else:
                        tried[at] += 1


def transfers(held: dict[int, int], room: list[int]) -> dict[int, dict[int, int]]:
    """Bytes that each shard keeps or sends to others, so that the fewest move.

    ``held`` has the bytes of every old shard; shard j of the new ones takes up
    to ``room[j]``. All moves cost the same, so they meet in one node between.
    """
    flow = FlowNetwork()
    keep, give, take = {}, {}, {}
    for i, size in held.items():
        flow.add("all", ("old", i), size)
        if 0 <= i < len(room):
            keep[i] = flow.add(("old", i), ("new", i), size)
        give[i] = flow.add(("old", i), "moved", size, cost=1)
    for j, size in enumerate(room):
        take[j] = flow.add("moved", ("new", j), size)
        flow.add(("new", j), "even", size)
    flow.fill("all", "even")

    found = {i: {i: flow.sent(keep[i])} if i in keep else {} for i in held}
    wanted = deque((j, flow.sent(e)) for j, e in take.items())
    for i, e in give.items():
        left = flow.sent(e)
        while left:
            j, size = wanted.popleft()
            found[i][j] = found[i].get(j, 0) + min(left, size)
            if size > left:
                wanted.appendleft((j, size - left))
            left -= min(left, size)
    return found


def even_room(total: int, largest: list[int]) -> list[int]:
    """Equal shares of all bytes, except where a shard's largest block alone is above its share."""
    shards, left, room = sorted(range(len(largest)), key=lambda j: -largest[j]), total, {}
    for n, j in enumerate(shards):
        room[j] = max(largest[j], -(-left // (len(shards) - n)))
        left = max(0, left - room[j])
    return [room[j] for j in range(len(largest))]


def placed_blocks(blocks: list[tuple[int, int, int]], n_shards: int, rounds: int = 8) -> dict[tuple[int, int], int]:
    """The new shard of every block (old shard, block, bytes)."""
    place = {(i, b): i for i, b, _ in blocks}
    size_of = {(i, b): size for i, b, size in blocks}
    best, least = place, None
    for turn in range(rounds):
        held = defaultdict(list)
        for block, j in place.items():
            held[j].append(block)
        sizes = {j: sum(map(size_of.get, held[j])) for j in sorted(held)}
        if turn:
            spread = max(sizes.values()) - min(sizes.get(j, 0) for j in range(n_shards))
            if least is not None and spread >= least:
                break
            best, least = place, spread
        largest = [max(map(size_of.get, held[j])) if turn and j in held else 0 for j in range(n_shards)]
        place = {}
        for i, amounts in transfers(sizes, even_room(sum(sizes.values()), largest)).items():
            left = [(-amount, j) for j, amount in amounts.items()] or [(0, 0)]
            heapify(left)
            for block in sorted(held[i], key=lambda b: (-size_of[b], b)):
                amount, j = left[0]
                place[block] = j
                heapreplace(left, (amount + size_of[block], j))
    return best


def stored_bytes(text: Column) -> Column:
    """Bytes that a document takes in its shard."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def reshard(docs: DataFrame, n_shards: int, blocks: int = BLOCKS) -> DataFrame:
    """Deal the rows of ``docs`` to shards 0 to ``n_shards - 1`` of nearly equal bytes.

    ``docs`` has doc_id, text, ``shard`` (null: in none yet) and ``slot``, the
    place in the shard (null: never written). The result has the same columns
    and rows; slots count from 0 without gaps. Shards whose documents stay are
    read from where they lie, all others are written as one file each, in
    ascending order of doc_id, null first. A document larger than an even shard
    fills one by itself. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    old = F.coalesce("shard", F.lit(NOWHERE)).cast("int").alias("shard")
    unwritten = F.col("slot").isNull().cast("int").alias("unwritten")
    sized = written(docs.select(old, unwritten, F.xxhash64("doc_id", "text").alias("hash"), stored_bytes(F.col("text")).alias("size")), "shard-sizes")
    shards = sized.groupBy("shard").agg(F.sum("size"), F.max("unwritten")).collect()
    total = sum(r[1] for r in shards)
    # One row per old shard, and at most blocks * n_shards more; both go to every worker.
    counts = F.broadcast(spark.createDataFrame([(r[0], -(-r[1] * n_shards * blocks // total)) for r in shards], "shard int, n_blocks long"))
    block = F.pmod("hash", "n_blocks").cast("int").alias("block")
    in_blocks = sized.join(counts, "shard").groupBy("shard", block).agg(F.sum("size").alias("size")).collect()
    place = placed_blocks([tuple(r) for r in in_blocks], n_shards) if in_blocks else {}
    stays = {r[0] for r in shards if 0 <= r[0] < n_shards and not r[2]} - {k for (i, _), j in place.items() if i != j for k in (i, j)}
    plan = F.broadcast(spark.createDataFrame([(i, b, j) for (i, b), j in place.items()], "shard int, block int, new_shard int"))

    row = F.struct(*docs.columns).alias("doc")
    to_write = docs.where(~old.isin(*stays)).select(old, F.xxhash64("doc_id", "text").alias("hash"), row)
    dealt = to_write.join(counts, "shard").select("shard", block, "doc").join(plan, ["shard", "block"]).select(F.col("new_shard").alias("shard"), "doc")
    path = job_dir(spark, "shards", fresh=True)
    files = dealt.repartitionById(n_shards, F.col("shard")).sortWithinPartitions("shard", "doc.doc_id")
    files.withColumn("row", F.monotonically_increasing_id()).write.partitionBy("shard").parquet(path)
    files = spark.read.schema(files.schema.add("row", "long")).parquet(path)
    first = F.broadcast(files.groupBy("shard").agg(F.min("row").alias("first")))  # one row per shard
    places = {"shard": F.col("shard"), "slot": F.col("row") - F.col("first")}
    dealt = files.join(first, "shard").select(*[places.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
    return dealt.unionByName(docs.where(old.isin(*stays))) if stays else dealt


def with_file_shards(docs: DataFrame) -> DataFrame:
    """A table read from files, with each file as a shard; files are numbered by name."""
    named = docs.select("*", F.col("_metadata.file_name").alias("file_name"))
    names = sorted(r[0] for r in named.select("file_name").distinct().collect())
    numbers = F.broadcast(docs.sparkSession.createDataFrame(list(zip(names, range(len(names)), strict=True)), "file_name string, shard int"))
    return named.join(numbers, "file_name").drop("file_name").withColumn("slot", F.lit(None).cast("long"))


def even_shards(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """The documents table in 40 even shards, starting from the files that it lies in."""
    docs = with_file_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return reshard(docs, n_shards).select(
        "doc_id", stored_bytes(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
