"""Conversations as training sequences that share their common beginnings.

Each turn is written as ``<turn>role``, a line feed, the text and ``</turn>``.
A backslash before every ``<`` and backslash of a role or text (and ``\\n`` for a
line feed in a role) keeps control strings out of them and can be undone.

Conversations that begin with the same turns form a prefix tree. They are
sorted along their turns, which is the tree's depth-first order, and written
into packs of bounded size: a shared turn appears once in a pack, followed by
everything that continues it. A token is a character here. Each turn carries
the position its first token has in its conversation, and the intervals of the
pack that its tokens may attend to: its ancestors and itself. Loss intervals
cover the texts of assistant turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fracstat.llm.store import written

PACK_CHARS = 1 << 16
PACK_LEAVES = 2048
LEARNED_ROLE = "assistant"

_INTERVAL = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_TURN = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()), ("parent", pa.int32())]
    + [("attends", pa.list_(_INTERVAL)), ("loss", _INTERVAL)]
)
_LEAF = pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())])
_PACK_ARROW = pa.schema([("text", pa.string()), ("turns", pa.list_(_TURN)), ("leaves", pa.list_(_LEAF))])
_SPAN = "struct<start:long,end:long>"
PACK = (
    f"text string, turns array<struct<start:long,end:long,position:long,parent:int,attends:array<{_SPAN}>,loss:{_SPAN}>>, "
    "leaves array<struct<conv_id:long,turn:int>>"
)


def escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\<")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def opening(role: str) -> str:
    return "<turn>" + escaped(role).replace("\n", "\\n") + "\n"


CLOSING = "</turn>"


class Pack:
    """One pack in the making."""

    def __init__(self):
        self.parts: list[str] = []
        self.size = 0
        self.turns: list[dict] = []
        self.leaves: list[dict] = []

    def add(self, parent: int, role: str, text: str) -> int:
        """Append a turn below ``parent`` (-1: a first turn) and return its number."""
        head, body = opening(role), escaped(text)
        start, end = self.size, self.size + len(head) + len(body) + len(CLOSING)
        above = self.turns[parent] if parent >= 0 else None
        attends = [dict(i) for i in above["attends"]] if above else []
        if attends and attends[-1]["end"] == start:
            attends[-1]["end"] = end
        else:
            attends.append({"start": start, "end": end})
        loss = {"start": start + len(head), "end": end - len(CLOSING)} if role == LEARNED_ROLE else None
        position = above["position"] + above["end"] - above["start"] if above else 0
        self.turns.append({"start": start, "end": end, "position": position, "parent": parent, "attends": attends, "loss": loss})
        self.parts += [head, body, CLOSING]
        self.size = end
        return len(self.turns) - 1

    def record(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"text": "".join(self.parts), "turns": self.turns, "leaves": self.leaves}], schema=_PACK_ARROW)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack, path = Pack(), []
    for batch in batches:
        for conv_id, turns in zip(batch.column("conv_id"), batch.column("turns"), strict=True):
            turns = [(t["role"], t["text"]) for t in turns.as_py()]
            if pack.size >= PACK_CHARS or len(pack.leaves) >= PACK_LEAVES:
                yield pack.record()
                pack, path = Pack(), []
            shared = 0
            while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
                shared += 1
            del path[shared:]
            for turn in turns[shared:]:
                path.append((turn, pack.add(path[-1][1] if path else -1, *turn)))
            pack.leaves.append({"conv_id": conv_id.as_py(), "turn": path[-1][1]})
    if pack.leaves:
        yield pack.record()


def packs(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` (conv_id, turn, role, text) into packs.

    Rows of a conversation are ordered by turn (null first), then role and text.
    Null roles and texts are empty; repeated rows stay; rows without a conv_id
    belong to none and are left out. An empty table gives no packs.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Each number stands for a turn and all before it, so that equal beginnings sort together.
    path = F.expr("aggregate(turns, array(0L), (p, t) -> concat(p, array(xxhash64(element_at(p, -1), t.role, t.text))))")
    return (
        whole.withColumn("path", path)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .select("conv_id", "turns")
        .mapInArrow(_packed, PACK)
    )


def turns_of(text: str) -> list[tuple[str, str]]:
    """Read the (role, text) turns back from a formatted conversation."""
    found = re.findall(r"<turn>((?:[^\\<\n]|\\.)*)\n((?:[^\\<]|\\.)*)</turn>", text, flags=re.DOTALL)
    return [(unescaped(role), unescaped(body)) for role, body in found]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for pack in batch.to_pylist():
            text, turns = pack["text"], pack["turns"]
            for leaf in pack["leaves"]:
                whole = "".join(text[i["start"] : i["end"]] for i in turns[leaf["turn"]]["attends"])
                learned, at = [], leaf["turn"]
                while at >= 0:
                    if turns[at]["loss"]:
                        learned.append(unescaped(text[turns[at]["loss"]["start"] : turns[at]["loss"]["end"]]))
                    at = turns[at]["parent"]
                learned = "".join(reversed(learned))
                said = turns_of(whole)
                digest = hashlib.sha256("".join(f"{role}\n{body}\n" for role, body in said).encode()).hexdigest()
                rows.append((leaf["conv_id"], len(said), digest, len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(whole)))
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def read_back(packed: DataFrame) -> DataFrame:
    """Per conversation in some packs: number and digest of its turns, learned text, formatted length."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return packed.mapInArrow(_read, schema)


def formatted(conversations: DataFrame) -> DataFrame:
    """Write ``conversations`` as packs to the shared folder and read them back."""
    return read_back(written(packs(conversations), "chat-packs"))
