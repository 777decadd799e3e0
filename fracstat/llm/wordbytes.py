"""Words of text columns, found and hashed with numpy on Arrow's own buffers.

Texts are read as UTF-8 bytes. A word is a run of bytes that aren't separators;
all separators are ASCII, so words never cut a character. Hashes are 64 bits
wide and depend on the word's bytes alone, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
EXACT_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES = EXACT_VALUES[LOWER]
STEP = np.uint64(0x9E3779B97F4A7C13)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
#: Bytes of text that are hashed at a time.
HASH_BLOCK = 1 << 16
_powers = {}


def separators(pattern_ranges: list[tuple[int, int]]) -> np.ndarray:
    """A table of 256 flags from inclusive ranges of lower-cased bytes."""
    table = np.zeros(256, bool)
    for first, last in pattern_ranges:
        table[first : last + 1] = True
    return table[LOWER]


WHITE_SPACE = separators([(0x20, 0x20), (0x09, 0x0D)])
NOT_ALPHANUMERIC = separators([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (finishing steps of a multiplicative hash)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each text's bounds in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Slices of a batch holding about ``most_bytes`` of text each, so that memory follows the longest text."""
    _, bounds = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most_bytes, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def power(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 2 * HASH_BLOCK), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT_VALUES) -> np.ndarray:
    """A hash of the bytes of each run; ``values`` gives every byte's own number.

    Runs are in the order of their starts. They are hashed block by block, since
    the running sums take many times the memory of the text.
    """
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        low = starts[first]
        last = int(np.searchsorted(starts, low + HASH_BLOCK))
        start, end = starts[first:last] - low, ends[first:last] - low
        n = int(end.max())
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[low : low + n]] * power(STEP, n), out=total[1:])
        hashes[first:last] = mixed((total[end] - total[start]) * power(BACK, n + 1)[start])
        first = last
    return hashes


def words(data: np.ndarray, bounds: np.ndarray, split_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, and the word bounds of every text."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64)
    inside = ~split_at[data]
    cut = np.ones(n + 1, bool)
    cut[1:n] = inside[1:] != inside[:-1]
    cut[bounds] = True
    at = np.flatnonzero(cut)
    runs = inside[at[:-1]]
    starts, ends = at[:-1][runs], at[1:][runs]
    return run_hashes(data, starts, ends, BYTE_VALUES), starts, ends, np.searchsorted(starts, bounds)
