"""A wavelet matrix: a sequence of numbers as bit-planes with fast counting.

Plane 0 holds every number's highest bit in order. Numbers with a 0 there go
before those with a 1, each side in order, and plane 1 holds their next bit, and
so on. Counts of ones before each 512-bit block make every query a few table
reads per plane, however long the sequence is. All queries take arrays.
"""

from __future__ import annotations

import numpy as np

BLOCK = 8  # 64-bit words that share one stored count


class WaveletMatrix:
    def __init__(self, length: int, planes: list[np.ndarray], counts: list[np.ndarray], zeros: list[int]):
        self.length, self.planes, self.counts, self.zeros = length, planes, counts, zeros

    @classmethod
    def build(cls, values: np.ndarray, n_bits: int) -> WaveletMatrix:
        planes, counts, zeros = [], [], []
        for bit in range(n_bits - 1, -1, -1):
            ones = (values >> values.dtype.type(bit)) & values.dtype.type(1) != 0
            packed = np.zeros(8 * BLOCK * (len(values) // (64 * BLOCK) + 1), np.uint8)
            packed[: (len(values) + 7) // 8] = np.packbits(ones, bitorder="little")
            planes.append(packed.view(np.uint64))
            in_block = np.bitwise_count(planes[-1]).reshape(-1, BLOCK).sum(axis=1, dtype=np.uint32)
            counts.append(np.concatenate(([0], np.cumsum(in_block)[:-1])).astype(np.uint32))
            values = np.concatenate((values[~ones], values[ones]))
            zeros.append(len(values) - int(ones.sum()))
        return cls(len(values), planes, counts, zeros)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level].view(np.uint8), count=self.length, bitorder="little").astype(bool)

    def to_array(self, dtype=np.uint32) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane to the first."""
        values = np.zeros(self.length, dtype)
        for shift, level in enumerate(range(len(self.planes) - 1, -1, -1)):
            ones = self._bits(level)
            before = np.empty_like(values)
            before[~ones] = values[: self.zeros[level]]
            before[ones] = values[self.zeros[level] :] | dtype(1 << shift)
            values = before
        return values

    def _ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        start = word - word % BLOCK
        plane = self.planes[level]
        found = self.counts[level][word // BLOCK].astype(np.int64)
        for k in range(BLOCK - 1):
            found += np.where(start + k < word, np.bitwise_count(plane[np.minimum(start + k, len(plane) - 1)]), 0)
        rest = plane[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return found + np.bitwise_count(rest)

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers at some positions, and how often each occurs before its position."""
        at, start = at.astype(np.int64), np.zeros(len(at), np.int64)
        values = np.zeros(len(at), np.int64)
        for level, plane in enumerate(self.planes):
            one = (plane[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0
            values = 2 * values + one
            ends = [self._ones_before(level, x) for x in (at, start)]
            at, start = (np.where(one, self.zeros[level] + r, x - r) for r, x in zip(ends, (at, start), strict=True))
        return values, at - start

    def rank(self, values: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each value occurs before a position."""
        at, start = before.astype(np.int64), np.zeros(len(before), np.int64)
        for level in range(len(self.planes)):
            one = (values >> (len(self.planes) - 1 - level)) & 1 != 0
            ends = [self._ones_before(level, x) for x in (at, start)]
            at, start = (np.where(one, self.zeros[level] + r, x - r) for r, x in zip(ends, (at, start), strict=True))
        return at - start

    def occurrences(self, value: int) -> np.ndarray:
        """All positions of one value in order, found by walking its bits back up."""
        start = end = np.array([0])
        end = np.array([self.length])
        for level in range(len(self.planes)):
            low, high = self._ones_before(level, start), self._ones_before(level, end)
            one = (value >> (len(self.planes) - 1 - level)) & 1
            start, end = (self.zeros[level] + low, self.zeros[level] + high) if one else (start - low, end - high)
        at = np.arange(start[0], end[0])
        for level in range(len(self.planes) - 1, -1, -1):
            ones = self._bits(level)
            one = (value >> (len(self.planes) - 1 - level)) & 1
            at = np.flatnonzero(ones)[at - self.zeros[level]] if one else np.flatnonzero(~ones)[at]
        return at
