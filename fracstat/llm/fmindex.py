"""An FM-index over sequences of small numbers: finds every place where a phrase occurs.

The sequences are laid end to end, each closed by a 0. All suffixes are sorted;
the number before each suffix, in that order, is the Burrows-Wheeler transform,
kept in a wavelet matrix. A phrase is looked up from its last number to its
first, each step narrowing a range of suffixes. Every eighth suffix position
and each sequence's first are stored; others are found by walking back to one.
"""

from __future__ import annotations

import numpy as np

from fracstat.llm.wavelet import WaveletMatrix

SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order.

    Zeros close sequences and count as different, earlier ones smaller. Ranks by
    the first k numbers give ranks by 2k; only suffixes still tied are sorted again.
    """
    n = len(text)
    ends = text == 0
    key = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + ends.sum())
    tied, k = np.arange(n), 0
    rank = np.zeros(n, np.int64)
    while len(tied):
        if k:
            key = rank[tied] * n + rank[tied + k]
        # Numbers of 16 bits are sorted by their digits, which is much faster.
        order = np.argsort(key.astype(np.uint16), kind="stable") if not k and key.max() < 1 << 16 else np.argsort(key)
        tied, key = tied[order], key[order]
        group = rank[tied]
        new_group = np.concatenate(([True], group[1:] != group[:-1]))
        place = group + np.arange(len(tied)) - np.flatnonzero(new_group)[np.cumsum(new_group) - 1]
        new_key = np.concatenate(([True], key[1:] != key[:-1]))
        first = np.flatnonzero(new_key)
        rank[tied] = place[first][np.cumsum(new_key) - 1]
        alone = new_key & np.concatenate((new_key[1:], [True]))
        tied, k = tied[~alone], max(1, 2 * k)
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class FMIndex:
    def __init__(self, text: np.ndarray, n_values: int):
        """``text`` holds numbers from 0 to ``n_values`` - 1 and ends with a 0."""
        order = suffix_order(text)
        before = text[order - 1]
        self.length = len(text)
        self.matrix = WaveletMatrix.build(before.astype(np.uint32), max(1, int(n_values - 1).bit_length()))
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_values))))
        self.sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (phrase number, start position) pairs. Phrases are rows aligned to the right."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.length)
        for step in range(1, phrases.shape[1] + 1):
            going = alive[lengths[alive] >= step]
            value = phrases[going, -step]
            for edge in (low, high):
                edge[going] = self.smaller[value] + self.matrix.rank(value, edge[going])
            alive = alive[low[alive] < high[alive]]
        count = high[alive] - low[alive]
        phrase = np.repeat(alive, count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low[alive], count)
        return phrase, self.positions(row)

    def positions(self, row: np.ndarray) -> np.ndarray:
        """Where the suffixes in some rows start."""
        row, at = row.copy(), np.zeros(len(row), np.int64)
        open_, steps = np.arange(len(row)), 0
        while len(open_):
            done = self.sampled[row[open_]]
            ready = open_[done]
            at[ready] = self.samples[self.sample_rank[row[ready]]] + steps
            open_ = open_[~done]
            value, earlier = self.matrix.access(row[open_])
            row[open_] = self.smaller[value] + earlier
            steps += 1
        return at
