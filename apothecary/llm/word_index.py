"""A full-text index over words (FM-index) built with numpy.

The index holds the Burrows-Wheeler transform of a sequence of word numbers in a wavelet
matrix. Many phrases are searched at once: each step of the backward search narrows all
their row ranges by two ranks. Places are found by walking back to the nearest sampled one.
"""

from __future__ import annotations

import numpy as np

#: Every so-manieth place of the text is kept.
SAMPLE_EVERY = 8


class _Bits:
    """A bit vector that counts its ones before any place."""

    def __init__(self, bits: np.ndarray):
        words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def rank(self, i: np.ndarray) -> np.ndarray:
        low = np.left_shift(np.uint64(1), (i & 63).astype(np.uint64)) - np.uint64(1)
        block = i >> 6
        return self.before[block] + np.bitwise_count(self.words[block] & low)

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Begins of all suffixes in order; each separator (0) counts as a symbol of its own."""
    n = len(symbols)
    separators = symbols == 0
    rank = symbols + np.count_nonzero(separators)
    rank[separators] = np.arange(np.count_nonzero(separators))
    _, rank = np.unique(rank, return_inverse=True)
    reach = 1
    while True:
        key = rank * (n + 1)
        key[: n - reach] += rank[reach:] + 1
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.r_[0, sorted_key[1:] != sorted_key[:-1]])
        if rank[order[-1]] == n - 1:
            return order
        reach = min(reach * 2, n)


class WordIndex:
    """Finds phrases in a sequence of word numbers from 1 on, with 0 between segments."""

    def __init__(self, symbols: np.ndarray, vocabulary_size: int):
        symbols = np.concatenate([[0], symbols, [0]]).astype(np.int64)
        order = suffix_order(symbols)
        last = symbols[order - 1]  # the symbol before each suffix
        self.n = len(symbols)
        self.levels = max(int(vocabulary_size).bit_length(), 1)
        self.first_row = np.concatenate(
            [[0], np.cumsum(np.bincount(symbols, minlength=vocabulary_size + 1))]
        )
        sampled = (order % SAMPLE_EVERY == 0) | (last == 0)
        self.sampled = _Bits(sampled)
        self.places = order[sampled] - 1  # of the sequence as given
        self.bits: list[_Bits] = []
        self.zeros: list[int] = []
        for level in reversed(range(self.levels)):
            ones = (last >> level) & 1 == 1
            self.bits.append(_Bits(ones))
            self.zeros.append(int(len(ones) - np.count_nonzero(ones)))
            last = np.concatenate([last[~ones], last[ones]])

    def _rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each symbol stands before row i of the transform."""
        start = np.zeros_like(i)
        for k, level in enumerate(reversed(range(self.levels))):
            one = (symbol >> level) & 1 == 1
            ones_i, ones_start = self.bits[k].rank(i), self.bits[k].rank(start)
            i = np.where(one, self.zeros[k] + ones_i, i - ones_i)
            start = np.where(one, self.zeros[k] + ones_start, start - ones_start)
        return i - start

    def _symbol(self, i: np.ndarray) -> np.ndarray:
        out = np.zeros_like(i)
        for k in range(self.levels):
            one = self.bits[k].get(i)
            ones = self.bits[k].rank(i)
            out = 2 * out + one
            i = np.where(one, self.zeros[k] + ones, i - ones)
        return out

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the phrases, given as rows of word numbers filled up with zeros."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.n, dtype=np.int64)
        for k in reversed(range(phrases.shape[1])):
            on = np.flatnonzero((lengths > k) & (low < high))
            symbol = phrases[on, k]
            low[on] = self.first_row[symbol] + self._rank(symbol, low[on])
            high[on] = self.first_row[symbol] + self._rank(symbol, high[on])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the sequence where the suffixes of these rows begin."""
        out = np.zeros(len(rows), dtype=np.int64)
        left, rows, steps = np.arange(len(rows)), rows.copy(), 0
        while len(left):
            there = self.sampled.get(rows)
            out[left[there]] = self.places[self.sampled.rank(rows[there])] + steps
            left, rows = left[~there], rows[~there]
            symbol = self._symbol(rows)
            rows = self.first_row[symbol] + self._rank(symbol, rows)
            steps += 1
        return out
