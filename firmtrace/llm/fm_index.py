"""A compressed full-text index over sequences of integers, searched backwards.

The Burrows-Wheeler transform of the text is held in a wavelet matrix: one row
of bits for each bit of the symbols, with running counts.  A pattern is searched
from its last symbol to its first, and each step narrows the range of suffixes
that start with what has been read.  All patterns are searched at once, a step
at a time, so that each step is a few array operations.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes in order of their first ``depth`` symbols or more."""
    rank, known = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        follow = np.zeros(len(text), np.int64)
        follow[:-known or None] = rank[known:] + 1
        key = rank * (rank.max(initial=0) + 2) + follow
        order = np.argsort(key, kind="stable")
        if (known := 2 * known) >= depth:
            return order
        ordered = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))


class _Bits:
    """Bits in words of 64 with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = (np.cumsum(counts) - counts).astype(np.int32)

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Index of ``text``, integers from 0, for patterns of up to ``depth`` symbols.

    ``suffixes`` gives the text position of every suffix in sorted order; a range
    found by a search is a range of it.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.size = len(text)
        self.suffixes = sorted_suffixes(text, depth + 1)
        symbols = text[self.suffixes - 1]
        n_symbols = int(text.max(initial=0)) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        self.levels: list[tuple[int, _Bits, int]] = []
        for shift in range(max(1, (n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, _Bits(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        every = np.arange(n_symbols)
        self.origin = self._descend(every, np.zeros(n_symbols, np.int64))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones_before(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def step(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of suffixes that start with ``symbol`` followed by what ``low`` to ``high`` start with."""
        base = self.smaller[symbol] - self.origin[symbol]
        ends = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        return base + ends[:len(low)], base + ends[len(low):]

    def repeated(self, text: np.ndarray, ends: np.ndarray, length: int,
                 least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics cut off at ``length``: which ``text[end - length:end]`` occur ``least`` times or more.

        Returns the index into ``ends`` of those, and their ranges of suffixes.
        A search stops as soon as what it has read occurs less often.
        """
        alive = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size, np.int64)
        for back in range(1, length + 1):
            low, high = self.step(text[ends[alive] - back], low, high)
            more = high - low >= least[alive]
            alive, low, high = alive[more], low[more], high[more]
        return alive, low, high
