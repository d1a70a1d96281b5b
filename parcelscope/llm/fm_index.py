"""Full-text index of a sequence of small whole numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

SAMPLED = 16


class WaveletMatrix:
    """Counts of a symbol before a place, one level for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            high = (symbols >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(high)]), int(len(high) - high.sum())))
            symbols = np.concatenate([symbols[high == 0], symbols[high == 1]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        first = np.zeros_like(places)
        for bit, ones, zeros in self.levels:
            high = (symbols >> bit) & 1 == 1
            places = np.where(high, zeros + ones[places], places - ones[places])
            first = np.where(high, zeros + ones[first], first - ones[first])
        return places - first

    def symbols(self, places: np.ndarray) -> np.ndarray:
        """The symbol at each place."""
        out = np.zeros_like(places)
        for bit, ones, zeros in self.levels:
            high = ones[places + 1] > ones[places]
            out |= high.astype(out.dtype) << bit
            places = np.where(high, zeros + ones[places], places - ones[places])
        return out


class FMIndex:
    """Finds patterns backwards through the symbols that precede the sorted suffixes.

    Symbols are above 0; 0 separates stretches and stands in no pattern.
    """

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols.astype(np.int64) + 1, 0)
        order = suffix_order(text)
        self.preceding = WaveletMatrix(text[order - 1], int(text.max()).bit_length())
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = np.where(order % SAMPLED == 0, order, -1)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end, among the sorted suffixes, of those that start with each row of ``patterns``."""
        begin, end = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.sampled))
        live = np.arange(len(patterns))
        for symbols in patterns.T[::-1].astype(np.int64) + 1:
            known = symbols[live] < len(self.below) - 1
            end[live[~known]] = begin[live[~known]] = 0
            live = live[known]
            own = symbols[live]
            begin[live] = self.below[own] + self.preceding.rank(own, begin[live])
            end[live] = self.below[own] + self.preceding.rank(own, end[live])
            live = live[begin[live] < end[live]]
        return begin, np.maximum(begin, end)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows begin: step back to the next sampled one."""
        rows, steps, out = rows.copy(), 0, np.empty(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            at = self.sampled[rows[open_]]
            out[open_[at >= 0]] = at[at >= 0] + steps
            open_, steps = open_[at < 0], steps + 1
            own = self.preceding.symbols(rows[open_])
            rows[open_] = self.below[own] + self.preceding.rank(own, rows[open_])
        return out


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by doubling the length that is sorted.

    The last symbol must be the smallest and stand nowhere else.
    """
    n, length = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        later = np.zeros(n, np.int64)
        later[: max(0, n - length)] = rank[length:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        if rank[order[-1]] == n - 1:
            return order
        length *= 2
