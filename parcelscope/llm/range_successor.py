"""Wavelet matrix over whole numbers that finds the next larger or smaller one within a range of places."""

from __future__ import annotations

import numpy as np


class RangeSuccessor:
    """Answers many range queries over ``values`` at once, one step for each bit."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            high = (values >> bit) & 1 == 1
            ones = np.zeros(len(values) + 1, np.int32)
            np.cumsum(high, out=ones[1:])
            zeros = len(values) - int(ones[-1])
            self.levels.append((bit, ones, zeros))
            values = np.concatenate([values[~high], values[high]])

    def count_below(self, limit: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many values at places from ``begin`` to ``end`` (left out) are smaller than ``limit``.

        No limit may have more bits than the largest value.
        """
        below = np.zeros(len(limit), np.int64)
        for bit, ones, zeros in self.levels:
            high = (limit >> bit) & 1 == 1
            one_begin, one_end = ones[begin], ones[end]
            below += np.where(high, (end - one_end) - (begin - one_begin), 0)
            begin = np.where(high, zeros + one_begin, begin - one_begin)
            end = np.where(high, zeros + one_end, end - one_end)
        return below

    def nth_smallest(self, nth: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The value that ``nth`` others precede in order, among those at places from ``begin`` to ``end``."""
        found = np.zeros(len(nth), np.int64)
        for bit, ones, zeros in self.levels:
            one_begin, one_end = ones[begin], ones[end]
            low = (end - one_end) - (begin - one_begin)
            high = nth >= low
            found |= high.astype(np.int64) << bit
            nth = np.where(high, nth - low, nth)
            begin = np.where(high, zeros + one_begin, begin - one_begin)
            end = np.where(high, zeros + one_end, end - one_end)
        return found

    def neighbours(self, values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next smaller and the next larger value in the range; -1 where there is none.

        Each of ``values`` must itself stand in its range, once.
        """
        below = self.count_below(values, begin, end)
        before, after = np.full(len(values), -1), np.full(len(values), -1)
        has = below > 0
        before[has] = self.nth_smallest(below[has] - 1, begin[has], end[has])
        has = below + 1 < end - begin
        after[has] = self.nth_smallest(below[has] + 1, begin[has], end[has])
        return before, after
