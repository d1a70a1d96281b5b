"""K-d tree over how often each letter occurs in a word."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BINS = 32
CHUNK = 1 << 15


def letter_counts(words: Sequence[str]) -> np.ndarray:
    """One row for each word: its letters by the last five bits of their code points.

    An edit of one letter raises one count by one at most, and lowers one by
    one at most, also where letters share a count.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64) % BINS
    place = np.repeat(np.arange(len(words)) * BINS, sizes) + letters
    return np.bincount(place, minlength=len(words) * BINS).reshape(-1, BINS).astype(np.int32)


class LetterTree:
    """Halves the points at the median of the widest count until ``leaf_size`` are left or all are equal.

    With ``tight`` boxes, nodes end where their points do; without, they
    cover all counts, so that the tree also has a place for other points.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, tight: bool = True):
        self.points, self.order = points, np.arange(len(points))
        lows, highs, self.spans, children = [], [], [], []
        free = np.zeros(BINS, np.int32), np.full(BINS, np.iinfo(np.int32).max, np.int32)
        waiting = [(0, len(points), *free, None)]
        while waiting:
            begin, end, low, high, parent = waiting.pop()
            number, own = len(children), points[self.order[begin:end]]
            if parent is not None:
                children[parent[0]][parent[1]] = number
            if tight and len(own):
                low, high = own.min(0), own.max(0)
            lows.append(low)
            highs.append(high)
            self.spans.append((begin, end))
            children.append([-1, -1])
            wide = own.max(0) - own.min(0) if len(own) else np.zeros(BINS, int)
            if end - begin <= leaf_size or not wide.any():
                continue
            axis = int(np.argmax(own.std(0)))
            cut = min(int(np.median(own[:, axis])), int(own[:, axis].max()) - 1)
            under = own[:, axis] <= cut
            self.order[begin:end] = np.concatenate([self.order[begin:end][under], self.order[begin:end][~under]])
            middle, low_high, high_low = begin + int(under.sum()), high.copy(), low.copy()
            low_high[axis], high_low[axis] = cut, cut + 1
            waiting += [(begin, middle, low, low_high, (number, 0)), (middle, end, high_low, high, (number, 1))]
        self.low, self.high = np.array(lows), np.array(highs)
        self.spans, self.children = np.array(self.spans), np.array(children)

    def leaves(self, queries: np.ndarray, more: int, less: int) -> tuple[np.ndarray, np.ndarray]:
        """Queries and the leaves that may hold a point with ``more`` letters more and ``less`` letters less."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        found = []
        while len(query):
            near = _within(self.low[node] - queries[query], queries[query] - self.high[node], more, less)
            query, node = query[near], node[near]
            leaf = self.children[node, 0] < 0
            found.append(np.stack([query[leaf], node[leaf]]))
            query, node = np.repeat(query[~leaf], 2), self.children[node[~leaf]].ravel()
        query, leaf = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return query, leaf

    def near(self, queries: np.ndarray, more: int, less: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Queries and points that have up to ``more`` letters more and up to ``less`` letters less, in portions."""
        for at in range(0, len(queries), CHUNK):
            query, leaf = self.leaves(queries[at : at + CHUNK], more, less)
            begin, size = self.spans[leaf, 0], np.diff(self.spans[leaf]).ravel()
            for part in np.array_split(np.arange(len(query)), max(1, int(size.sum()) >> 18)):
                own = size[part]
                inner = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
                point = self.order[np.repeat(begin[part], own) + inner]
                asked = np.repeat(query[part], own) + at
                apart = self.points[point] - queries[asked]
                close = _within(apart, -apart, more, less)
                yield asked[close], point[close]


def _within(above: np.ndarray, below: np.ndarray, more: int, less: int) -> np.ndarray:
    return (np.maximum(above, 0).sum(1) <= more) & (np.maximum(below, 0).sum(1) <= less)
