"""Stretches of a text that repeat the same few words again and again.

A run is a stretch of words with a smallest period that no neighbouring word
continues.  Blocks of 1, 2, 4... words, side by side, look for their nearest
other occurrence before and after them.  A run of four periods or more holds
a block at least as long as its period, with such an occurrence exactly one
period away, so that no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from parcelscope.llm.range_successor import RangeSuccessor
from parcelscope.llm.text_columns import add_text_columns

PART_WORDS = 1 << 17


def find_runs(symbols: np.ndarray, least_length: int = 6, least_periods: int = 4) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in ``symbols``, by start and period.

    A run is at least ``least_length`` symbols and ``least_periods`` periods
    long; ``least_periods`` must be 4 or more.
    """
    names, order = block_names(symbols)
    found = [_neighbours_one_apart(symbols)]
    if len(names) > 1:
        found += _nearest_occurrences(names, order)
    place, period = np.concatenate(found, axis=1)
    begin, end = _extended(names, place, place + period)
    runs = np.stack([begin, end - begin, period], axis=1)
    return np.unique(runs[runs[:, 1] >= np.maximum(least_length, least_periods * period)], axis=0)


def block_names(symbols: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Names of all blocks of 1, 2, 4... symbols by the place they begin at, and the sorted suffixes.

    Equal blocks share a name: the place, among the sorted suffixes, of the
    first that begins with the block.  Lengths of which no block occurs twice
    are left out.  A last name, -1, stands for the end.
    """
    n, length, names = len(symbols), 1, []
    order = np.argsort(symbols, kind="stable")
    name = np.full(n + 1, -1, np.int32)
    name[order] = _group_starts(symbols[order])
    while True:
        size = np.bincount(name[:n], minlength=n)
        open_ = order[size[name[order]] > 1]
        if not len(open_):
            return names, order
        names.append(name)
        group = name[open_].astype(np.int64)
        key = group * (n + 1) + name[np.minimum(open_ + length, n)] + 1
        turn = np.argsort(key, kind="stable")
        key, open_ = key[turn], open_[turn]
        place = group + np.arange(len(group)) - _group_starts(group)
        order = order.copy()
        order[place] = open_
        name = name.copy()
        name[open_] = place[_group_starts(key)]
        length *= 2


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    """For each of the sorted values, where its equals begin."""
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(ordered)), 0))


def _neighbours_one_apart(symbols: np.ndarray) -> np.ndarray:
    """Places of symbols that follow themselves, and the period 1: single symbols need no search."""
    place = np.flatnonzero(symbols[1:] == symbols[:-1])
    return np.stack([place, np.ones_like(place)])


def _nearest_occurrences(names: list[np.ndarray], order: np.ndarray) -> Iterator[np.ndarray]:
    """Places and distances of equal blocks, one a block's length or less after the other."""
    n = len(order)
    twice = np.bincount(names[1][:n], minlength=n)[names[1][order]] > 1
    index = RangeSuccessor(order[twice])
    kept = np.concatenate([[0], np.cumsum(twice)])
    for level, name in enumerate(names[1:], 1):
        length = 1 << level
        size = np.bincount(name[:n], minlength=n)
        block = np.arange(0, n, length)
        block = block[size[name[block]] > 1]
        first = name[block]
        before, after = index.neighbours(block, kept[first], kept[first + size[first]])
        for low, high in ((before, block), (block, after)):
            apart = high - low
            near = (low >= 0) & (apart > length // 2) & (apart <= length)
            yield np.stack([low[near], apart[near]])


def _extended(names: list[np.ndarray], low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretch around ``low`` and ``high`` that repeats at their distance."""
    begin, begin_high, end_low, end = low.copy(), high.copy(), low.copy(), high.copy()
    for level in reversed(range(len(names))):
        name, length = names[level], 1 << level
        same = name[end_low] == name[end]
        end_low[same] += length
        end[same] += length
        same = (begin >= length) & (name[begin - length] == name[begin_high - length])
        begin[same] -= length
        begin_high[same] -= length
    return begin, end


def find_periodic_runs(documents: DataFrame, least_length: int = 6, least_periods: int = 4,
                       keep: Sequence[str] | None = None) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``, columns of the same name replaced.

    ``runs`` lists ``start, length, period`` in words, which ASCII white space
    parts, by start and period.  ``collapsed`` is the text with one blank
    between words and each run cut to its first period.  A null text and one
    without words have no run and an empty ``collapsed``; every row counts by
    itself, repeated ones too.
    """

    def compute(texts: list[str | None]) -> list[list]:
        words = [(t or "").encode().split() for t in texts]
        sizes = np.cumsum([0, *map(len, words)])
        runs, collapsed = [], []
        for begin, end in _parts(sizes):
            found, clean = _collapse(words[begin:end], least_length, least_periods)
            runs += found
            collapsed += clean
        return [runs, collapsed]

    return add_text_columns(documents, "text", compute,
                            "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", keep=keep)


def _parts(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive texts with about PART_WORDS words together, or one longer text."""
    edges = np.flatnonzero(np.diff(sizes[1:] // PART_WORDS)) + 1
    return zip([0, *edges.tolist()], [*edges.tolist(), len(sizes) - 1])


def _collapse(texts: list[list[bytes]], least_length: int, least_periods: int) -> tuple[list[list[dict]], list[str]]:
    """Runs and collapsed text of several texts, which share no symbol and so no run."""
    symbols: list[int] = []
    starts = [0]
    for words in texts:
        last = dict(zip(words, range(len(symbols), len(symbols) + len(words))))
        symbols += map(last.__getitem__, words)
        starts.append(len(symbols))
    runs = find_runs(np.array(symbols, np.int64), least_length, least_periods)
    edges = np.searchsorted(runs[:, 0], starts)
    found, collapsed = [], []
    for words, first, begin, end in zip(texts, starts, edges, edges[1:]):
        own = (runs[begin:end] - [first, 0, 0]).tolist()
        if own:
            stay = np.ones(len(words), bool)
            for start, length, period in own:
                stay[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(stay)]
        found.append([{"start": s, "length": n, "period": p} for s, n, p in own])
        collapsed.append(b" ".join(words).decode())
    return found, collapsed
