"""Passages of benchmark items in documents, found through an index of each shard.

Words are runs of digits, letters and characters outside ASCII, with A-Z in
lower case.  A window is ten consecutive words of an item, or all words of a
shorter item.  Document words inside any occurrence of a window are hit.
"""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.fm_index import FMIndex
from parcelscope.llm.text_columns import add_text_columns
from parcelscope.session import stored

WINDOW = 10
_word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_as_blank = bytes(c + 32 if 65 <= c <= 90 else c if _word.match(bytes([c])) else 32 for c in range(256))
FOUND = "n_words long, hit_words array<struct<first:int,end:int>>, items array<string>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_as_blank).split()


class Phrases:
    """The distinct windows of benchmark items, by length, and the items of each."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, (_, text) in enumerate(items):
            own = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)], np.int32)
            if len(own):
                length = min(window, len(own))
                by_length.setdefault(length, []).append((item, sliding_window_view(own, length)))
        self.groups = []
        for length, parts in sorted(by_length.items()):
            windows, number = np.unique(np.concatenate([w for _, w in parts]), axis=0, return_inverse=True)
            owners = np.repeat(np.array([i for i, _ in parts], np.int32), [len(w) for _, w in parts])
            order = np.argsort(number, kind="stable")
            first = np.concatenate([[0], np.cumsum(np.bincount(number))])
            self.groups.append((length, windows, owners[order], first))

    def find(self, texts: list[str | None], hit_words: list | None = None, items: list | None = None) -> list[list]:
        """For each text its number of words, ranges of hit words, and items with occurrences.

        The texts are one shard.  Ranges and items found before join the new
        ones.  Only stretches of words that all occur in some item, at least
        as long as the shortest window, enter the index: no other word can
        lie in an occurrence.
        """
        coded = [np.fromiter(map(self.vocabulary.get, own, repeat(0)), np.int32, len(own)) for own in map(words, texts)]
        sizes = np.array([len(c) for c in coded])
        starts = np.cumsum(sizes + 1) - sizes
        shard = np.zeros(int((sizes + 1).sum()) + 1, np.int32)
        for start, own in zip(starts, coded):
            shard[start : start + len(own)] = own
        edges = np.zeros(len(shard) + 1, np.int32)
        named: list[set[str]] = [set(x or ()) for x in items or repeat((), len(texts))]
        for start, ranges in zip(starts, hit_words or ()):
            for r in ranges or ():
                edges[start + r["first"]] += 1
                edges[start + r["end"]] -= 1
        places = self._searchable(shard)
        if len(places):
            index = FMIndex(shard[places])
            for length, windows, owners, first in self.groups:
                begin, end = index.search(windows)
                count = end - begin
                rows = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                at, window = places[index.locate(rows)], np.repeat(np.arange(len(windows)), count)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + length, -1)
                text = np.searchsorted(starts, at, "right") - 1
                for i, w in np.unique(np.stack([text, window], 1), axis=0).tolist():
                    named[i].update(self.names[o] for o in owners[first[w] : first[w + 1]])
        change = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(edges) > 0, [0]]).astype(np.int8)))
        ranges: list[list] = [[] for _ in texts]
        begins = change[::2]
        for i, first, end in zip(np.searchsorted(starts, begins, "right") - 1, begins, change[1::2]):
            ranges[i].append({"first": int(first - starts[i]), "end": int(end - starts[i])})
        return [sizes.tolist(), ranges, [sorted(x - {None}) for x in named]]

    def _searchable(self, shard: np.ndarray) -> np.ndarray:
        """Places of long enough stretches of known words, each with the blank that follows it."""
        blanks = np.flatnonzero(shard == 0)
        length = np.diff(blanks) - 1
        long = (length > 0) & (length >= min((n for n, *_ in self.groups), default=len(shard)))
        size = length[long] + 1
        return np.repeat(blanks[:-1][long] + 1 - np.cumsum(size) + size, size) + np.arange(size.sum())


def find_benchmark(documents: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window: int = WINDOW,
                   block_chars: int = 10_000_000) -> DataFrame:
    """``documents`` with ``n_words``, ranges of ``hit_words`` and the ``items`` they come from.

    Null and empty texts have no word.  Items without a word are ignored; hits
    of an item with a null id count, under no name.  ``benchmark`` goes to the
    executors in blocks of about ``block_chars`` characters, each against all
    documents, so its size is not bounded.  Every fourth block ends in a stored
    table, so that a task never runs more than four of them at once.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    named = benchmark.select(F.col("item_id").cast("string"), "text")
    kept = documents.columns if keep is None else keep
    for k in range(blocks):
        block = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        phrases = Phrases([tuple(r) for r in block.collect()], window)
        last = k == blocks - 1
        documents = add_text_columns(documents, "text", phrases.find, FOUND, also=["hit_words", "items"] if k else [],
                                     keep=kept if last else list(dict.fromkeys([*kept, "text"])))
        if k % 4 == 3 and not last:
            documents = stored(documents, "benchmark")
    return documents


def cut_hits(documents: DataFrame) -> DataFrame:
    """The texts without the words of ``hit_words`` and what stands between them."""

    def cut(texts: list[str | None], hit_words: list) -> list[list]:
        return [[_cut(t, ranges) if ranges else t for t, ranges in zip(texts, hit_words)]]

    return add_text_columns(documents, "text", cut, "text string", also=["hit_words"])


def _cut(text: str, ranges: list[dict]) -> str:
    raw = text.encode()
    places = [m.span() for m in _word.finditer(raw.lower())]
    out, at = [], 0
    for r in ranges:
        out.append(raw[at : places[r["first"]][0]])
        at = places[r["end"] - 1][1]
    return b"".join([*out, raw[at:]]).decode()
