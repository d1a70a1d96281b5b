"""Token counts by greedy longest match, in time linear in the text."""

from __future__ import annotations

import base64
import re
from collections import Counter, deque
from collections.abc import Iterable

from pyspark.sql import DataFrame

from parcelscope.llm.text_columns import add_text_columns

REMEMBERED = 200_000
#: Letters, digits or signs, each with one blank before it, or white space.
_chunk = re.compile(r" ?[^\W\d_]+| ?\d+| ?[^\w\s]+|_+|\s+")


class PieceCounter:
    """An automaton that counts the pieces of a word without building them.

    Its states are the prefixes of all pieces.  Where no piece goes on with
    the next byte, a state hands over to the state of what is left after its
    longest pieces are taken off (``link``); how many these are (``taken``) is
    known beforehand.  So each byte is read once.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.next: dict[int, int] = {}
        ends, parents = {0: False}, [(0, 0)]
        for piece in pieces:
            state = 0
            for byte in piece:
                key = state << 8 | byte
                if key not in self.next:
                    self.next[key] = len(parents)
                    parents.append((state, byte))
                state = self.next[key]
            ends[state] = bool(piece)
        below: list[list[int]] = [[] for _ in parents]
        for state, (parent, _) in enumerate(parents[1:], 1):
            below[parent].append(state)
        self.link, self.taken = [-1] * len(parents), [0] * len(parents)
        waiting = deque(below[0])
        while waiting:
            state = waiting.popleft()
            waiting.extend(below[state])
            if ends.get(state):
                self.link[state], self.taken[state] = 0, 1
                continue
            parent, byte = parents[state]
            rest, taken = self.link[parent], self.taken[parent]
            while rest >= 0 and rest << 8 | byte not in self.next:
                taken += self.taken[rest]
                rest = self.link[rest]
            if rest >= 0:
                self.link[state], self.taken[state] = self.next[rest << 8 | byte], taken
        self._seen: dict[str, int] = {}

    def count(self, word: bytes) -> int:
        """Number of pieces; a word that pieces can't spell is one unknown piece."""
        state = total = 0
        for byte in word:
            while (onward := self.next.get(state << 8 | byte)) is None:
                total += self.taken[state]
                state = self.link[state]
                if state < 0:
                    return 1
            state = onward
        while state:
            total += self.taken[state]
            state = self.link[state]
            if state < 0:
                return 1
        return total

    def count_text(self, text: str | None) -> tuple[int, int]:
        """Chunks and pieces of a whole text; both 0 if it is null or empty."""
        chunks = Counter(_chunk.findall(text or ""))
        total, seen = 0, self._seen
        for chunk, times in chunks.items():
            if chunk not in seen:
                if len(seen) >= REMEMBERED:
                    seen.clear()
                seen[chunk] = self.count(chunk.encode())
            total += times * seen[chunk]
        return chunks.total(), total


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a vocabulary file with one base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(documents: DataFrame, counter: PieceCounter, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``n_chunks`` and ``n_tokens`` over the whole text."""
    return add_text_columns(documents, "text", lambda texts: list(zip(*map(counter.count_text, texts))),
                            "n_chunks long, n_tokens long", keep=keep)
