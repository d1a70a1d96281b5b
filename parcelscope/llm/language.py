"""Language of a text: known words first, shorter and shorter letter groups for the rest."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.sampling import sample_per_value
from parcelscope.llm.text_columns import add_text_columns

UNDETERMINED = "und"
LONGEST = 5
REMEMBERED = 100_000
_word = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    return _word.findall((text or "").lower())


def letter_groups(word: str, length: int) -> list[str]:
    """All groups of ``length`` characters of a word between two blanks."""
    padded = f" {word} "
    return [padded[i : i + length] for i in range(len(padded) - length + 1)]


class FrequencyTable:
    """Log frequency of each item in each language, less the item's mean over languages."""

    def __init__(self, counts: list[Counter], least: int = 1):
        items = sorted({x for own in counts for x in own})
        table = np.array([[own[x] for own in counts] for x in items], float).reshape(-1, len(counts))
        often = table.sum(1) >= least
        logs = np.log((table + 0.1) / (table.sum(0) + 1))
        self.rows = (logs - logs.mean(1, keepdims=True))[often].astype(np.float32)
        self.index = {x: i for i, x in enumerate(x for x, keep in zip(items, often) if keep)}


class LanguageModel:
    """Scores words by language.

    A known word scores by its log frequency in each language.  An unseen one
    scores by the mean of its known letter groups of 5 characters; if it has
    none, of 4, and so on.  A word without any known letter says nothing.
    """

    def __init__(self, counts: dict[str, Counter]):
        self.languages = sorted(counts)
        self.known = FrequencyTable([counts[x] for x in self.languages], least=2)
        self.groups = []
        for n in range(LONGEST, 0, -1):
            groups = [Counter() for _ in self.languages]
            for own, language in zip(groups, self.languages):
                for word, count in counts[language].items():
                    for group in letter_groups(word, n):
                        own[group] += count
            self.groups.append((n, FrequencyTable(groups)))
        self._seen: dict[str, int] = {}
        self._rows = None

    def evidence(self, word: str) -> np.ndarray:
        """What a word adds to the score of each language."""
        if word in self.known.index:
            return self.known.rows[self.known.index[word]]
        for n, table in self.groups:
            found = [table.index[g] for g in letter_groups(word, n) if g.strip() and g in table.index]
            if found:
                return table.rows[found].mean(0)
        return np.zeros(len(self.languages))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language of a whole text and the chance of it; ``und`` and 0 if it has no letter."""
        counts = list(Counter(words(text)).items())
        if not self.languages or not any(c.isalpha() for word, _ in counts for c in word):  # signs such as ½ are in words
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for at in range(0, len(counts), REMEMBERED):
            part = counts[at : at + REMEMBERED]
            total += np.array([count for _, count in part], float) @ self._rows_of([word for word, _ in part])
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())

    def _rows_of(self, wanted: list[str]) -> np.ndarray:
        """The evidence of each word, remembered from text to text."""
        if self._rows is None or len(self._seen) + len(wanted) > 2 * REMEMBERED:
            self._seen, self._rows = {}, np.zeros((2 * REMEMBERED, len(self.languages)), np.float32)
        seen = self._seen
        for word in wanted:
            if word not in seen:
                self._rows[len(seen)] = self.evidence(word)
                seen[word] = len(seen)
        return self._rows[[seen[word] for word in wanted]]


def learn_languages(documents: DataFrame, sample_rows: int = 1000, longest: int = 200_000) -> LanguageModel:
    """Word frequencies of each non-null ``lang`` of ``documents``.

    They come from all words of about ``sample_rows`` documents of each
    language; texts of over ``longest`` characters are left out of the sample.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own: dict[str, Counter] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own.setdefault(language, Counter()).update(words(text.as_py()))
            rows = [(language, word, n) for language, found in own.items() for word, n in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, kinds)],
                                             ["lang", "word", "n"])

    kinds = [pa.string(), pa.string(), pa.int64()]
    sample = sample_per_value(documents.select("lang", "text", "doc_id"), "lang", "doc_id", sample_rows)
    counted = sample.where(F.length("text") <= longest).select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    counted = counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts: dict[str, Counter] = {}
    for language, word, n in _rows(counted):
        counts.setdefault(language, Counter())[word] = n
    return LanguageModel(counts)


def _rows(frame: DataFrame) -> Iterable[tuple]:
    table = frame.toArrow()
    return zip(*(column.to_pylist() for column in table.columns))


def identify_language(documents: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``lang_score``, its chance, over the whole text."""
    return add_text_columns(documents, "text", lambda texts: list(zip(*map(model.classify, texts))),
                            "lang_pred string, lang_score double", keep=keep)
