"""Groups the spellings of a word: rare words one letter away from a much more frequent one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.letter_tree import LetterTree, letter_counts
from parcelscope.session import stored

LETTERS = "A-Za-zÀ-ÿ"
OWN, SAME_LENGTH, ONE_SHORTER = range(3)


def count_words(documents: DataFrame, most_held: int = 200_000) -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in all texts, with A-Z in lower case.

    A null text has none; repeated rows count each.  A task adds up the words
    of its texts before it passes them on, about ``most_held`` at a time.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, held = re.compile(f"[{LETTERS}]+").findall, Counter()
        out = lambda: pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                                 ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    held.update(runs(text.as_buffer().to_pybytes().lower().decode()))
                if len(held) > most_held:
                    yield out()
                    held.clear()
        yield out()

    return documents.select("text").mapInArrow(each, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def group_spellings(words: DataFrame, least_factor: int = 5, cell_words: int = 20_000,
                    sample_words: int = 100_000) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every one of the distinct ``words`` (``word, n``).

    Near words differ by one letter inserted, deleted or replaced; ``n_near``
    counts them.  ``form`` is the near word of largest ``n``, of equal ones
    the first in code point order, if it occurs ``least_factor`` times as
    often as the word or more; ``root`` is where forms lead in the end.
    See ``near_words`` for the other parameters.
    """
    found = near_words(words, cell_words, sample_words)
    formed = F.col("best.n") >= least_factor * F.col("n")
    joined = stored(words.join(found, "word", "left").select(
        "word", F.when(formed, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, F.col("best.n")).alias("form_n")), "spellings")
    roots = _roots(joined, least_factor)
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                     "form_n")


def _roots(joined: DataFrame, least_factor: int) -> DataFrame:
    """``word, root`` of the words with a form.

    Each step of a chain multiplies the count, so its length is bounded by a
    logarithm; each pass doubles the steps taken.
    """
    roots = joined.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = log(max(joined.agg(F.max("n")).first()[0] or 1, least_factor), least_factor) + 1
    for _ in range(ceil(log2(steps)) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def near_words(words: DataFrame, cell_words: int = 20_000, sample_words: int = 100_000) -> DataFrame:
    """``word, n_near, best`` for every word that has near ones; ``best`` is the most frequent, as ``less, word, n``.

    A k-d tree over letter counts cuts the words into cells of about
    ``cell_words`` words, and by length.  It is fitted to about
    ``sample_words`` words, which bears on the size of cells alone.  Each
    word also visits the cells that its edits can reach: of its own length
    those further on, and of the next length.  There, a tree of the cell's own
    words finds those with fitting counts, whose letters are then compared.
    A cell of more than twice its size, as of many anagrams, is cut into
    parts, and every part meets every visitor.
    """
    total = words.count()
    draw = F.pmod(F.xxhash64("word", F.lit("sample")), F.lit(1 << 30)) < (1 << 30) * sample_words / max(total, 1)
    sample = [r.word for r in words.where(draw).select("word").toLocalIterator()]
    tree = LetterTree(letter_counts(sample), max(1, len(sample) * cell_words // max(total, 1)), tight=False)
    tree.points = tree.order = None
    routed = words.select("word", "n").mapInArrow(_visits(tree), "length long, cell long, role int, word string, n long")

    sizes = routed.where(F.col("role") == OWN).groupBy("length", "cell").count()
    parts = F.when(F.col("count") > 2 * cell_words, F.ceil(F.col("count") / cell_words)).otherwise(1)
    cells = stored(sizes.select("length", "cell", parts.cast("int").alias("parts")), "cells")
    split = routed.join(cells, ["length", "cell"]).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    meet = lambda tree_part, visitor_part, role: F.struct(
        tree_part.cast("int").alias("tree_part"), visitor_part.cast("int").alias("visitor_part"), role.cast("int").alias("role"))
    at_home = F.concat(F.transform(every, lambda i: meet(F.col("part"), i, F.lit(OWN))),
                       F.transform(F.filter(every, lambda i: i < F.col("part")), lambda i: meet(i, F.col("part"), F.lit(SAME_LENGTH))))
    visiting = F.transform(every, lambda i: meet(i, F.col("part"), F.col("role")))
    met = split.select("length", "cell", "word", "n", F.explode(F.when(F.col("role") == OWN, at_home).otherwise(visiting)).alias("m"))
    met = met.select("length", "cell", "m.*", "word", "n")
    found = met.groupBy("length", "cell", "tree_part", "visitor_part").applyInPandas(
        _compare, "word string, n_near long, near_n long, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("word"), F.col("near_n").alias("n")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def _visits(tree: LetterTree):
    """Each word in its own cell, and as a visitor in others."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            counts = letter_counts(words)
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            row, home = tree.leaves(counts, 0, 0)
            own = np.empty(len(words), np.int64)
            own[row] = home
            rows = [(row, home, sizes[row], OWN)]
            row, cell = tree.leaves(counts, 1, 1)
            onward = cell > own[row]
            rows.append((row[onward], cell[onward], sizes[row[onward]], SAME_LENGTH))
            row, cell = tree.leaves(counts, 1, 0)
            rows.append((row, cell, sizes[row] + 1, ONE_SHORTER))
            for row, cell, length, role in rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(length), pa.array(cell), pa.array(np.full(len(row), role, np.int32)),
                     batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row))],
                    ["length", "cell", "role", "word", "n"])

    return each


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """Near words within a cell: how many each word has, and the best."""
    cell = cell.sort_values(["role", "word"], ignore_index=True)
    words, role = cell["word"].tolist(), cell["role"].to_numpy()
    counts, length = letter_counts(words), int(cell["length"].iloc[0])
    n_own, n_same = int((role == OWN).sum()), int((role <= SAME_LENGTH).sum())
    letters = lambda part, width: np.frombuffer("".join(part).encode("utf-32-le"), "<u4").reshape(len(part), width)
    longer, shorter = letters(words[:n_same], length), letters(words[n_same:], length - 1)
    tree = LetterTree(counts[:n_own], 16)
    first = 0 if cell["tree_part"].iloc[0] == cell["visitor_part"].iloc[0] else n_own
    links = [np.zeros((2, 0), np.int64)]
    for asked, point in _portions(tree.near(counts[first:n_same], 1, 1), length):
        near = (asked + first > point) & ((longer[asked + first] != longer[point]).sum(1) == 1)
        links.append(np.stack([asked[near] + first, point[near]]))
    for asked, point in _portions(tree.near(counts[n_same:], 1, 0), length):
        short, long = shorter[asked], longer[point]
        same_so_far = np.logical_and.accumulate(short == long[:, :-1], axis=1)
        near = (same_so_far | (short == long[:, 1:])).all(1)
        links.append(np.stack([asked[near] + n_same, point[near]]))
    a, b = np.concatenate(links, axis=1)
    both = pd.DataFrame({"at": np.concatenate([a, b]), "near": np.concatenate([b, a])})
    both["near_n"], both["near_word"] = cell["n"].to_numpy()[both["near"]], cell["word"].to_numpy()[both["near"]]
    both["n_near"] = both.groupby("at")["near"].transform("size")
    best = both.sort_values(["at", "near_n", "near_word"], ascending=[True, False, True]).drop_duplicates("at")
    return best.assign(word=cell["word"].to_numpy()[best["at"]])[["word", "n_near", "near_n", "near_word"]]


def _portions(pairs: Iterator[tuple[np.ndarray, np.ndarray]], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs, few enough at a time to hold the letters of all."""
    most = max(1, (1 << 23) // length)
    for a, b in pairs:
        for at in range(0, len(a), most):
            yield a[at : at + most], b[at : at + most]
