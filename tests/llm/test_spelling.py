"""Near words and their groups against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from parcelscope.llm.spelling import count_words, group_spellings


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("cell_words", [20_000, 15])
def test_spellings_against_all_pairs(spark, cell_words):
    random.seed(3)
    words = sorted({"".join(random.choices("abéz", k=random.randint(4, 7))) for _ in range(300)} | {"a" * 5000, "a" * 5001})
    n = {w: random.choice([1, 2, 5, 7, 40, 300, 3000]) for w in words}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in words}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = group_spellings(spark.createDataFrame(list(n.items()), "word string, n long"), cell_words=cell_words).collect()
    assert sorted((r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got) == [
        (w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in words]


def test_word_counts_and_empty_tables(spark, odd_documents, no_documents):
    got = {r.word: r.n for r in count_words(odd_documents, most_held=1).collect()}
    assert got == Counter({"one": 2, "ünï": 1, "cödé": 1, "word": 30_000, "x" * 200_000: 1})
    assert group_spellings(count_words(no_documents)).count() == 0
    assert group_spellings(count_words(odd_documents)).where("n_near > 0 OR root <> word").count() == 0
