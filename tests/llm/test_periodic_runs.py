"""Periodic runs against a plain search, and on odd and empty tables."""

import random

import numpy as np
from pyspark.sql import functions as F

from parcelscope.llm.periodic_runs import find_periodic_runs, find_runs
from parcelscope.llm.range_successor import RangeSuccessor


def plain_runs(words, least_length=6, least_periods=4):
    n, found = len(words), []
    for period in range(1, n // least_periods + 1):
        equal = [words[i] == words[i + period] for i in range(n - period)] + [False]
        begin = 0
        for at, same in enumerate(equal):
            if same:
                continue
            length = at - begin + period
            smaller = any(all(words[i] == words[i + q] for i in range(begin, begin + length - q)) for q in range(1, period))
            if at > begin and length >= max(least_length, least_periods * period) and not smaller:
                found.append((begin, length, period))
            begin = at + 1
    return sorted(found)


def test_runs_against_a_plain_search():
    random.seed(5)
    for _ in range(400):
        words = []
        while len(words) < random.randrange(90):
            piece = random.choices(range(random.choice([1, 2, 3, 8])), k=random.randint(1, 11))
            words += (piece * random.choice([1, 1, 4, 5, 7]))[: random.randint(1, 70)]
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_neighbours_in_a_range():
    random.seed(6)
    values = np.array(random.sample(range(90), 60))
    index = RangeSuccessor(values)
    for _ in range(200):
        begin = random.randrange(60)
        end = random.randint(begin + 1, 60)
        own, inside = int(values[random.randrange(begin, end)]), values[begin:end].tolist()
        before, after = index.neighbours(np.array([own]), np.array([begin]), np.array([end]))
        assert before[0] == max((v for v in inside if v < own), default=-1)
        assert after[0] == min((v for v in inside if v > own), default=-1)


def test_texts_lose_what_runs_repeat(spark, odd_documents, no_documents):
    texts = ["x buy now\nbuy now buy  now buy now buy y", "a a a a a", "no no no no no no yes", "a a a a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.collapsed, [tuple(x) for x in r.runs]) for r in find_periodic_runs(docs).collect()}
    assert got == {0: ("x buy now y", [(1, 9, 2)]), 1: ("a a a a a", []), 2: ("no yes", [(0, 6, 1)]), 3: ("a a a a a", [])}
    odd = find_periodic_runs(odd_documents.withColumn("runs", F.lit("a column of the same name is replaced")))
    found = {r.doc_id: (r.collapsed, len(r.runs), r.size) for r in odd.collect()}
    assert found[1] == found[2] == found[3] == ("", 0, "kept") and found[6] == ("word", 1, "kept") and odd.count() == 8
    assert find_periodic_runs(no_documents).count() == 0

