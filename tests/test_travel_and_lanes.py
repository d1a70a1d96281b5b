"""Reports on travel times, lanes, sellers and buyers against plain computations over random made-up orders."""

import math
import random
import unicodedata

import pytest
from parcelscope.operators import buyers, lanes, late_chance
from fixtures import sources

CLOSED = {"delivered", "canceled", "unavailable"}


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def log_likelihood(n, k):
    return sum(x * math.log(x / n) for x in (k, n - k) if x)


def orders_of(spark, sets):
    outcome = [(f"o{i}", 1, late) for i, (_, late) in enumerate(sets)]
    lines = [(f"o{i}", v) for i, (own, _) in enumerate(sets) for v in own]
    return (spark.createDataFrame(outcome, "order_id string, eligible_delivery int, is_late int"),
            spark.createDataFrame(lines, "order_id string, seller_id string"))


def test_late_chances_recover_simulated_sellers(spark):
    rng = random.Random(4)
    true = {"a": 0.0, "b": 0.05, "c": 0.3, "d": 0.6, "e": 1.0}
    sets = [rng.sample("abcde", rng.choice([1, 2, 2, 3])) for _ in range(6000)]
    sets = [(own, int(any(rng.random() < true[v] for v in own))) for own in sets]
    got = {r.seller_id: r for r in late_chance.seller_late_chance(*orders_of(spark, sets)).collect()}
    assert {v: r.late_chance for v, r in got.items()} == pytest.approx(true, abs=0.04)
    for v, r in got.items():
        own = [(s, late) for s, late in sets if v in s]
        assert (r.orders, r.shared_orders, r.late_orders) == (len(own), sum(len(s) > 1 for s, _ in own), sum(late for _, late in own))


def test_late_chance_without_shared_orders_is_the_plain_rate(spark):
    got = late_chance.seller_late_chance(*orders_of(spark, [(["a"], 1), (["a"], 0), (["b", "b"], 1), ([], 1)]))
    assert sorted(rows(got)) == [("a", 2, 0, 1, 0.5), ("b", 1, 0, 1, 1.0)]
    assert late_chance.seller_late_chance(*orders_of(spark, [([], 1)])).count() == 0
