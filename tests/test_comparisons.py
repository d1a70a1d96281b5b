"""Sellers against peers, replayed promises and stored slices, each held against a plain computation."""

from collections import defaultdict
from datetime import date

import pytest

from helpers import assert_same_rows
from parcelscope.operators import promises
from parcelscope.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def fact(spark, folder):
    of = jobs.build_order_fact(spark, folder)
    return of, of.where("eligible_delivery = 1").collect()


@pytest.mark.parametrize("target,least", [(95, 5), (50, 1), (100, 12)])
def test_promise_backtest(fact, target, least):
    months = defaultdict(list)
    for o in fact[1]:
        days = lambda r, end: (end.date() - r.purchase_ts.date()).days
        start = date(o.purchase_ts.year, o.purchase_ts.month, 1)
        past = sorted(days(p, p.delivered_ts) for p in fact[1]
                      if p.customer_state == o.customer_state and p.delivered_ts.date() < start)
        promise = None
        if len(past) >= least:
            promise = next(d for d in past if sum(p <= d for p in past) * 100 >= target * len(past))
        months[o.purchase_month].append((promise, o.is_late, days(o, o.delivered_ts), days(o, o.estimated_ts)))
    expected = []
    for month, rows in months.items():
        done = [r for r in rows if r[0] is not None]
        mean = lambda i: sum(r[i] for r in done) / len(done) if done else None
        expected.append((month, len(rows), len(done), sum(r[1] for r in done), sum(r[2] > r[0] for r in done), mean(3), mean(0)))
    assert_same_rows(promises.promise_backtest(fact[0], target, least).collect(), expected)
