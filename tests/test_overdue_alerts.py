"""Overdue alerts over random made-up orders that land in any order, with stops and repeated batches."""

import pytest
from parcelscope.streaming.jobs import overdue_parcel_alerts
from parcelscope.streaming.overdue import OverdueAlerts
from fixtures import frames, random_market

CLOSED = {"delivered", "canceled", "unavailable"}


@pytest.fixture(scope="module")
def orders(spark):
    return frames(spark, random_market(seed=2))["market_orders"].cache()


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_an_empty_stream(spark, orders, scratch):
    alerts = OverdueAlerts(f"{scratch}/table")
    alerts(orders.limit(0), 0)
    assert alerts.read(spark).count() == 0
