"""Reports against plain computations over random made-up orders."""

from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

import fixtures
from parcelscope.operators import  handoff


def grouped(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(getattr(r, k) for k in keys)].append(r)
    return groups


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def late_of(own):
    eligible = [o for o in own if o.eligible_delivery]
    late = sum(o.is_late for o in eligible)
    return len(eligible), late, 100 * late / len(eligible) if eligible else None


def average(values):
    values = [v for v in values if v is not None]
    return mean(values) if values else None


def test_approval_lags(spark):
    made = [("created", "2022-01-01 00:00:00", None), ("created", "2022-01-02 00:00:00", "2022-01-02 06:00:00"),
            ("created", "2022-01-03 00:00:00", "2022-01-03 02:00:00"), ("created", "2022-01-03 00:00:00", "2022-01-01 00:00:00"),
            ("shipped", "2022-02-03 00:00:00", "soon")]
    orders = spark.createDataFrame(made, "order_status string, order_purchase_timestamp string, order_approved_at string").select(
        "*", *(F.lit(None).cast("string").alias(c) for c in ("order_id", "customer_id", "order_delivered_customer_date",
                                                            "order_estimated_delivery_date")))
    assert sorted(rows(handoff.approval_lag_by_status(orders))) == [
        ("created", "2022-01", 4, 2, 4.0, 6.0, 1), ("shipped", "2022-02", 1, 0, None, None, 1)]
