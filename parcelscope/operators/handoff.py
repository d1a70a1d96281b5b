"""Where delays start: seller hand-over versus carrier transit.

A late delivery can come from a seller handing the parcel to the carrier
after its shipping deadline, or from a slow carrier.  These reports use the
hand-over time of the order (``order_delivered_carrier_date``) and each
line's seller deadline (``shipping_limit_date``), parsed with the same time
rules as every other time column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.functions import columns as C
from parcelscope.operators import facts

MICROS_PER_HOUR = 3_600_000_000.0


def _hours(start, end):
    return C.elapsed_micros(start, end) / F.lit(MICROS_PER_HOUR)


def seller_handoff_delay(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: item lines, lines whose order reached the carrier, lines
    handed over after the seller's deadline, their share, the mean delay of
    late hand-overs in hours, and how many of those orders then arrived late.

    Lines are folded per seller and order first, so that an order of several
    lines counts once among those that arrived late.
    """
    outcome = facts.order_outcome(orders, keep=("order_delivered_carrier_date",)).select(
        "order_id", "is_late",
        C.parse_time(F.col("order_delivered_carrier_date")).alias("carrier_ts"),
    )
    lines = items.select("order_id", "seller_id", C.parse_time("shipping_limit_date").alias("limit_ts"))
    joined = lines.join(outcome, "order_id")
    late_handoff = F.col("carrier_ts") > F.col("limit_ts")
    per_order = joined.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("carrier_ts").isNotNull() & F.col("limit_ts").isNotNull()).alias("handed_over"),
        F.count_if(late_handoff).alias("late_handoffs"),
        F.sum(F.when(late_handoff, _hours("limit_ts", "carrier_ts"))).alias("late_hours"),
        F.max("is_late").alias("is_late"),
    )
    g = per_order.groupBy("seller_id").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in ("lines", "handed_over", "late_handoffs")),
        F.sum("late_hours").alias("late_hours"),
        F.count_if((F.col("late_handoffs") > 0) & (F.col("is_late") == 1)).alias("late_handoffs_delivered_late"),
    ).withColumn("avg_late_handoff_hours", C.ratio("late_hours", "late_handoffs"))
    return g.select(
        "seller_id", "lines", "handed_over", "late_handoffs",
        C.pct("late_handoffs", "handed_over").alias("late_handoff_pct"),
        "avg_late_handoff_hours", "late_handoffs_delivered_late",
    )


def carrier_transit_by_lane(orders: DataFrame, order_fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per lane (seller region to customer region) over all eligible
    single-seller orders: late orders and late rate, and mean days from
    purchase to hand-over and in transit.  The means leave out orders without
    a valid hand-over between purchase and delivery.  Orders are folded per
    (seller, customer region) before the seller's region is attached."""
    carrier = orders.select("order_id", C.parse_time(F.col("order_delivered_carrier_date")).alias("carrier_ts"))
    rows = (
        facts.single_seller(order_fact).where(F.col("eligible_delivery") == 1)
        .join(carrier, "order_id", "left")
    )
    handed = (F.col("carrier_ts") >= F.col("purchase_ts")) & (F.col("carrier_ts") <= F.col("delivered_ts"))
    per_seller = rows.groupBy(F.col("sole_seller_id").alias("seller_id"), "customer_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(handed).alias("handed"),
        F.sum(F.when(handed, _hours("purchase_ts", "carrier_ts") / 24)).alias("handoff_days"),
        F.sum(F.when(handed, _hours("carrier_ts", "delivered_ts") / 24)).alias("transit_days"),
        F.sum("is_late").alias("late"),
    )
    lanes = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id").groupBy(
        "seller_state", "customer_state").agg(
        F.sum("n").cast("bigint").alias("orders"),
        F.sum("handed").alias("handed"),
        F.sum("handoff_days").alias("handoff_days"),
        F.sum("transit_days").alias("transit_days"),
        F.sum("late").cast("bigint").alias("late_orders"),
    )
    return lanes.select(
        "seller_state", "customer_state", "orders",
        C.ratio("handoff_days", "handed").alias("avg_handoff_days"),
        C.ratio("transit_days", "handed").alias("avg_transit_days"),
        "late_orders", C.pct("late_orders", "orders").alias("late_pct"),
    )


def approval_lag_by_status(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per order status and purchase month: orders, approved orders, mean and
    approximate 90th-percentile hours from purchase to payment approval, and
    orders never approved.  Shows orders stalling before fulfilment starts.
    Approval times before the purchase are not counted as approvals.
    """
    o = facts.order_outcome(orders, keep=("order_approved_at",)).withColumn(
        "approved_ts", C.parse_time(F.col("order_approved_at")))
    valid = F.col("approved_ts") >= F.col("purchase_ts")
    lag = F.when(valid, _hours("purchase_ts", "approved_ts"))
    g = o.groupBy("order_status", "purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(valid).alias("approved_orders"),
        F.avg(lag).alias("avg_approval_hours"),
        F.percentile_approx(lag, 0.9, accuracy).alias("p90_approval_hours"),
        F.count_if(F.col("approved_ts").isNull()).alias("never_approved"),
    )
    return g.select("order_status", "purchase_month", "orders", "approved_orders", "avg_approval_hours",
                    "p90_approval_hours", "never_approved")
