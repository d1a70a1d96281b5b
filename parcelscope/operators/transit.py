"""Parcels on their way: how long they take, and how many are under way each day.

Both reports fold orders to counts by region and date first; what follows
grows with regions and days, not with orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import columns as C
from parcelscope.session import stored

CLOSED = [C.DELIVERED, C.CANCELED, "unavailable"]


def is_open(status: str = "order_status") -> Column:
    """True while an order may still arrive; an unknown status counts as open."""
    return F.coalesce(~F.col(status).isin(CLOSED), F.lit(True))


def last_date(orders: DataFrame, *times: str) -> date | None:
    """The latest calendar date among valid values of the columns ``times``."""
    return orders.agg(F.greatest(*(F.max(F.to_date(C.parse_time(t))) for t in times))).first()[0]


def _with_region(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left")


def delivery_time_curves(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of orders that arrive within each number of days, per region.

    Orders that have not arrived count as waiting until the last date of the
    table and then leave the count, so that slow deliveries still under way
    don't make a region look fast (the product-limit estimate).  ``days`` are
    calendar days from purchase; each number on which an order arrived has a
    row, with the orders that waited at least as long and those that arrived.
    """
    last = last_date(orders, "order_purchase_timestamp", "order_delivered_customer_date")
    bought, came = C.parse_time("order_purchase_timestamp"), C.parse_time("order_delivered_customer_date")
    arrived = (F.col("order_status") == C.DELIVERED) & (came >= bought)
    end = F.when(arrived, F.to_date(came)).when(is_open(), F.lit(last).cast("date"))
    waits = _with_region(orders.select("customer_id", F.date_diff(end, F.to_date(bought)).alias("days"),
                                       F.coalesce(arrived, F.lit(False)).alias("arrived")).where("days IS NOT NULL"), customers)
    counts = waits.groupBy("customer_state", "days").agg(F.count("*").alias("ended"), F.count_if("arrived").alias("arrived_orders"))

    region = Window.partitionBy("customer_state")
    counts = counts.withColumn("waiting_orders", F.sum("ended").over(region.orderBy(F.desc("days"))))
    stay = F.product(1 - F.col("arrived_orders") / F.col("waiting_orders")).over(region.orderBy("days"))
    return counts.withColumn("arrived_share", 1 - stay).where("arrived_orders > 0").select(
        "customer_state", "days", "waiting_orders", "arrived_orders", "arrived_share")


def parcels_in_transit(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Parcels handed over, delivered, under way and overdue, per region and day.

    A parcel is under way from the day the carrier got it until the day before
    its delivery, and overdue from the promised day on.  Each adds one on the
    day it begins and takes one on the day it ends; running sums over the days
    give the counts.  Days without parcels have rows too, from a region's first
    hand-over to the last date of the table.  Parcels delivered before their
    hand-over are left out, and closed orders without a delivery time.
    """
    last = last_date(orders, "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date")
    day = lambda name: F.to_date(C.parse_time(name))
    parcels = orders.select("customer_id", "order_status", day("order_delivered_carrier_date").alias("begin"),
                            day("order_delivered_customer_date").alias("end"), day("order_estimated_delivery_date").alias("promised"))
    parcels = parcels.where(F.col("begin").isNotNull() & F.coalesce(F.col("end") >= F.col("begin"), is_open()))
    overdue = F.greatest("begin", "promised")
    change = lambda when, **by: F.struct(when.alias("day"), *(F.lit(by.get(c, 0)).alias(c) for c in ("began", "ended", "due")))
    counted = F.col("promised").isNotNull() & F.coalesce(overdue < F.col("end"), F.lit(True))
    changes = F.array(change(F.col("begin"), began=1), change(F.col("end"), ended=1),
                      change(F.when(counted, overdue), due=1), change(F.when(counted, F.col("end")), due=-1))
    moves = _with_region(parcels.select("customer_id", F.explode(changes).alias("c")).select("customer_id", "c.*"), customers)
    moves = stored(moves.where(F.col("day") <= F.lit(last)).groupBy("customer_state", "day").agg(
        *(F.sum(c).alias(c) for c in ("began", "ended", "due"))), "parcel-moves")

    first = moves.where("began > 0").groupBy("customer_state").agg(F.min("day").alias("first"))
    calendar = first.select("customer_state", F.explode(F.sequence("first", F.lit(last))).alias("day"))
    days = calendar.unionByName(moves, allowMissingColumns=True).groupBy("customer_state", "day").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("began", "ended", "due")))
    so_far = Window.partitionBy("customer_state").orderBy("day")
    return days.select("customer_state", "day", F.col("began").alias("handed_over"), F.col("ended").alias("delivered"),
                       F.sum(F.col("began") - F.col("ended")).over(so_far).alias("in_transit"), F.sum("due").over(so_far).alias("overdue"))
