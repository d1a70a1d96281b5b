"""Stored summaries from which medians and distinct buyers of any slice follow without its orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["year", "state", "month"]


def slice_summaries(order_fact: DataFrame, log_registers: int = 14, quantile_items: int = 1000) -> DataFrame:
    """Order counts and two sketches per purchase year, region and purchase month.

    ``buyers`` counts distinct buyers within about 0.8 percent (standard
    error, for 2**14 registers), ``days`` holds delivery days of eligible orders
    for quantiles within about 0.3 percent in rank (for 1000 items).  Both can
    be merged without losing accuracy, and are exact for small groups.
    """
    return order_fact.groupBy(F.col("purchase_year").alias("year"), F.col("customer_state").alias("state"),
                              F.col("purchase_month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("eligible_delivery").alias("eligible_orders"),
        F.hll_sketch_agg("customer_unique_id", log_registers).alias("buyers"),
        F.kll_sketch_agg_double("delivery_days", quantile_items).alias("days"))


def slice_medians_and_buyers(summaries: DataFrame) -> DataFrame:
    """Orders, buyers and delivery-day quantiles of every year and region slice, from ``slice_summaries`` alone.

    One row per pair of a year, or all, with a region, or all; NULL stands for
    all.  Orders without a year or region count only under all.  One pass over
    the cells answers all slices.
    """
    year_all, state_all = F.grouping("year").alias("year_all"), F.grouping("state").alias("state_all")
    slices = summaries.cube("year", "state").agg(
        year_all, state_all, F.sum("orders").alias("orders"), F.sum("eligible_orders").alias("eligible_orders"),
        F.hll_union_agg("buyers").alias("buyers"), F.kll_merge_agg_double("days").alias("days"))
    slices = slices.where("(year_all = 1 OR year IS NOT NULL) AND (state_all = 1 OR state IS NOT NULL)")

    everything = F.lit(None).cast("string")
    domains = summaries.agg(F.collect_set("year").alias("years"), F.collect_set("state").alias("states"))
    pairs = domains.select(F.explode(F.array_append("years", everything)).alias("y"), "states").select(
        "y", F.explode(F.array_append("states", everything)).alias("s"))
    found = pairs.join(slices, F.col("y").eqNullSafe(F.col("year")) & F.col("s").eqNullSafe(F.col("state")), "left")
    days = lambda q: F.when(F.col("eligible_orders") > 0, F.kll_sketch_get_quantile_double("days", F.lit(q)))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return found.select(F.col("y").alias("year"), F.col("s").alias("state"), count(F.col("orders")).alias("orders"),
                        count(F.hll_sketch_estimate("buyers")).alias("buyers"), count(F.col("eligible_orders")).alias("eligible_orders"),
                        days(0.5).alias("p50_days"), days(0.9).alias("p90_days"))
