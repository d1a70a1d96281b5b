"""Delivery lanes, from a seller's region to a customer's: when they changed, and what that did to the late rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import columns as C
from parcelscope.operators.reports import by_seller
from parcelscope.session import stored

LANE = ["seller_state", "customer_state"]


def _lane_counts(order_fact: DataFrame, sellers: DataFrame, period: str) -> DataFrame:
    """Eligible and late single-seller orders per lane and ``period``, stored."""
    counts = [F.count("*").alias("n"), F.sum("is_late").alias("k")]
    per_seller = by_seller(order_fact.where("eligible_delivery = 1"), sellers, counts, ("customer_state", period))
    return stored(per_seller.groupBy(*LANE, period).agg(F.sum("n").alias("n"), F.sum("k").alias("k")), "lane-counts")


def _log_likelihood(n: Column, k: Column) -> Column:
    """Of ``k`` late ones among ``n`` orders, under their own late rate."""
    part = lambda x: F.when(x > 0, x * F.ln(x / n)).otherwise(0.0)
    return part(k) + part(n - k)


def lane_turning_points(order_fact: DataFrame, sellers: DataFrame, min_gain: float = 12, min_eligible: int = 100) -> DataFrame:
    """The month from which a lane's late rate differed most from before.

    Every month but a lane's first is tried as the change.  ``gain`` is twice
    the log-likelihood that two late rates, before and from that month, win
    over one; noise alone rarely reaches the default of 12.  A lane
    ``got_worse`` if its late rate rose, the gain is at least ``min_gain`` and
    it has ``min_eligible`` orders or more.  Lanes with orders in one month
    only are left out; of months with equal gains the earliest stands.
    """
    months = _lane_counts(order_fact, sellers, "purchase_month").where("purchase_month IS NOT NULL")
    lane = Window.partitionBy(*LANE)
    earlier = lane.orderBy("purchase_month").rowsBetween(Window.unboundedPreceding, -1)
    splits = months.select(*LANE, "purchase_month", F.sum("n").over(lane).alias("n"), F.sum("k").over(lane).alias("k"),
                           F.sum("n").over(earlier).alias("n0"), F.sum("k").over(earlier).alias("k0")).where("n0 IS NOT NULL")
    n, k, n0, k0 = map(F.col, ("n", "k", "n0", "k0"))
    gain = 2 * (_log_likelihood(n0, k0) + _log_likelihood(n - n0, k - k0) - _log_likelihood(n, k))
    splits = splits.withColumn("gain", gain).withColumn("best", F.max("gain").over(lane))
    best = splits.where("gain >= best - 0.000001").groupBy(*LANE).agg(
        F.min_by(F.struct("*"), "purchase_month").alias("s")).select("s.*")
    before, after = C.pct(k0, n0), C.pct(k - k0, n - n0)
    worse = (after > before) & (F.col("gain") >= min_gain) & (n >= min_eligible)
    return best.select(*LANE, n.alias("eligible_orders"), F.col("purchase_month").alias("change_month"),
                       (F.round("gain", 6) + 0.0).alias("gain"), before.alias("late_pct_before"), after.alias("late_pct_after"),
                       worse.alias("got_worse"))


def explain_late_rate_change(order_fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """What moved each year's late rate: lanes that became slower, or more orders on slow lanes.

    For every lane, ``rate_effect`` is the change of its late rate at the mean
    of its shares of both years' orders, and ``mix_effect`` the change of its
    share at how far its mean late rate lies from the overall one.  They add up
    over lanes, to a row per customer region and one per year, whose sum is the
    change of the overall late rate in percentage points.  A year counts if the
    calendar year before it has orders as well.
    """
    years = _lane_counts(order_fact, sellers, "purchase_year").where("purchase_year IS NOT NULL").withColumn(
        "year", F.col("purchase_year").cast("int"))
    this = years.select("year", *LANE, F.col("n").alias("n1"), F.col("k").alias("k1"))
    last = years.select((F.col("year") + 1).alias("year"), *LANE, F.col("n").alias("n0"), F.col("k").alias("k0"))
    counts = ["n1", "k1", "n0", "k0"]
    lanes = this.unionByName(last, allowMissingColumns=True).groupBy("year", *LANE).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))
    totals = lanes.groupBy("year").agg(*(F.sum(c).alias(f"all_{c}") for c in counts)).where("all_n1 > 0 AND all_n0 > 0")
    share = F.col("n1") / F.col("all_n1")
    share_before = F.col("n0") / F.col("all_n0")
    own, own_before = C.pct("k1", "n1"), C.pct("k0", "n0")
    rate, rate_before = F.coalesce(own, own_before), F.coalesce(own_before, own)
    overall = (C.pct("all_k1", "all_n1") + C.pct("all_k0", "all_n0")) / 2
    effects = lanes.join(totals, "year").select(
        F.format_string("%04d", "year").alias("purchase_year"), *LANE, "n1", "k1",
        ((rate - rate_before) * (share + share_before) / 2).alias("rate_effect"),
        ((share - share_before) * ((rate + rate_before) / 2 - overall)).alias("mix_effect"))
    nowhere = F.lit(None).cast("string")
    levels = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), c.alias("customer_state"), s.alias("seller_state")) for level, c, s in [
        ("lane", F.col("customer_state"), F.col("seller_state")), ("region", F.col("customer_state"), nowhere),
        ("total", nowhere, nowhere)])))
    return effects.select("purchase_year", levels.alias("at"), "n1", "k1", "rate_effect", "mix_effect").groupBy(
        "purchase_year", "at.level", "at.customer_state", "at.seller_state").agg(
        F.sum("n1").alias("eligible_orders"), F.sum("k1").alias("late_orders"),
        F.sum("rate_effect").alias("rate_effect"), F.sum("mix_effect").alias("mix_effect"))
