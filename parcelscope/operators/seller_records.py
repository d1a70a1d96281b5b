"""Sellers' delivery and review records as they were known when a buyer ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import columns as C

KNOWN = ["deliveries", "late", "reviews", "scores", "scored"]


def seller_record_at_purchase(order_fact: DataFrame, reviews: DataFrame, sellers: DataFrame) -> DataFrame:
    """For each single-seller order: what was known of its seller strictly before the purchase.

    ``known_deliveries`` are the seller's eligible deliveries by then, whenever
    they were bought, with the late ones and their share; ``known_reviews`` the
    review records that had landed, with their mean score.  What becomes known
    later, or at the very instant of the purchase, never changes a row.

    Purchases, deliveries and reviews are put in order of time within one day
    of one seller; what earlier days brought comes from daily totals.  So a
    seller with a large share of all orders is spread over many tasks.
    """
    sold = order_fact.where("seller_count = 1").join(
        sellers.select(F.col("seller_id").alias("sole_seller_id")), "sole_seller_id").withColumnRenamed("sole_seller_id", "seller_id")
    sold = sold.select("order_id", "seller_id", "purchase_ts", "delivered_ts", "eligible_delivery", "is_late")

    def event(rows: DataFrame, at: str, kind: int, **values) -> DataFrame:
        value = lambda c: values.get(c, F.lit(0)).cast("bigint").alias(c)
        order_id = F.col("order_id") if kind == 0 else F.lit(None).cast("string")
        return rows.select("seller_id", F.to_date(at).alias("day"), F.col(at).alias("at"), F.lit(kind).alias("kind"),
                           order_id.alias("order_id"), *map(value, KNOWN))

    score = F.col("review_score").try_cast("int")
    landed = reviews.select("order_id", "ingested_at", "review_score").join(sold.select("order_id", "seller_id"), "order_id")
    purchases = event(sold.where("purchase_ts IS NOT NULL"), "purchase_ts", 0)
    events = event(sold.where("eligible_delivery = 1"), "delivered_ts", 1, deliveries=F.lit(1), late=F.col("is_late")).unionByName(
        event(landed.where("ingested_at IS NOT NULL"), "ingested_at", 1, reviews=F.lit(1), scores=F.coalesce(score, F.lit(0)),
              scored=score.isNotNull().cast("int")))

    # Purchases come first among rows of one instant, so the sum up to them holds earlier events only.
    in_day = Window.partitionBy("seller_id", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    same_day = purchases.unionByName(events).select(
        "seller_id", "day", "at", "kind", "order_id", *(F.sum(c).over(in_day).alias(c) for c in KNOWN)).where("kind = 0")
    days = purchases.select("seller_id", "day").distinct().unionByName(events.select("seller_id", "day", *KNOWN), allowMissingColumns=True)
    before = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.groupBy("seller_id", "day").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in KNOWN)).select(
        "seller_id", "day", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"past_{c}") for c in KNOWN))
    known = same_day.join(days, ["seller_id", "day"]).select(
        "order_id", "seller_id", F.col("at").alias("purchase_ts"), *((F.col(c) + F.col(f"past_{c}")).alias(c) for c in KNOWN))
    return known.select(
        "order_id", "seller_id", "purchase_ts", F.col("deliveries").alias("known_deliveries"), F.col("late").alias("known_late"),
        C.pct("late", "deliveries").alias("known_late_pct"), F.col("reviews").alias("known_reviews"),
        C.ratio("scores", "scored").alias("known_review_mean"))
