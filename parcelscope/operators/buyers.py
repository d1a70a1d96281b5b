"""Reports on buyers: trial groups, and the words of their reviews."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelscope.functions import columns as C


def draw_notification_trial(outcome: DataFrame, customers: DataFrame, seed: int = 42) -> DataFrame:
    """Every buyer's group, ``notify`` or ``control``, for a trial of early delay notices.

    Buyers of one region (that of their latest order) who all had a late order,
    or all had none, are put in a random order and dealt to the groups in turn,
    so that these differ by one buyer at most; chance decides who begins.  The
    order follows from ``seed`` and the buyers' ids alone.  It is cut into 1024
    ranges, which are numbered apart, so that no task sorts a whole region.
    """
    orders = outcome.select("order_id", "customer_id", "purchase_ts", "is_late").join(
        customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id").where("customer_unique_id <> ''")
    buyers = orders.groupBy("customer_unique_id").agg(
        F.max(F.struct("purchase_ts", "order_id", "customer_state"))["customer_state"].alias("customer_state"),
        F.coalesce(F.max("is_late") == 1, F.lit(False)).alias("had_late_order"))
    stratum = ["customer_state", "had_late_order"]
    drawn = buyers.withColumn("draw", F.xxhash64(F.lit(seed), "customer_unique_id")).withColumn("range", F.shiftright("draw", 54))

    sizes = drawn.groupBy(*stratum, "range").count()
    before = Window.partitionBy(*stratum).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.pmod(F.xxhash64(F.lit(seed), F.lit("who begins"), *stratum), F.lit(2))
    sizes = sizes.select(F.struct(*stratum, "range").alias("same"), (F.coalesce(F.sum("count").over(before), F.lit(0)) + begins).alias("first"))
    own = Window.partitionBy(*stratum, "range").orderBy("draw", "customer_unique_id")
    turns = drawn.withColumn("turn", F.row_number().over(own)).join(sizes, F.struct(*stratum, "range").eqNullSafe(F.col("same")))
    group = F.when((F.col("first") + F.col("turn")) % 2 == 0, "notify").otherwise("control")
    return turns.select("customer_unique_id", *stratum, group.alias("trial_group"))


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Lower case, with letters and their accents as one character where there is one."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t.lower()), na_action="ignore")


def late_review_words(outcome: DataFrame, reviews: DataFrame) -> DataFrame:
    """How many percent of late and of on-time orders use each word in their reviews, widest gap first.

    Only eligible orders whose reviews have a word count.  A word is letters
    with their accents, in any case; an order uses it however often it occurs.
    """
    said = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    texts = reviews.select("order_id", said.alias("said")).where(F.col("said").rlike(r"\p{L}"))
    texts = texts.join(outcome.where("eligible_delivery = 1").select("order_id", "is_late"), "order_id")
    words = F.array_distinct(F.regexp_extract_all(composed("said"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))
    used = texts.select("order_id", "is_late", F.explode(words).alias("word")).distinct()

    late, on_time = F.count_if(F.col("is_late") == 1), F.count_if(F.col("is_late") == 0)
    counts = used.groupBy("word").agg(late.alias("late_orders"), on_time.alias("on_time_orders"))
    all_late, all_on_time = texts.select("order_id", "is_late").distinct().agg(late, on_time).first()
    found = counts.withColumns({"late_pct": C.pct("late_orders", F.lit(all_late)), "on_time_pct": C.pct("on_time_orders", F.lit(all_on_time))})
    return found.withColumn("gap_points", F.col("late_pct") - F.col("on_time_pct")).orderBy(F.desc_nulls_last("gap_points"), "word")
