"""Streaming jobs: review totals, the monthly cube, daily deliveries and
low-review alerts, each kept current as source records land.

Every job is a Structured Streaming aggregation in update mode with its state
and source offsets in a checkpoint folder, written to a keyed log table (see
``sinks``).  No watermark is set: late records are never dropped, because
the results are totals over the whole history, so the aggregation state
holds one entry per key (order, cube cell, day or alert).  Tables that the
streams look up (item and review totals, customers, late orders) are
computed once by a batch job and stored, so each micro-batch joins against
a stored table instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
from parcelscope.streaming.sinks import read_keyed_log, start_update_stream


# Review totals ------------------------------------------------------------

REVIEW_TOTALS_STATE = StructType([
    StructField("order_id", StringType()),
    StructField("score_sum", LongType()),
    StructField("scored_records", LongType()),
    StructField("review_records", LongType()),
])


def review_totals_updates(reviews: DataFrame) -> DataFrame:
    """Running score sum and record count per order (exact repeats count)."""
    return reviews.groupBy("order_id").agg(
        F.sum(F.col("review_score").try_cast("int")).cast("bigint").alias("score_sum"),
        F.count(F.col("review_score").try_cast("int")).alias("scored_records"),
        F.count(F.lit(1)).alias("review_records"),
    )


def read_review_totals(spark: SparkSession, table_path: str) -> DataFrame:
    t = read_keyed_log(spark, table_path, ["order_id"], REVIEW_TOTALS_STATE)
    return t.select(
        "order_id",
        F.try_divide(F.col("score_sum").cast("double"), F.col("scored_records")).alias("review_score"),
        "review_records",
    )


# Monthly cube ---------------------------------------------------------------


# Daily deliveries -------------------------------------------------------------


# Low-review alerts -------------------------------------------------------------

LOW_SCORES = ["1", "2"]


def late_order_lookup(order_fact: DataFrame) -> DataFrame:
    return order_fact.where(F.col("is_late") == 1).select("order_id", "customer_state", "sole_seller_id")


def low_review_alert_updates(reviews: DataFrame, late_orders: DataFrame) -> DataFrame:
    """One alert per (review_id, order_id) for a score of 1 or 2 on a late
    order, with the smallest such score and the first landing time."""
    low = reviews.where(F.col("review_score").isin(LOW_SCORES))
    return low.join(late_orders, "order_id").groupBy("review_id", "order_id").agg(
        F.min(F.col("review_score").cast("int")).alias("review_score"),
        F.min("customer_state").alias("customer_state"),
        F.min("sole_seller_id").alias("sole_seller_id"),
        F.min("ingested_at").alias("alert_at"),
    )


def run_stream(agg: DataFrame, table_path: str, checkpoint: str) -> None:
    """Process everything that has landed, then stop."""
    q = start_update_stream(agg, table_path, checkpoint, available_now=True)
    q.awaitTermination()


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a lookup table once to a new path and read it back, cutting its
    lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


