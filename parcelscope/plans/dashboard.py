"""One dashboard slice answered at once.

The four cubes are built once from the facts and stored (their size is
bounded by years x regions x labels), then every panel of the slice is a
small regroup of a stored cube: KPIs, the monthly sales trend, review means,
the top regions, sellers and categories, the focus region, and the full
seller export written as a headed CSV file.  The panels come back as one
long table with a ``section`` column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.operators import cubes, facts
from parcelscope.plans.publish import export_seller_queue, read_snapshot
from parcelscope.session import stored
from parcelscope.sources.tables import Sources

BUNDLE_COLUMNS = {
    "section": "string", "position": "int", "label": "string", "orders": "bigint", "delivered": "bigint",
    "eligible": "bigint", "late": "bigint", "late_pct": "double", "sales_brl": "double", "aov_brl": "double",
    "avg_delivery_days": "double", "reviewed": "bigint", "mean_review": "double",
}


def _ranked(df: DataFrame, section: str, label: str, order) -> DataFrame:
    """Number the rows of a small panel (a top-k list) in display order."""
    w = Window.orderBy(*order)
    return df.withColumn("position", F.row_number().over(w)).withColumn("section", F.lit(section)).withColumn(
        "label", F.col(label).cast("string"))


def _conform(df: DataFrame) -> DataFrame:
    return df.select(*[
        (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in BUNDLE_COLUMNS.items()
    ])


def stored_cubes(spark: SparkSession, sources: Sources, dest: str) -> dict[str, DataFrame]:
    """Build the four cubes once and store them under ``dest``."""
    of = stored(facts.order_fact(sources.orders, sources.customers, sources.items, sources.reviews), "order_fact")
    built = {
        "monthly": cubes.monthly_cube(of),
        "sellers": cubes.seller_cube(of, sources.sellers),
        "categories": cubes.category_cube(
            facts.category_fact(facts.category_items(sources.items, sources.products, sources.translation), of)),
        "reviews": cubes.review_cube(of),
    }
    for name, df in built.items():
        df.write.parquet(f"{dest}/{name}")
    return {name: spark.read.schema(df.schema).parquet(f"{dest}/{name}") for name, df in built.items()}


def slice_bundle(spark: SparkSession, sources: Sources, year=None, state=None, min_eligible: int = 100,
                 dest: str = "") -> DataFrame:
    c = stored_cubes(spark, sources, f"{dest}/cubes")
    kpis = cubes.slice_kpis(c["monthly"], year, state).withColumn("section", F.lit("kpis"))
    trend = cubes.slice_sales_trend(c["monthly"], year, state).select(
        F.lit("sales_trend").alias("section"), F.col("purchase_month").alias("label"), "sales_brl", "delivered")
    reviews = cubes.slice_review_means(c["reviews"], year, state).select(
        F.lit("review_means").alias("section"), F.col("delivery_group").alias("label"), "reviewed", "mean_review")
    states = _ranked(cubes.top_states(c["monthly"], year, state, min_eligible), "top_states", "state",
                     [F.desc("late"), F.asc_nulls_last("state")])
    sellers = _ranked(cubes.top_sellers(c["sellers"], year, state, min_eligible), "top_sellers", "seller_id",
                      [F.desc("late"), F.asc("seller_id")])
    categories = _ranked(cubes.top_categories(c["categories"], year, state, min_eligible), "top_categories",
                         "category", [F.desc("late"), F.asc("category")])
    focus = cubes.investigation_focus(c["monthly"], year, state, min_eligible).select(
        F.lit("focus").alias("section"), F.col("state").alias("label"), "eligible", "late", "late_pct")
    queue = export_seller_queue(spark, c["sellers"], f"{dest}/seller_queue", year, state, min_eligible).select(
        F.lit("seller_export").alias("section"), F.col("seller_id").alias("label"),
        F.col("eligible_orders").alias("eligible"), F.col("late_orders").alias("late"), "late_pct")
    panels = [kpis, trend, reviews, states, sellers, categories, focus, queue]
    return reduce(lambda a, b: a.unionByName(b), [_conform(p) for p in panels])


def stored_slices(spark: SparkSession, snapshot: str, year=None, state=None, min_eligible: int = 100) -> DataFrame:
    """All slices of the newest snapshot at ``snapshot``; no source or fact table is read."""
    members = [read_snapshot(spark, snapshot, name) for name in ("monthly", "sellers", "categories", "reviews")]
    return cubes.all_slices(*members, year, state, min_eligible)
