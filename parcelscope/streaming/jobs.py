"""Runnable streaming jobs over a source folder.

Each job streams one table from a landing folder (by default the table's
file in the source folder), looks the rest up in tables a batch job stores
once, runs until everything that has landed is processed, and returns the
current keyed result table.  Rerunning a job with the same ``work`` folder
resumes from its checkpoint: records already counted are not counted again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from parcelscope.operators import facts
from parcelscope.session import fresh_work_dir
from parcelscope.sources import schema as S
from parcelscope.sources.tables import blanks_to_null, load_sources, table_path
from parcelscope.streaming import queries as Q
from parcelscope.streaming.overdue import OverdueAlerts
from parcelscope.streaming.sinks import read_keyed_log, stream_table


def _lookup_dir(work: str) -> str:
    """A new folder for this run's lookup tables; a restart builds its own."""
    return f"{work}/lookup/{uuid.uuid4().hex}"


def _stream(spark: SparkSession, source_dir: str, table: str, landing: str | None, glob: str | None,
            max_files: int | None) -> DataFrame:
    path = table_path(source_dir, table)
    files = spark.read.parquet(path)
    schema = files.schema
    folder = landing or path
    if not landing and any(f.endswith(f"/{table}.parquet") for f in files.inputFiles()):
        folder, glob = source_dir, f"{table}.parquet"  # one file: a stream watches the folder that holds it
    return blanks_to_null(stream_table(spark, folder, glob, schema, max_files))


def stream_review_totals(spark: SparkSession, source_dir: str, work: str | None = None, landing: str | None = None,
                         glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per-order review totals kept current from streamed review records."""
    work = work or fresh_work_dir(spark, "stream_review_totals")
    reviews = _stream(spark, source_dir, S.REVIEWS, landing, glob, max_files)
    Q.run_stream(Q.review_totals_updates(reviews), f"{work}/table", f"{work}/checkpoint")
    return Q.read_review_totals(spark, f"{work}/table")


def stream_monthly_cube(spark: SparkSession, source_dir: str, work: str | None = None, landing: str | None = None,
                        glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """The monthly cube kept current from streamed orders; items, reviews and
    customers are looked up as stored tables."""
    work = work or fresh_work_dir(spark, "stream_monthly_cube")
    src = load_sources(spark, source_dir)
    lookups = _lookup_dir(work)
    lookup = Q.stored(Q.order_lookup(src.items, src.reviews), f"{lookups}/orders")
    customers = Q.stored(src.customers.select("customer_id", "customer_state"), f"{lookups}/customers")
    orders = _stream(spark, source_dir, S.ORDERS, landing, glob, max_files)
    Q.run_stream(Q.monthly_cube_updates(orders, lookup, customers), f"{work}/table", f"{work}/checkpoint")
    return read_keyed_log(spark, f"{work}/table", ["year", "state", "label"], Q.cube_schema())


def stream_daily_deliveries(spark: SparkSession, source_dir: str, work: str | None = None, landing: str | None = None,
                            glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Eligible and late deliveries per delivery date from streamed orders."""
    work = work or fresh_work_dir(spark, "stream_daily_deliveries")
    orders = _stream(spark, source_dir, S.ORDERS, landing, glob, max_files)
    updates = Q.daily_delivery_updates(orders)
    Q.run_stream(updates, f"{work}/table", f"{work}/checkpoint")
    return read_keyed_log(spark, f"{work}/table", ["delivery_date"], updates.schema)


def stream_low_review_alerts(spark: SparkSession, source_dir: str, work: str | None = None,
                             landing: str | None = None, glob: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """One alert per low review of a late-delivered order, deduplicated by
    (review_id, order_id) across batches and restarts."""
    work = work or fresh_work_dir(spark, "stream_low_review_alerts")
    src = load_sources(spark, source_dir)
    of = facts.order_fact(src.orders, src.customers, src.items, src.reviews)
    late = Q.stored(Q.late_order_lookup(of), f"{_lookup_dir(work)}/late_orders")
    reviews = _stream(spark, source_dir, S.REVIEWS, landing, glob, max_files)
    updates = Q.low_review_alert_updates(reviews, late)
    Q.run_stream(updates, f"{work}/table", f"{work}/checkpoint")
    return read_keyed_log(spark, f"{work}/table", ["review_id", "order_id"], updates.schema)


def overdue_parcel_alerts(spark: SparkSession, source_dir: str, work: str | None = None, landing: str | None = None,
                          glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """One alert per order that arrived late or is still missing after its promised day."""
    work = work or fresh_work_dir(spark, "overdue_parcel_alerts")
    alerts = OverdueAlerts(f"{work}/table")
    orders = _stream(spark, source_dir, S.ORDERS, landing, glob, max_files)
    orders.writeStream.foreachBatch(alerts).option("checkpointLocation", f"{work}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return alerts.read(spark)
