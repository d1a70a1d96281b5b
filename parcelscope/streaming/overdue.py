"""Alerts for parcels whose promised day passes without a delivery, raised while orders arrive as a stream.

The clock is the latest purchase or delivery date seen so far.  Each
micro-batch appends the orders that may need an alert to a waiting list,
moves the clock, and raises what is due: late orders and overdue ones of the
batch itself, and those on the list whose promised day the clock has just
passed.  Every order thus falls due in exactly one micro-batch, however late
its record comes.  A micro-batch that is repeated after a stop finds the same
list and clock, and writes the same alerts again; readers take each once.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.functions import columns as C
from parcelscope.operators import facts
from parcelscope.operators.transit import is_open

ALERT = "order_id string, promised_date date, handed_over boolean, delivered_date date"
BEGINNING = date(1, 1, 1)


def alert_candidates(orders: DataFrame) -> DataFrame:
    """Orders that arrived late, and open ones without a delivery that were promised for a day from their purchase on."""
    outcome = facts.order_outcome(orders, keep=("order_delivered_carrier_date",))
    promised = F.to_date("estimated_ts")
    handed = F.to_date(C.parse_time("order_delivered_carrier_date")) <= promised
    missing = is_open() & F.col("delivered_ts").isNull() & (promised >= F.to_date("purchase_ts"))
    return outcome.where((F.col("is_late") == 1) | missing).select(
        "order_id", promised.alias("promised_date"), F.coalesce(handed, F.lit(False)).alias("handed_over"),
        F.to_date("delivered_ts").alias("delivered_date"))


def _day(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


class OverdueAlerts:
    """Waiting list, clock and alerts in a folder, each in a new subfolder per micro-batch and attempt."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark, attempt = batch.sparkSession, uuid.uuid4().hex
        place = lambda name: f"{self.path}/{name}/epoch={epoch}/attempt={attempt}"
        seen = batch.agg(F.max(F.greatest(*(F.to_date(C.parse_time(t)) for t in (
            "order_purchase_timestamp", "order_delivered_customer_date"))))).first()[0]
        before = self._before(spark, "clock", "now date", epoch).agg(F.max("now")).first()[0] or BEGINNING
        now = max(before, seen or BEGINNING)
        alert_candidates(batch).write.parquet(place("waiting"))

        new = spark.read.schema(ALERT).parquet(place("waiting"))
        promised = F.col("promised_date")
        waited = self._before(spark, "waiting", ALERT, epoch).where(
            F.col("delivered_date").isNull() & (promised >= _day(before)) & (promised < _day(now)))
        due = new.where(F.col("delivered_date").isNotNull() | (promised < _day(now)))
        due.unionByName(waited).write.parquet(place("alerts"))
        spark.range(1).select(_day(now).alias("now")).write.parquet(place("clock"))

    def _before(self, spark: SparkSession, name: str, schema: str, epoch: int) -> DataFrame:
        """Rows of earlier micro-batches; a repeated one holds the same rows twice."""
        if epoch == 0:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(f"{schema}, epoch long, attempt string").parquet(f"{self.path}/{name}")
        return rows.where(F.col("epoch") < epoch).drop("epoch", "attempt")

    def read(self, spark: SparkSession) -> DataFrame:
        """One alert per order; if its records differ, that of the earliest promised day."""
        first = F.min(F.struct("promised_date", "handed_over", "delivered_date"))
        return spark.read.schema(ALERT).parquet(f"{self.path}/alerts").groupBy("order_id").agg(first.alias("a")).select("order_id", "a.*")
