"""Keeping a stored order fact current from batches of new or changed rows.

Layout under the destination folder::

    received/<table>/batch=<id>/attempt=<a>/   the raw rows each batch delivered
    touched/batch=<id>/attempt=<a>/            ids of the orders to rebuild
    fact_log/batch=<id>/attempt=<a>/           fact rows (re)built by that batch
    _commits/batch=<id>/attempt=<a>/           written last: the batch is applied

Applying a batch stores its raw rows, finds every order it touches (new
orders, orders with new lines or reviews, orders of changed customers),
rebuilds those orders' fact rows from all rows received so far with the same
builder as the full batch job, and logs them.  The current fact is, per
order, its row from the newest attempt.

Every application of a batch writes under a new, time-ordered attempt id
and nothing is ever deleted.  Readers take each batch's raw rows from its
newest committed attempt, so applying a batch twice, or rerunning after a stop
at any point, leaves the same stored fact as one clean run.  A corrected batch
replaces its earlier version, also after later batches: it touches what either
version holds, and an order that only the earlier one had is logged as gone.
A batch reads the ids of what was received, and whole rows only from the
batches that hold orders it touches; no step rewrites the whole fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from parcelscope.operators import facts
from parcelscope.sources import schema as S
from parcelscope.sources.writers import new_run_id, run_all

BATCH = "batch"
ATTEMPT = "attempt"
EXISTS = "_exists"
#: Hash values that tell the keys of a batch from others, 64 to a number: at most 262,144 numbers go to every executor.
HASHES = 1 << 24
INPUT_TABLES = [S.ORDERS, S.CUSTOMERS, S.ITEMS, S.REVIEWS]


class IncrementalOrderFact:
    """A stored order fact maintained by ordered, numbered batches."""

    def __init__(self, spark: SparkSession, dest: str):
        self.spark = spark
        self.dest = dest.rstrip("/")

    def _path(self, *parts) -> str:
        return "/".join([self.dest, *parts])

    def _committed_attempts(self) -> dict[int, str]:
        """The newest committed attempt of each batch."""
        parts = StructType([StructField(BATCH, LongType()), StructField(ATTEMPT, StringType())])
        try:
            commits = self.spark.read.schema(parts).parquet(self._path("_commits"))
            return dict(map(tuple, commits.groupBy(BATCH).agg(F.max(ATTEMPT)).collect()))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER" in str(exc):
                return {}
            raise

    def committed(self) -> list[int]:
        """Batch ids applied so far, ascending."""
        return sorted(self._committed_attempts())

    def _stored(self, folder: str, schema: StructType, attempts: list[str]) -> DataFrame:
        """What the given attempts wrote; files of all others are not read."""
        full = StructType([*schema.fields, StructField(BATCH, LongType()), StructField(ATTEMPT, StringType())])
        return self.spark.read.schema(full).parquet(self._path(folder)).where(F.col(ATTEMPT).isin(attempts))

    def attempts_with(self, order_ids: DataFrame, attempts: list[str]) -> list[str]:
        """Those of ``attempts`` that received rows of the given orders.

        Reads one column of the received rows.  Reviews land within months of
        the purchase, so a batch's orders lie in few attempts.
        """
        one = StructType([StructField("order_id", StringType())])
        rows = reduce(DataFrame.unionByName, (
            self._stored(f"received/{t}", one, attempts) for t in (S.ORDERS, S.ITEMS, S.REVIEWS)))
        found = _among(rows, order_ids, "order_id").select(ATTEMPT).distinct()
        return sorted(r[ATTEMPT] for r in found.collect())

    def apply_batch(self, batch_id: int, batch: dict[str, DataFrame]) -> None:
        """Apply one batch: ``batch`` maps each of orders, customers, items and
        reviews to its new rows (bound sources; items with cent columns)."""
        attempt, done = new_run_id(), self._committed_attempts()
        replaced = done.pop(batch_id, None)
        earlier = list(done.values())
        place = [f"{BATCH}={batch_id}", f"{ATTEMPT}={attempt}"]
        run_all([lambda t=table: batch[t].write.parquet(self._path("received", t, *place)) for table in INPUT_TABLES])
        received = lambda table, attempts: self._stored(f"received/{table}", batch[table].schema, attempts)

        own = [attempt, *([replaced] if replaced else [])]
        touched_customers = received(S.CUSTOMERS, own).select("customer_id").distinct()
        touched = reduce(DataFrame.unionByName, (
            *(received(t, own).select("order_id") for t in (S.ORDERS, S.ITEMS, S.REVIEWS)),
            _among(received(S.ORDERS, earlier), touched_customers, "customer_id").select("order_id"))).distinct()
        touched.write.parquet(self._path("touched", *place))
        touched = self.spark.read.schema(touched.schema).parquet(self._path("touched", *place))
        holding = [*self.attempts_with(touched, earlier), attempt]
        orders, items, reviews = (received(t, holding) for t in (S.ORDERS, S.ITEMS, S.REVIEWS))
        t_orders = _newest(_among(orders, touched, "order_id"), ["order_id"])
        buyers = _likely(orders, touched, "order_id").select("customer_id")
        t_customers = _newest(_likely(received(S.CUSTOMERS, [*earlier, attempt]), buyers, "customer_id"), ["customer_id"])
        t_items = _newest(_among(items, touched, "order_id"), ["order_id", "order_item_id"])
        t_reviews = _among(reviews, touched, "order_id").drop(BATCH)
        rebuilt = facts.order_fact(t_orders, t_customers, t_items, t_reviews)
        logged = rebuilt.withColumn(EXISTS, F.lit(True))
        if replaced:
            logged = touched.join(logged, "order_id", "left")
        logged.write.parquet(self._path("fact_log", *place))
        self.spark.range(1).select(F.lit(batch_id).cast("long").alias("applied")).write.parquet(
            self._path("_commits", *place))

    def current(self, schema: StructType) -> DataFrame:
        """The stored fact: per order, its row from the newest committed attempt."""
        done = self._committed_attempts()
        if not done:
            return self.spark.createDataFrame([], schema)
        log = self._stored("fact_log", StructType([*schema.fields, StructField(EXISTS, BooleanType())]), list(done.values()))
        values = [c for c in schema.fieldNames() if c != "order_id"]
        latest = log.groupBy("order_id").agg(F.max_by(F.struct(*values, EXISTS), F.col(ATTEMPT)).alias("_r"))
        return latest.where(F.col(f"_r.{EXISTS}")).select("order_id", *[F.col(f"_r.{c}").alias(c) for c in values]).select(*schema.fieldNames())

    def replay(self, batches: list[tuple[int, dict[str, DataFrame]]], restart: bool = True) -> None:
        """Apply batches in id order, skipping those already committed."""
        done = set(self.committed()) if restart else set()
        for batch_id, batch in sorted(batches, key=lambda b: b[0]):
            if batch_id not in done:
                self.apply_batch(batch_id, batch)


def _likely(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """All ``rows`` whose ``column`` occurs in ``keys``, and some others with the same hash value.

    A batch touches few of the rows received so far; most others go here,
    where they are read, and not after a shuffle.
    """
    place = F.pmod(F.xxhash64(column), F.lit(HASHES))
    marks = keys.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_place % 64 AS int)))").alias("_marks"))
    marked = rows.withColumn("_place", place).join(F.broadcast(marks), F.expr("_place div 64") == F.col("_word"))
    return marked.where(F.expr("getbit(_marks, cast(_place % 64 AS int))") == 1).select(*rows.columns)


def _among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` occurs in ``keys``.

    An inner join with distinct keys, as Spark would move a semi join below
    the one that drops most rows.
    """
    return _likely(rows, keys, column).join(keys.select(column).distinct(), column)


def _newest(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rows of the newest batch that delivered each key: a changed order,
    customer or line replaces its earlier versions, while repeats within one
    batch are kept as delivered."""
    newest = F.max(BATCH).over(Window.partitionBy(*key))
    return rows.withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest")).drop("_newest", BATCH)


def fact_schema(spark: SparkSession, sample: dict[str, DataFrame]) -> StructType:
    """The order fact's schema for the given bound source frames."""
    return facts.order_fact(sample[S.ORDERS], sample[S.CUSTOMERS], sample[S.ITEMS], sample[S.REVIEWS]).schema
