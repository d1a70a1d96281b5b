"""A keyed table maintained by a streaming query, and helpers to run streams.

The table is an append-only log of upserts: every micro-batch writes the
rows it changed into a new ``epoch=<id>/attempt=<uuid>`` folder, and readers
keep, per key, the row of the newest epoch.  Each micro-batch therefore costs
writes in proportion to what it changed, not to the table's size.  A batch
replayed after a stop or an executor loss writes the same rows again under a
new attempt; an interrupted attempt leaves no data files, and two complete
attempts of one epoch hold identical rows, so the newest-epoch rule never
counts anything twice and nothing is ever deleted.  The query's checkpoint holds the
source offsets and aggregation state; together they give exactly-once
results.  ``compact_keyed_log`` folds what has piled up, so that readers of a
stream that runs for months need not.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from parcelscope.sources.writers import latest_run, mark_published, run_dir

EPOCH = "epoch"
ATTEMPT = "attempt"
BASE = "_base"  # Spark skips folders of such names when it reads the log around them


class KeyedLogSink:
    """``foreachBatch`` target that records a batch's updated rows under its epoch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.parquet(f"{self.path}/{EPOCH}={epoch_id}/{ATTEMPT}={uuid.uuid4().hex}")


def read_keyed_log(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The current table: for each key, its row from the newest epoch.

    ``schema`` is the row schema the stream wrote (without epoch).  Reads the
    newest base that ``compact_keyed_log`` has made, and the epochs after it.
    """
    rows = _logged(spark, path, schema, _base(spark, path))
    if rows is None:
        return spark.createDataFrame([], schema)  # no batch has arrived yet
    return _newest(rows, keys, schema).select(*schema.fieldNames())


def compact_keyed_log(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> int | None:
    """Fold the log into a base that later readers start from; returns its last epoch.

    The newest epoch stays out, since it may still be written or repeated; a
    stream begins one only when all before it are complete.  This may thus
    run beside the stream and its readers.  A base counts once its record is
    written, so a stop at any point changes nothing.  Nothing is deleted.
    Returns None if no epoch has become complete since the last base.
    """
    base = _base(spark, path)
    rows = _logged(spark, path, schema, base)
    newest = None if rows is None else rows.agg(F.max(EPOCH)).first()[0]
    if newest is None or newest - 1 <= _last_epoch(base):
        return None
    folded = _newest(rows.where(F.col(EPOCH) < newest), keys, schema)
    run = f"{newest - 1:020d}-{uuid.uuid4().hex}"
    folded.write.parquet(run_dir(f"{path}/{BASE}", run))
    mark_published(spark, f"{path}/{BASE}", run)
    return newest - 1


def _base(spark: SparkSession, path: str) -> str | None:
    """The base that reaches furthest; its name begins with its last epoch."""
    return latest_run(spark, f"{path}/{BASE}")


def _last_epoch(base: str | None) -> int:
    return int(base.split("-")[0]) if base else -1


def _logged(spark: SparkSession, path: str, schema: StructType, base: str | None) -> DataFrame | None:
    """Rows of ``base`` and of all epochs after it, each with its epoch."""
    full = StructType([*schema.fields, StructField(EPOCH, LongType())])
    try:
        log = spark.read.schema(StructType([*full.fields, StructField(ATTEMPT, StringType())])).parquet(path).drop(ATTEMPT)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if base is None:
        return log
    stored = spark.read.schema(full).parquet(run_dir(f"{path}/{BASE}", base))
    return stored.select(log.columns).union(log.where(F.col(EPOCH) > _last_epoch(base)))


def _newest(rows: DataFrame, keys: list[str], schema: StructType) -> DataFrame:
    """One row per key with its epoch.  ``max_by`` over a struct is a partial
    aggregation, so no sort or window is needed."""
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, EPOCH), F.col(EPOCH)).alias("_row"))
    return latest.select(*keys, "_row.*")


def stream_table(spark: SparkSession, folder: str, glob: str | None, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream: its file, or the files of its folder (those
    whose names match ``glob``, if given) as they land, in any order."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_update_stream(agg: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                        name: str | None = None) -> StreamingQuery:
    """Run an aggregation in update mode into a keyed log table.

    With ``available_now`` the query processes everything that has landed
    and stops; otherwise it keeps running with the default trigger.
    """
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(KeyedLogSink(table_path))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
