"""Writers for facts, reports and snapshots, and all-or-nothing publishing.

A publishing destination holds versioned runs and a small log of published
runs::

    <dest>/runs/<run_id>/...     everything one run wrote
    <dest>/_published/           one JSON record per published run

A run writes all of its files into its own folder first and appends its
record to ``_published`` last.  Readers resolve the newest published run, so
a run stopped at any point leaves the previous run current and complete;
a failed run leaves no record and is never read.  Earlier runs are not
deleted: they are the history.  Every writer here creates a new path and
fails if it already exists, so nothing a caller points at is ever removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

PUBLISHED = "_published"
_PUBLISH_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("published_utc", TimestampType()),
])


def new_run_id(now: datetime | None = None) -> str:
    """A unique, time-ordered run id."""
    now = now or datetime.now(timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def run_all(tasks: list[Callable[[], None]], max_workers: int = 8) -> None:
    """Run independent writes as concurrent Spark jobs from driver threads.

    The scheduler interleaves their stages, so small outputs no longer wait
    for each other; every task finishes before the first failure is raised.
    """
    if not tasks:
        return
    with ThreadPoolExecutor(max_workers=min(len(tasks), max_workers)) as pool:
        futures = [pool.submit(task) for task in tasks]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error


def run_dir(dest: str, run_id: str) -> str:
    return f"{dest.rstrip('/')}/runs/{run_id}"


def write_fact(df: DataFrame, path: str) -> None:
    """Store a fact partitioned by purchase year, so year filters prune files."""
    df.write.partitionBy("purchase_year").parquet(path)


def read_fact(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored fact with its declared schema; the year partition stays
    text (discovery would otherwise infer an integer)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_report_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """A headed CSV report, rows in the frame's order; values are written
    untrimmed with quotes escaped by doubling.

    ``single_file`` suits reports whose size is bounded by dimensions (years,
    regions, months, categories): one writer task makes one file.  Reports
    that grow with the data (one row per qualifying seller) pass False and
    are written in parallel, one headed part per partition, the parts
    following the frame's sort order by file name.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


def write_report_json(df: DataFrame, path: str) -> None:
    """JSON lines with NULL fields kept."""
    df.coalesce(1).write.option("ignoreNullFields", False).json(path)


def mark_published(spark: SparkSession, dest: str, run_id: str) -> None:
    """Append the run's record; this single small write is the commit point."""
    rec = spark.createDataFrame([(run_id, datetime.now(timezone.utc))], _PUBLISH_SCHEMA)
    rec.coalesce(1).write.mode("append").json(f"{dest.rstrip('/')}/{PUBLISHED}")


def latest_run(spark: SparkSession, dest: str) -> str | None:
    """The newest published run id at ``dest``, or None before the first."""
    try:
        log = spark.read.schema(_PUBLISH_SCHEMA).json(f"{dest.rstrip('/')}/{PUBLISHED}")
        row = log.agg(F.max("run_id").alias("r")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row["r"] if row else None


def published_path(spark: SparkSession, dest: str, member: str) -> str:
    run = latest_run(spark, dest)
    if run is None:
        raise FileNotFoundError(f"nothing published at {dest}")
    return f"{run_dir(dest, run)}/{member}"
