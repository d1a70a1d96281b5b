"""Source provenance: per file, its table, size, row count and SHA-256 digest.

Digests are computed by the executors from Spark's ``binaryFile`` source, one
file per row, so hashing is spread over the cluster like any scan.  That
source holds a file's bytes in one value, which caps it at 2 GiB; larger files
are listed by size alone (the ``length`` filter is applied before any bytes
are read) and get a NULL digest.  Row counts come from the table scan itself,
grouped by the hidden ``_metadata.file_path`` column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.sources import schema as S
from parcelscope.sources.tables import read_raw, table_path

MAX_HASHED_BYTES = 2 * 1024 ** 3 - 1


def file_manifest(spark: SparkSession, table: str, path: str, rows: DataFrame, fmt: str = "parquet") -> DataFrame:
    """One row per data file under ``path`` (a file or a folder of parts)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*.{fmt}").option(
        "recursiveFileLookup", "true").load(path)
    sizes = files.select(F.col("path").alias("file_path"), F.col("length").alias("size_bytes"))
    digests = files.where(F.col("length") <= F.lit(MAX_HASHED_BYTES)).select(
        F.col("path").alias("file_path"), F.sha2(F.col("content"), 256).alias("sha256"))
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))  # decoding would make + a blank
    counts = rows.select(F.url_decode(encoded).alias("file_path")).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("row_count"))
    return (
        sizes.join(counts, "file_path", "left")
        .join(digests, "file_path", "left")
        .select(
            F.lit(table).alias("table_name"), "file_path", F.col("size_bytes").cast("bigint"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"), "sha256",
        )
    )


def source_manifest(spark: SparkSession, source_dir: str, fmt: str = "parquet", tables=None) -> DataFrame:
    """Provenance rows for every file of the seven source tables."""
    frames = []
    for table in tables or S.SOURCE_TABLES:
        path = table_path(source_dir, table, fmt)
        rows = spark.read.parquet(path) if fmt == "parquet" else read_raw(spark, source_dir, table, fmt)
        frames.append(file_manifest(spark, table, path, rows, fmt))
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for bound source tables, exact repeats counted."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)
