"""Session settings and the shared work folder.

Jobs that write intermediate or published tables put them under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  Each run takes a fresh, uniquely named subfolder, so concurrent or
repeated runs never touch each other's files.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  app_name: str = "parcelscope") -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution).

    Settings that were submitted with the application stand: the master and
    the number of shuffle partitions change only if given here, the defaults
    fill in what was not set, and ``checkpoint_dir`` is applied only when the
    cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master).config("spark.ui.enabled", "false").config(
            "spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    submitted = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not submitted.contains(name):
            spark.conf.set(name, value)
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return root.rstrip("/") if root else None


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/parcelscope/{purpose}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a new shared folder and return it as read back.

    This cuts the lineage and survives the loss of executors, unlike cached
    blocks, which live on the machines that computed them.  A session on one
    machine that names no ``spark.checkpoint.dir`` gets a temporary one; on a
    cluster, where executors could not share it, that is an error.
    """
    spark = frame.sparkSession
    local = re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master)
    if not checkpoint_root(spark, required=not local):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-"))
    path = fresh_work_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
