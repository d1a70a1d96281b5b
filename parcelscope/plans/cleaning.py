"""Split the sources into tables that the build can read and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.operators.cleaning import judge_rows, quarantined_rows, trusted_rows
from parcelscope.sources import schema as S
from parcelscope.sources import writers as W


def clean_sources(spark: SparkSession, tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Write ``<dest>/trusted/<table>.parquet`` and ``<dest>/quarantine/<table>``; return the rows of each.

    A table is judged once all tables that it refers to are, so a quarantined
    parent takes the rows below it along.
    """
    judged: dict[str, DataFrame] = {}
    while len(judged) < len(S.SOURCE_TABLES):
        ready = {t: judge_rows(t, tables[t], judged) for t in S.SOURCE_TABLES if t not in judged
                 and all(parent in judged for child, _, parent in S.FOREIGN_KEYS if child == t)}
        W.run_all([lambda t=t, df=df: df.write.parquet(f"{dest}/judged/{t}") for t, df in ready.items()])
        judged |= {t: spark.read.schema(df.schema).parquet(f"{dest}/judged/{t}") for t, df in ready.items()}
    W.run_all(
        [lambda t=t, df=df: trusted_rows(df).write.parquet(f"{dest}/trusted/{t}.parquet") for t, df in judged.items()]
        + [lambda t=t, df=df: quarantined_rows(df).write.parquet(f"{dest}/quarantine/{t}") for t, df in judged.items()])
    counts = None
    for table, df in judged.items():
        one = df.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
                     F.count_if(F.size("faults") == 0).alias("rows_kept")).select(
            F.lit(table).alias("table_name"), "rows_read", "rows_kept",
            (F.col("rows_read") - F.col("rows_kept")).alias("rows_quarantined"))
        counts = one if counts is None else counts.unionByName(one)
    return counts
