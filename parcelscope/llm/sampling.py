"""Splits and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: str, divisor: int) -> Column:
    """The remainder by which documents are split into learning and held-out rows."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(divisor))


def sample_per_value(rows: DataFrame, value: str, key: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most for each non-null ``value``, the same ones in every run.

    Rows are drawn by a hash of ``key``, at a rate that follows from the
    number of rows of their value; a value with fewer rows keeps them all.
    ``value`` must have few distinct values, such as labels or languages.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(value).count().collect()
    rate = F.lit(None).cast("double")
    for value_of_row, count in counts:
        rate = F.when(F.col(value) == value_of_row, limit / count).otherwise(rate)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    return rows.where(draw < rate)
