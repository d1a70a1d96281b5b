"""Headed CSV source files that keep every character of their values."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.sources.tables import SourceError, read_raw, table_path


def _as_text(df: DataFrame) -> list[Column]:
    """All columns as text; times always with six decimals of a second."""
    out = []
    for name, kind in df.dtypes:
        text = df[f"`{name}`"].cast("string")
        if kind.startswith("timestamp"):
            text = F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
        out.append(text.alias(name))
    return out


def write_source_csv(df: DataFrame, folder: str, table: str) -> None:
    """Write a table as headed UTF-8 CSV; every value is quoted, with quotes in it doubled."""
    df.select(*_as_text(df)).write.options(
        header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    ).csv(table_path(folder, table, "csv"))


def read_source_csv(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of text columns named by its header; NULL for empty values.

    Fails if the file is missing, has no rows, or names a column with anything
    but letters, digits and underscores.  Values may hold line breaks, so a
    file is read by one task: large sources should come as many files.
    """
    df = read_raw(spark, folder, table, "csv")
    odd = [c for c in df.columns if not re.fullmatch("[A-Za-z0-9_]+", c)]
    if odd:
        raise SourceError(f"{table} has unusable column name(s): {odd}")
    if df.isEmpty():
        raise SourceError(f"{table} has no rows")
    return df


def column_contents(df: DataFrame, table: str) -> DataFrame:
    """Per text column: the table's rows, values that are not NULL, and their characters in all."""
    sums = df.agg(F.count(F.lit(1)).alias("rows"), *(
        F.struct(F.count(c).alias("filled"), F.coalesce(F.sum(F.length(c)), F.lit(0)).alias("characters")).alias(f"of_{c}")
        for c in df.columns))
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(f"of_{c}").alias("of")) for c in df.columns)))
    return sums.select("rows", each.alias("c")).select(
        F.lit(table).alias("table_name"), F.col("c.name").alias("column_name"), F.col("rows").alias("row_count"),
        F.col("c.of.filled").alias("filled_values"), F.col("c.of.characters").cast("bigint").alias("characters"))
