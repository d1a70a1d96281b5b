"""Which source rows can be trusted, and why the others can't."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import columns as C
from parcelscope.sources import schema as S
from parcelscope.sources.tables import SourceError, missing_columns


def _value_faults(table: str, field) -> list[Column]:
    if table == S.REVIEWS:
        known = F.coalesce(field("review_score").isin(C.REVIEW_SCORE_TEXTS), F.lit(False))
        return [F.when(~known, F.lit("review_score"))]
    if table == S.ORDERS:
        return [F.when(C.parse_time(field("order_purchase_timestamp")).isNull(), F.lit("purchase_time"))]
    if table == S.ITEMS:
        return [F.when(C.to_cents(field(c)).isNull(), F.lit(c)) for c in ("price", "freight_value")]
    return []


def judge_rows(table: str, rows: DataFrame, judged: dict[str, DataFrame]) -> DataFrame:
    """The rows of a source as (row, copies, faults); a row without faults can be trusted.

    In a table with a key, equal rows become one with their number in
    ``copies``, and rows that share a key but differ are all at fault.
    ``judged`` holds the results for the tables that this one refers to: a row
    is at fault if it refers to none of their trusted rows.
    """
    if missing := missing_columns(rows, table):
        raise SourceError(f"{table} lacks required column(s): {', '.join(missing)}")
    field = F.col("row").getField
    key = S.SPECS[table].key
    found = rows.select(F.struct(*(rows[f"`{c}`"] for c in rows.columns)).alias("row"))
    faults = _value_faults(table, field)
    if key:
        # Dealt by the first part of the key, rows need no other shuffle to be compared or to find what that part refers to.
        names = [f"key_{i}" for i in range(len(key))]
        found = found.select("row", *(field(k).alias(n) for k, n in zip(key, names))).repartition(names[0]).groupBy(
            "row", *names).agg(F.count(F.lit(1)).alias("copies")).withColumn(
            "versions", F.count(F.lit(1)).over(Window.partitionBy(*names)))
        differing = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names], F.col("versions") > 1)
        blank = reduce(lambda a, b: a | b, [F.coalesce(field(k).cast("string"), F.lit("")) == "" for k in key])
        faults += [F.when(blank, F.lit("missing_key")), F.when(differing, F.lit("differing_rows"))]
    else:
        found = found.withColumn("copies", F.lit(1).cast("bigint"))
    for child, column, parent in S.FOREIGN_KEYS:
        if child == table:
            trusted = judged[parent].where(F.size("faults") == 0).select(field(column).alias(f"trusted_{column}"))
            reference = F.col("key_0") if key and column == key[0] else field(column)
            found = found.join(trusted, reference == F.col(f"trusted_{column}"), "left")
            faults.append(F.when(F.col(f"trusted_{column}").isNull(), F.lit(f"no_trusted_{column}")))
    return found.select("row", "copies", F.array_compact(F.array(*faults)).cast("array<string>").alias("faults"))


def trusted_rows(judged: DataFrame) -> DataFrame:
    """The rows to build on, with the columns of their source; of equal rows under a key only one."""
    return judged.where(F.size("faults") == 0).select("row.*")


def quarantined_rows(judged: DataFrame) -> DataFrame:
    """(row, copies, faults) of all that is held back, further copies of trusted rows included."""
    faulty = F.size("faults") > 0
    return judged.select(
        "row", F.when(faulty, F.col("copies")).otherwise(F.col("copies") - 1).alias("copies"),
        F.when(faulty, F.col("faults")).otherwise(F.array(F.lit("repeated_row"))).alias("faults"),
    ).where(F.col("copies") > 0)
