"""Late orders per seller city, whatever way its sellers spell it."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelscope.functions import columns as C
from parcelscope.operators.reports import by_seller


@F.pandas_udf(StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Lower case, without combining marks."""
    plain = lambda name: "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] != "M")
    return names.map(plain, na_action="ignore")


def seller_city_delays(order_fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sellers, eligible and late orders per region and city, with all spellings of a city taken as one.

    Spellings match if they differ only in case, accents and white space.  The
    city is named as most of its sellers write it, ties going to the last in
    code point order.  Sellers without a city form one of their region, named
    NULL.  Cities without orders have a row too.
    """
    tidy = lambda c: F.nullif(F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "), F.lit(""))
    names = sellers.select(F.col("seller_city").alias("given")).distinct().withColumn("tidy", tidy(F.col("given")))
    names = names.withColumn("city", without_accents("tidy"))
    orders = by_seller(order_fact.where("eligible_delivery = 1"), sellers, [F.count("*").alias("n"), F.sum("is_late").alias("k")])
    per_seller = sellers.select("seller_id", "seller_state", "seller_city").join(orders.select("seller_id", "n", "k"), "seller_id", "left")
    spelt = per_seller.groupBy("seller_state", F.col("seller_city").alias("given")).agg(
        F.count("*").alias("sellers"), F.sum("n").alias("n"), F.sum("k").alias("k"))
    spelt = spelt.withColumnRenamed("given", "own").join(names, F.col("own").eqNullSafe(F.col("given")))
    written = spelt.groupBy("seller_state", "city", "tidy").agg(
        F.count_if(F.col("tidy").isNotNull()).alias("spellings"), *(F.sum(c).alias(c) for c in ("sellers", "n", "k")))
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return written.groupBy("seller_state", "city").agg(
        F.max(F.struct("sellers", "tidy"))["tidy"].alias("seller_city"), F.sum("spellings").alias("spellings"),
        F.sum("sellers").alias("sellers"), count("n").alias("eligible_orders"), count("k").alias("late_orders"),
    ).select("seller_state", "seller_city", "spellings", "sellers", "eligible_orders", "late_orders",
             C.pct("late_orders", "eligible_orders").alias("late_pct"))
