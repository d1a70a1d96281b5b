"""Would promises set from each region's past deliveries have been kept more often?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions import columns as C
from parcelscope.session import stored


def _month_number(ts: str) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def promise_backtest(order_fact: DataFrame, target_pct: float = 95, min_history: int = 100) -> DataFrame:
    """Replay each purchase month with promises learned from earlier deliveries.

    An order's replayed promise is the smallest number of days within which
    ``target_pct`` percent of its region's eligible orders arrived, over those
    delivered before the month of its purchase.  Orders with a shorter history
    than ``min_history`` are not replayed.

    Orders are folded to counts by region, months and travel days first;
    everything after that grows with the calendar, not with the orders.
    """
    if not 0 < target_pct <= 100:
        raise ValueError("target_pct must be above 0 and at most 100")
    cells = stored(order_fact.where(F.col("eligible_delivery") == 1).groupBy(
        F.col("customer_state").alias("state"), "purchase_month", _month_number("purchase_ts").alias("bought"),
        _month_number("delivered_ts").alias("arrived"), C.calendar_days("purchase_ts", "delivered_ts").alias("travel"),
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("is_late").alias("late"),
          F.sum(C.calendar_days("purchase_ts", "estimated_ts")).alias("promised")), "promise-cells")
    promises = _learned_promises(cells, target_pct, max(min_history, 1))

    replayed = F.col("promise").isNotNull()
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("bigint")
    same = F.col("state").eqNullSafe(F.col("region")) & (F.col("bought") == F.col("month"))
    return cells.join(promises, same, "left").groupBy("purchase_month").agg(
        F.sum("orders").alias("eligible_orders"),
        total(replayed, F.col("orders")).alias("replayed_orders"),
        total(replayed, F.col("late")).alias("late_orders"),
        total(F.col("travel") > F.col("promise"), F.col("orders")).alias("replayed_late_orders"),
        total(replayed, F.col("promised")).alias("promised"),
        total(replayed, F.col("promise") * F.col("orders")).alias("learned"),
    ).select("purchase_month", "eligible_orders", "replayed_orders", "late_orders", "replayed_late_orders",
             C.ratio("promised", "replayed_orders").alias("avg_promised_days"),
             C.ratio("learned", "replayed_orders").alias("avg_replayed_days"))


def _learned_promises(cells: DataFrame, target_pct: float, min_history: int) -> DataFrame:
    """(region, month, promise) for each region and purchase month with enough earlier deliveries."""
    months = cells.select(F.col("state").alias("region"), F.col("bought").alias("month")).distinct()
    asked = months.join(cells.select("state", "travel").distinct(), F.col("region").eqNullSafe(F.col("state"))).select(
        "region", "month", "travel", F.lit(0).cast("bigint").alias("orders"), F.lit(True).alias("asked"))
    arrivals = cells.groupBy(F.col("state").alias("region"), F.col("arrived").alias("month"), "travel").agg(
        F.sum("orders").alias("orders")).withColumn("asked", F.lit(False))
    earlier = Window.partitionBy("region", "travel").orderBy("month").rangeBetween(Window.unboundedPreceding, -1)
    known = asked.unionByName(arrivals).withColumn("known", F.coalesce(F.sum("orders").over(earlier), F.lit(0)))
    month = Window.partitionBy("region", "month")
    shares = known.where("asked").select(
        "region", "month", "travel", F.sum("known").over(month).alias("history"),
        F.sum("known").over(month.orderBy("travel")).alias("within"))
    enough = (F.col("history") >= min_history) & (F.col("within") * 100 >= F.col("history") * F.lit(target_pct))
    return shares.where(enough).groupBy("region", "month").agg(F.min("travel").alias("promise"))
