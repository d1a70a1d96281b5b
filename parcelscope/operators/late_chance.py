"""Each seller's own chance of making an order late, learned from shared orders too."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.session import stored


def seller_late_chance(outcome: DataFrame, items: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """``seller_id, orders, shared_orders, late_orders, late_chance`` for every seller of eligible orders.

    An order is late if any of its sellers makes it late, each with its own
    chance and independently of the others.  The chances are those under which
    the outcomes of all orders are most likely.  They are found by expectation
    maximisation: a late order is charged to its sellers by how likely each
    caused it, and the charges give new chances.

    Orders are folded to counts per set of sellers, which each pass reads
    instead.  The log-likelihood is concave in the logarithms of the chances to
    be in time, so its slope at a solution bounds what is still to gain; passes
    end once that is at most ``tolerance`` per order.
    """
    eligible = outcome.where("eligible_delivery = 1").select("order_id", "is_late")
    sellers = items.groupBy("order_id").agg(F.sort_array(F.collect_set("seller_id")).alias("sellers")).where(F.size("sellers") > 0)
    sets = eligible.join(sellers, "order_id").groupBy("sellers").agg(F.count("*").alias("n"), F.sum("is_late").alias("k"))
    sets = stored(sets.withColumn("set", F.monotonically_increasing_id()), "seller-sets")
    links = sets.select("set", "n", "k", (F.size("sellers") > 1).alias("shared"), F.explode("sellers").alias("seller_id"))
    chances = stored(links.groupBy("seller_id").agg(
        F.sum("n").alias("orders"), F.sum(F.when(F.col("shared"), F.col("n")).otherwise(0)).alias("shared_orders"),
        F.sum("k").alias("late_orders"), F.sum(F.when(~F.col("shared"), F.col("k")).otherwise(0)).alias("own_late"),
    ).withColumn("late_chance", F.col("late_orders") / F.col("orders")), "late-chances")
    total = sets.agg(F.sum("n")).first()[0] or 0
    shared = stored(links.where("shared").select("set", "n", "k", "seller_id"), "shared-orders")
    missing = float("inf") if total and not shared.isEmpty() else 0
    while missing > tolerance * total:
        charged = stored(_next_chances(chances, shared), "late-chances")
        missing, chances = charged.agg(F.sum("slack")).first()[0], charged.drop("slack")
    return chances.select("seller_id", "orders", "shared_orders", "late_orders", "late_chance")


def _next_chances(chances: DataFrame, shared: DataFrame) -> DataFrame:
    """``chances`` after one pass, and ``slack``: how much log-likelihood the old chances may lack at most.

    With x = -ln(1 - chance), the slope in x of an order's log-likelihood is -1
    if it was in time, and odds of being in time if it was late.  The best x
    lies between 0 and its value at late_orders / orders.
    """
    chance = F.col("late_chance")
    known = shared.join(chances.select("seller_id", "late_chance"), "seller_id")
    in_time = F.exp(F.sum(F.ln(F.greatest(1 - chance, F.lit(1e-300)))).over(Window.partitionBy("set")))
    known = known.withColumn("in_time", in_time)
    late = 1 - F.col("in_time")
    charge = F.when(F.col("k") > 0, F.col("k") * chance / late).otherwise(0.0)
    slope = F.when(F.col("k") > 0, F.col("k") * F.col("in_time") / late).otherwise(0.0) - (F.col("n") - F.col("k"))
    per_seller = known.groupBy("seller_id").agg(F.sum(charge).alias("charge"), F.sum(slope).alias("slope"))

    orders, late_orders, own_late = map(F.col, ("orders", "late_orders", "own_late"))
    own = F.when(own_late > 0, own_late * (1 - chance) / chance).otherwise(0.0) - (orders - F.col("shared_orders") - own_late)
    x = lambda p: -F.ln(1 - p)
    steep = F.coalesce("slope", F.lit(0.0)) + own
    slack = F.when(late_orders < orders, F.greatest(steep * (x(late_orders / orders) - x(chance)), -steep * x(chance)))
    moved = (own_late + F.coalesce("charge", F.lit(0.0))) / orders
    return chances.join(per_seller, "seller_id", "left").select(
        "seller_id", "orders", "shared_orders", "late_orders", "own_late",
        F.least(moved, late_orders / orders).alias("late_chance"), F.coalesce(slack, F.lit(0.0)).alias("slack"))
