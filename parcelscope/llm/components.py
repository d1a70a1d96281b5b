"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``).

    Each pass maps every node to the one of lowest random priority among
    itself and its neighbours, and contracts the graph by that map.  A pass
    removes a constant share of the nodes in expectation, also on long
    chains, so the number of passes grows with the logarithm of the graph.
    Neighbour minima combine before the shuffle; no node's neighbours are
    ever gathered in one place.
    """
    links = stored(_simple(links), "links")
    maps = []
    while not links.isEmpty():
        seed = F.lit(len(maps))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", seed).alias("p"), "b")).alias("low"))
        own = F.struct(F.xxhash64("a", seed).alias("p"), F.col("a").alias("b"))
        step = stored(low.select(F.col("a").alias("node"), F.least("low", own)["b"].alias("root")), "contraction")
        maps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        moved = links.join(left, "a").join(right, "b").select(F.col("ra").alias("a"), F.col("rb").alias("b"))
        links = stored(_simple(moved), "links")
    if not maps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return reduce(_follow, maps)


def _simple(links: DataFrame) -> DataFrame:
    """Each link once, without loops."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _follow(roots: DataFrame, step: DataFrame) -> DataFrame:
    onward = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
    return roots.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
