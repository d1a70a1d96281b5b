"""Mixing sources to target weights by the Sainte-Laguë method."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.session import stored


def text_words(column: str = "text") -> Column:
    """Number of words that ASCII white space separates; 0 for null."""
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """``source, source_size, target`` in words, from ``source, size`` of each document.

    Sources in code point order, null last, take the ``weights`` in turn and
    share all words by them.  No target exceeds ``most_repeats`` times its
    source's size; what that leaves over is shared again by weight.  The
    sources with the lowest size for their weight reach that limit first, so
    running sums in that order settle all rounds of sharing at once.
    Sources form a catalogue of one small row each.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place + 1))
    limit = F.col("source_size") * float(most_repeats)
    order = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    shares = weighed.select("source", "source_size", "weight", limit.alias("limit"),
                            ((F.sum("source_size").over(everything) - before) / rest).alias("share"),
                            F.row_number().over(order).alias("place"))
    free = F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct("place", "share"))
    share = F.min(free).over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("limit", F.coalesce(share["share"] * F.col("weight"), F.col("limit")))
    return shares.select("source", "source_size", target.alias("target"))


def shard_quotas(shards: DataFrame, most_repeats: int = 3, block_words: int = 50) -> DataFrame:
    """``source, shard, shard_size, quota``: the words of its source's target that each shard gives.

    ``shards`` has ``source, shard, shard_size, source_size, target``.  A
    source's target is cut into blocks of ``block_words`` words, which go to
    the highest of all quotients shard size / 1, 3, 5..., so that the quotas
    of a source add up to its target whatever the number of its shards.  The
    last block is cut short, and so is one that would take a shard over
    ``most_repeats`` times its size.

    The level of the last quotient is known to within one block per shard.
    Blocks above that range are settled by arithmetic, and only the few in it,
    about three for each shard, are ranked.
    """
    every = Window.partitionBy("source")
    size, total, target = F.col("shard_size"), F.col("source_size"), F.round("target")
    limit, slack = size * most_repeats, F.count("*").over(every) * block_words
    blocks = lambda words: F.floor(size * words / total / block_words + 0.5)
    full = F.ceil(limit / block_words)
    most = F.when(target + slack > total * most_repeats, full).otherwise(F.least(full, blocks(target + slack)))
    ranged = shards.where(size > 0).select(
        "source", "shard", "shard_size", target.alias("target"), limit.alias("limit"),
        F.least(full, blocks(F.greatest(target - slack, F.lit(0)))).alias("sure"), most.alias("most"))
    ranged = ranged.withColumn("settled", F.least(F.col("sure") * block_words, "limit"))
    ranged = ranged.withColumn("open", F.col("target") - F.sum("settled").over(every))

    number = F.when(F.col("most") > F.col("sure"), F.sequence(F.col("sure") + 1, F.col("most")))
    words = F.least(F.lit(block_words), F.col("limit") - (F.col("block") - 1) * block_words)
    ranked = Window.partitionBy("source").orderBy(F.desc("quotient"), "shard", "block")
    offered = ranged.select("*", F.explode_outer(number).alias("block")).select(
        "source", "shard", "shard_size", "settled", "open", "block", F.coalesce(words, F.lit(0)).alias("words"),
        (size / (2 * F.col("block") - 1)).alias("quotient"))
    before = F.sum("words").over(ranked.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    won = offered.withColumn("won", F.greatest(F.lit(0), F.least(F.col("words"), F.col("open") - before)))
    return won.groupBy("source", "shard", "shard_size").agg(
        (F.first("settled") + F.sum("won")).cast("long").alias("quota"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3,
                block_words: int = 50, shard_documents: int = 500, seed: int = 42, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` and the columns ``keep`` for every document.

    Each source is dealt into shards of about ``shard_documents`` documents,
    which share its target as ``shard_quotas`` says.  The quota buys whole
    passes over the shard, and after these, words from its documents in a
    seeded order.  ``taken`` counts a document's words in the mix, repeats
    included, ``most_repeats`` times its size at most.

    A null text has size 0.  Repeated rows count each by itself.  Ids and texts
    together decide on shard and order, so documents without an id, or with
    one id in common, are drawn as fairly as others; ties fall to equal rows,
    which are interchangeable.
    """
    sizes = stored(documents.select("doc_id", "source", text_words().alias("size"), F.xxhash64("doc_id", "text").alias("_draw"), *keep),
                   "sizes")
    per_source = stored(source_targets(sizes, weights, most_repeats).join(
        sizes.groupBy("source").agg(F.count("*").alias("rows")).withColumnRenamed("source", "same"),
        F.col("source").eqNullSafe(F.col("same"))).drop("same"), "sources")
    dealt = sizes.join(per_source.withColumnRenamed("source", "same"), F.col("source").eqNullSafe(F.col("same"))).drop("same")
    shards = F.ceil(F.col("rows") / shard_documents)
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("_draw", F.lit(seed)), shards))

    summed = dealt.groupBy("source", "shard", "source_size", "target").agg(F.sum("size").alias("shard_size"))
    quotas = stored(shard_quotas(summed, most_repeats, block_words), "quotas").withColumnsRenamed(
        {"source": "same", "shard": "same_shard"})
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("_draw", F.lit(seed + 1)), "doc_id", "size", *keep)
    dealt = dealt.withColumn("before", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    dealt = dealt.join(quotas, F.col("source").eqNullSafe(F.col("same")) & (F.col("shard") == F.col("same_shard")), "left")
    passes = F.floor(F.col("quota") / F.col("shard_size"))
    left = F.col("quota") - passes * F.col("shard_size") - F.col("before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))
    return dealt.select("doc_id", "source", "size", "source_size", "target",
                        F.coalesce(taken, F.lit(0)).cast("long").alias("taken"), *keep)
