"""Near-duplicate vectors, such as embeddings: groups of a label whose cosines are at or above a limit.

Random choices of code bits bring likely pairs together, and their whole
codes decide which may be near.  Only the vectors of groups found so are
gathered, in cells of bounded size.  There, estimates from codes and stored
factors pick the pairs whose cosine is computed anew, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.components import connected_components
from parcelscope.llm.rotation_codes import RotationCodes, key_tables, most_differing, unit_vectors
from parcelscope.session import stored

SAME = ["label", "h1", "h2"]
TILE = 1024


def near_vectors(vectors: DataFrame, least: float = 0.98, bucket_rows: int = 1000, cell_rows: int = 8192,
                 seed: int = 42) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Rows of equal label are linked if their cosine is at least ``least``;
    ``n_links`` counts the others that a row is linked to, and
    ``component_id`` is the smallest ``vec_id`` that links reach.  No link is
    below the limit, and about one in a hundred pairs just at it may be missed
    where no third vector brings them together.  Rows without a label link
    with nothing, nor do those whose vector is null, zero, or holds a null or
    a number that isn't finite, or vectors of different lengths.  Repeated
    rows are linked to each other like any other copies.

    Equal vectors are compared once, as one.  Buckets of likely pairs hold
    about ``bucket_rows`` vectors; those of more than ``cell_rows``, and
    groups of more, are split into parts, every two of which meet in a task of
    their own.
    """
    rows = vectors.select("vec_id", "label", F.xxhash64("embedding").alias("h1"),
                          F.xxhash64(F.lit(seed), "embedding").alias("h2"), "embedding")
    coded = stored(rows.mapInArrow(_encode(seed), f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, "
                                   f"label {vectors.schema['label'].dataType.simpleString()}, h1 long, h2 long, "
                                   "dims int, code binary, factor float").withColumn("row", F.monotonically_increasing_id()), "codes")
    distinct = coded.where("code IS NOT NULL AND label IS NOT NULL").groupBy(*SAME).agg(
        F.min("row").alias("node"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("dims").alias("dims"), F.first("code").alias("code"), F.first("factor").alias("factor"))
    distinct = stored(distinct, "distinct-vectors")
    groups = connected_components(likely_links(distinct, least, bucket_rows, cell_rows, seed))

    linked = distinct.join(groups, "node").select(*SAME, "node", "root", "first_id", "copies", "code", "factor")
    gathered = rows.join(linked, SAME).where("vec_id <=> first_id").groupBy(*SAME).agg(
        *(F.first(c).alias(c) for c in ("root", "node", "copies", "code", "factor", "embedding")))
    met = _in_parts(stored(gathered, "linked-vectors"), ["root"], cell_rows)
    found = stored(met.groupBy("root", "low", "high").applyInPandas(_compare(least, seed), "node long, n_links long, near long"),
                   "near-vectors")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    reached = connected_components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))

    named = distinct.join(reached, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(named.join(lowest, "root").select(
        *SAME, (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "named-vectors")
    apart = coded.where("code IS NULL OR label IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                                F.col("vec_id").alias("component_id"))
    return coded.join(named, SAME).select("vec_id", "n_links", "component_id").unionByName(apart)


def likely_links(distinct: DataFrame, least: float, bucket_rows: int, cell_rows: int, seed: int) -> DataFrame:
    """Links ``a, b`` between the nodes of ``distinct`` that connect all whose codes agree on enough bits.

    Two vectors meet if their codes agree on one of several random choices of
    bits; choices grow longer with the number of vectors, and more of them
    then keep the share of missed pairs.
    """
    total = distinct.count()
    key_bits = max(4, ceil(log2(max(1, total / bucket_rows))))
    label = distinct.schema["label"].dataType.simpleString()
    dealt = distinct.select("label", "dims", "node", "code").mapInArrow(
        _deal(key_bits, least, seed), f"label {label}, dims int, node long, code binary, choice int, key long")
    bucket = ["label", "dims", "choice", "key"]
    return _in_parts(dealt, bucket, cell_rows).groupBy(*bucket, "low", "high").applyInPandas(_connect(least), "a long, b long")


def _in_parts(rows: DataFrame, key: list[str], most: int) -> DataFrame:
    """Rows with the cells they belong to: ``low, high`` are 0, or two parts of a group of over ``most`` rows.

    A row of part p lies in a cell with each part; ``part`` tells its own.
    """
    large = stored(rows.groupBy(*key).agg(F.count("*").alias("rows")).where(F.col("rows") > most).select(
        *key, F.ceil(2 * F.col("rows") / most).cast("int").alias("parts")), "large-groups")
    parts = F.coalesce("parts", F.lit(1))
    cut = rows.join(large, key, "left").withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return cut.withColumn("other", other).withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other", "parts")


def _encode(seed: int):
    """Code and factor of every vector; null for those that link with nothing."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, RotationCodes] = {}
        for batch in batches:
            n = batch.num_rows
            dims, factor, code = np.zeros(n, np.int32), np.zeros(n, np.float32), np.full(n, None, object)
            for rows, units in unit_vectors(batch.column(4)):
                size = units.shape[1]
                if size not in known:
                    known[size] = RotationCodes(size, seed)
                packed, factor[rows] = known[size].encode(units)
                dims[rows] = size
                code[rows] = [c.tobytes() for c in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(dims), pa.array(code, pa.binary()), pa.array(factor)],
                                             ["vec_id", "label", "h1", "h2", "dims", "code", "factor"])

    return each


def _deal(key_bits: int, least: float, seed: int):
    """Each code once for every choice of bits, with the key that these bits make."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for dims in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == dims))
                codes = np.frombuffer(b"".join(rows.column(3).to_pylist()), np.uint8).reshape(rows.num_rows, -1)
                bits, rng = np.unpackbits(codes, axis=1), np.random.default_rng([seed, dims])
                for table in range(key_tables(bits.shape[1], key_bits, least, 0.01)):
                    chosen = bits[:, rng.choice(bits.shape[1], key_bits, replace=False)]
                    key = chosen.astype(np.int64) @ (1 << np.arange(key_bits))
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array(np.full(len(key), table, np.int32)), pa.array(key)],
                        ["label", "dims", "node", "code", "choice", "key"])

    return each


def _connect(least: float):
    def connect(cell: pd.DataFrame) -> pd.DataFrame:
        codes = np.frombuffer(b"".join(cell["code"]), np.uint64).reshape(len(cell), -1)
        a, b = connecting_pairs(codes, most_differing(64 * codes.shape[1], least))
        node = cell["node"].to_numpy()
        return pd.DataFrame({"a": node[a], "b": node[b]})

    return connect


def connecting_pairs(codes: np.ndarray, most: int, block: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``codes`` that differ in ``most`` bits or fewer and connect all that such pairs connect.

    Codes reached from earlier ones leave the rest, and are only compared
    with what remains, so that a dense group costs little more than its size.
    """
    rest, reached = np.arange(len(codes)), np.zeros(0, np.int64)
    found = [np.zeros((2, 0), np.int64)]
    while len(rest):
        if len(reached):
            asked, reached = reached[:block], reached[block:]
        else:
            asked, rest = rest[:block], rest[block:]
            near = np.triu(_near(codes[asked], codes[asked], most), 1)
            a, b = np.nonzero(near)
            found.append(np.stack([asked[a], asked[b]]))
        near = _near(codes[asked], codes[rest], most)
        hit = near.any(0)
        found.append(np.stack([asked[near[:, hit].argmax(0)], rest[hit]]))
        reached, rest = np.concatenate([reached, rest[hit]]), rest[~hit]
    a, b = np.concatenate(found, axis=1)
    return a, b


def _near(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    apart = np.zeros((len(a), len(b)), np.int32)
    for i in range(a.shape[1]):
        apart += np.bitwise_count(a[:, i][:, None] ^ b[:, i][None])
    return apart <= most


def _compare(least: float, seed: int):
    """For every vector of a cell that has links there: how many, and one of its connected group."""

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(cell["embedding"].to_numpy()).astype(np.float64)
        units = vectors / np.abs(vectors).max(1, keepdims=True)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        codes = RotationCodes(units.shape[1], seed)
        packed = np.frombuffer(b"".join(cell["code"]), np.uint64).reshape(len(cell), -1)
        turned, factors = codes.rotated(units), cell["factor"].to_numpy()
        copies, part = cell["copies"].to_numpy(), cell["part"].to_numpy()
        one_part = cell["low"].iloc[0] == cell["high"].iloc[0]
        links, group = np.zeros(len(cell), np.int64), np.arange(len(cell))
        for i in range(0, len(cell), TILE):
            for j in range(i, len(cell), TILE):
                rows, others = slice(i, i + TILE), slice(j, j + TILE)
                near = codes.may_reach(packed[rows], factors[rows], turned[others], least)
                near &= one_part | (part[rows][:, None] != part[others])
                if i == j:
                    near = np.triu(near, 1)
                if not near.any():
                    continue
                near &= units[rows] @ units[others].T >= least
                links[rows] += near @ copies[others]
                links[others] += copies[rows] @ near
                a, b = np.nonzero(near & (group[rows][:, None] != group[others]))
                group = _joined(group, a + i, b + j)
        has = links > 0
        node = cell["node"].to_numpy()
        return pd.DataFrame({"node": node[has], "n_links": links[has], "near": node[group[has]]})

    return compare


def _joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups, each named by its smallest member, after links between ``a`` and ``b``."""
    while (apart := group[a] != group[b]).any():
        a, b = a[apart], b[apart]
        low = np.arange(len(group))
        np.minimum.at(low, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while (low != (further := low[low])).any():
            low = further
        group = low[group]
    return group
