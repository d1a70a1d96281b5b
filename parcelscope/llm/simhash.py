"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority of that bit among the
hashes of its word shingles.  Documents whose fingerprints differ in a few
bits are near duplicates, and so is whatever is linked through others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.bit_trie import linked_groups
from parcelscope.llm.components import connected_components
from parcelscope.session import stored

HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text as an unsigned number; 0 if it has no word.

    Words are what ASCII white space separates, with A-Z in lower case.  All
    shingles count, repeats included; a text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = [0, *ends[: max(0, len(words) - shingle_words)].tolist()]
    ends = (ends[min(len(words), shingle_words) - 1 :] - 1).tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(line[i:j], HASH_SEED) for i, j in zip(begins, ends)], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (its bits as a signed long) for every document."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names)

    kind, names = documents.schema["doc_id"].dataType.simpleString(), ["doc_id", "fingerprint"]
    return documents.select("doc_id", "text").mapInArrow(each, f"doc_id {kind}, fingerprint long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int | None = None,
                    bucket_rows: int = 20_000) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` is in 16 hexadecimal digits; ``component_id`` is the
    smallest ``doc_id`` that links of ``max_bits`` differing bits or fewer
    reach.  Null and empty texts, and those of white space, share the
    fingerprint 0.  Repeated rows stay, null ids too, which never name a
    component unless it has no other.  See ``fingerprint_links`` for
    ``blocks`` and ``bucket_rows``.
    """
    hashed = stored(fingerprints(documents, shingle_words), "fingerprints")
    texts = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(texts.select("fingerprint"), max_bits, blocks, bucket_rows)
    roots = connected_components(links)
    linked = roots.join(texts, roots["node"] == texts["fingerprint"]).select("node", "root", "first_id")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(lowest, "root").select(F.col("node").alias("fingerprint"), "component_id")
    alone = texts.select("fingerprint", F.col("first_id").alias("component_id"))
    named = alone.unionByName(named).groupBy("fingerprint").agg(F.min("component_id").alias("component_id"))
    named = stored(named, "components")  # so that the join below can split a fingerprint of many copies
    return hashed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, that of the smallest id.

    Rows count by themselves: of repeated rows one stays, and different texts
    that share an id are judged apart.  A row without an id stays only if no
    other of its group has one.
    """
    numbered = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")
    found = near_duplicates(numbered.select(row.alias("doc_id"), "text"), shingle_words, max_bits)
    extra = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id._row")
    return numbered.join(extra, "_row", "left_anti").select(*documents.columns)


def fingerprint_links(values: DataFrame, max_bits: int, blocks: int | None = None,
                      bucket_rows: int = 20_000) -> DataFrame:
    """Links ``a, b`` that connect whatever lies within ``max_bits`` bits.

    ``values`` holds distinct fingerprints.  Cut into ``blocks`` blocks
    (``max_bits + 2`` if not given), two fingerprints that near agree on
    ``blocks - max_bits`` whole blocks, so each is dealt once for every choice
    of that many blocks, and only those that agree on them meet.  More blocks
    make longer keys and smaller buckets for more copies; take them when the
    corpus has billions of texts.  In a bucket, a walk over the binary trie of
    the other bits finds the links and returns one for each fingerprint that
    has any, not all pairs.  A bucket of more than ``bucket_rows`` rows is
    split into parts, and every two of its parts meet in a task of their own.
    """
    blocks = blocks or max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    spans = list(zip(edges, edges[1:]))
    choices = list(combinations(range(blocks), blocks - max_bits))
    turned = []
    for number, chosen in enumerate(choices):
        order = [*chosen, *(i for i in range(blocks) if i not in chosen)]
        width = sum(spans[i][1] - spans[i][0] for i in chosen)
        bits = _reordered(F.col("fingerprint"), [spans[i] for i in order])
        turned.append(F.struct(F.lit(number).alias("choice"), F.shiftrightunsigned(bits, 64 - width).alias("key"),
                               bits.alias("bits")))
    dealt = values.select("fingerprint", F.explode(F.array(*turned)).alias("t")).select("fingerprint", "t.*")

    parts = F.ceil(F.sqrt(F.col("rows") / bucket_rows)) + 1
    large = dealt.groupBy("choice", "key").agg(F.count("*").alias("rows")).where(F.col("rows") > bucket_rows)
    large = large.select("choice", "key", parts.cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: i != F.col("own"))
    meets = F.transform(others, lambda i: F.struct(F.least(i, F.col("own")), F.greatest(i, F.col("own"))))
    cells = F.when(F.col("parts").isNotNull(), meets).otherwise(F.array(F.struct(F.lit(0), F.lit(0))))
    dealt = dealt.join(large, ["choice", "key"], "left").withColumn("own", own)
    dealt = dealt.select("choice", "key", "bits", "fingerprint", F.explode(cells).alias("cell"))
    widths = [sum(spans[i][1] - spans[i][0] for i in chosen) for chosen in choices]
    order = ["choice", "key", "cell", "bits"]
    dealt = dealt.repartition("choice", "key", "cell").sortWithinPartitions(*order)
    flat = dealt.select("choice", "key", F.col("cell.col1").alias("c1"), F.col("cell.col2").alias("c2"), "bits",
                        "fingerprint")
    return flat.mapInArrow(_walk(min(widths), max_bits), "a long, b long")


def _reordered(value: Column, spans: list[tuple[int, int]]) -> Column:
    """The bits of ``value`` (bit 0 is the highest) with the given spans first to last."""
    out, at = F.lit(0).cast("long"), 0
    for begin, end in spans:
        piece = F.shiftrightunsigned(F.shiftleft(value, begin), 64 - (end - begin))
        at += end - begin
        out = out.bitwiseOR(F.shiftleft(piece, 64 - at))
    return out


def _walk(key_bits: int, max_bits: int):
    """Links within the buckets of a sorted partition, which arrive in batches."""

    def links(bits, fingerprint, starts):
        group = linked_groups(bits.view(np.uint64), starts, key_bits, max_bits)
        found = group != np.arange(len(group))
        return pa.RecordBatch.from_arrays([pa.array(fingerprint[found]), pa.array(fingerprint[group[found]])],
                                          ["a", "b"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            if (waiting[0][:4, 0] == waiting[-1][:4, -1]).all():
                continue
            rows = np.concatenate(waiting, axis=1)
            new = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(0)) + 1
            waiting = [rows[:, new[-1] :]]
            yield links(rows[4, : new[-1]], rows[5, : new[-1]], np.concatenate([[0], new[:-1]]))
        if waiting:
            rows = np.concatenate(waiting, axis=1)
            new = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(0)) + 1
            yield links(rows[4], rows[5], np.concatenate([[0], new]))

    return walk
