"""Corpus jobs: each reads its tables from a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import (byte_network, decontamination, language, licences, line_rules, main_text, mixing, near_vectors,
                             secret_scan, simhash, word_pieces)
from parcelscope.llm.labelled_findings import labelled_findings
from parcelscope.llm.labelled_pages import labelled_pages
from parcelscope.llm.sampling import remainder

QUALITY_THRESHOLD = 0.3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a network that learns from labels outside the held-out fifth."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    network = byte_network.learn_quality(documents, labels.where(remainder("doc_id", 5) != 0))
    scored = byte_network.score_quality(documents, network, keep=["doc_id"])
    score = F.col("quality_score")
    return scored.select("doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), score.alias("score"),
                         (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that learns from those outside the held-out quarter."""
    documents = _table(spark, folder, "documents")
    model = language.learn_languages(documents.where(remainder("doc_id", 4) != 2))
    found = language.identify_language(documents, model, keep=["doc_id"])
    return found.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of the documents that speak of licences, and the family each declares."""
    return licences.find_licences(_table(spark, folder, "documents"), licences.train_licences(spark))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, whether quality rules keep it, and which of its lines are common to its source."""
    return line_rules.apply_line_rules(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Greedy word pieces of every document; ``vocabulary`` is a rank file, by default one of TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counter = word_pieces.PieceCounter(word_pieces.read_ranks(vocabulary))
    return word_pieces.count_tokens(_table(spark, folder, "documents"), counter, keep=["doc_id"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    model = main_text.train_pages(labelled_pages())
    found = main_text.extract_main_text(_table(spark, folder, "pages"), model, keep=["page_id", "url"])
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every likely secret in the documents, masked but for its first four characters."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    forest = secret_scan.train_forest(labelled_findings(spark), secret_scan.frequent_words(documents))
    found = secret_scan.find_secrets(documents, forest)
    secret = F.col("secret")
    # Without "outer", Spark would filter on the array first and search every text again for that.
    return found.select("doc_id", F.explode_outer("secrets").alias("secret")).where(secret.isNotNull()).select(
        "doc_id", secret["place"].alias("place"), F.concat(F.left(secret["value"], F.lit(4)), F.lit("...")).alias("begins"),
        F.length(secret["value"]).alias("length"), secret["score"].alias("score"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter a mix of all sources by weight."""
    return mixing.mix_sources(_table(spark, folder, "documents")).drop("source")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten-word windows of benchmark items, and the items as a digest."""
    found = decontamination.find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"),
                                           keep=["doc_id"])
    hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every embedding to others of its label, and the one that stays of each group."""
    found = near_vectors.near_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
