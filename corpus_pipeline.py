"""From raw documents to a training mix: quality, near duplicates, benchmark leaks, secrets, source weights.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the columns of ``documents``; the last adds the size of each
document's part in the mix.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import byte_network, decontamination, mixing, secret_scan, simhash
from parcelscope.llm.jobs import QUALITY_THRESHOLD
from parcelscope.llm.labelled_findings import labelled_findings
from parcelscope.llm.sampling import remainder
from parcelscope.session import stored

READ = ("doc_id", "text", "source", "n_chars")


def with_other_columns_apart(stage: Callable) -> Callable:
    """``stage`` on documents whose other columns have plain numbers for names, so that it can't overwrite them.

    Only what the stage adds replaces a column of the same name.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        numbers = {name: f"column {i}" for i, name in enumerate(docs.columns) if name not in READ}
        found = stage(spark, docs.withColumnsRenamed(numbers), sf_dir)
        names = {number: name for name, number in numbers.items()}
        return found.drop(*(number for number, name in names.items() if name in found.columns)).withColumnsRenamed(names)

    return run_stage


@with_other_columns_apart
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality network rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    network = byte_network.learn_quality(docs, labels.where(remainder("doc_id", 5) != 0))
    scored = byte_network.score_quality(docs, network, keep=[*docs.columns, "quality_score"])
    return scored.where(F.col("quality_score") >= QUALITY_THRESHOLD).select(*docs.columns)


@with_other_columns_apart
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return simhash.one_of_each_group(docs, shingle_words=4, max_bits=4)


@with_other_columns_apart
def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of benchmark items; a document without any other word goes."""
    found = decontamination.find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit, first = F.size("hit_words") > 0, F.get("hit_words", 0)
    clean = decontamination.cut_hits(found.where(~hit | (first["end"] - first["first"] < F.col("n_words"))))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.when(hit, length).otherwise(F.col("n_chars"))).select(*docs.columns)


@with_other_columns_apart
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with a mask in place of every secret."""
    forest = secret_scan.train_forest(labelled_findings(spark))
    return secret_scan.mask_secrets(docs, forest).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@with_other_columns_apart
def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with ``taken``: how many of their words it holds, repeats included."""
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    taken = mixing.mix_sources(numbered, keep=["_row"]).where(F.col("taken") > 0).select("_row", "taken")
    return numbered.join(taken, "_row").drop("_row")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secret scan", mask_secrets),
    ("source mix", mix_by_weight),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
