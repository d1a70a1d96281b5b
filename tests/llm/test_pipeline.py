"""Stages of the corpus pipeline, on a small folder and on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from parcelscope.llm import mixing, simhash


def test_stages_keep_the_columns_and_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, small)
    kept = docs.cache()
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"] and 0 < kept.count() < before
    again = simhash.near_duplicates(kept)
    assert again.where("doc_id <> component_id").count() == 0


def test_near_duplicates_leave_one_row_of_each_group(spark):
    # Made-up texts: a copy, a repeated row, a second text under a used id, and rows without an id.
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("red", "blue", "green"))
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (2, two), (None, two), (None, three), (None, three)],
                                 "doc_id long, text string")
    kept = simhash.one_of_each_group(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (2, two), (None, three)], key=str)


def test_passages_are_cut_and_a_text_of_nothing_else_goes(spark, small):
    item = spark.read.parquet(f"{small}/benchmark.parquet").where("size(split(text, ' ')) > 12").first()["text"]
    docs = spark.createDataFrame([(1, f"({item}).", 0), (2, f"before {item} after", 0), (3, "clean", 5), (4, None, None)],
                                 "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.cut_benchmark_passages(spark, docs, small).collect()
    texts = {r["doc_id"]: r["text"] for r in kept}
    assert set(texts) == {2, 3, 4} and texts[2].split()[::len(texts[2].split()) - 1] == ["before", "after"]
    assert item not in texts[2] and texts[3] == "clean"


def test_mix_judges_rows_without_an_id_and_with_a_used_one_by_themselves(spark):
    # Made-up texts: 100 words in each of two small sources, and 40 texts of 30 words under one id.
    rows = [(None, "a " * 100, "a"), (None, "b " * 100, "b"), *((7, f"c{i} " * 30, "c") for i in range(40))]
    kept = corpus_pipeline.mix_by_weight(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    taken = {r["text"]: r["taken"] for r in kept.collect()}
    assert taken.pop("a " * 100) == taken.pop("b " * 100) == 300
    assert sum(taken.values()) == 800 and len(taken) == 27


def test_every_stage_takes_odd_and_empty_tables(spark, odd_documents, no_documents, small):
    own = [c for c in odd_documents.columns if c not in ("doc_id", "text", "lang", "source", "n_chars")]
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, odd_documents.withColumn("_row", F.lit("kept")), small).collect()
        assert len(rows) <= 8
        assert all(r[c] == "kept" for r in rows for c in [*own, "_row"] if (name, c) != ("source mix", "taken"))
        assert stage(spark, no_documents, small).count() == 0


def test_long_and_short_texts_without_an_id_are_drawn_alike(spark):
    rows = [(None, f"w{i} " * (10 if i % 2 else 50), "large") for i in range(600)] + [(1, "b " * 5000, "small")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(documents, weights=(1, 1)).where("source = 'large'").collect()
    share = lambda size: sum(r.taken for r in mixed if r.size == size) / sum(r.size for r in mixed if r.size == size)
    assert 0.1 < share(10) < 0.95 and abs(share(10) - share(50)) < 0.15
