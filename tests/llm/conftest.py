import os

import pytest
from pyspark.sql import types as T

# Made-up documents for the tests, odd ones included.
ODD = [
    (1, None, "en", "a"), (2, "", "en", "a"), (3, " \t\n ", None, None), (4, "one", "en", "b"), (4, "one", "en", "b"),
    (5, "ünï cödé ☃ 漢字", "xx", "b"), (6, "word " * 30_000, "en", "a"), (7, "x" * 200_000, "en", "c"),
]
SCHEMA = "doc_id long, text string, lang string, source string"
#: Names that operators use for their own columns.
CLASHING = ["size", "taken", "shard", "rows", "target", "before", "items", "hit_words", "n_words", "secrets", "lines", "row",
            "fingerprint", "component_id", "lang_pred", "lang_score", "quality_score", "n_tokens", "words", "features", "host"]


@pytest.fixture()
def odd_documents(spark):
    rows = spark.createDataFrame(ODD, SCHEMA)
    return rows.selectExpr("*", "CAST(length(text) AS BIGINT) AS n_chars", *(f"'kept' AS {c}" for c in CLASHING))


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], T._parse_datatype_string(SCHEMA + ", n_chars long"))


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")
