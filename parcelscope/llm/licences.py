"""Licence families that the paragraphs of a text declare.

A logistic regression on words and word pairs proposes a family.  It stands
only if its chance beats that of look-alike sentences and the paragraph
contains a name or a known notice of the family.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm.licence_notices import MENTIONS, NAMES, NOTICES, OTHERS

#: Every notice has one of these, or a name of its licence; a paragraph without them declares nothing.
TELLING = r"licen[sc]|copyright|rights reserved|permission|redistribut|public domain"
#: What begins an item of a list.
ITEM = r"\*[\x20\t]|[\x20\t]*+(?:[-+\u2013\u2022]|[0-9]{1,3}[.)]|[a-z][.)])[\x20\t]"
#: A line break within a sentence: words or commas before it, more text after it, comment marks aside.
WRAP = rf"\n(?<=[^\s.!?:*#/]\s{{0,2}}\n)(?!{ITEM})[\x20\t*#/;%-]*+(?=[^\s])"
#: What may stand between the names of licences that one statement declares together.
LINK = (r"""(?:[\s,;/()&+"'-]|\b(?:and|or|both|either|any|later|only|the|terms|of|version|v\.?)(?![\p{L}\p{N}])"""
        r"""|\bv?[0-9]+(?:\.[0-9]+)*)++""")
UNKNOWN = "unknown"
SHINGLE = 5


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits; numbers, which vary by version and year, are left out."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w.rlike(r"\p{L}"))


def _shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


@dataclass
class LicenceModel:
    """``least`` is the chance that a family needs: above that of any sentence that declares none."""

    pipeline: PipelineModel
    families: list[str]
    least: float


def train_licences(spark: SparkSession, notices: dict[str, list[str]] = NOTICES, others: list[str] = OTHERS,
                   names: dict[str, list[str]] = NAMES, mentions: list[str] = MENTIONS, features: int = 1 << 12) -> LicenceModel:
    """Fit on notices, whole and with foreign words around them, on names in short notices and in mere mentions, and on look-alikes.

    Every other look-alike is held back to calibrate the unknown class.
    """
    families = [UNKNOWN, *sorted(notices)]
    around = ["{}", "{} and the", "by the author {}", "of it {} in this"]
    rows = [(float(families.index(f)), a.format(n)) for f, own in notices.items() for n in own for a in around]
    short = ["Licensed under the {}.", "Released under {} v3.", "This project is available under the {}, version 2.", "{}"]
    rows += [(float(families.index(f)), a.format(n)) for f, own in names.items() for n in own for a in short]
    rows += [(0.0, m.format(n)) for own in names.values() for n in own for m in mentions]
    rows += [(0.0, a.format(n)) for n in others[::2] for a in around]
    ready = lambda rows: spark.createDataFrame(rows, "label double, paragraph string").withColumn(
        "words", _words(F.col("paragraph"))).coalesce(1)
    pipeline = Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(numFeatures=features, binary=True, inputCol="words", outputCol="by_word"),
        HashingTF(numFeatures=features, binary=True, inputCol="pairs", outputCol="by_pair"),
        VectorAssembler(inputCols=["by_word", "by_pair"], outputCol="features"),
        LogisticRegression(regParam=0.002, elasticNetParam=0.2, maxIter=60),
    ]).fit(ready(rows))
    held = pipeline.transform(ready([(0.0, n) for n in others[1::2]]))
    chances = vector_to_array("probability")
    highest = held.agg(F.max(F.array_max(F.slice(chances, 2, len(families) - 1)))).first()[0]
    return LicenceModel(pipeline, families, min(0.5, highest or 0.0))


def find_licences(documents: DataFrame, model: LicenceModel, notices: dict[str, list[str]] = NOTICES,
                  names: dict[str, list[str]] = NAMES, least_match: float = 0.8) -> DataFrame:
    """One row for each paragraph that speaks of licences and each family that it declares:
    ``doc_id, paragraph_no, paragraph, family, chance, match``.

    A paragraph is a line, or several that wrap one sentence, joined by
    blanks, but each item of a list is one; paragraphs count from 0, blank ones
    included.  ``match`` is the largest share of five-word shingles (a shorter
    notice is one) of a notice or name of the likeliest family that the
    paragraph has; under ``least_match`` the family is ``unknown``.  A paragraph
    that declares the likeliest family declares others too if it names them
    together, as in "the MIT License or the GPL", or after "under"; their rows
    have the same ``chance`` and ``match``.  Null and empty texts have no row;
    repeated documents and lines have their own each.
    """
    named = rf"\b(?:{'|'.join(re.escape(n) for n in sorted(sum(names.values(), []), key=len, reverse=True))})\b"
    speaks = rf"(?i){TELLING}|{named}"
    telling = F.filter(F.transform(F.split(F.regexp_replace("text", WRAP, " "), "\n"), lambda p, i: F.struct(i.alias("no"), p.alias("paragraph"))),
                       lambda p: p["paragraph"].rlike(speaks))
    rows = documents.select("doc_id", F.explode(telling).alias("p")).select(
        "doc_id", F.col("p.no").alias("paragraph_no"), "p.paragraph").withColumn("words", _words(F.col("paragraph")))
    judged = model.pipeline.transform(rows).withColumn("chances", vector_to_array("probability"))
    known = F.create_map(*(x for f, own in notices.items() for x in (
        F.lit(f), F.array(*(_shingles(_words(F.lit(n))) for n in [*own, *names.get(f, [])])))))
    proposed = F.element_at(F.array(*map(F.lit, model.families)), F.col("prediction").cast("int") + 1)
    judged = judged.select("doc_id", "paragraph_no", "paragraph", proposed.alias("proposed"),
                           F.array_max("chances").alias("chance"),
                           F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("own"))
    holds = lambda shingle: F.contains(F.col("own"), F.concat(F.lit(" "), shingle, F.lit(" ")))
    share = lambda notice: F.size(F.filter(notice, holds)) / F.size(notice)
    match = F.coalesce(F.array_max(F.transform(F.try_element_at(known, F.col("proposed")), share)), F.lit(0.0))
    sure = (F.col("chance") > model.least) & (F.col("match") >= least_match)
    families = F.when(sure, _named_together(names, named)).otherwise(F.array(F.lit(UNKNOWN)))
    return judged.withColumn("match", match).select(
        "doc_id", "paragraph_no", "paragraph", F.explode(families).alias("family"), "chance", "match")


def _named_together(names: dict[str, list[str]], named: str) -> Column:
    """The proposed family, then those that ``paragraph`` names in one statement with it or after "under"."""
    family = F.create_map(*(F.lit(x) for f, own in names.items() for n in own for x in (n.lower(), f)))
    statements = F.regexp_extract_all("paragraph", F.lit(rf"(?i)(?:\bunder{LINK})?{named}(?:{LINK}{named})*"), F.lit(0))
    each = F.transform(statements, lambda s: F.struct(
        s.rlike("(?i)^under").alias("declares"),
        F.transform(F.regexp_extract_all(s, F.lit(f"(?i){named}"), F.lit(0)),
                    lambda n: F.try_element_at(family, F.lower(n))).alias("families")))
    joined = F.filter(each, lambda s: s["declares"] | F.array_contains(s["families"], F.col("proposed")))
    return F.array_distinct(F.concat(F.array("proposed"), F.flatten(F.transform(joined, lambda s: s["families"]))))
