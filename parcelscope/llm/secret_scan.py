"""Secrets in texts: strings that look random, judged by a forest of decision trees.

Everything that touches the documents is a column expression: candidates come
from one pattern, and the trained forest is applied to them as CASE branches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = "password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|credential"
#: What stands before the password of an address such as scheme://user:password@host.
USER = r"""://[^\s:/?#@"'<>]{0,1000}:"""
ASSIGNED = rf"""(?i:{NAMES})["']?\s?[=:]\s?"""
#: The password of an address, a quoted value of a telling name up to its closing quote, a run of 16 or more
#: characters with a digit in it, or whatever else is assigned to a telling name.  None starts inside a word, which
#: the first test rules out at little cost.
CANDIDATE = (
    rf"""(?<![A-Za-z0-9])(?:(?<=:)(?<={USER})[^\s/?#"'<>]+(?=@)"""
    + "".join(rf"""|(?<={q})(?<={ASSIGNED}{q})(?=[^{q}\n]{{6}})[^{q}\\\n]*+(?:\\.[^{q}\\\n]*+)*+(?={q})""" for q in "\"'")
    + r"|(?<![\p{L}\p{N}_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}(?![\p{L}\p{N}@])"
    rf"""|(?<=[=:]\s?["']?)(?<={ASSIGNED}["']?)[^\s"',;=:]{{6,}}+)"""
)
ISSUED = "^(?:AKIA|ASIA|AIza|ghp_|gho_|glpat-|sk_live_|xox[abp]-|eyJ)"
#: Words that readable names, paths and placeholders are made of, whatever the texts are about.
DICTIONARY = (
    "access account address admin after before build cache chapter check client code color column config content "
    "count create customer data date default delete detail device document dist download email error event example "
    "field file filter format group handler header here image index info item label lang level line link list local "
    "login main message model module name next node notes number object order page param parent part password path "
    "position product profile python query region release report request required result sample schema search section "
    "select service session setting share size source start state status string style system table target test text "
    "time title token type update upload user value version view width window word your"
).split()
PLACES = "(?i)test|example|sample|fixture|readme|docs?/|lock"


@dataclass
class Forest:
    """``votes`` is an SQL expression over an array ``f`` of features: the share of trees that vote for a secret."""

    votes: str
    dictionary: list[str]


def frequent_words(documents: DataFrame, size: int = 500) -> list[str]:
    """The ``size`` most frequent words of 5 to 15 letters in the whole ``text`` column, ties by the alphabet.

    Shorter ones would turn up in random strings by chance.
    """
    words = documents.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\p{L})\p{L}{5,15}+(?!\p{L})"), F.lit(0))).alias("word"))
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def _features(before: Column, candidate: Column, path: Column, dictionary: list[str]) -> Column:
    """Numbers about a candidate, its path and the text before it, in a fixed order."""
    size = F.length(candidate).cast("double")
    near = F.lower(F.right(before, F.lit(30)))
    share = lambda pattern: F.regexp_count(candidate, F.lit(pattern)) / size
    unread = F.length(F.regexp_replace(F.lower(candidate), "|".join(dictionary), ""))
    flag = lambda text, pattern: F.coalesce(text.rlike(pattern), F.lit(False)).cast("double")
    turns = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    return F.array(
        size, share(turns), share("[0-9]"), share("[A-Z]"), share("[/_-]"), 1 - unread / size,
        flag(candidate, "^[0-9]+$"), flag(candidate, ISSUED),
        flag(near, rf"""(?:{NAMES}|key_id|key|bearer|auth)["']?\s*[=:]?\s*["']?$"""),
        flag(near, r"(?:commit|sha\d*|md5|checksum|digest|hash|integrity|uuid|\bid|order|card|phone)\W*(?:sha\d+-)?$"),
        flag(near, r"""[=:]\s*["']?$"""), flag(path, PLACES), flag(F.right(before, F.lit(1010)), f"{USER}$"), share(r"\s"))


def train_forest(findings: DataFrame, words: list[str] = (), trees: int = 20, depth: int = 6) -> Forest:
    """A forest for labelled findings (``before, candidate, path, label``).

    ``words`` join the dictionary, whose share of a candidate is one of the
    features; take those that are frequent in the texts to be searched.
    """
    dictionary = sorted({*DICTIONARY, *words}, key=lambda w: (-len(w), w))
    columns = (F.col(c) for c in ("before", "candidate", "path"))
    rows = findings.select(F.col("label").cast("double"), array_to_vector(_features(*columns, dictionary)).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(rows)
    votes = []
    for lines in re.split(r"\n\s*Tree \d+.*\n", forest.toDebugString)[1:]:
        votes.append(_branches(iter(line.strip() for line in lines.strip().split("\n"))))
    return Forest(f"({' + '.join(votes)}) / {len(votes)}", dictionary)


def _branches(lines) -> str:
    """A CASE expression for one printed tree."""
    line = next(lines)
    if line.startswith("Predict"):
        return f'{line.split(": ")[1]}D'
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _branches(lines)
    next(lines)
    return f"CASE WHEN f[{feature}] <= {float(limit)!r}D THEN {below} ELSE {_branches(lines)} END"


def find_secrets(documents: DataFrame, forest: Forest, threshold: float = 0.5, path: Column | None = None) -> DataFrame:
    """``documents`` with ``secrets``, an array of ``place, value, score`` in text order.

    ``place`` counts the candidates before the secret.  ``text`` is searched
    as a whole; a null or empty one has none.  ``path`` may give the file that
    a document comes from.
    """
    judged = F.zip_with("_values", "_scores", lambda v, s: F.struct(v.alias("value"), s.alias("score")))
    return _judged(documents, forest, path).withColumn("secrets", F.filter(
        F.transform(judged, lambda c, i: F.struct(i.alias("place"), c["value"].alias("value"), c["score"].alias("score"))),
        lambda s: s["score"] >= threshold)).drop("_values", "_between", "_scores")


def mask_secrets(documents: DataFrame, forest: Forest, threshold: float = 0.5, mask: str = "[SECRET]",
                 path: Column | None = None) -> DataFrame:
    """``documents`` with ``mask`` in place of every secret; all other text stays as it is."""
    judged = _judged(documents, forest, path)
    shown = F.zip_with("_values", "_scores", lambda v, s: F.when(s >= threshold, mask).otherwise(v))
    pieces = F.zip_with("_between", shown, lambda b, v: F.concat(b, F.coalesce(v, F.lit(""))))
    text = F.when(F.size("_values") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return judged.withColumn("text", text).select(*documents.columns)


def _judged(documents: DataFrame, forest: Forest, path: Column | None) -> DataFrame:
    """With all candidates, the text between them, and the score of each.

    Arrays are walked side by side: an index into an array that is itself an
    expression would compute the whole array again for every candidate.
    """
    found = documents.withColumn("_values", F.coalesce(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)),
                                                       F.array().cast("array<string>")))
    between = F.when(F.size("_values") > 0, F.split("text", CANDIDATE, -1)).otherwise(F.array(F.lit("")))
    features = lambda before, v: _features(before, v, F.lit("") if path is None else path, forest.dictionary)
    return found.withColumn("_between", between).withColumn(
        "_features", F.zip_with(F.slice("_between", 1, F.size("_values")), "_values", features)).withColumn(
        "_scores", F.expr(f"transform(_features, f -> {forest.votes})")).drop("_features")
