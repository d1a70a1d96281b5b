"""Quality rules for texts, which lose the lines that too many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.mixing import text_words
from parcelscope.session import stored

BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 5


def text_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with counts over the whole text; a null text has no word.

    ``n_words`` (parted by ASCII white space), their ``word_chars``,
    ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier one) and ``n_repeat_words`` (words in five-word windows
    that the text has twice or more, first ones included).
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = documents.withColumn("_words", words).withColumn("_lines", lines)
    found = found.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": _window_hashes("_words"),
    })
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    found = found.withColumn("_places", F.when(repeated, _repeated_places("_windows")))
    return found.withColumn("n_repeat_words", F.coalesce(_covered("_places"), F.lit(0)).cast("long")).drop(
        "_words", "_windows", "_places")


def _window_hashes(words: str) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return F.when(F.size(words) >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>"))


def _repeated_places(hashes: str) -> Column:
    """Where the windows begin that occur more than once, in order."""
    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("window"), i.cast("long").alias("place")))

    def twice(ordered: Column) -> Column:
        same = lambda x, j: x["window"].eqNullSafe(F.get(ordered, j)["window"])
        return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

    ordered = F.transform(F.array(F.sort_array(placed)), twice)[0]
    return F.sort_array(F.transform(ordered, lambda x: x["place"]))


def _covered(places: str) -> Column:
    """Words that windows from these places cover together."""
    step = lambda total, at: F.struct((total["words"] + F.least(at - total["last"], F.lit(WINDOW))).alias("words"),
                                      at.alias("last"))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).cast("long").alias("last"))
    return F.aggregate(places, start, step, lambda total: total["words"])


def line_hashes(text: str = "text", least_words: int = 6) -> Column:
    """``place, line, words`` of each line that may be boilerplate, counted from 0.

    That takes ``least_words`` words of two letters or more: shorter lines, and
    most lines of code, are alike in unrelated texts.  ``line`` is the hash of the
    line in lower case, with single blanks and 0 for any digit.
    """
    plain = lambda x: F.trim(F.regexp_replace(F.regexp_replace(F.lower(x), BLANKS, " "), "[0-9]", "0"))
    placed = F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("place"), x.alias("line")))
    long = F.filter(placed, lambda x: F.regexp_count(x["line"], F.lit(r"\p{L}{2,}")) >= least_words)
    return F.transform(long, lambda x: F.struct(x["place"].alias("place"), F.xxhash64(plain(x["line"])).alias("line"),
                                                text_words(x["line"]).alias("words")))


def common_lines(texts: DataFrame, most_texts: int = 20) -> DataFrame:
    """Where texts hold lines that over ``most_texts`` different texts of their host have.

    From ``host, copy, lines`` (the hash of a text, and its ``line_hashes``) to
    ``host, copy, cut``: ``place, words`` of these lines, in order.
    """
    lines = texts.select("host", "copy", F.explode("lines").alias("l")).select("host", "copy", "l.*")
    shared = lines.select("host", "line", "copy").distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
    common = shared.where(F.col("n") > most_texts).select("host", "line")
    hits = lines.join(common, lines["host"].eqNullSafe(common["host"]) & (lines["line"] == common["line"]), "left_semi")
    return hits.groupBy("host", "copy").agg(F.sort_array(F.collect_set(F.struct("place", "words"))).alias("cut"))


def _with_cut(rows: DataFrame, common: DataFrame) -> DataFrame:
    same = F.col("host").eqNullSafe(F.col("same")) & (F.col("copy") == F.col("hit"))
    return rows.join(common.withColumnsRenamed({"host": "same", "copy": "hit"}), same, "left").drop("same", "hit")


def without_lines(text: str, places: str) -> Column:
    """``text`` without the lines at ``places``, which count from 0 and ascend."""

    def rest(lines: Column) -> Column:
        first = lambda i: F.coalesce(F.get(places, i - 1) + 1, F.lit(0))
        between = lambda end, i: F.slice(lines, first(i) + 1, end - first(i))
        return F.flatten(F.transform(F.array_append(places, F.size(lines)), between))

    return F.array_join(F.transform(F.array(F.split(text, "\n")), rest)[0], "\n")


def remove_common_lines(documents: DataFrame, host: str = "source", most_texts: int = 20, least_line_words: int = 6) -> DataFrame:
    """``documents`` whose ``text`` lacks the lines that ``apply_line_rules`` counts as common."""
    rows = documents.select(F.struct("*").alias("document"), F.col(host).alias("host"), F.xxhash64("text").alias("copy"))
    lines = stored(rows.select("host", "copy", line_hashes("document.text", least_line_words).alias("lines")), "lines")
    found = _with_cut(rows, stored(common_lines(lines, most_texts), "common-lines"))
    text = F.when(F.col("cut").isNull(), F.col("document.text")).otherwise(without_lines("document.text", "cut.place"))
    return found.select(*(text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns))


def apply_line_rules(documents: DataFrame, host: str = "source", least_words: int = 10, most_repeated: int = 20,
                     most_texts: int = 20, least_left: float = 0.2, least_line_words: int = 6) -> DataFrame:
    """``doc_id``, the measures, ``base_failed``, ``kept``, ``n_common_words`` and ``cut_lines`` of every document.

    The measures are those of the whole text, which fails outright with fewer
    than ``least_words`` words or over ``most_repeated`` percent of them in
    repeated windows.  A line that over ``most_texts`` different texts of a
    host have, however large the host, is boilerplate if it has
    ``least_line_words`` words (see ``line_hashes``).  ``cut_lines`` are the
    places of these lines, from 0; a document is rejected when under
    ``least_left`` of its words remain without them.  ``remove_common_lines``
    returns the texts that remain.  Exact copies count as one text, so being
    copied rejects nobody.  A null host is a host.  Repeated rows are judged each.

    Texts are read once and never shuffled, only the hashes of their lines are.
    """
    rows = documents.select("doc_id", F.col(host).alias("host"), "text")
    measured = text_measures(rows).withColumns({"copy": F.xxhash64("text"), "lines": line_hashes("text", least_line_words)})
    measured = stored(measured.drop("text", "_lines"), "measured-texts")
    found = _with_cut(measured, stored(common_lines(measured, most_texts), "common-lines"))
    common_words = F.aggregate(F.coalesce("cut.words", F.array().cast("array<bigint>")), F.lit(0).cast("long"), lambda n, w: n + w)
    found = found.withColumn("n_common_words", common_words)
    base_failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    remains = F.col("n_words") - F.col("n_common_words") >= least_left * F.col("n_words")
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        base_failed.alias("base_failed"), (~base_failed & remains).alias("kept"), "n_common_words",
                        F.coalesce("cut.place", F.array().cast("array<int>")).alias("cut_lines"))
