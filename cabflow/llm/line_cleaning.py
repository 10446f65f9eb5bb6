"""Cleaning texts line by line, and rejecting documents that lose too much.

A line has to read like prose: it ends a sentence, is no navigation bar, holds few symbols
and no stock phrase of a web page, and is not a copy of an earlier line. Failing lines are
removed. A document is kept if most of its text is left and its whole text passes two
checks on length and repetition. All of it runs as Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.tables import read_corpus

#: ASCII blanks, which separate words.
BLANKS = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
#: Endings of a full sentence, closing quotes and brackets after them included.
SENTENCE_END = "[.!?…。！？]['\")\\]»”’]*[ \\t-\\r]*$"
#: Three or more short entries between bars, arrows or dots make a navigation bar.
NAVIGATION = "([|»›•·>][^|»›•·>]{1,40}){3}"
#: Phrases that web pages repeat around their content, in lower case.
STOCK_PHRASES = ("accept all cookies", "accept cookies", "all rights reserved", "click here",
                 "cookie policy", "enable javascript", "lorem ipsum", "privacy policy",
                 "read more", "sign up", "subscribe to", "terms of service", "terms of use")
WINDOW = 5


def _count_of(text: Column, characters: str) -> Column:
    """How often any of ``characters`` occurs."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def reads_like_prose(line: Column) -> Column:
    """Whether one line passes every rule but the one on repeated lines."""
    return (F.rlike(line, F.lit(SENTENCE_END))
            & (F.regexp_count(line, F.lit("!!")) < 3)
            & (_count_of(line, SYMBOLS) * 20 <= F.length(line))
            & ~F.rlike(line, F.lit(NAVIGATION))
            & ~reduce(or_, (F.contains(F.lower(line), F.lit(phrase)) for phrase in STOCK_PHRASES)))


def _repeated_words(rows: DataFrame) -> DataFrame:
    """``rows`` with ``n_repeat_words``: the words within five-word windows that occur twice
    or more in the text. Windows are compared by 64-bit hashes; each step is a column of
    its own, so that no step is evaluated anew for every element."""
    no_windows = F.array().cast("array<bigint>")
    hashed = rows.withColumn("windows", F.when(
        F.size("words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
                    lambda at: F.xxhash64(F.slice("words", at, WINDOW)))).otherwise(no_windows))
    # Most texts repeat no window and need no sorting.
    ordered = hashed.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda window, at: F.struct(
            window.alias("window"), at.alias("at"))))))
    places = ordered.withColumn("places", F.sort_array(F.transform(
        F.filter("ordered", lambda entry, at:
                 F.get("ordered", at - 1)["window"].eqNullSafe(entry["window"])
                 | F.get("ordered", at + 1)["window"].eqNullSafe(entry["window"])),
        lambda entry: entry["at"])))
    # Each repeated window adds the words that the one before it does not hold.
    return places.withColumn("n_repeat_words", F.coalesce(F.aggregate(
        F.transform("places", lambda place, at: F.least(
            F.lit(WINDOW), F.coalesce(place - F.get("places", at - 1), F.lit(WINDOW)))),
        F.lit(0).cast("bigint"), lambda total, new: total + new), F.lit(0)))


def clean_lines(docs: DataFrame, least_left: float = 0.5) -> DataFrame:
    """Every document's cleaned text, the counts behind it and whether to keep it.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``n_removed_lines`` and ``cleaned_text``.
    ``base_failed`` marks texts of fewer than ten words, or with more than a fifth of them
    in repeated five-word windows. Other texts are kept if the lines left hold at least
    ``least_left`` of the characters. A null or blank text has no words and fails. Repeated
    rows each get a row, null ids stay null, and other columns of ``docs`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumns({
        "words": F.filter(F.split("text", BLANKS), lambda word: word != ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(r"[^ \t-\r]"))),
    })
    counted = _repeated_words(rows).withColumn("distinct_lines", F.array_distinct("lines"))
    cleaned = counted.withColumn("left_lines", F.filter("distinct_lines", reads_like_prose))
    measured = cleaned.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size("distinct_lines")).cast("bigint").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("bigint").alias("n_repeat_words"),
        F.length(F.array_join("lines", "")).alias("line_chars"),
        (F.size("lines") - F.size("left_lines")).cast("bigint").alias("n_removed_lines"),
        F.array_join("left_lines", "\n").alias("cleaned_text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.length("cleaned_text") >= least_left * F.col("line_chars"))).alias("kept"),
        "n_removed_lines", "cleaned_text")


def document_line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict for every document of ``folder``, without the texts."""
    return clean_lines(read_corpus(spark, folder)).drop("cleaned_text")
