"""Finding licence texts and notices by the digest of their canonical form.

Case, punctuation, line breaks, copyright lines and equivalent spellings do not change what
a licence says. A text and every line of it are brought to one canonical form, and the
digests are joined with those of known licences, brought to the same form. All of it runs
as Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.licence_texts import known_texts
from cabflow.llm.tables import read_corpus

#: Lines that name a holder or a year: they differ from copy to copy. Where a licence itself
#: speaks of copyright, or has a clause (c), other words follow. Notices that belong to a
#: licence's own text are left to ``OWN_NOTICE``, as other words can share their line.
COPYRIGHT_LINE = (
    "^[^a-z0-9]*(?!.*(free software|free$|<year>|\\[yyyy]|19yy|year +your|__))("
    "(copyright|©|\\(c\\))[ \t:,]*((\\(c\\)|©)[ \t:,]*)?(19|20)[0-9][0-9]"
    "|(copyright[ \t:]*)?©|copyright[ \t:]*\\(c\\)"
    "|copyright[ \t:]+(?!(and|by|disclaimer|doctrines?|holders?|if|in|interests?|laws?|licen[sc]es?|like|line"
    "|notices?|on|or|owners?|permission|resulting|rights?|statement|status|treaty|to|the (library|work))\\b)[^ \t]"
    ")|^(?!.*__).*all rights reserved[^a-z0-9]*$")
#: Notices within licence texts, in canonical form: the publisher's and those to be filled in.
OWN_NOTICE = ("\\bcopyright (c )?([0-9 ]+free software foundation inc|(year|yyyy|19yy) "
              "(name of (author|copyright owner)|your name|copyright holders|owner)) ?")
#: Equivalent spellings and the form they are compared in, within lower-case words.
SPELLINGS = {
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "https": "http",
    "non commercial": "noncommercial",
    "share alike": "sharealike",
    " version ": " ",
}


def _evenly_spelt(words: Column) -> Column:
    return reduce(lambda text, rule: F.replace(text, F.lit(rule[0]), F.lit(rule[1])), SPELLINGS.items(), words)


def canonical(line: Column) -> Column:
    """One line's words in lower case, evenly spelt and set apart by single spaces."""
    lower = F.lower(line)
    words = F.trim(F.regexp_replace(lower, "[^\\p{L}\\p{N}]+", " "))
    return F.when(F.rlike(lower, F.lit(COPYRIGHT_LINE)), "").otherwise(_evenly_spelt(words))


def _digests(texts: DataFrame) -> DataFrame:
    """``texts`` with ``found``: the digests of the whole ``text`` and of each of its lines.

    ``line`` is 0 for the whole text. A text of one line counts as a whole text only.
    """
    forms = texts.withColumn("forms", F.transform(
        F.split(F.coalesce("text", F.lit("")), "\\r\\n|\\r|\\n"), canonical))
    # Spellings of several words can be broken across lines.
    joined = _evenly_spelt(F.array_join(F.filter("forms", lambda form: form != ""), " "))
    whole = F.trim(F.regexp_replace(joined, OWN_NOTICE, ""))
    lines = F.filter(F.transform("forms", lambda form, at: F.struct(
        (at + 1).alias("line"), form.alias("form"))), lambda line: line["form"] != "")
    several = forms.withColumns({"whole": whole, "lines": lines})
    found = F.concat(F.array(F.struct(F.lit(0).alias("line"), F.col("whole").alias("form"))),
                     F.when(F.size("lines") > 1, F.col("lines")).otherwise(F.slice("lines", 1, 0)))
    return several.withColumn("found", F.explode(found)).withColumns({
        "line": F.col("found.line"), "digest": F.sha2("found.form", 256)})


def licence_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``licence`` and ``digest`` of each known text (default: the bundled ones)."""
    known = spark.createDataFrame(texts or known_texts(), "licence string, text string")
    return _digests(known).where("line = 0").select("licence", "digest").distinct()


def scan_licences(docs: DataFrame, digests: DataFrame | None = None) -> DataFrame:
    """Every licence that a document consists of, or that one of its lines states.

    Returns ``doc_id``, ``scope`` (``text`` or ``line``), ``line`` (from 1; 0 for a whole
    text), ``licence`` and ``digest``. Documents without a known licence, null, blank and
    empty texts have no row; repeated rows and repeated lines have a row each. Null ids stay
    null, and other columns of ``docs`` are not read. ``digests`` can hold those of a catalogue
    of your own; the bundled ones are a few hundred rows and go to every task.
    """
    if digests is None:
        digests = F.broadcast(licence_digests(docs.sparkSession))
    scanned = _digests(docs.select("doc_id", "text")).select("doc_id", "line", "digest")
    return scanned.join(digests, "digest").select(
        "doc_id", F.when(F.col("line") == 0, "text").otherwise("line").alias("scope"),
        "line", "licence", "digest")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences found in all documents of ``folder``."""
    return scan_licences(read_corpus(spark, folder))
