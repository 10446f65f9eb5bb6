"""Finding personal data by fixed formats and by contexts learned from the corpus itself.

E-mail addresses, IP addresses, card numbers and phone numbers have formats. Values with such a
format are the seeds. What stands around them makes patterns: the one to three words before and
after a value, and labels such as ``contact:`` or ``id =``. Patterns that mostly hold known
values are trusted, values in trusted patterns become known, and a few rounds of this over the
graph of patterns and values, run by Spark, settle the confidence of each pattern. Patterns of
high confidence then reveal identifiers whose format nobody listed: user names, member numbers,
keys.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.tables import read_corpus, stored
from cabflow.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: The kind of identifiers found by their context.
LABELLED = "id"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# A match never starts within a run of digits: what fails at its start fails later as well.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = str.maketrans("", "", " ().-+")
#: A word, a colon, equals or number sign, and the value after it.
_ANNOUNCED = re.compile(
    r"(?<![\w-])([^\W\d][\w-]*) ?([:=#]) ?[\"'(<]?([^\s\"'()<>,;]{4,})")
#: What may be an identifier after plain words: six characters or more, with a digit among them.
_CANDIDATE = re.compile(
    r"(?<![^\s\"'()<>,;:=#])[^\s\"'()<>,;:=#0-9]*+[0-9][^\s\"'()<>,;:=#]*+")
SHORTEST_CANDIDATE = 6
#: Words before and after a value that make a pattern, and the characters searched for them.
CONTEXT_WORDS, CONTEXT_CHARACTERS = 3, 80
#: Blanks and marks between a value and the words around it.
MARKS = " \t\n\r\"'()<>,;:=#"

SCAN_SCHEMA = ("row_key bigint, doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, "
               "n_phone bigint, base_spans string, announced array<struct<label:string,"
               "value:bigint,known:boolean,plain:boolean,start:int,`end`:int>>")


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ sign outwards so that long words cost nothing extra."""
    last = at = 0
    while (at := text.find("@", at)) >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > last and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        if domain and start < at:
            yield start, domain.end()
            last = at = domain.end()
        else:
            at += 1


def format_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Start and end of every value with a known format, by kind."""
    return {
        "email": list(_emails(text)),
        "ip": [m.span() for m in _IP.finditer(text)
               if all(len(part := p.lstrip("0") or "0") <= 3 and int(part) <= 255 for p in m.groups())],
        "card": [m.span() for m in _CARD.finditer(text)
                 if 13 <= len(digits := m[0].translate(_DIGITS)) <= 19 and passes_luhn(digits)],
        "phone": [m.span() for m in _PHONE.finditer(text) if 9 <= len(m[0].translate(_DIGITS)) <= 15],
    }


def _hashed(value: str) -> int:
    digest = hashlib.blake2b(value.lower().encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _contexts(text: str, start: int, end: int) -> list[str]:
    """The patterns of plain words that stand around a value."""
    before = text[max(0, start - CONTEXT_CHARACTERS): start].rstrip(MARKS).lower().split()[-CONTEXT_WORDS:]
    after = text[end: end + CONTEXT_CHARACTERS].lstrip(MARKS).lower().split()[:CONTEXT_WORDS]
    return [*(" ".join([*before[-n:], "_"]) for n in range(1, len(before) + 1)),
            *(" ".join(["_", *after[:n]]) for n in range(1, len(after) + 1))]


def values_in_context(text: str, known: dict[str, list[tuple[int, int]]]) -> list[dict]:
    """Patterns and the values in them; values that overlap a ``known`` span are known."""
    found, spans = [], sorted(span for kind in KINDS for span in known[kind])

    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    ends = [end for _, end in merged]

    def is_known(start: int, end: int) -> bool:
        at = bisect_right(ends, start)  # the first span that ends after ``start``
        return at < len(merged) and merged[at][0] < end

    for match in _ANNOUNCED.finditer(text) if any(sign in text for sign in ":=#") else ():
        start, end = match.span(3)
        found.append({"label": f"{match[1].lower()} {match[2]}", "value": _hashed(match[3]),
                      "known": is_known(start, end), "plain": not any(c.isdigit() or c == "@" for c in match[3]),
                      "start": start, "end": end})
    others = []
    for match in _CANDIDATE.finditer(text):
        end = match.start() + len(match[0].rstrip(".!?"))
        if end - match.start() >= SHORTEST_CANDIDATE and not is_known(match.start(), end):
            others.append((match.start(), end))
    for is_seed, places in ((True, spans), (False, others)):
        found += [{"label": label, "value": _hashed(text[start:end]), "known": is_seed, "plain": False,
                   "start": start, "end": end}
                  for start, end in places for label in _contexts(text, start, end)]
    return found


def _scan(docs: DataFrame) -> DataFrame:
    """One row per document with its formatted values and all values in context."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, doc_id, text in zip(batch["row_key"], batch["doc_id"], batch["text"], strict=True):
                spans = format_spans(text)
                rows.append((key, doc_id, *(len(spans[kind]) for kind in KINDS),
                             ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind]),
                             values_in_context(text, spans)))
            yield pd.DataFrame(rows, columns=["row_key", "doc_id", *(f"n_{kind}" for kind in KINDS),
                                              "base_spans", "announced"])

    return _keyed(docs).select("row_key", "doc_id", "text").mapInPandas(scan, SCAN_SCHEMA)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` without null texts and with a key that equal rows share."""
    return docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn(
        "row_key", F.xxhash64("doc_id", "text"))


def trusted_labels(values: DataFrame, rounds: int = 3, least_confidence: float = 0.7,
                   least_known: int = 3) -> DataFrame:
    """Patterns (``label``, ``confidence``) that mostly hold identifiers.

    ``values`` has ``label``, ``value`` and ``known``. A label's confidence is the mean score
    of its distinct values, one more unknown value added. A known value scores 1, any other
    as much as its most trusted label. A label needs ``least_known`` distinct known values.
    """
    edges = stored(values.groupBy("label", "value").agg(F.max(F.col("known").cast("double")).alias("known")),
                   "label-values")
    confidence = (F.sum("score") / (F.count(F.lit(1)) + 1)).alias("confidence")
    labels = edges.withColumn("score", F.col("known")).groupBy("label").agg(
        confidence, F.sum("known").alias("n_known"))
    for _ in range(rounds - 1):
        scores = edges.join(labels, "label").groupBy("value").agg(
            F.greatest(F.max("known"), F.max("confidence")).alias("score"))
        labels = stored(edges.join(scores, "value").groupBy("label").agg(
            confidence, F.sum("known").alias("n_known")), "labels")
    return labels.where((F.col("confidence") >= least_confidence)
                        & (F.col("n_known") >= least_known)).select("label", "confidence")


def _labelled_spans(scanned: DataFrame) -> DataFrame:
    """Per row key, the values that only their context gives away. Plain words, without a digit
    or an @, are left alone even after a trusted label."""
    values = stored(scanned.select("row_key", F.explode("announced").alias("found"))
                    .select("row_key", "found.*"), "announced")
    return stored(values.where("not known and not plain").join(trusted_labels(values), "label").groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("extra")), "labelled-spans")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every document.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (over
    the formatted values' ``kind:start:end``, by kind and start, comma-joined), ``spans`` (the
    same list with the labelled identifiers, kind ``id``, at its end) and ``n_id``. Offsets
    count characters; ends are exclusive. A null text counts as empty. Repeated rows each get
    a row, null ids stay null, and other columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)
    scanned = stored(_scan(docs), "personal-data")
    extra = F.concat_ws(",", F.transform("extra", lambda span: F.concat_ws(
        ":", F.lit(LABELLED), span["start"], span["end"])))
    return scanned.join(_labelled_spans(scanned), "row_key", "left").select(
        "doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2("base_spans", 256).alias("base_sha256"),
        F.concat_ws(",", F.when(F.col("base_spans") != "", F.col("base_spans")),
                    F.when(F.size("extra") > 0, extra)).alias("spans"),
        F.greatest(F.size("extra"), F.lit(0)).cast("bigint").alias("n_id"))


def mask_text(text: str, extra: list[tuple[int, int]]) -> str:
    """``text`` with its personal data replaced by the kind in brackets. Spans that overlap
    are replaced together, under the kind of the first."""
    spans = sorted([(a, b, kind) for kind, found in format_spans(text).items() for a, b in found]
                   + [(a, b, LABELLED) for a, b in extra])
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``. All rows and columns stay; null texts
    stay null."""
    ship_package(docs.sparkSession)
    extra = _labelled_spans(_scan(docs))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else mask_text(
            text, [] if found is None else [(s["start"], s["end"]) for s in found])
            for text, found in zip(texts, spans, strict=True)], dtype=object)

    # Kept in one column, so that no name of ``docs`` can clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row_key"))
    return rows.join(extra, "row_key", "left").select(*[
        masked("row.text", "extra").alias(name) if name == "text" else F.col(f"row.`{name}`") for name in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of ``folder``."""
    return find_personal_data(read_corpus(spark, folder))
