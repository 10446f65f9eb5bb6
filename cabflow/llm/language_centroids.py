"""The language of texts, by the nearest of several centroids per language.

A text is the TF-IDF vector of its letter trigrams, scaled to length 1. The vectors of a
language's known texts are clustered, as one language holds several kinds of text, and a text
gets the language of the centroid with the largest cosine. Every centroid also knows how far
its own texts lie from it: a text farther off is marked as unlike anything learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.tables import read_corpus, stored
from cabflow.session import ship_package

#: Trigrams are counted in this many buckets.
BUCKETS = 1 << 13
#: About so many known texts of each language are clustered. Document frequencies come from all.
SAMPLE_TEXTS = 2_000
#: Centroids per language.
CLUSTERS = 4
#: The share of a centroid's own texts that lie outside its reach.
OUTSIDE = 0.001
UNKNOWN = "und"
#: Characters of a long text, and texts, that are looked at together.
STRETCH = 1 << 20
TEXTS_AT_ONCE = 256


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000)


def trigram_counts(text: str) -> np.ndarray:
    """How often each bucket's trigrams occur in ``text``, one around every letter.

    Case is ignored and other characters all count as the same blank. Without a letter there
    are no trigrams.
    """
    text = f" {text.lower()} "
    counts = np.zeros(BUCKETS)
    for start in range(0, len(text) - 2, STRETCH):
        codes = np.frombuffer(text[start: start + STRETCH + 2].encode("utf-32-le", "replace"), "<u4")
        letters = _letters()[codes]
        codes = np.where(letters, codes, np.uint32(0))
        mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77)
                 + codes[2:] * np.uint32(0xC2B2AE3D))
        mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
        counts += np.bincount((mixed[letters[1:-1]] >> np.uint32(16)) % BUCKETS, minlength=BUCKETS)
    return counts


def unit_vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Rows of ``counts``, damped and weighted by ``rarity``, scaled to length 1."""
    weighted = (np.log1p(counts) * rarity).astype("float32")
    norms = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.where(norms == 0, 1, norms)


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by spherical k-means, and the least cosine within reach of
    each. The first centroid is the mean, further ones start at the text farthest from all."""
    mean = vectors.mean(axis=0)
    centroids = [mean / max(np.linalg.norm(mean), 1e-9)]
    while len(centroids) < min(clusters, len(vectors)):
        centroids.append(vectors[(vectors @ np.array(centroids).T).max(axis=1).argmin()])
    found = np.array(centroids)
    for _ in range(rounds):
        nearest = (vectors @ found.T).argmax(axis=1)
        sums = np.array([vectors[nearest == k].sum(axis=0) for k in range(len(found))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), found)
    cosines = vectors @ found.T
    nearest = cosines.argmax(axis=1)
    used = [k for k in range(len(found)) if (nearest == k).any()]
    reach = [np.quantile(cosines[nearest == k, k], OUTSIDE) for k in used]
    return found[used], np.array(reach)


@dataclass
class LanguageModel:
    """``centroids`` with the language and the least cosine (``reach``) of each, and the
    weight of every trigram bucket. Its size depends on the number of languages only."""

    rarity: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray


def _text_vectors(texts: pd.Series, rarity: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unit vectors of ``texts``, some at a time, and which of them have a letter."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        counts = np.array([trigram_counts(text) for text in texts.iloc[start: start + TEXTS_AT_ONCE]])
        yield unit_vectors(counts, rarity), counts.any(axis=1)


def learn_languages(known: DataFrame, sample_texts: int = SAMPLE_TEXTS,
                    clusters: int = CLUSTERS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``known``; rows where either is null are left out.

    Document frequencies cover all rows. The centroids of a language are fitted on about
    ``sample_texts`` of its rows. An empty table gives a model that knows no language.
    """
    spark = known.sparkSession
    ship_package(spark)
    known = known.select("text", "lang").dropna()

    def bucket_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts = np.zeros(BUCKETS, dtype="int64"), 0
        for batch in batches:
            texts += len(batch)
            for text in batch["text"]:
                total += trigram_counts(text) > 0
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "texts": np.append(texts, total)})

    frequencies = known.select("text").mapInPandas(bucket_texts, "bucket int, texts bigint") \
        .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas()
    if frequencies.empty:
        return LanguageModel(np.ones(BUCKETS), [], np.zeros((0, BUCKETS)), np.zeros(0))
    texts = frequencies.sort_values("bucket")["texts"].to_numpy()
    rarity = np.log((1 + texts[0]) / (1 + texts[1:])) + 1

    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [v.tobytes() for some, _ in _text_vectors(batch["text"], rarity) for v in some]
            yield pd.DataFrame({"lang": batch["lang"], "vector": found})

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        # Sorted, so that the result does not depend on the order of arrival.
        own = np.frombuffer(b"".join(sorted(rows["vector"])), "float32").reshape(-1, BUCKETS)
        found, reach = cluster(own, clusters)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "reach": reach,
                             "centroid": [c.astype("float32").tobytes() for c in found]})

    sample = known.sampleBy("lang", {lang: min(1.0, sample_texts / n) for lang, n in sizes.items()}, 7)
    learned = stored(sample.mapInPandas(vectors, "lang string, vector binary"), "language-vectors") \
        .groupBy("lang").applyInPandas(centroids, "lang string, reach double, centroid binary").collect()
    # Texts equally near to several languages, or near to none, count as the most common one.
    learned.sort(key=lambda row: (-sizes[row.lang], row.lang, row.centroid))
    return LanguageModel(
        rarity, [row.lang for row in learned],
        np.frombuffer(b"".join(row.centroid for row in learned), "float32").reshape(-1, BUCKETS),
        np.array([row.reach for row in learned]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every document's text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (cosine to the nearest centroid, 0 to 1) and
    ``rejected`` (whether the text is farther from that centroid than its own texts are).
    Null texts, texts without a letter and all texts under a model that knows no language are
    ``und`` with score 0 and rejected. Repeated rows are treated each on their own, null ids
    stay null, an empty table gives an empty result, and other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for batch in batches:
            nearest, score = [np.zeros(0, dtype=int)], [np.zeros(0)]
            for vectors, has_letter in _text_vectors(batch["text"], known.rarity):
                # The last column stands for "unknown".
                cosines = np.column_stack([vectors @ known.centroids.T, np.full(len(vectors), -1.0)])
                cosines[~has_letter, :-1] = -2
                nearest.append(cosines.argmax(axis=1))
                score.append(cosines.max(axis=1).clip(0, 1))
            at, cosine = np.concatenate(nearest), np.concatenate(score)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names[at], "score": cosine,
                                "rejected": cosine < np.append(known.reach, 2)[at]})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        identify, "doc_id bigint, lang_pred string, score double, rejected boolean")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for judging the model: a third of all, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of all documents of ``folder``, learned from two thirds of them."""
    docs = read_corpus(spark, folder)
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
