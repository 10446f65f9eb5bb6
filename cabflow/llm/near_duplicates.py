"""Grouping documents whose texts are equal or nearly so.

Texts are bags of five-word shingles, weighted by how often a text has them and how few
other texts do (TF-IDF). Improved consistent weighted sampling draws samples of which two
texts share each with a probability equal to their weighted Jaccard similarity. Samples are
banded: texts that agree in a whole band become candidates, and the similarity of each
candidate pair is then computed from the texts. Linked texts form a class.

Equal texts are joined first and take part once. Within a band's bucket every text is first
compared with one leader, and buckets that still hold several classes get another leader in
the next round, as long as that joins many texts. So large groups of copies become one class
without comparing all their pairs. What then still stands apart in a bucket is compared with
everything there that it can be similar to. Where that is much, as where many texts share one
passage, the rarest shingles of the texts tell which pairs these are.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.tables import read_corpus, stored
from cabflow.llm.word_hashes import mixed, shingles
from cabflow.session import ship_package

BANDS, ROWS_PER_BAND = 12, 3
#: Shingle frequencies are counted in this many cells, by a hash of the shingle.
CELLS = 1 << 16
#: Leaders that a bucket gets, one a round, while it holds texts of several classes.
ROUNDS = 3
#: There are further rounds while at least this share of the last one's pairs were similar.
WORTHWHILE = 0.1
#: In buckets with more texts outside their largest class, shingles tell which pairs to compare.
FEW_OUTSIDERS = 4
#: Bounds on sums of weights are eased by this share, far more than sums are rounded by.
ROUNDING = 1e-4
#: Of their 36 samples, candidates must share this many before their texts are compared. Two
#: texts of similarity 0.8 share 29 on average and fewer than this once in 2,000 times.
SHARED_SAMPLES = 20

SKETCH_SCHEMA = "doc_id bigint, text_key binary, n_chars bigint, bands array<bigint>, samples array<tinyint>"


def _sample_parameters() -> tuple[np.ndarray, np.ndarray]:
    """Tables of the sampling scheme's random variables: gamma(2, 1) variates and their
    logarithms. A shingle's hash picks the entries, so all texts use the same ones."""
    uniform = (np.arange(1 << 12) + 0.5) / (1 << 12)
    # Quantiles of gamma(2, 1), whose distribution function is 1 - (1 + x) exp(-x).
    low, high = np.zeros_like(uniform), np.full_like(uniform, 40.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < uniform
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low.astype(np.float32), np.log(low).astype(np.float32)


_GAMMA, _LOG_GAMMA = _sample_parameters()
_SALTS = mixed(np.arange(1, BANDS * ROWS_PER_BAND + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: Shingles sampled at a time: keeps the arrays of long texts small.
_CHUNK = 4096


def weighted_samples(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One value per sample of a weighted set; equal values mean the same sample.

    For each sample, every key gets the value ``ln c - r (t - b + 1)`` with its own random
    ``r``, ``c`` and ``b`` and ``t = floor(ln weight / r + b)``. The least value wins.
    """
    best = np.full(len(_SALTS), np.inf, dtype=np.float32)
    logs = np.log(weights).astype(np.float32)
    for start in range(0, len(keys), _CHUNK):
        part = keys[start: start + _CHUNK]
        bits = mixed(part[None, :] ^ _SALTS[:, None])
        r = _GAMMA[bits & np.uint64(0xFFF)]
        log_c = _LOG_GAMMA[bits >> np.uint64(12) & np.uint64(0xFFF)]
        b = (bits >> np.uint64(40)).astype(np.float32) * np.float32(2.0 ** -24)
        t = np.floor(logs[None, start: start + _CHUNK] / r + b)
        np.minimum(best, (log_c - r * (t - b + 1)).min(axis=1), out=best)
    return best


class ShingleWeights:
    """TF-IDF weights from shingle frequencies counted in cells.

    A cell also holds other shingles' counts, about as many as the median cell; what it has
    beyond that and the usual scatter is the frequency of a frequent shingle. The rarity
    factor lies between 2 and 3, so that texts of a large group of copies stay as alike as
    their words are, while common passages count for less than rare ones.
    """

    def __init__(self, cells: np.ndarray, n_texts: int) -> None:
        usual = float(np.median(cells))
        scatter = 6 * usual ** 0.5 + 10
        frequency = np.maximum(cells - usual - scatter, 0) + scatter
        rarity = np.log1p(n_texts / frequency) / np.log1p(n_texts / scatter)
        self.factors = (2 + rarity).astype(np.float32)

    def bag(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles of a text, sorted, and their weights."""
        keys, counts = np.unique(shingles(text), return_counts=True)
        return keys, counts * self.factors[keys >> np.uint64(48)]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Shared weight over joint weight of two bags; 0 if either is empty."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][in_a], b[1][in_b]).sum())
    joint = float(a[1].sum() + b[1].sum()) - shared
    return shared / joint if joint else 0.0


def count_cells(texts: DataFrame) -> np.ndarray:
    """In how many texts the shingles of each cell occur, over all ``texts``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                cells += np.bincount((np.unique(shingles(text)) >> np.uint64(48)).astype(np.int64),
                                     minlength=CELLS)
        filled = np.flatnonzero(cells)
        yield pd.DataFrame({"cell": filled, "n": cells[filled]})

    sums = texts.mapInPandas(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    found = sums.toPandas()  # one row per cell at most
    cells = np.zeros(CELLS, dtype=np.int64)
    cells[found["cell"].to_numpy(dtype=np.int64)] = found["n"].to_numpy()
    return cells


def _sketches(texts: DataFrame, weights) -> DataFrame:
    """Text key, band hashes and a byte of each sample; texts without words have none."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bands, short = [], []
            for text in batch["text"]:
                keys, amounts = weights.value.bag(text)
                if not len(keys):
                    bands.append([])
                    short.append([])
                    continue
                samples = weighted_samples(keys, amounts).view(np.uint32).astype(np.uint64)
                salted = mixed(samples + (_SALTS << np.uint64(32)))
                short.append(salted.astype(np.uint8).view(np.int8))
                salted = salted.reshape(BANDS, ROWS_PER_BAND)
                bands.append(mixed(salted.sum(axis=1, dtype=np.uint64)).view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"],
                                "n_chars": batch["n_chars"], "bands": bands, "samples": short})

    return texts.select("doc_id", "text", F.unhex(F.md5("text")).alias("text_key"),
                        F.length("text").cast("bigint").alias("n_chars")).mapInPandas(sketch, SKETCH_SCHEMA)


def _promising(pairs: DataFrame, samples: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose texts share enough samples (``doc_id``, ``samples``)."""
    shared = F.aggregate(F.zip_with("samples", "leader_samples", lambda a, b: (a == b).cast("int")),
                         F.lit(0), lambda total, same: total + same)
    return pairs.join(samples.withColumnRenamed("doc_id", "member"), "member").join(
        samples.select(F.col("doc_id").alias("leader"), F.col("samples").alias("leader_samples")),
        "leader").where(shared >= SHARED_SAMPLES).select("member", "leader")


def _similar_pairs(pairs: DataFrame, texts: DataFrame, weights, least: float) -> DataFrame:
    """The rows of ``pairs`` (``member``, ``leader``) whose texts are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leader, bag = None, None
        for batch in batches:
            alike = []
            for text, other in zip(batch["text"], batch["leader_text"], strict=True):
                if other != leader:  # rows of one leader often follow each other
                    leader, bag = other, weights.value.bag(other)
                alike.append(weighted_jaccard(weights.value.bag(text), bag) >= least)
            yield batch.loc[alike, ["member", "leader"]]

    members = texts.select(F.col("doc_id").alias("member"), "text")
    leaders = texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("leader_text"))
    return pairs.join(members, "member").join(leaders, "leader").select(
        "member", "leader", "text", "leader_text").mapInPandas(compare, "member bigint, leader bigint")


def _prefixes(texts: DataFrame, weights, least: float) -> DataFrame:
    """The shingles of which similar texts share at least one.

    All texts order their shingles alike, rare ones first. ``rest`` is a text's weight from a
    shingle on. Two texts have no more in common than the rest of either from their first
    common shingle on, so a text needs only the shingles whose rest reaches the least weight
    that a similar text shares with it. ``narrow`` marks those needed against texts of at
    least the same ``total``.
    """
    order = texts.sparkSession.sparkContext.broadcast(count_cells(texts))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                keys, amounts = weights.value.bag(text)
                rank = np.lexsort((keys, order.value[keys >> np.uint64(48)]))
                rest = np.cumsum(amounts[rank][::-1], dtype=np.float64)[::-1]
                total = rest[0] if len(rest) else 0.0
                n = int((rest >= least * total * (1 - ROUNDING)).sum())
                yield pd.DataFrame({
                    "doc_id": doc_id, "shingle": keys[rank][:n].view(np.int64), "rest": rest[:n], "total": total,
                    "narrow": rest[:n] >= 2 * least / (1 + least) * total * (1 - ROUNDING)})

    return texts.select("doc_id", "text").mapInPandas(
        cut, "doc_id bigint, shingle bigint, rest double, total double, narrow boolean")


def _across(placed: DataFrame, group: list[str]) -> DataFrame:
    """``placed`` with ``main``, the largest class of each group, and how many texts of the
    group are ``outsiders`` to it. Groups of one class are left out."""
    sizes = placed.groupBy(*group, "class_id").agg(F.count(F.lit(1)).alias("n")).groupBy(*group).agg(
        F.max(F.struct("n", "class_id")).alias("largest"), F.sum("n").alias("n"))
    return placed.join(sizes.select(*group, F.col("largest.class_id").alias("main"), (
        F.col("n") - F.col("largest.n")).alias("outsiders")).where("outsiders > 0"), group)


def _pairs_apart(buckets: DataFrame, classes: DataFrame, texts: DataFrame, weights, least: float) -> DataFrame:
    """Pairs (``member`` < ``leader``) of texts that share a bucket but no class yet.

    In each bucket the texts outside its largest class are paired with all texts of other
    classes. Where they are more than ``FEW_OUTSIDERS``, only pairs that can be similar by
    their shingles are formed. No similar pair is left out.
    """
    placed = stored(_across(buckets.join(classes, "doc_id"), ["band", "key"]), "mixed-buckets")
    few = placed.where(F.col("outsiders") <= FEW_OUTSIDERS)
    outsiders = few.where("class_id <> main").select(
        "band", "key", F.col("doc_id").alias("other"), F.col("class_id").alias("other_class"))
    pairs = few.join(outsiders, ["band", "key"]).where("class_id <> other_class").select("doc_id", "other")

    crowded = placed.where(F.col("outsiders") > FEW_OUTSIDERS).select("doc_id", "class_id").distinct()
    crowded = stored(crowded, "crowded")
    if not crowded.isEmpty():
        prefixes = _prefixes(texts.join(crowded, "doc_id", "left_semi"), weights, least)
        prefixes = stored(_across(stored(prefixes.join(crowded, "doc_id"), "prefixes"), ["shingle"]),
                          "shared-prefixes")
        others = prefixes.where("class_id <> main").select("shingle", *(
            F.col(name).alias(f"other_{name}") for name in ("doc_id", "class_id", "rest", "total", "narrow")))
        shared = least / (1 + least) * (1 - ROUNDING) * (F.col("total") + F.col("other_total"))
        pairs = pairs.union(prefixes.join(others, "shingle").where(
            (F.col("class_id") != F.col("other_class_id")) & (F.least("rest", "other_rest") >= shared)
            & F.when(F.col("total") <= F.col("other_total"), F.col("narrow")).otherwise(F.col("other_narrow"))
        ).select("doc_id", F.col("other_doc_id").alias("other")))
    return pairs.select(F.least("doc_id", "other").alias("member"),
                        F.greatest("doc_id", "other").alias("leader")).distinct()


def _joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (``doc_id``, ``class_id``) with the classes joined that ``links`` connect.

    Each step points every class at the least one next to it and then follows the pointers,
    until nothing changes. Steps are written to the shared folder.
    """
    ends = links.join(classes.withColumnRenamed("doc_id", "member"), "member") \
        .withColumnRenamed("class_id", "a").join(
            classes.select(F.col("doc_id").alias("leader"), F.col("class_id").alias("b")), "leader")
    edges = stored(ends.where("a <> b").select("a", "b").union(ends.where("a <> b").select("b", "a"))
                   .distinct(), "class-links")
    if edges.isEmpty():
        return classes
    roots = edges.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("root"))
    while True:
        roots = stored(roots, "class-roots")
        # The least root among a class' neighbours, and the root of its own root.
        near = edges.join(roots.withColumnRenamed("node", "b"), "b").groupBy("a").agg(
            F.min("root").alias("near"))
        far = roots.select(F.col("node").alias("root"), F.col("root").alias("far"))
        step = roots.join(near, F.col("node") == F.col("a")).join(far, "root").select(
            "node", F.col("root").alias("was"), F.least("root", "near", "far").alias("root"))
        step = stored(step, "class-steps")
        roots = step.select("node", "root")
        if step.where("was <> root").isEmpty():
            break
    moved = roots.select(F.col("node").alias("class_id"), "root")
    return classes.join(moved, "class_id", "left").select(
        "doc_id", F.coalesce("root", "class_id").alias("class_id"))


def near_duplicate_classes(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id`` and ``n_links``.

    ``class_id`` is the least ``doc_id`` among the texts linked to each other, and the
    document's own if it has no copy. ``n_links`` counts the class' other documents. Equal
    texts are always linked, empty ones included; null counts as empty. Texts without words
    are similar to nothing else, and texts of under five words are one shingle. Rows that
    share a ``doc_id`` count as one document; rows without one are left out. Other columns
    of ``docs`` are not read, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    weights = spark.sparkContext.broadcast(ShingleWeights(count_cells(texts), max(1, texts.count())))
    sketches = stored(_sketches(texts, weights), "sketches")

    # Equal texts: the least id stands for all of them from here on.
    firsts = sketches.groupBy("text_key", "n_chars").agg(
        F.min("doc_id").alias("first"), F.first("bands").alias("bands"),
        F.first("samples").alias("samples"))
    firsts = stored(firsts, "distinct-texts")
    buckets = stored(firsts.select(F.col("first").alias("doc_id"), "n_chars",
                                  F.posexplode("bands").alias("band", "key")),
                     "buckets")
    buckets = buckets.join(buckets.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n"))
                           .where("n > 1").drop("n"), ["band", "key"])
    buckets = stored(buckets, "shared-buckets")
    classes = stored(firsts.select(F.col("first").alias("doc_id"), F.col("first").alias("class_id"))
                     .distinct(), "classes")
    # Only texts that share a bucket with another one are compared, so only they move again.
    involved = stored(texts.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")
                      .dropDuplicates(["doc_id"]), "involved-texts")
    samples = stored(firsts.select(F.col("first").alias("doc_id"), "samples").join(
        involved.select("doc_id"), "doc_id", "left_semi"), "samples")
    compared = None
    for turn in itertools.count():
        placed = buckets.join(classes, "doc_id")
        # The first leader is the least id, mostly the same for a group's many buckets. The
        # second is the shortest text: where texts share a passage, it has the least besides
        # and so is the most like all others.
        order = [F.struct("doc_id"), F.struct("n_chars", "doc_id"),
                 F.struct(F.xxhash64("class_id", "doc_id", F.lit(turn)))][min(turn, 2)]
        leaders = placed.groupBy("band", "key").agg(
            F.min_by(F.struct("doc_id", "class_id"), order).alias("leader"),
            F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low <> high")
        pairs = placed.join(leaders, ["band", "key"]).where("class_id <> leader.class_id").select(
            F.col("doc_id").alias("member"), F.col("leader.doc_id").alias("leader")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["member", "leader"], "left_anti")
        pairs = stored(_promising(pairs, samples), "candidates")
        if pairs.isEmpty():
            break
        compared = pairs if compared is None else compared.union(pairs)
        links = stored(_similar_pairs(pairs, involved, weights, least_similarity), "links")
        classes = stored(_joined_classes(classes, links), "classes")
        if turn + 1 >= ROUNDS and links.count() < WORTHWHILE * pairs.count():
            break
    pairs = _pairs_apart(buckets, classes, involved, weights, least_similarity)
    if compared is not None:
        pairs = pairs.join(compared.select(F.least("member", "leader").alias("member"),
                                           F.greatest("member", "leader").alias("leader")),
                           ["member", "leader"], "left_anti")
    links = stored(_similar_pairs(stored(_promising(pairs, samples), "last-candidates"), involved, weights, least_similarity), "links")
    classes = stored(_joined_classes(classes, links), "classes")

    members = sketches.join(firsts.drop("bands", "samples"), ["text_key", "n_chars"]).join(
        classes.withColumnRenamed("doc_id", "first"), "first").groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"))
    sizes = members.groupBy("class_id").agg((F.count(F.lit(1)) - 1).alias("n_links"))
    return members.join(sizes, "class_id").select("doc_id", "class_id", "n_links")


def without_near_duplicates(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class: the one whose id names the class.

    All columns stay. Of several rows that share a ``doc_id`` one stays; rows without one
    all stay.
    """
    copies = near_duplicate_classes(docs, least_similarity).where("doc_id <> class_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    repeated = stored(repeated, "repeated-ids")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of ``folder``."""
    return near_duplicate_classes(read_corpus(spark, folder))
