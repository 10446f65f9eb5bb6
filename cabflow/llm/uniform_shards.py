"""A uniform random shuffle of a corpus into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, from the
multivariate hypergeometric law that a uniform shuffle of all rows would follow. Every
partition then permutes its own rows and deals them out by those counts, the rows are
exchanged, and every shard is permuted again. No row needs to know any other partition's
rows, and shard sizes differ by at most one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.tables import read_corpus, stored

#: Rows of a shard that one task permutes, on average. Larger shards are cut at random.
ROWS_PER_SLICE = 20_000


def communication_matrix(rows: Sequence[int], n_shards: int,
                         seed: int) -> Iterator[np.ndarray]:
    """For each partition of ``rows`` rows, how many it sends to each shard.

    Columns add up to the exact shard sizes, which differ by at most one.
    """
    total = int(sum(rows))
    left = np.full(n_shards, total // n_shards, dtype=np.int64)
    left[: total % n_shards] += 1
    generator = np.random.default_rng(seed)
    for n in rows:
        sent = _sent(generator, left, int(n))
        left -= sent
        yield sent


def _sent(generator: np.random.Generator, left: np.ndarray, n: int) -> np.ndarray:
    """How many of ``n`` rows go to each shard, by the room ``left`` there.

    numpy draws from up to a billion places. Beyond that the shards are halved, and the
    rows for either half drawn from the normal law, to which the exact one has converged.
    """
    if len(left) == 1:
        return np.array([n])
    if left.sum() < 1_000_000_000:
        return generator.multivariate_hypergeometric(left, n, method="marginals")
    half = len(left) // 2
    a, b = int(left[:half].sum()), int(left[half:].sum())
    share = a / (a + b)
    spread = (n * share * (1 - share) * (a + b - n) / max(1, a + b - 1)) ** 0.5
    first = int(np.clip(round(generator.normal(n * share, spread)), max(0, n - b), min(n, a)))
    return np.concatenate([_sent(generator, left[:half], first),
                           _sent(generator, left[half:], n - first)])


def _random_key(seed: int, purpose: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(purpose), "part", "position")


def shuffle_into_shards(docs: DataFrame, n_shards: int = 40, seed: int = 7) -> DataFrame:
    """Every row's shard and its slot there; slots of a shard run from 0 without gaps.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``law`` (``rows``: shard sizes differ by at most one row), ``shard``, ``slot`` and a
    null ``grown_shard``, as a uniform shuffle moves rows freely when shards are added.
    A null text has no bytes. Repeated rows and null ids are rows like any others. An
    empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    # Stored, so that all steps agree on which partition holds which row.
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("position")), "shard-rows")

    # One small row per input partition.
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    total = sum(p.n for p in parts)
    sent = communication_matrix([p.n for p in parts], n_shards, seed)
    deals = spark.createDataFrame(
        [(p.part, [int(x) for x in np.cumsum(counts)]) for p, counts in zip(parts, sent, strict=True)],
        "part int, upto array<bigint>")

    permuted = rows.withColumn("place", F.row_number().over(
        Window.partitionBy("part").orderBy(_random_key(seed, "leave"), "position")))
    n_slices = max(1, -(-total // (n_shards * ROWS_PER_SLICE)))
    dealt = permuted.join(deals, "part").select(
        "doc_id", "size", "text_crc32", "position",
        F.size(F.filter("upto", lambda upto: upto < F.col("place"))).alias("shard"),
        _random_key(seed, "arrive").alias("key"))
    dealt = dealt.withColumn("slice", F.pmod("key", F.lit(n_slices)))
    arrived = dealt.withColumn("place", F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("key", "position")))
    if n_slices == 1:
        slot = F.col("place") - 1
    else:
        slices = dealt.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
        before = slices.select("shard", "slice", F.coalesce(F.sum("n").over(
            Window.partitionBy("shard").orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
        arrived = arrived.join(before, ["shard", "slice"])
        slot = F.col("before") + F.col("place") - 1
    return arrived.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                          slot.cast("bigint").alias("slot"),
                          F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` in forty shards."""
    return shuffle_into_shards(read_corpus(spark, folder))
