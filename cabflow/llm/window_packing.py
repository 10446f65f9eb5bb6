"""Packing documents into training sequences of a fixed length, with little padding.

Every document is tokenized, ended with an end id and cut into full windows and one
remainder. Full windows are sequences of their own. For the remainders, only the number of
pieces of each length matters: minimum bin slack picks, by a subset-sum search over a
bitset, the multiset of lengths that fills a window closest to its capacity, and repeats
that choice while the lengths last. The plan has a row or a few for each length, whatever
the corpus' size, and Spark gives every piece its place by its rank among the pieces of
its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.subword_ids import WordIds
from cabflow.llm.tables import read_corpus, stored, tokenizer_file
from cabflow.llm.text_units import PartCache, in_turns, splits_cleanly
from cabflow.session import ship_package

#: Distinct text parts whose ids each Python worker remembers.
REMEMBERED_PARTS = 1_000_000
REMEMBERED_FIRST_PARTS = 100_000
CHARACTERS_AT_ONCE = 4_000_000
END_ID = 0

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
                "doc_tokens bigint, part int, place bigint")
PACKED_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
                 "doc_tokens bigint, sequence_id bigint, `offset` bigint")


class TokenIds:
    """The ids of whole texts as little-endian 32-bit bytes, by the ``tokenizers`` library."""

    def __init__(self, vocabulary: bytes) -> None:
        self.words = WordIds(vocabulary, REMEMBERED_PARTS)
        self.first_words = PartCache(self.words.text, REMEMBERED_FIRST_PARTS)

    def of(self, texts: Iterable[str]) -> Iterator[bytes]:
        for some in in_turns(texts, CHARACTERS_AT_ONCE):
            parts = [text.split(" ") for text in some]
            self.words.learn(chain.from_iterable(own[1:] for own in parts))
            for text, own in zip(some, parts, strict=True):
                try:
                    # Fails where a word has no ids of its own.
                    rest = b"".join(map(self.words.__getitem__, own[1:]))
                except TypeError:
                    yield self.words.text(text)
                else:
                    yield self.first_words[own[0]] + rest if splits_cleanly(own[0]) else self.words.text(text)


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths that fills a window best, the longest length included.

    ``counts`` says how many pieces of each length are left. Bit ``s`` of a number stands
    for a reachable sum ``s``; each sum remembers the length that first reached it.
    """
    longest = max(counts)
    room = capacity - longest
    reached, within = 1, (1 << room + 1) - 1
    last: dict[int, int] = {}
    # Frequent lengths first: a choice made of them can be repeated more often.
    for length in sorted(counts, key=lambda n: (-counts[n], -n)):
        for _ in range(min(counts[length] - (length == longest), room // length)):
            new = reached << length & within & ~reached
            if not new:
                break
            reached |= new
            while new:
                low = new & -new
                last[low.bit_length() - 1] = length
                new ^= low
        if reached >> room & 1:
            break
    chosen = {longest: 1}
    filled = reached.bit_length() - 1
    while filled:
        length = last[filled]
        chosen[length] = chosen.get(length, 0) + 1
        filled -= length
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, by their rank among the pieces of that length.

    A row covers the ranks from ``rank`` on, up to the next row of its length: ``each``
    pieces at a time go to one sequence, from ``first_sequence`` and ``first_offset`` on.
    """
    left = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        chosen = fill_window(left, capacity)
        times = min(left[length] // each for length, each in chosen.items())
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            offset += each * length
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "each", "first_sequence", "first_offset"],
                        dtype="int64").sort_values(["length", "rank"], ignore_index=True)


_TOKENIZERS: dict[str, TokenIds] = {}


def cut_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024) -> DataFrame:
    """Every document's pieces: full windows, then its remainder.

    ``place`` numbers the pieces of equal length within one task, ``part``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = vocabulary or tokenizer_file("byte_bpe_50k.json")
    with open(path, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _TOKENIZERS.get(path)  # a Python worker keeps it for its later tasks
        if tokens is None:
            tokens = _TOKENIZERS[path] = TokenIds(content.value)
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], tokens.of(batch["text"]), strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    crc = zlib.crc32(ids[4 * start: 4 * (start + length)])
                    rows.append((doc_id, start, length, crc, total, part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32",
                                              "doc_tokens", "part", "place"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, vocabulary: str | None = None,
                   capacity: int = 1024) -> DataFrame:
    """The sequence and offset of every piece of every document.

    Returns ``doc_id``, ``start`` and ``length`` of the piece in its document's ids,
    ``ids_crc32`` over those ids, ``doc_tokens`` with the end id, ``sequence_id`` and
    ``offset``. A null or empty text has the end id only. Repeated rows are packed each on
    their own and null ids stay null. An empty table gives an empty result. Other columns
    of ``docs`` are not read.
    """
    pieces = stored(cut_pieces(docs, vocabulary, capacity), "pieces")
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    # At most one row for each length up to the capacity.
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_windows(counts, capacity)

    before = sizes.select("length", "part", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    keys = plan["length"].to_numpy() << 48 | plan["rank"].to_numpy()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            key = batch["length"].to_numpy() << 48 | batch["rank"].to_numpy()
            row = plan.iloc[np.searchsorted(keys, key, side="right") - 1]
            nth = batch["rank"].to_numpy() - row["rank"].to_numpy()
            each = row["each"].to_numpy()
            yield batch[["doc_id", "start", "length", "ids_crc32", "doc_tokens"]].assign(
                sequence_id=row["first_sequence"].to_numpy() + nth // each,
                offset=row["first_offset"].to_numpy() + nth % each * batch["length"].to_numpy())

    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank") \
        .mapInPandas(place, PACKED_SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` in sequences of at most 1024 tokens."""
    return pack_documents(read_corpus(spark, folder))
