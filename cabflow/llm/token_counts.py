"""Token counts of whole texts by heap-driven byte-pair merging.

A text is cut into pieces by the tokenizer's own pattern. The bytes of a piece form a
linked list and a heap holds its mergeable neighbours by merge rank. Popping the
lowest-ranked pair joins two list nodes, until no pair is left. A piece counts as its
bytes minus its merges; no token ids are produced.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.tables import read_corpus, tokenizer_file
from cabflow.llm.text_units import PartCache, splits_cleanly
from cabflow.session import ship_package

#: The split pattern of this family of byte-level vocabularies, as published with them.
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct text parts each Python worker remembers.
REMEMBERED_PARTS = 1_000_000

COUNT_SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"


@dataclass(frozen=True)
class MergeTable:
    """A byte-level vocabulary's merges.

    ``merges`` maps ``left id << 16 | right id`` to ``rank << 16 | merged id``.
    """

    byte_ids: list[int]
    merges: dict[int, int]
    special: tuple[str, ...]


def printable_bytes() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters for themselves, the others as characters from 256 on, in order."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


def read_merges(path: str) -> MergeTable:
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    ids = content["model"]["vocab"]
    if len(ids) > 1 << 16:
        raise ValueError(f"{path}: ids beyond 65535 are not supported")
    merges = {}
    for rank, pair in enumerate(content["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[ids[left] << 16 | ids[right]] = rank << 16 | ids[left + right]
    special = tuple(t["content"] for t in content.get("added_tokens", ()))
    return MergeTable([ids[c] for c in printable_bytes()], merges, special)


def merged_length(piece: bytes, table: MergeTable) -> int:
    """How many tokens the bytes of one piece merge into."""
    ids = [table.byte_ids[b] for b in piece]
    count = end = len(ids)
    merges = table.merges
    heap = [found << 32 | at for at in range(end - 1)
            if (found := merges.get(ids[at] << 16 | ids[at + 1])) is not None]
    if not heap:
        return count
    heapq.heapify(heap)
    after = list(range(1, end + 1))
    before = list(range(-1, end - 1))
    while heap:
        entry = heapq.heappop(heap)
        at, found = entry & 0xFFFFFFFF, entry >> 32
        right = after[at]
        # An entry is stale once either of its nodes has merged with another.
        if ids[at] < 0 or right >= end or merges.get(ids[at] << 16 | ids[right]) != found:
            continue
        ids[at], ids[right] = found & 0xFFFF, -1
        count -= 1
        after[at] = following = after[right]
        if following < end:
            before[following] = at
            if (new := merges.get(ids[at] << 16 | ids[following])) is not None:
                heapq.heappush(heap, new << 32 | at)
        if (previous := before[at]) >= 0:
            if (new := merges.get(ids[previous] << 16 | ids[at])) is not None:
                heapq.heappush(heap, new << 32 | previous)
    return count


class TokenCounter:
    """Counts the tokens of whole texts. Special strings count as one token each."""

    def __init__(self, table: MergeTable) -> None:
        self.table = table
        self.pieces = regex.compile(PIECE_PATTERN)
        names = sorted(table.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, names))) if names else None
        # Parts whose spaces are no piece borders make the sum negative.
        self.parts = PartCache(
            lambda part: self.whole(f" {part}") if splits_cleanly(part) else -(1 << 60),
            REMEMBERED_PARTS)

    def whole(self, text: str) -> int:
        stretches = self.special.split(text) if self.special else [text]
        return len(stretches) - 1 + sum(
            merged_length(piece.encode("utf-8", "replace"), self.table)
            for stretch in stretches for piece in self.pieces.findall(stretch))

    def count(self, text: str) -> int:
        first, *rest = text.split(" ")
        if not splits_cleanly(first):
            return self.whole(text)
        total = sum(self.parts.of(rest))
        return self.whole(first) + total if total >= 0 else self.whole(text)


_COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str | None = None,
                 token_limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` per document.

    A null text counts as empty: no bytes, no tokens. Repeated rows each get a row. A
    null ``doc_id`` stays null. Other columns of ``docs`` are not read. The counts are
    those of the ``tokenizers`` library for the ``vocabulary`` file, without begin or end
    tokens; a special string inside a text is one token, as is that library's default.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = vocabulary or tokenizer_file("byte_bpe_50k.json")
    table = spark.sparkContext.broadcast(read_merges(path))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _COUNTERS.get(path)  # a Python worker keeps it for its later tasks
        if counter is None:
            counter = _COUNTERS[path] = TokenCounter(table.value)
        for batch in batches:
            tokens = [counter.count(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": tokens, "over_limit": [n > token_limit for n in tokens]})

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"),
                       F.octet_length(text).cast("bigint").alias("n_bytes"))
    return rows.mapInPandas(count, COUNT_SCHEMA)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of ``folder``."""
    return count_tokens(read_corpus(spark, folder))
