"""Finding documents that contain benchmark items, also with their passages reordered.

Documents and items that share a run of words are seeds. For each such pair, greedy string
tiling marks the longest common runs one after another, each word once: the search length
starts high and is halved, and common runs of that length are found by their rolling
Karp-Rabin hashes. An item counts as leaked if the marked runs cover enough of it, in
whatever order the document has them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.tables import read_corpus
from cabflow.llm.word_hashes import run_hashes, word_hashes
from cabflow.session import ship_package

#: Shortest common run of words that counts. An item of fewer words must occur whole.
SHORTEST_RUN = 5
#: Items are sent to the tasks in blocks of at most this many words, one scan per block.
BLOCK_WORDS = 4_000_000

LEAK_SCHEMA = "doc_id bigint, item_id bigint, item_words bigint, covered_words bigint, n_runs int"


def tile(item: np.ndarray, text: np.ndarray, shortest: int = SHORTEST_RUN) -> list[tuple[int, int, int]]:
    """Common runs of two word sequences as (place in item, place in text, length).

    Longer runs are marked first, no word is in two runs, and none is under ``shortest``.
    """
    free_item, free_text = np.ones(len(item), dtype=bool), np.ones(len(text), dtype=bool)
    runs: list[tuple[int, int, int]] = []
    length = max(shortest, min(len(item), len(text)))
    while True:
        common = _common_runs(item, text, free_item, free_text, length)
        # Runs found at this length may go on past it; the longest is marked first.
        for size, a, b in sorted(common, key=lambda run: (-run[0], run[1], run[2])):
            if free_item[a: a + size].all() and free_text[b: b + size].all():
                free_item[a: a + size] = free_text[b: b + size] = False
                runs.append((a, b, size))
            # A run that lost words to a longer one is found again, as far as it is free.
        if common:
            continue
        if length == shortest:
            return sorted(runs)
        length = max(shortest, length // 2)


def _common_runs(item: np.ndarray, text: np.ndarray, free_item: np.ndarray, free_text: np.ndarray,
                 length: int) -> list[tuple[int, int, int]]:
    """The longest free common runs of at least ``length`` words, as (length, a, b)."""
    in_item, in_text = (_free_starts(free, length) for free in (free_item, free_text))
    if not len(in_item) or not len(in_text):
        return []
    places = defaultdict(list)
    for at, key in zip(in_item.tolist(), run_hashes(item, length)[in_item].tolist(), strict=True):
        places[key].append(at)
    keys = run_hashes(text, length)[in_text]
    hits = np.isin(keys, np.fromiter(places, dtype=np.uint64, count=len(places)))
    found: list[tuple[int, int, int]] = []
    longest = length
    for b, key in zip(in_text[hits].tolist(), keys[hits].tolist(), strict=True):
        for a in places[key]:
            most = min(len(item) - a, len(text) - b)
            same = ((item[a: a + most] == text[b: b + most])
                    & free_item[a: a + most] & free_text[b: b + most])
            size = most if same.all() else int(np.argmin(same))
            if size > longest:
                longest, found = size, []
            if size == longest:
                found.append((size, a, b))
                break
    return found


def _free_starts(free: np.ndarray, length: int) -> np.ndarray:
    """Where runs of ``length`` unmarked words start."""
    if len(free) < length:
        return np.empty(0, dtype=np.int64)
    marked = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(marked[length:] == marked[:-length])


class LeakIndex:
    """Benchmark items by the hashes of their runs of words."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = [(item_id, words) for item_id, text in items
                      if len(words := word_hashes(text))]
        by_length = defaultdict(lambda: ([], []))
        for at, (_, words) in enumerate(self.items):
            size = min(SHORTEST_RUN, len(words))
            runs = run_hashes(words, size)
            by_length[size][0].append(runs)
            by_length[size][1].append(np.full(len(runs), at))
        self.seeds = {}
        for size, (runs, owners) in by_length.items():
            keys, owner = np.concatenate(runs), np.concatenate(owners)
            order = np.argsort(keys, kind="stable")
            # A bit per hash prefix tells most runs of other texts apart at once.
            maybe = np.zeros(1 << 22, dtype=bool)
            maybe[keys >> np.uint64(42)] = True
            self.seeds[size] = keys[order], owner[order], maybe

    def leaks(self, text: str, coverage: float) -> Iterator[tuple[int, int, int, int]]:
        """Item id, its words, how many of them the text covers, and in how many runs."""
        words = word_hashes(text)
        for size, (keys, owner, maybe) in self.seeds.items():
            runs = run_hashes(words, size)
            runs = np.unique(runs[maybe[runs >> np.uint64(42)]])
            first, last = (np.searchsorted(keys, runs, side=side) for side in ("left", "right"))
            shared = np.bincount([at for a, b in zip(first, last, strict=True) for at in owner[a:b]],
                                 minlength=1) if (last > first).any() else []
            for at in np.flatnonzero(shared):
                item_id, item = self.items[at]
                # Each shared run accounts for at most `size` words of the item.
                if shared[at] * size < coverage * len(item):
                    continue
                tiles = tile(item, words, size)
                covered = sum(length for _, _, length in tiles)
                if covered >= coverage * len(item):
                    yield item_id, len(item), covered, len(tiles)


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, streamed to the driver one partition at a time."""
    block, words = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        words += row.text.count(" ") + 1
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6) -> DataFrame:
    """Every pair of a document and a benchmark item that it covers to ``coverage`` or more.

    Returns ``doc_id``, ``item_id``, ``item_words``, ``covered_words`` and ``n_runs``. Null
    and blank texts, on either side, match nothing. Repeated rows give repeated pairs, null
    ids stay null, and an empty table on either side gives an empty result. Other columns
    are not read. Words are compared in lower case.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text").where("text is not null")
    found = spark.createDataFrame([], LEAK_SCHEMA)
    for block in _blocks(benchmark):
        index = spark.sparkContext.broadcast(LeakIndex(block))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(
                    [(doc_id, *leak) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                     for leak in index.value.leaks(text, coverage)],
                    columns=["doc_id", "item_id", "item_words", "covered_words", "n_runs"])

        found = found.unionByName(texts.mapInPandas(search, LEAK_SCHEMA))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item. All columns stay."""
    ship_package(docs.sparkSession)
    for block in _blocks(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(LeakIndex(block))
        docs = docs.where(_holds_none_of(index, coverage)("text"))
    return docs


def _holds_none_of(index, coverage: float):
    """A column function telling which texts contain no item of the shared ``index``."""

    @F.pandas_udf("boolean")
    def is_clean(texts: pd.Series) -> pd.Series:
        return pd.Series([next(index.value.leaks(text or "", coverage), None) is None
                          for text in texts], dtype=bool)

    return is_clean


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items of ``folder`` that its documents contain."""
    return find_leaks(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))
