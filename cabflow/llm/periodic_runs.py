"""Stretches of a text that repeat themselves at once: ``ha ha ha ha``, a looping sentence.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are
equal) that no neighbouring word extends. Every appended word is looked up in the suffix
automaton of the words: the strings that end with it lie on one path of the automaton's tree
of suffix links. The path falls into segments by where those strings last ended. If a segment
last ended ``d`` words ago and holds the string of ``d`` words, that string follows itself: a
square. Squares of one period at consecutive words make a run. Link-cut trees recolour the
path, so all words of a text together cross few segments.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.word_hashes import byte_word_hashes, run_hashes
from cabflow.session import ship_package

#: Runs of fewer words, or with fewer repeats of their period, are ordinary prose.
LEAST_WORDS = 6
LEAST_REPEATS = 4
#: All windows of this many words within such a run recur in it.
WINDOW = 5

Run = tuple[int, int, int]


def suffix_automaton(words: Sequence[Hashable]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links, longest string lengths, and the state of each prefix of ``words``."""
    links, lengths, steps = [-1], [0], [{}]
    prefixes, last = [], 0
    for word in words:
        state = len(links)
        lengths.append(lengths[last] + 1)
        steps.append({})
        links.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = links[at]
        if at >= 0:
            target = steps[at][word]
            if lengths[target] != lengths[at] + 1:
                copy = len(links)
                lengths.append(lengths[at] + 1)
                steps.append(steps[target].copy())
                links.append(links[target])
                links[target] = copy
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = copy
                    at = links[at]
                target = copy
            links[state] = target
        prefixes.append(state)
        last = state
    return links, lengths, prefixes


class LastEnds:
    """Where the strings of each state last ended, kept by segments of tree paths.

    Each segment is a splay tree ordered by depth; its root knows the segment's last end.
    """

    def __init__(self, links: list[int], unseen: int) -> None:
        self.up = list(links)
        self.upper = [-1] * len(links)
        self.lower = [-1] * len(links)
        self.end = [unseen] * len(links)

    def _rotate(self, x: int) -> None:
        up, upper, lower = self.up, self.upper, self.lower
        parent = up[x]
        above = up[parent]
        if upper[parent] == x:
            inner = upper[parent] = lower[x]
            lower[x] = parent
        else:
            inner = lower[parent] = upper[x]
            upper[x] = parent
        if inner >= 0:
            up[inner] = parent
        up[parent], up[x] = x, above
        if above >= 0:
            if upper[above] == parent:
                upper[above] = x
            elif lower[above] == parent:
                lower[above] = x
            else:  # a segment border: ``parent`` was the root
                self.end[x] = self.end[parent]
        else:
            self.end[x] = self.end[parent]

    def _to_root(self, x: int) -> None:
        up, upper, lower = self.up, self.upper, self.lower
        while True:
            parent = up[x]
            if parent < 0 or (upper[parent] != x and lower[parent] != x):
                return
            above = up[parent]
            if above >= 0 and (upper[above] == parent or lower[above] == parent):
                self._rotate(parent if (upper[above] == parent) == (upper[parent] == x) else x)
            self._rotate(x)

    def visit(self, state: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Each segment from ``state`` to the tree's root: its deepest state, the state above
        it (-1 at the root) and its last end. Afterwards the whole path is one segment that
        last ended at ``end``."""
        up, lower, ends = self.up, self.lower, self.end
        below, x = -1, state
        while x >= 0:
            self._to_root(x)
            yield x, up[x], ends[x]
            deeper = lower[x]
            if deeper >= 0:
                ends[deeper] = ends[x]
            lower[x] = below
            below, x = x, up[x]
        ends[below] = end


def find_runs(words: Sequence[Hashable]) -> list[Run]:
    """All runs of at least two periods as (start, length, period), in no special order."""
    links, lengths, prefixes = suffix_automaton(words)
    lengths.append(0)  # above the root
    paths = LastEnds(links, -len(words))
    runs, going = [], {}
    for end, state in enumerate(prefixes, 1):
        for deepest, above, last_end in paths.visit(state, end):
            period = end - last_end
            if lengths[above] < period <= lengths[deepest]:
                first, latest = going.get(period, (end, end - 1))
                if latest < end - 1:
                    runs.append((first - 2 * period, latest - first + 2 * period, period))
                    first = end
                going[period] = first, end
    runs += [(first - 2 * q, latest - first + 2 * q, q) for q, (first, latest) in going.items()]
    return runs


def recurring_stretches(content: bytes) -> Iterator[tuple[int, int]]:
    """Word ranges of ``content`` outside which no long run can lie: those in which every
    window of five words occurs elsewhere in the text, too."""
    windows = run_hashes(byte_word_hashes(content), WINDOW)
    if len(windows) < 2:
        return
    order = np.argsort(windows, kind="stable")
    equal = np.diff(windows[order]) == 0
    recurs = np.zeros(len(windows) + 2, dtype=np.int8)
    recurs[order[1:][equal] + 1] = 1
    recurs[order[:-1][equal] + 1] = 1
    borders = np.flatnonzero(np.diff(recurs))
    for start, end in zip(borders[::2].tolist(), borders[1::2].tolist(), strict=True):
        if end - start > LEAST_WORDS - WINDOW:
            yield start, end + WINDOW - 1


def text_runs(content: bytes) -> tuple[list[bytes], list[Run]]:
    """The words of UTF-8 ``content`` and its long runs, by start and period."""
    words = content.split()
    runs = [(begin + start, length, period)
            for begin, end in recurring_stretches(content)
            for start, length, period in find_runs(words[begin:end])
            if length >= max(LEAST_WORDS, LEAST_REPEATS * period)]
    return words, sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """``words`` joined by one space, with only the first period of every run."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return b" ".join(kept + words[done:])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, and its text with one period left of each.

    Returns ``doc_id``, ``runs`` (array of ``start`` as a word number from 0, ``length`` and
    ``period`` in words, by start and period) and ``text``, whose words are set apart by one
    space. Words are set apart by ASCII blanks. A null or empty text has no runs and an empty
    result. Repeated rows are treated each on their own, null ids stay null, an empty table
    gives an empty result, and other columns are not read. Memory grows with the longest text
    that repeats itself, by about half a kilobyte a word.
    """
    ship_package(docs.sparkSession)

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_runs(content) for content in batch["content"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "runs": [[dict(zip(("start", "length", "period"), run, strict=True))
                          for run in runs] for _, runs in found],
                "text": [collapsed(words, runs).decode("utf-8", "replace")
                         for words, runs in found]})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("content")) \
        .mapInPandas(collapse, "doc_id bigint, text string, "
                               "runs array<struct<start:bigint,length:bigint,period:bigint>>")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its longest run and two digests.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 times the number of
    periods, rounded down) belong to the longest run, the first of equally long ones, and are
    null without runs. ``runs_sha256`` is taken over a line ``start,length,period`` for every
    run, ``collapsed_sha256`` over the text without the repeats.
    """
    # Comparing structs field by field picks the longest run, then the first, then the
    # shortest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("run"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", (-F.col("run.before")).alias("start"), "run.length",
        (-F.col("run.shorter")).alias("period"),
        F.expr("1000 * run.length div -run.shorter").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
