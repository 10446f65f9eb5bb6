"""Runs of repeated words, against a plain search over all periods."""

from __future__ import annotations

import random

from cabflow.llm.periodic_runs import collapse_runs, find_runs, run_digests, text_runs
from tests.llm.builders import documents, odd_rows


def plain_runs(words):
    """(start, length, period) of all stretches of two periods or more, smallest period first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start >= period:
                found.setdefault((start, at - start + period), period)
            at += 1
    return {(start, length, period) for (start, length), period in found.items()}


def random_words(chance):
    words = [chance.randrange(chance.choice([1, 2, 3, 6])) for _ in range(chance.randint(0, 60))]
    if words and chance.random() < 0.5:
        period = chance.randint(1, len(words))
        words[5:] = [words[i % period] for i in range(5, len(words))]
    return words


def test_runs_equal_those_of_a_plain_search():
    chance = random.Random(5)
    for _ in range(1500):
        words = random_words(chance)
        runs = find_runs(words)
        assert len(runs) == len(set(runs))
        assert set(runs) == plain_runs(words)
        long_runs = sorted((r for r in plain_runs(words) if r[1] >= max(6, 4 * r[2])), key=lambda r: (r[0], r[2]))
        assert text_runs(" ".join(map(str, words)).encode())[1] == long_runs


def test_texts_keep_one_period_of_each_run(spark):
    rows = [(20, "so ha ha ha ha ha ha\tha end"), (21, "a b a b a b a b"), (22, "a b a b a b")]
    found = {r.doc_id: (r.text, [tuple(run) for run in r.runs])
             for r in collapse_runs(documents(spark, rows)).collect()}
    assert found == {20: ("so ha end", [(1, 7, 1)]), 21: ("a b", [(0, 8, 2)]), 22: ("a b a b a b", [])}


def test_a_long_loop_is_one_run(spark):
    row = run_digests(documents(spark, [(1, "one two three " * 50_000)])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (1, 0, 150_000, 3, 50_000_000)


def test_odd_texts_have_a_defined_result(spark):
    rows = run_digests(documents(spark, odd_rows())).collect()
    assert len(rows) == len(odd_rows())
    assert all(r.n_runs == 0 and r.start is None and r.runs_sha256 and r.collapsed_sha256 for r in rows)
    assert run_digests(documents(spark, [])).count() == 0
