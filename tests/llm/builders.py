"""Small document tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

#: Columns whose names clash with those that the jobs add.
DOCUMENTS = "doc_id bigint, text string, score double, shard int, text_key string, label string"


def documents(spark, rows):
    """rows: (doc_id, text) pairs."""
    return spark.createDataFrame([(i, text, 0.5, 3, "x", None) for i, text in rows], DOCUMENTS).repartition(3)


def prose(seed: int, n_words: int) -> str:
    chosen = random.Random(seed)
    words = ["".join(chosen.choices("abcdefghij", k=chosen.randint(2, 7))) for _ in range(n_words)]
    return " ".join(words).capitalize() + "."


def odd_rows():
    """Null, empty, blank, one-word, repeated, non-ASCII and very long texts, and a null id."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, prose(5, 60)), (5, prose(5, 60)),
            (6, "Naïve 🙂 café x y  z\n\n"), (7, prose(7, 30_000)), (None, prose(8, 40)),
            (9, "x" * 50_000)]
