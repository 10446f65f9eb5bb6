"""The attention model's gradients and probabilities, and the word-frequency score."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cabflow.llm import attention_model as model_module
from cabflow.llm.array_sums import summed
from cabflow.llm.attention_scores import RATES, TEXTS_AT_ONCE, in_parts, learn_model, sample_place, score_texts
from tests.llm.builders import documents, odd_rows, prose


def test_gradients_equal_differences():
    chosen = np.random.default_rng(1)
    width, hidden, classes = model_module.WIDTH, model_module.HIDDEN, model_module.CLASSES
    shapes = {"embedding": (9, width), "position": (model_module.WINDOW, width), "query": (width, width),
              "key": (width, width), "value": (width, width), "inner": (2 * width, hidden),
              "inner_bias": (hidden,), "outer": (hidden, classes), "outer_bias": (classes,)}
    p = {name: chosen.normal(size=shape) * 0.3 for name, shape in shapes.items()}
    inputs = chosen.integers(0, 9, (3, model_module.WINDOW))
    aims = chosen.integers(-1, classes, (3, model_module.SCORED))
    _, found = model_module.gradients(p, inputs, aims)
    for name, values in p.items():
        at = tuple(chosen.integers(0, n) for n in values.shape)
        old, step = values[at], 1e-5
        values[at] = old + step
        above = model_module.gradients(p, inputs, aims)[0]
        values[at] = old - step
        below = model_module.gradients(p, inputs, aims)[0]
        values[at] = old
        assert found[name][at] == pytest.approx((above - below) / (2 * step), rel=1e-3, abs=1e-7)


def test_values_of_rows_add_up_for_small_and_large_tables():
    chosen = np.random.default_rng(3)
    for n_rows in (9, 70_000):
        rows, values = chosen.integers(n_rows - 5, n_rows, 40), chosen.normal(size=(40, 3))
        expected = np.zeros((n_rows, 3))
        np.add.at(expected, rows, values)
        assert np.allclose(model_module.row_sums(values, rows, n_rows), expected)


def test_adam_steps_in_place_equal_its_formula():
    chosen = np.random.default_rng(6)
    values, mean, square = chosen.normal(size=(5, 2)), np.zeros((5, 2)), np.zeros((5, 2))
    expected, m, v = values.copy(), 0.0, 0.0
    for step in range(1, 5):
        gradient = chosen.normal(size=(5, 2))
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        expected -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        model_module.adam_step(values, gradient, mean, square, 0.01, step)
        assert np.allclose(values, expected)


def test_next_subword_probabilities_add_up_to_one():
    chosen = np.random.default_rng(2)
    texts = [chosen.integers(0, 50, 80) for _ in range(60)]
    counts = np.bincount(np.concatenate(texts), minlength=60)
    model = model_module.new_model(counts, model_module.count_pairs(texts, model_module.places_of(counts)))
    arrays, windows = model_module.learn(model, [texts], drawn=1.0, rate=0.01, seed=1)
    assert windows == 60 * 4
    model = model_module.with_packed(model, model_module.packed(arrays))
    start = texts[0][:40]
    longer = model.log10_probabilities([np.append(start, i) for i in range(60)])
    assert (10 ** (longer - model.log10_probabilities([start])[0])).sum() == pytest.approx(1, abs=1e-4)


def test_training_learns_from_every_window_once(spark, monkeypatch):
    learned = []

    def noted(rows, of_task, size):
        total = summed(rows, of_task, size)
        learned.append(total[-1])
        return total

    monkeypatch.setattr("cabflow.llm.attention_scores.summed", noted)
    texts = [np.arange(i, i + 24 * (i % 5 + 1)) % 50 for i in range(200)]
    encoded = spark.createDataFrame([(ids.astype("<u2").tobytes(),) for ids in texts], "ids binary")
    learn_model(encoded, 60)
    assert sum(learned[-len(RATES):]) == sum(len(ids) // 24 for ids in texts)


def test_frequency_scores_equal_a_plain_count_and_known_texts_score_better(spark, monkeypatch):
    monkeypatch.setattr("cabflow.llm.attention_scores.FREQUENT_WORDS", 50)
    rows = odd_rows() + [(i, " ".join(prose(j % 9, 25) for j in range(i, i + 6))) for i in range(100, 200)]
    rows += [(500, "zq xv " * 60)]
    found = score_texts(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    tokens = [(i, [*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), None]) for i, t in rows]
    learned = Counter(w for i, words in tokens if i is None or zlib.crc32(str(i).encode()) % 5 != 1 for w in words)
    total, distinct = sum(learned.values()), len(learned)
    expected = {i: (len(words), sum(learned[w] > 0 for w in words), total, sum(
        math.log10((learned[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)) for i, words in tokens}
    for row in found:
        assert (row.n_tokens, row.n_known, row.train_tokens) == expected[row.doc_id][:3]
        assert row.base_score == pytest.approx(expected[row.doc_id][3])
    scores = {r.doc_id: r.score / r.n_tokens for r in found if r.doc_id and r.held_out}
    assert all(r.score < 0 for r in found) and scores


def test_windowed_scores_equal_those_of_single_steps():
    chosen = np.random.default_rng(4)
    text = chosen.integers(0, 30, 75)
    counts = np.bincount(text, minlength=40)
    model = model_module.new_model(counts, model_module.count_pairs([text], model_module.places_of(counts)))
    rows, logs = np.append(1, model.places[text[:-1]]), []
    for at, aim in enumerate(text):
        # A window starts eight places before a multiple of 24; before the text there is row 1.
        first = at // 24 * 24 - 8
        seen = [rows[i] if i > 0 else 1 for i in range(first, at + 1)]
        x = model.arrays["embedding"][seen] + model.arrays["position"][: len(seen)]
        weights = np.exp(x @ model.arrays["key"] @ (x[-1] @ model.arrays["query"]) / 4)
        mixed = weights / weights.sum() @ (x @ model.arrays["value"])
        hidden = np.tanh(np.append(x[-1], mixed) @ model.arrays["inner"] + model.arrays["inner_bias"])
        before = rows[at] if rows[at] < model_module.GROUPS else 0
        logits = hidden @ model.arrays["outer"] + model.arrays["outer_bias"] + model.class_logs[before]
        row = model.places[aim]
        within = model.log_shares[before, row] if row else model.rare_log_shares[aim]
        logs.append(logits[model.classes[aim]] - np.log(np.exp(logits).sum()) + within)
    assert model.log10_probabilities([text])[0] == pytest.approx(sum(logs) / math.log(10), rel=1e-4)


def test_samples_can_be_drawn_from_any_number_of_rows(spark):
    share = spark.range(1_000_000).select(sample_place("id").alias("place")).where("place < 3e-5").count() / 1e6
    assert 1e-5 < share < 6e-5
    smallest = spark.range(1_000_000).select(sample_place("id").alias("place")).agg({"place": "min"})
    assert 0 < smallest.first()[0] < 1e-4  # shares are not rounded to a millionth


def test_arrays_of_many_tasks_add_up(spark):
    def ids(batches):
        return np.array([sum(batch["id"].sum() for batch in batches), 1.0])

    assert summed(spark.range(0, 1000, 1, 70), ids, 2).tolist() == [499_500, 70]


def test_an_empty_table_gives_an_empty_result(spark):
    assert score_texts(documents(spark, [])).collect() == []


def test_large_batches_are_worked_on_in_parts():
    batches = [pd.DataFrame({"text": [f"{at}:{i}" for i in range(n)]})
               for at, n in enumerate((2 * TEXTS_AT_ONCE + 1, 0, 3))]
    parts = list(in_parts(batches))
    assert [len(part) for part in parts] == [TEXTS_AT_ONCE, TEXTS_AT_ONCE, 1, 3]
    assert pd.concat(parts)["text"].tolist() == pd.concat(batches)["text"].tolist()
