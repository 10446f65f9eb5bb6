"""Licences, personal data, line cleaning, benchmark leaks, toxicity and near duplicates."""

from __future__ import annotations

import hashlib
import itertools
import re
import textwrap
from collections import Counter

import numpy as np
import pytest

from cabflow.llm import toxic_spans
from cabflow.llm.benchmark_leaks import find_leaks, tile, without_leaks
from cabflow.llm.licence_texts import FULL_TEXTS, whole_texts
from cabflow.llm.licences import scan_licences
from cabflow.llm.line_cleaning import clean_lines
from cabflow.llm.near_duplicates import (
    ShingleWeights,
    count_cells,
    near_duplicate_classes,
    weighted_jaccard,
    without_near_duplicates,
)
from cabflow.llm.personal_data import find_personal_data, format_spans, mask_personal_data
from cabflow.llm.word_hashes import shingles, word_hashes
from tests.llm.builders import documents, odd_rows, prose


def test_licences_are_found_despite_case_spelling_and_holders(spark):
    mit = "Copyright (c) 1999 Nobody\n" + FULL_TEXTS["MIT"].upper().replace("\n", "\n\n")
    rows = odd_rows() + [(20, mit), (21, "Some words.\nreleased under the MIT licence!"),
                         (22, "Licensed under the Apache License, Version 2.0.")]
    found = {(r.doc_id, r.scope, r.line, r.licence) for r in scan_licences(documents(spark, rows)).collect()}
    assert {(20, "text", 0, "MIT"), (21, "line", 2, "MIT"), (22, "text", 0, "Apache-2.0")} <= found
    assert {i for i, *_ in found} == {20, 21, 22}


def test_whole_licences_are_found_however_their_lines_are_broken(spark):
    known = whole_texts()
    assert {"Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"} <= dict(known).keys()
    rows, expected = [], {}
    for licence, text in known:
        for width in (60, 66, 72, 79, 100, 400):
            paragraphs = [textwrap.fill(" ".join(part.split()), width, break_long_words=False, break_on_hyphens=False)
                          for part in re.split(r"\n\s*\n", text)]
            expected[len(rows)] = (licence, width)
            rows.append((len(rows), "\n\n".join(paragraphs)))
    # The holder is made up.
    isc = FULL_TEXTS["ISC"].replace("\n\n", "\n\nCopyright (c) 2004 Nobody\nCopyright Some Body\n\n", 1)
    expected[len(rows)] = ("ISC", 0)
    rows.append((len(rows), isc.replace("above copyright", "above\ncopyright")))
    found = {(r.doc_id, r.licence) for r in scan_licences(documents(spark, rows)).where("scope = 'text'").collect()}
    assert [pair for i, pair in expected.items() if (i, pair[0]) not in found] == []


def _line_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i: i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_line_counts_equal_a_plain_reading(spark):
    again = prose(1, 12)
    rows = odd_rows() + [(20, f"{again}\n{again}\n{prose(2, 30)}"), (21, "a b " * 40), (22, "a a a a a a b"),
                         (23, f"{prose(3, 40)}\nHome | About | News | Contact"), (24, "x %%% y ### " * 9)]
    found = clean_lines(documents(spark, rows)).collect()
    assert Counter(tuple(r)[:6] for r in found) == Counter((i, *_line_counts(t or "")) for i, t in rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[23].kept and by_id[23].cleaned_text == prose(3, 40)
    assert by_id[21].base_failed and not by_id[24].kept and by_id[5].kept


def test_formats_are_matched_leftmost_and_without_retries():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    chosen = np.random.default_rng(2)
    for _ in range(5000):
        text = "".join(chosen.choice(["a", "1", "25", "300", ".", "@", "-", " ", "é"], chosen.integers(1, 15)))
        found = format_spans(text)
        assert found["email"] == [m.span() for m in email.finditer(text)]
        assert found["ip"] == [m.span() for m in address.finditer(text)
                               if all(int(part) <= 255 for part in m[0].split("."))]
    # A test card number and a made-up phone number.
    assert format_spans("4111 1111-1111 1111, +1 (555) 010-9999") | {"email": [], "ip": []} == {
        "email": [], "ip": [], "card": [(0, 19)], "phone": [(21, 38)]}


def test_trusted_labels_reveal_identifiers_of_unknown_format(spark):
    # All people are made up.
    rows = odd_rows() + [(i, f"Write to contact: user{i}@mail.example.com today") for i in range(20, 40)]
    rows += [(50, "contact: jane_doe77 is here, note: 123 apples"), (51, "contact: nobody")]
    found = {r.doc_id: r for r in find_personal_data(documents(spark, rows)).collect()}
    assert len(found) == len({i for i, _ in rows})
    assert (found[50].n_id, found[50].spans, found[51].spans) == (1, "id:9:19", "")
    assert found[20].base_sha256 == hashlib.sha256(b"email:18:41").hexdigest()
    masked = mask_personal_data(documents(spark, rows))
    texts = Counter((r.doc_id, r.text) for r in masked.collect())
    assert texts[50, "contact: [ID] is here, note: 123 apples"] and texts[20, "Write to contact: [EMAIL] today"]
    assert texts[1, None] and texts[5, prose(5, 60)] == 2 and sum(texts.values()) == len(rows)


def test_long_labelled_identifiers_are_masked_to_their_end(spark):
    # All people and the key are made up.
    rows = [(i, f"contact: user{i}@mail.example.com") for i in range(20, 40)]
    rows.append((50, f"contact: {'k3y-' * 60} is here"))
    assert {r.doc_id: r.spans for r in find_personal_data(documents(spark, rows)).collect()}[50] == "id:9:249"
    masked = {r.doc_id: r.text for r in mask_personal_data(documents(spark, rows)).collect()}
    assert masked[50] == "contact: [ID] is here"


def test_words_around_known_values_reveal_identifiers(spark):
    # All people, numbers and keys are made up.
    rows = [(i, f"{prose(i, 20)} my member number user{i}@mail.example.com is new") for i in range(20, 40)]
    rows += [(i, f"{prose(i, 20)} write to 10.0.{i}.7 before noon") for i in range(40, 60)]
    rows += [(60, "Ask for member number AB-1234-X, please."), (61, 'They set token = "1beb58b8af68" before noon'),
             (62, "Room 123456 was opened in summer 2019-07-01"), (63, f"number {'7x' * 30_000}")]
    found = {r.doc_id: r.spans for r in find_personal_data(documents(spark, rows)).collect()}
    assert found[60] == "id:22:31" and found[61] == "id:18:30" and found[62] == ""
    assert found[63] == "id:7:60007"


def test_masking_keeps_columns_whatever_their_names(spark):
    docs = documents(spark, [(1, "a@b.example")]).selectExpr("*", "'kept' AS row_key", "7 AS extra", "1 AS __key")
    row = mask_personal_data(docs).first()
    assert (row.text, row.row_key, row.extra, row["__key"]) == ("[EMAIL]", "kept", 7, 1)


def test_formats_equal_those_of_plain_expressions():
    chance = np.random.default_rng(8)

    def luhn_sum(digits):
        return sum(sum(divmod(int(d) * (1 + at % 2), 10)) for at, d in enumerate(reversed(digits)))

    for _ in range(3000):
        text = "".join(chance.choice(list("0123456789+-. ()a"), 40))
        cards = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                 if 13 <= len(d := re.sub(r"\D", "", m[0])) <= 19 and luhn_sum(d) % 10 == 0]
        phones = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
        found = format_spans(text)
        assert (found["card"], found["phone"]) == (cards, phones)


def test_insults_are_found_in_every_run_of_letters(spark):
    model = toxic_spans.ToxicityModel({"zorgish.": 9.0}, -3.0, np.zeros((2, 2)))
    rows = [(1, "you,zorgish"), (2, "x/zorgish!"), (3, "you,zorg"), (None, "fine")]
    scores = {r.doc_id: r.score for r in toxic_spans.score_toxicity(documents(spark, rows), model).collect()}
    assert scores[1] > 0.9 and scores[2] > 0.9 and scores[3] < 0.1 and scores[None] < 0.1


def test_toxicity_of_empty_tables(spark):
    docs, labels = documents(spark, []), spark.createDataFrame([], "doc_id bigint, toxic int")
    model = toxic_spans.learn_toxicity(docs, labels)
    assert toxic_spans.score_toxicity(docs, model).count() == toxic_spans.without_toxic(docs, model).count() == 0


def test_lines_of_very_many_separators_are_cleaned(spark):
    rows = [(1, "· ab " * 100_000), (2, "| one | two | three |"), (3, "· one or two.")]
    left = {r.doc_id: r.n_removed_lines for r in clean_lines(documents(spark, rows)).collect()}
    assert left == {1: 1, 2: 1, 3: 0}


def test_tiles_are_longest_first_and_never_overlap():
    words = word_hashes("a b c d e f g h i j k l")
    assert tile(words, word_hashes("x g h i j k l y a b c d e f")) == [(0, 8, 6), (6, 1, 6)]
    assert tile(words, word_hashes("a b c d x e f g")) == []
    chosen = np.random.default_rng(3)
    for _ in range(200):
        a, b = (chosen.integers(0, 3, n).astype(np.uint64) for n in (30, 40))
        runs = tile(a, b, 3)
        for place in (0, 1):
            marked = [i for run in runs for i in range(run[place], run[place] + run[2])]
            assert len(marked) == len(set(marked))
        assert all((a[i: i + n] == b[j: j + n]).all() and n >= 3 for i, j, n in runs)


def test_reordered_benchmark_items_are_found(spark):
    item = prose(30, 40).split()
    items = spark.createDataFrame([(1, " ".join(item)), (2, prose(31, 30)), (3, None), (4, "")],
                                  "item_id bigint, text string")
    swapped = " ".join([*prose(32, 50).split(), *item[20:], "and", *item[:20]]).upper()
    docs = documents(spark, odd_rows() + [(20, swapped), (21, " ".join(item[:12]))])
    found = find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.covered_words, r.n_runs) for r in found] == [(20, 1, 40, 2)]
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(odd_rows()) + 1
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_marginals_equal_the_sum_over_all_taggings():
    model = toxic_spans.ToxicityModel({"bad.": 6.0}, -3.0, np.array([[0.2, -1.0], [0.1, -0.3]]))
    words = ["a", "bad", "it", "bad!", "x"]
    logs = np.log([model.odds[w] for w in words])
    total, toxic = 0.0, np.zeros(5)
    for tags in itertools.product((0, 1), repeat=5):
        p = np.exp(logs @ tags + sum(model.steps[a, b] for a, b in itertools.pairwise(tags)))
        total, toxic = total + p, toxic + p * np.array(tags)
    assert np.allclose(toxic / total, model.marginals(words))


def test_toxic_words_are_learned_from_document_labels(spark):
    # "zorgish" and words that start with "grumf" are made-up insults.
    rows = [(i, f"{prose(i, 30)} {('zorgish', f'grumf{i % 7}ab')[i % 2]} {prose(-i, 20)}" if i % 3 == 0
             else prose(i, 50)) for i in range(100, 700)]
    docs = documents(spark, rows + odd_rows())
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows] + [(None, 1), (5, None)],
                                   "doc_id bigint, toxic int")
    model = toxic_spans.learn_toxicity(docs, labels)
    found = toxic_spans.score_toxicity(docs, model).collect()
    right = [(r.score >= 0.5) == (r.doc_id is not None and r.doc_id >= 100 and r.doc_id % 3 == 0) for r in found]
    assert sum(right) >= 0.98 * len(right)
    texts = dict(rows)
    spans = [texts[r.doc_id][s.start: s.end] for r in found if r.doc_id in texts for s in r.spans]
    assert Counter(s[:5] for s in spans).most_common(2)[1][1] > 80
    assert toxic_spans.without_toxic(docs, model).columns == docs.columns


def _edited(seed, n_words, *places):
    words = prose(seed, n_words).split()
    for place in places:
        words[place] = f"edit{place}"
    return " ".join(words)


def test_near_duplicates_are_classed_as_by_comparing_all_pairs(spark):
    rows = odd_rows() + [(100 + i, _edited(50, 300, i)) for i in range(12)]
    rows += [(200, prose(60, 100)), (201, prose(60, 100)), (202, _edited(60, 100, *range(0, 100, 9)))]
    found = {r.doc_id: r for r in near_duplicate_classes(documents(spark, rows)).collect()}
    texts = {i: (t or "") for i, t in rows if i is not None}
    assert set(found) == set(texts)
    bags = {i: set(shingles(t).tolist()) for i, t in texts.items()}
    for a, b in itertools.combinations(texts, 2):
        joint = len(bags[a] | bags[b])
        alike = texts[a] == texts[b] or joint > 0 and len(bags[a] & bags[b]) / joint >= 0.8
        assert (found[a].class_id == found[b].class_id) == alike, (a, b)
    assert (found[105].class_id, found[105].n_links, found[202].n_links) == (100, 11, 0)
    kept = without_near_duplicates(documents(spark, rows)).collect()
    assert Counter(r.doc_id for r in kept) == Counter([None, 1, 3, 4, 5, 6, 7, 9, 100, 200, 202])


def test_copies_are_found_among_many_texts_that_share_a_passage(spark):
    passage = prose(70, 150)
    rows = []
    for i in range(240):
        own = prose(1000 + i, 60)
        rows.append((i, f"{passage} {own}"))
        if i % 3 == 0:  # a copy with a few more words at its end
            rows.append((1000 + i, f"{passage} {own} {prose(5000 + i, 12)}"))
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(documents(spark, rows)).collect()}
    assert found == {i: (i % 1000, int(i % 1000 % 3 == 0)) for i, _ in rows}


def test_large_groups_of_edited_copies_are_classed_as_by_comparing_all_pairs(spark):
    chosen = np.random.default_rng(4)
    texts = {i: _edited(80 + i % 2, 300, *chosen.choice(300, chosen.integers(3, 7), replace=False))
             for i in range(600)}
    # Every edit is a word of its own.
    texts = {i: text.replace("edit", f"edit{i}x") for i, text in texts.items()}
    docs = documents(spark, list(texts.items()))
    weights = ShingleWeights(count_cells(docs), len(texts))
    bags = {i: weights.bag(text) for i, text in texts.items()}
    classes = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if a % 2 == b % 2 and classes[a] != classes[b] and weighted_jaccard(bags[a], bags[b]) >= 0.8:
            low, high = sorted((classes[a], classes[b]))
            classes = {i: low if c == high else c for i, c in classes.items()}
    assert len(set(classes.values())) > 2
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == classes


@pytest.mark.parametrize("job", [scan_licences, clean_lines, find_personal_data, mask_personal_data,
                                 near_duplicate_classes, without_near_duplicates])
def test_empty_tables_give_empty_results(spark, job):
    assert job(documents(spark, [])).collect() == []
