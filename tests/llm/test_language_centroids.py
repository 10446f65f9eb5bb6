"""Language identification on made-up languages, each with letters that it prefers."""

from __future__ import annotations

import random

from cabflow.llm.language_centroids import identify_languages, learn_languages
from tests.llm.builders import documents, odd_rows

LETTERS = {"aa": "aeioprst", "bb": "aeiowxyz", "cc": "äöüßklmn"}


def sentence(language, seed, n_words=12):
    chance = random.Random(f"{language}{seed}")
    return " ".join("".join(chance.choices(LETTERS[language], k=chance.randint(2, 7))) for _ in range(n_words))


def known_texts(spark, n=60):
    rows = [(sentence(language, i), language) for language in LETTERS for i in range(n)]
    return spark.createDataFrame([*rows, ("no language", None), (None, "aa")], "text string, lang string")


def test_unseen_texts_get_their_language(spark):
    rows = [(100 * k + i, sentence(language, 1000 + i)) for k, language in enumerate(LETTERS) for i in range(50)]
    found = identify_languages(documents(spark, rows), learn_languages(known_texts(spark))).collect()
    right = sum(list(LETTERS)[r.doc_id // 100] == r.lang_pred for r in found)
    assert right >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_unlike_all_known_ones_are_marked(spark):
    rows = [(1, sentence("cc", 1001)), (2, "жзи йкл мно прс туф"), (3, sentence("aa", 1001, n_words=40_000))]
    found = {r.doc_id: r for r in identify_languages(documents(spark, rows), learn_languages(known_texts(spark))).collect()}
    assert found[2].rejected and found[2].lang_pred in LETTERS
    assert found[3].lang_pred == "aa"


def test_texts_without_letters_are_undetermined(spark):
    rows = [*odd_rows(), (30, "12 + 34 = 46 !?")]
    found = identify_languages(documents(spark, rows), learn_languages(known_texts(spark))).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {1, 2, 3, 30}
    assert all(r.score == 0 and r.rejected for r in found if r.lang_pred == "und")
    assert identify_languages(documents(spark, []), learn_languages(known_texts(spark))).count() == 0


def test_without_known_texts_no_language_is_determined(spark):
    model = learn_languages(known_texts(spark).where("false"))
    assert {r.lang_pred for r in identify_languages(documents(spark, odd_rows()), model).collect()} == {"und"}
