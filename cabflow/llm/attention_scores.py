"""Scoring texts with a causal self-attention model, beside a plain word-frequency score.

One document in five is held out; everything is learned from all the others. Every text is
tokenized once, and its subword ids are kept for the passes to come: counts of subwords and of
their neighbours, the rounds of training, and the scores. In a round, every task fits the model
to its share of the windows of its own texts, and the mean of the fitted models starts the next
round. The rounds together learn from every window of every training text once.
Counts of frequent words fit into every task, all other words are counted and joined by Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.llm.array_sums import summed
from cabflow.llm.attention_model import (
    AttentionModel,
    count_pairs,
    learn,
    new_model,
    packed,
    places_of,
    with_packed,
)
from cabflow.llm.subword_ids import WordIds
from cabflow.llm.tables import read_corpus, stored, tokenizer_file
from cabflow.llm.text_units import in_turns
from cabflow.llm.word_hashes import byte_word_hashes
from cabflow.session import ship_package

#: The learning rate of each round of training. Every round learns from an equal share of all windows.
RATES = (0.01, 0.003)
#: Words whose counts every task holds, found in about so many documents. Both bound memory
#: only: all words of all documents are counted.
FREQUENT_WORDS, FREQUENT_FROM = 1 << 16, 3_000
REMEMBERED_WORDS = 300_000
#: Texts whose ids and words a task holds before it hands them on.
TEXTS_AT_ONCE = 500

#: A to Z in lower case, and every ASCII blank as a space.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\f\r", b"abcdefghijklmnopqrstuvwxyz     ")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five. Those without id are trained on."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 1, F.lit(False))


def lower(text: str) -> bytes:
    """UTF-8 text with A to Z in lower case, words set apart by spaces."""
    return text.encode("utf-8", "replace").translate(_PLAIN)


class Subwords:
    """Subword ids of a text's lower-case words, then one end id."""

    def __init__(self, vocabulary: bytes) -> None:
        self.words = WordIds(vocabulary, REMEMBERED_WORDS, plain_special=True)
        self.n_ids = len(self.words.spaced) + 1
        self.end = np.array([self.n_ids - 1], dtype="<u4").tobytes()

    def of(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        for some in in_turns(texts):
            words = [list(filter(None, lower(text).decode().split(" "))) for text in some]
            self.words.learn(chain.from_iterable(words))
            for own in words:
                try:
                    yield b"".join(map(self.words.__getitem__, own)) + self.end
                except TypeError:  # a word that has no ids of its own in the memory
                    yield b"".join(self.words[w] or self.words.text(f" {w}") for w in own) + self.end


_SUBWORDS: dict[int, Subwords] = {}


def _subwords(vocabulary: bytes) -> Subwords:
    """The worker's tokenizer, kept for its later tasks."""
    key = hash(vocabulary)
    if key not in _SUBWORDS:
        _SUBWORDS[key] = Subwords(vocabulary)
    return _SUBWORDS[key]


def in_parts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, few at a time, so that what is made of them stays small."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.iloc[start: start + TEXTS_AT_ONCE]


def _encoded(texts: DataFrame, frequent: np.ndarray, vocabulary) -> DataFrame:
    """What the later passes need of ``texts``, from the only pass that reads them.

    ``ids`` are subword ids and ``places`` the text's words by their place among ``frequent``,
    as the bytes of 16-bit numbers where these suffice. ``others`` are all its other words.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = _subwords(vocabulary.value)
        kind, place_kind = _id_type(subwords.n_ids), _id_type(len(frequent) + 1)
        for batch in in_parts(batches):
            places, others, numbers = [], [], []
            for text in batch["text"]:
                words = byte_word_hashes(lower(text))
                own = _places(words, frequent)
                rare, n = np.unique(words[own == len(frequent)], return_counts=True)
                places.append(own.astype(place_kind).tobytes())
                others.append(rare.view(np.int64))
                numbers.append(n)
            yield batch[["row_key", "doc_id", "held_out"]].assign(
                ids=[np.frombuffer(ids, "<u4").astype(kind).tobytes() for ids in subwords.of(batch["text"])],
                places=places, others=others, numbers=numbers)

    # The table is written once, so the keys stay as they are.
    return stored(texts.withColumn("row_key", F.monotonically_increasing_id()).mapInPandas(
        encode, "row_key bigint, doc_id bigint, held_out boolean, ids binary, places binary, "
                "others array<bigint>, numbers array<int>"), "subword-ids")


def _id_type(n_ids: int) -> str:
    return "<u2" if n_ids <= 1 << 16 else "<u4"


def _some_texts(batches: Iterator[pd.DataFrame], kind: str) -> Iterator[list[np.ndarray]]:
    """The ids of texts, some texts at a time."""
    _SUBWORDS.clear()  # all texts are encoded by now, and its memory is needed
    for batch in batches:
        for some in in_turns(batch["ids"]):
            yield [np.frombuffer(ids, kind).astype(np.int64) for ids in some]


def learn_model(encoded: DataFrame, n_ids: int) -> AttentionModel:
    """A model of all texts of ``encoded``, long ones included."""
    kind = _id_type(n_ids)

    def count_ids(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        return sum((np.bincount(np.concatenate(some), minlength=n_ids) for some in _some_texts(batches, kind)),
                   np.zeros(n_ids, dtype=np.int64))

    id_counts = summed(encoded.select("ids"), count_ids, n_ids)
    places = places_of(id_counts)
    none = count_pairs([], places)

    def count_neighbours(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        return sum((count_pairs(some, places) for some in _some_texts(batches, kind)), none)

    model = new_model(id_counts, summed(encoded.select("ids"), count_neighbours, len(none)))
    for turn, rate in enumerate(RATES):
        # Every task's arrays count by the number of windows that it has learned from.
        total = summed(encoded.select("ids"), _learner(encoded, model, rate, turn, kind),
                       packed(model.arrays).size + 1)
        if total[-1]:
            model = with_packed(model, total[:-1] / total[-1])
    return model


def _learner(encoded: DataFrame, model: AttentionModel, rate: float, turn: int, kind: str):
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def fit(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        # The seed is the same in all rounds, so that each window is drawn in one of them.
        arrays, windows = learn(shared.value, _some_texts(batches, kind), 1 / len(RATES), rate,
                                TaskContext.get().partitionId(), turn / len(RATES))
        return np.append(packed(arrays).astype(np.float64) * windows, windows)

    return fit


def _frequent_words(texts: DataFrame) -> np.ndarray:
    """Hashes of the words that are most frequent in a sample of the training texts, sorted."""
    training = texts.where("not held_out")
    share = min(1.0, FREQUENT_FROM / max(1, training.count()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, n = np.unique(np.concatenate([byte_word_hashes(lower(text)) for text in batch["text"]]),
                                 return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    found = training.where(sample_place("doc_id", "text") < share).select("text").mapInPandas(count, "word bigint, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    return np.sort(found["word"].to_numpy(dtype=np.int64).view(np.uint64))


def sample_place(*key: str) -> Column:
    """A number from 0 to 1 for a row, fine enough to draw from any number of rows."""
    return F.shiftrightunsigned(F.xxhash64(*key, F.lit("sample")), 11) / 2.0 ** 53


def _places(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Each word's place among the sorted ``frequent`` ones; their number if it is none."""
    place = np.searchsorted(frequent, words)
    place[place == len(frequent)] = 0
    return np.where(frequent[place] == words, place, len(frequent)) if len(frequent) else place * 0


def _other_word_sums(encoded: DataFrame) -> DataFrame:
    """Per row key, what words outside the frequent ones add to the word-frequency score.

    ``log_sum`` adds ``log10(c + 0.5)``, ``n_known`` the words with a count, and ``n_new``
    the known words that are counted for this row, so that it adds up to distinct words.
    """
    learned = F.when(F.col("held_out"), 0).otherwise(F.col("w.numbers"))
    rows = encoded.select("row_key", "held_out", F.explode(F.arrays_zip("others", "numbers")).alias("w")).select(
        "row_key", F.col("w.others").alias("word"), F.col("w.numbers").alias("n"), learned.alias("learned"))
    word = Window.partitionBy("word")
    counted = rows.select("row_key", "n", F.sum("learned").over(word).alias("c"),
                          (F.min("row_key").over(word) == F.col("row_key")).alias("first"))
    known = F.col("c") > 0
    return counted.groupBy("row_key").agg(
        F.sum(F.col("n") * F.log10(F.col("c") + 0.5)).alias("log_sum"),
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("n_known"),
        F.count_if(known & F.col("first")).alias("n_new"))


def score_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Both scores of every document, by what the documents that are not held out hold.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score`` (log10, by smoothed token frequencies) and ``score`` (the
    attention model's log10 probability of the text). A null, empty or blank text is its end
    token only. Repeated rows each get a row, null ids stay null, an empty table gives an
    empty result, and other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary or tokenizer_file("byte_bpe_50k.json"), "rb") as file:
        content = spark.sparkContext.broadcast(file.read())
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        held_out(F.col("doc_id")).alias("held_out"))

    n_ids, frequent = _subwords(content.value).n_ids, _frequent_words(texts)
    encoded = _encoded(texts, frequent, content)
    training = encoded.where("not held_out")
    place_kind = _id_type(len(frequent) + 1)

    def count_words(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        """Counts of the frequent words, of all others together, and of texts."""
        counts = np.zeros(len(frequent) + 2)
        for batch in batches:
            for places in batch["places"]:
                counts[:-1] += np.bincount(np.frombuffer(places, place_kind), minlength=len(frequent) + 1)
            counts[-1] += len(batch)
        return counts

    counts = summed(training.select("places"), count_words, len(frequent) + 2)
    n_ends, n_training = int(counts[-1]), int(counts.sum())
    shared = spark.sparkContext.broadcast((learn_model(training, n_ids), counts[:-2]))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, word_counts = shared.value
        logs = np.append(np.log10(word_counts + 0.5), 0.0)  # other words are added by Spark
        known = np.append(word_counts > 0, False)
        for batch in batches:
            places = [np.frombuffer(own, place_kind) for own in batch["places"]]
            yield batch[["row_key", "doc_id", "held_out"]].assign(
                n_words=[len(own) for own in places], frequent_sum=[logs[own].sum() for own in places],
                frequent_known=[int(known[own].sum()) for own in places],
                score=np.concatenate([model.log10_probabilities(some)
                                      for some in _some_texts(iter([batch]), _id_type(n_ids))]))

    scored = encoded.select("row_key", "doc_id", "held_out", "ids", "places").mapInPandas(
        score, "row_key bigint, doc_id bigint, held_out boolean, n_words bigint, frequent_sum double, "
               "frequent_known bigint, score double")
    others = stored(_other_word_sums(encoded), "other-words")
    n_distinct = (others.agg(F.sum("n_new")).first()[0] or 0) + int((counts[:-2] > 0).sum()) + (n_ends > 0)
    n_tokens = F.col("n_words") + 1
    log_sum = F.col("frequent_sum") + F.coalesce("log_sum", F.lit(0.0)) + F.log10(F.lit(n_ends + 0.5))
    n_known = F.col("frequent_known") + F.coalesce("n_known", F.lit(0)) + int(n_ends > 0)
    return scored.join(others, "row_key", "left").select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"), n_known.cast("bigint").alias("n_known"),
        F.lit(n_training).cast("bigint").alias("train_tokens"),
        (log_sum - n_tokens * F.log10(F.lit(n_training + 0.5 * (n_distinct + 1)))).alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Both scores of all documents of ``folder``."""
    return score_texts(read_corpus(spark, folder))
