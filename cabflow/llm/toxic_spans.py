"""Tagging toxic words in texts with a linear-chain conditional random field.

Labels exist per document. They are carried over to words first: in toxic documents, words
whose form or beginning hardly occurs in clean documents count as toxic, all others as
clean. A two-state chain is then fitted to these labelled words, with weights for word
forms and beginnings and for the steps between states. For a text, forward and backward
passes over all its words give each word's probability of being toxic. The highest one is
the document's score, and words above one half give the offending offsets.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.tables import read_corpus
from cabflow.llm.text_units import PartCache
from cabflow.session import ship_package

#: The model is fitted on at most about this many toxic and clean documents each, taken by a
#: hash of their ids, and on no text of more characters than the second bound.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_CHARACTERS = 20_000
#: Words before and after a labelled word that a training window holds.
CONTEXT = 5
REMEMBERED_WORDS = 1_000_000

SCORE_SCHEMA = "doc_id bigint, score double, spans array<struct<start:int,`end`:int>>"
_WORD = re.compile(r"\S+")
_LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The form and the beginnings of three to six letters, in lower case, of every run of
    letters in a word: ``you,idiot`` has two."""
    forms = dict.fromkeys(form.lower()[:40] for form in _LETTERS.findall(word))
    return list(dict.fromkeys(feature for form in forms for feature in (
        f"{form}.", *(form[:n] for n in range(3, min(6, len(form)) + 1)))))


@dataclass
class ToxicityModel:
    """Weights of features for the toxic state, and of the steps between both states.

    ``steps[a, b]`` is the weight of going from state ``a`` to ``b``; state 1 is toxic.
    """

    weights: dict[str, float]
    bias: float
    steps: np.ndarray
    odds: PartCache = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.odds = PartCache(self._odds, REMEMBERED_WORDS)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "steps": self.steps}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def _odds(self, word: str) -> float:
        total = self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))
        return math.exp(min(30.0, max(-30.0, total)))

    def marginals(self, words: list[str]) -> list[float]:
        """Each word's probability of being toxic, given all words of the text."""
        odds = list(self.odds.of(words))
        (cc, ct), (tc, tt) = np.exp(self.steps).tolist()
        forward, at = [], None
        for own in odds:  # odds of toxic against clean, given the words so far
            at = own if at is None else own * (ct + at * tt) / (cc + at * tc)
            forward.append(at)
        backward, result = 1.0, [0.0] * len(odds)
        for i in range(len(odds) - 1, -1, -1):
            both = forward[i] * backward
            result[i] = both / (1 + both)
            ahead = odds[i] * backward
            backward = (tc + tt * ahead) / (cc + ct * ahead)
        return result


def _labelled_windows(texts: list[str], toxic: list[bool]) -> tuple[list[list[list[str]]], list[list[int]]]:
    """Windows of words as feature lists, with a label for each word."""
    split = [text.split() for text in texts]
    counts = Counter(), Counter()
    for words, label in zip(split, toxic, strict=True):
        counts[label].update({f for word in set(words) for f in word_features(word)})
    n = toxic.count(False) + 1, toxic.count(True) + 1

    def telling(feature: str) -> bool:
        """Far more frequent in toxic documents, and in too many of them for chance: one
        in a million for a word that has nothing to do with the label."""
        a, b = counts[1][feature], counts[0][feature]
        return (a / n[1] > 20 * (b + 0.5) / n[0]
                and a * math.log((n[0] + n[1]) / n[1]) > math.log(1_000_000))

    tells = {f for f in counts[1] if telling(f)}
    windows, labels = [], []
    generator = np.random.default_rng(3)
    for words, label in zip(split, toxic, strict=True):
        marks = [bool(label) and any(f in tells for f in word_features(word)) for word in words]
        # Clean words that look alike are the hard cases, so they get windows as well.
        centres = [i for i, word in enumerate(words)
                   if marks[i] or not label and any(f in tells for f in word_features(word))]
        centres = centres[:4] + generator.integers(0, len(words), 1).tolist() if words else []
        for centre in centres:
            start, end = max(0, centre - CONTEXT), centre + CONTEXT + 1
            windows.append([[f for f in word_features(w) if f in tells] for w in words[start:end]])
            labels.append([int(m) for m in marks[start:end]])
    return windows, labels


def fit_toxicity(texts: list[str], toxic: list[bool], rounds: int = 120) -> ToxicityModel:
    """A chain fitted by gradient ascent (Adam) on the likelihood of the labelled words."""
    windows, labels = _labelled_windows(texts, toxic)
    names = sorted({f for window in windows for features in window for f in features})
    number = {name: at + 1 for at, name in enumerate(names)}  # 0 stands for no feature
    length = 2 * CONTEXT + 1
    widest = max((len(own) for window in windows for own in window), default=1)
    features = np.zeros((len(windows), length, widest), dtype=np.int32)
    truth = np.zeros((len(windows), length), dtype=np.int8)
    there = np.zeros((len(windows), length), dtype=bool)
    for i, (window, marks) in enumerate(zip(windows, labels, strict=True)):
        truth[i, : len(marks)], there[i, : len(marks)] = marks, True
        for j, own in enumerate(window):
            features[i, j, : len(own)] = [number[f] for f in own]

    # Parameters: feature weights, the bias, then the four steps.
    values = np.zeros(len(names) + 6)
    values[-5], values[-4:] = -4.0, (0.0, -1.0, 0.0, -1.0)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, rounds + 1 if windows else 1):
        gradient = _likelihood_gradient(values, features, truth, there)
        gradient -= 1e-4 * values
        gradient[0] = 0.0
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        values += 0.15 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return ToxicityModel({name: float(values[at]) for name, at in number.items()},
                         float(values[-5]), values[-4:].reshape(2, 2).copy())


def _likelihood_gradient(values: np.ndarray, features: np.ndarray, truth: np.ndarray,
                         there: np.ndarray) -> np.ndarray:
    """Observed minus expected counts, by forward and backward passes over all windows."""
    n, length = truth.shape
    steps = np.exp(values[-4:].reshape(2, 2))
    own = np.ones((n, length, 2))
    own[..., 1] = np.exp(np.clip(values[:-5][features].sum(axis=2) + values[-5], -30, 30))
    forward, backward = np.empty_like(own), np.ones_like(own)
    forward[:, 0] = own[:, 0]
    for t in range(length):
        if t:
            forward[:, t] = (forward[:, t - 1] @ steps) * own[:, t]
            # Places after the end of a window carry the last state on.
            forward[~there[:, t], t] = forward[~there[:, t], t - 1]
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        ahead = (own[:, t + 1] * backward[:, t + 1]) @ steps.T
        backward[:, t] = np.where(there[:, t + 1, None], ahead, 1.0)
        backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
    marginal = forward * backward
    marginal /= marginal.sum(axis=2, keepdims=True)
    missing = np.where(there, truth - marginal[..., 1], 0.0)
    gradient = np.zeros_like(values)
    gradient[:-5] = np.bincount(features.ravel(), np.repeat(missing.ravel(), features.shape[2]),
                                minlength=len(values) - 5)
    gradient[-5] = missing.sum()
    both = forward[:, :-1, :, None] * steps * (own * backward)[:, 1:, None, :]
    both /= both.sum(axis=(2, 3), keepdims=True)
    inside = there[:, 1:]
    seen = np.bincount((2 * truth[:, :-1] + truth[:, 1:])[inside], minlength=4)
    gradient[-4:] = seen - both[inside].sum(axis=0).ravel()
    return gradient / max(1, n)


def learned_from(doc_id: Column) -> Column:
    """Whether labels of this document may be used: one in five is held out."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) != 0


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from a bounded sample of the labelled documents that are not held out."""
    known = labels.where("toxic is not null and doc_id is not null").where(
        learned_from(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    numbers = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {toxic: min(1.0, SAMPLE_DOCUMENTS / n) for toxic, n in numbers.items()}
    # A number from 0 to 1, fine enough for any number of documents.
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("toxicity sample")), 11) / 2.0 ** 53
    chosen = known.where(place < F.when(F.col("toxic") == 1, F.lit(share.get(1, 1.0)))
                         .otherwise(F.lit(share.get(0, 1.0))))
    sample = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARACTERS).join(
        F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toPandas()
    sample = sample.sort_values(["doc_id", "text"])  # the same model from run to run
    return fit_toxicity(sample["text"].tolist(), (sample["toxic"] == 1).tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the ``spans`` of toxic words (character offsets).

    Null, empty and blank texts score 0 and have no spans. Repeated rows each get a row,
    null ids stay null, and other columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, spans = [], []
            for text in batch["text"]:
                marginals = shared.value.marginals(text.split())
                scores.append(max(marginals, default=0.0))
                spans.append([] if scores[-1] < 0.5 else [
                    {"start": word.start(), "end": word.end()}
                    for word, p in zip(_WORD.finditer(text), marginals, strict=True) if p >= 0.5])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "spans": spans})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(score, SCORE_SCHEMA)


def without_toxic(docs: DataFrame, model: ToxicityModel, least_score: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``least_score`` or more. All columns stay."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def is_clean(texts: pd.Series) -> pd.Series:
        return pd.Series([max(shared.value.marginals((text or "").split()), default=0.0) < least_score
                          for text in texts], dtype=bool)

    return docs.where(is_clean("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of ``folder``, by a model learned from its labels."""
    docs = read_corpus(spark, folder)
    scored = score_toxicity(docs, learn_toxicity(docs, read_corpus(spark, folder, "labels")))
    return scored.select("doc_id", F.coalesce(~learned_from(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
