"""From raw documents to training sequences, in five stages.

Toxic documents go first, then all but one of each group of near duplicates, then documents
that contain benchmark items. Personal data is masked in what is left, and the texts are
packed into sequences of at most 1024 tokens. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.llm.benchmark_leaks import without_leaks
from cabflow.llm.near_duplicates import without_near_duplicates
from cabflow.llm.personal_data import mask_personal_data
from cabflow.llm.tables import read_corpus, stored
from cabflow.llm.toxic_spans import learn_toxicity, without_toxic
from cabflow.llm.window_packing import pack_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose words a model learned from ``labels`` does not find toxic."""
    return without_toxic(docs, learn_toxicity(docs, read_corpus(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal or similar texts."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of ``benchmark``."""
    return without_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces.

    Documents with null or empty texts pass the filters and are packed as their end token.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
