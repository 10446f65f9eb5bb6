"""Reading the corpus tables and keeping intermediate results for later steps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabflow.session import fresh_dir


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """One stored corpus table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the cluster's shared folder and read back.

    Later steps see exactly the rows of that one run, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file; ``TOKENIZER_DIR`` names the default folder."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
