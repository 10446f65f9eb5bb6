"""Reading the stored tables of one data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """One stored table, in as many tasks as it has file splits. A caller that knows a small
    table to need much work per row can ask for a number of ``partitions``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.repartition(partitions) if partitions else df


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips as delivered: the 19 trip columns plus ``file_month``."""
    return read_table(spark, folder, "trips")


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The zone lookup, raw text as stored (no null tokens applied)."""
    return read_table(spark, folder, "zones")


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text of landed CSV files: ``file_name``, ``line_no``, ``line``."""
    return read_table(spark, folder, "landed_lines")


def broker_topic_path(folder: str, table: str) -> str:
    """Path pattern for a captured topic that a file stream source can follow.

    The stream source only follows folders or globs, so the single table file is
    addressed through a one-character class.
    """
    return f"{folder.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"
