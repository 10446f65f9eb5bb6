"""Loading landed trip files into a table, each file once however often the job runs.

A load writes its valid lines, its rejected lines and the names of its files into one folder
whose name readers skip, and then renames that folder. So a load is seen whole or not at all,
and the files that it took are known exactly when its lines are. What a load that broke off
has written stays unseen; the next one takes the same files again.

    <table>/load=<number>/lines/outcome=loaded | outcome=rejected
    <table>/load=<number>/files
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabflow.operators.dimension import bounded_broadcast
from cabflow.plans.landing import LOADED, OUTCOME, REJECTED, quarantine_trip_lines
from cabflow.schemas import LOAD_TRIP_SCHEMA
from cabflow.sources.files import list_subdirs, publish_folder, remove_folder
from cabflow.sources.landed_csv import trip_file_lines

LOAD = "load="
LINE = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])
LOADED_SCHEMA = T.StructType(LINE.fields + LOAD_TRIP_SCHEMA.fields)
REJECTED_SCHEMA = T.StructType(
    LINE.fields + [T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])
FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


@dataclass
class FileLoad:
    """What one run of the job took."""

    files: int
    rows_loaded: int
    rows_rejected: int


def _loads(spark: SparkSession, table: str) -> list[int]:
    return [int(name.removeprefix(LOAD)) for name in list_subdirs(spark, table) if name.startswith(LOAD)]


def _read(spark: SparkSession, table: str, part: str, schema: T.StructType) -> DataFrame:
    # Listed by hand: a load without rejected lines has no folder for them.
    folder, _, name = part.rpartition("/")
    paths = [f"{table}/{LOAD}{load}/{part}" for load in _loads(spark, table)
             if name in list_subdirs(spark, f"{table}/{LOAD}{load}/{folder}")]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def loaded_trips(spark: SparkSession, table: str) -> DataFrame:
    """The trip table: every valid line of every loaded file, with its file and number."""
    return _read(spark, table, f"lines/{OUTCOME}={LOADED}", LOADED_SCHEMA)


def rejected_lines(spark: SparkSession, table: str) -> DataFrame:
    """The other lines of the loaded files, with their text and the reason."""
    return _read(spark, table, f"lines/{OUTCOME}={REJECTED}", REJECTED_SCHEMA)


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """The names of all files that completed loads have taken."""
    return _read(spark, table, "files", FILES_SCHEMA)


def load_new_files(lines: DataFrame, table: str) -> FileLoad:
    """Load the trip files of ``lines`` (``file_name``, ``line_no``, ``line``) that no
    completed load has taken. Without new files nothing is written.

    If another run publishes a load in the meantime, this one starts again with what is left.
    """
    spark = lines.sparkSession
    table = table.rstrip("/")
    trip_lines = trip_file_lines(lines)
    while True:
        number = max(_loads(spark, table), default=0) + 1
        staged = f"{table}/_loading-{uuid.uuid4().hex[:12]}"
        trip_lines.select("file_name").distinct().join(
            loaded_files(spark, table), "file_name", "left_anti").write.parquet(f"{staged}/files")
        new_files = spark.read.schema(FILES_SCHEMA).parquet(f"{staged}/files")
        count = new_files.count()
        if not count:
            remove_folder(spark, staged)
            return FileLoad(0, 0, 0)
        run = quarantine_trip_lines(trip_lines.join(bounded_broadcast(new_files), "file_name", "left_semi"),
                                    f"{staged}/lines")
        if publish_folder(spark, staged, f"{table}/{LOAD}{number}"):
            return FileLoad(count, run.rows_loaded, run.rows_rejected)
