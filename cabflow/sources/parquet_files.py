"""Reading a folder of monthly trip Parquet files as one typed table.

Delivered months do not agree on their layout: columns come and go, change their place or the
case of their name, and counts are stored as whole numbers in one month and as doubles in the
next. Spark reads one declared type per scan, so months are grouped by what they hold and each
group is read by a scan of its own. Years of files have only a few layouts, so the plan stays
small however many months there are.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schemas import TRIP_FIELDS, TRIP_SCHEMA
from cabflow.sources.files import list_names

#: The month in the name of a delivered file or folder, as in ``yellow_tripdata_2024-01.parquet``.
MONTH_IN_NAME = r"_([^_/]+)\.parquet(?:/|$)"


def _wall_clock(moment: Column) -> Column:
    """The UTC wall clock of a moment, whatever the session's time zone is."""
    seconds = (F.unix_micros(moment).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


def _declared_columns(stored: T.StructType) -> list[Column]:
    """The trip columns out of a file's own, by name in any case; null where it has none."""
    fields = {f.name.lower(): f for f in stored.fields}
    columns = []
    for name, declared in TRIP_FIELDS:
        field = fields.get(name.lower())
        value = F.lit(None) if field is None else F.col(f"`{field.name}`")
        if field is not None and isinstance(field.dataType, T.TimestampType):
            value = _wall_clock(value)
        columns.append(value.cast(declared).alias(name))
    return columns


def read_trip_months(spark: SparkSession, folder: str, months: list[str] | None = None) -> DataFrame:
    """Every row of the monthly files in ``folder``: the 19 trip columns and ``file_month``.

    A month is a Parquet file or a folder of them, named ``<anything>_<month>.parquet``; other
    names are left alone. With ``months`` only those are opened. Columns bind by name in any
    case. One that a month lacks is null, one that isn't declared is left out, and a value that
    its declared type cannot hold ends the job instead of turning into a null.
    """
    folder = folder.rstrip("/")
    layouts: dict[frozenset, tuple[T.StructType, list[str]]] = {}
    for name in list_names(spark, folder):
        month = re.search(MONTH_IN_NAME, name)
        if month and (months is None or month[1] in months):
            path = f"{folder}/{name}"
            stored = spark.read.parquet(path).schema
            layout = frozenset((f.name.lower(), f.dataType.simpleString()) for f in stored.fields)
            layouts.setdefault(layout, (stored, []))[1].append(path)
    scans = [spark.read.schema(stored).parquet(*paths).select(
        *_declared_columns(stored), F.regexp_extract("_metadata.file_path", MONTH_IN_NAME, 1).alias("file_month"))
        for stored, paths in layouts.values()]
    if not scans:
        return spark.createDataFrame([], TRIP_SCHEMA).withColumn("file_month", F.lit(None).cast("string"))
    return reduce(DataFrame.unionByName, scans)
