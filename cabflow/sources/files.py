"""File-system helpers and the trip CSV text layout.

Paths may be any Hadoop URI (local, HDFS, object stores); existence checks and
listings go through the Hadoop file system of the session, so they work the
same on every store the cluster can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS_MARKER = "_SUCCESS"
#: Characters of ``yyyy-MM-dd HH:mm:ss``.
CSV_TIME_LENGTH = 19
#: CSV files that a task writes at the same time, one per folder. Rows of further folders are sorted.
OPEN_FOLDERS = 100


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the completion marker a finished Spark write leaves."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text file (a manifest or a note) from the Spark driver."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """The text of a short file written by :func:`write_small_text`, or None."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``."""
    fs, p = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has made in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def publish_folder(spark: SparkSession, staged: str, target: str) -> bool:
    """Give a finished folder its final name, so that readers see all of it at once.

    Returns False and leaves ``staged`` alone if ``target`` is there already. The file system
    has to rename folders in one step, as HDFS and local disks do. One writer at a time.
    """
    fs, final = _fs_path(spark, target)
    if fs.exists(final):
        return False
    fs.mkdirs(final.getParent())
    if not fs.rename(_fs_path(spark, staged)[1], final):
        raise OSError(f"could not rename {staged} to {target}")
    return True


def csv_time_text(ts: Column, keep_fraction: bool = True) -> Column:
    """A wall-clock time as ``yyyy-MM-dd HH:mm:ss``.

    With ``keep_fraction`` a time that has a sub-second part gets ``.SSSSSS``
    appended, so the text reads back to the same value; whole-second times are
    written exactly as ``yyyy-MM-dd HH:mm:ss``.
    """
    # The text of the value itself: formatting would first turn it into a time of the session's
    # zone, which skips an hour in spring.
    text = ts.cast("string")
    seconds = F.left(text, F.lit(CSV_TIME_LENGTH))
    if not keep_fraction:
        return seconds
    return F.when(F.length(text) > CSV_TIME_LENGTH, F.rpad(text, CSV_TIME_LENGTH + 7, "0")).otherwise(seconds)


def double_text(x: Column) -> Column:
    """A double as the shortest text that reads back to it, with at least one
    decimal (``2.0``) and no exponent."""
    text = x.cast("string")
    # Exponent forms go through a decimal; values it cannot hold exactly (beyond
    # its range, or finer than its scale) keep the exponent. All others are null here, as
    # Spark works out a shared expression like ``plain`` for every row.
    exponent = F.when(text.contains("E"), x)
    plain = F.regexp_replace(F.regexp_replace(exponent.try_cast("decimal(38,15)").cast("string"),
                                              "0+$", ""), "\\.$", ".0")
    exact = plain.isNotNull() & (plain.try_cast("double") == x)
    return F.when(exact, plain).otherwise(text)


def csv_text_columns(df: DataFrame, keep_fraction: bool = True) -> list[Column]:
    """Columns of ``df`` as CSV text: times in the layout above, doubles as
    :func:`double_text`, integers plainly."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(csv_time_text(F.col(f.name), keep_fraction).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(double_text(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return cols


@contextmanager
def _open_folders(spark: SparkSession, number: int) -> Iterator[None]:
    """Writes into several folders keep ``number`` of them open per task.

    Otherwise each task first sorts all its rows by folder, which takes memory for all of them.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, number)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_csv(df: DataFrame, path: str, keep_fraction: bool = True,
              mode: str = "overwrite", partition_by: str | None = None) -> None:
    """Write ``df`` as CSV files with a header under ``path``; nulls are empty fields, and blanks
    around a text stay.

    The committer leaves the completion marker only when every task succeeded.
    With ``partition_by`` each value of that column gets its own folder and an
    overwrite replaces only the folders the data holds.
    """
    writer = (df.select(*csv_text_columns(df, keep_fraction))
              .write.mode(mode).option("header", True).option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(partition_by).option("partitionOverwriteMode", "dynamic")
    with _open_folders(df.sparkSession, OPEN_FOLDERS if partition_by else 0):
        writer.csv(path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (a completion marker), and any missing parent folders."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def write_csv_if_incomplete(df: DataFrame, path: str, keep_fraction: bool = True) -> bool:
    """Write ``df`` to ``path`` unless a complete copy is already there.

    A folder without its completion marker is an interrupted write and is
    rewritten whole. Returns True when it wrote.
    """
    if is_complete(df.sparkSession, path):
        return False
    write_csv(df, path, keep_fraction, mode="overwrite")
    return True
