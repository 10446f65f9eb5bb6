"""Reading broker topics as streams, delivering each record once, and running
queries over a backlog or on a timed trigger.

A topic is read either from Kafka (``format="kafka"``) or from files holding
Kafka's record columns (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``). Progress lives in the query's
checkpoint folder, one per consumer group, so a restart resumes where the last
committed batch ended. Consumers write through :func:`record_sink_writer` and
:func:`new_records`, which drop redelivered copies exactly and never drop a
late record; :func:`unique_records` is the watermark-bounded alternative for
stateful queries that need a watermark anyway.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.schemas import BROKER_RECORD_SCHEMA
from cabflow.sources.files import list_subdirs, path_exists, publish_folder

RECORD_ID = ["topic", "partition", "offset"]


@dataclass
class TopicSource:
    """Where a topic is read from.

    ``fmt="kafka"`` takes ``options`` such as ``kafka.bootstrap.servers`` and
    ``subscribe``; any file format reads ``path`` (a folder or glob) with the
    record schema. ``max_per_trigger`` throttles each micro-batch.

    A Kafka micro-batch would otherwise get one task per topic partition, and a
    partition holding most records (one vendor fills most of the ride topic)
    would be decoded by one task; ``min_partitions`` (default: the cluster's
    parallelism) makes Spark split large partitions into offset ranges.
    """

    path: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    max_per_trigger: int | None = None
    min_partitions: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        if self.fmt == "kafka":
            reader = (spark.readStream.format("kafka").option("startingOffsets", "earliest")
                      .option("minPartitions", self.min_partitions
                              or spark.sparkContext.defaultParallelism))
            if self.max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", self.max_per_trigger)
            return reader.options(**self.options).load()
        reader = spark.readStream.format(self.fmt).schema(BROKER_RECORD_SCHEMA)
        if self.max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_per_trigger)
        return reader.options(**self.options).load(self.path)

    def read_batch(self, spark: SparkSession, since=None) -> DataFrame:
        """Every record of the topic, or with ``since`` (a datetime) those whose
        broker time is at or after it. Kafka then starts each partition at the
        first offset with such a time; file captures skip row groups by the
        time filter."""
        if self.fmt == "kafka":
            reader = (spark.read.format("kafka")
                      .option("minPartitions", self.min_partitions
                              or spark.sparkContext.defaultParallelism))
            if since is None:
                reader = reader.option("startingOffsets", "earliest")
            else:
                reader = reader.option("startingTimestamp", str(_epoch_millis(since)))
            records = reader.options(**self.options).load()
        else:
            records = spark.read.format(self.fmt).schema(BROKER_RECORD_SCHEMA).options(
                **self.options).load(self.path)
        if since is not None:
            records = records.where(F.col("timestamp") >= F.lit(since))
        return records


def _epoch_millis(ts) -> int:
    """Milliseconds since the epoch; a naive datetime is read as local time, the
    way PySpark hands out timestamp values."""
    return int(ts.timestamp() * 1000)


def unique_records(records: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Each (topic, partition, offset) once.

    On a stream the de-duplication state only covers ``delay`` of broker time
    behind the newest record, so it stays bounded however long the stream runs;
    redelivered copies carry the original timestamp and fall inside it. Records
    older than that watermark are dropped, so use it only where broker time runs
    roughly in offset order (or where a watermark is needed anyway).
    """
    if records.isStreaming:
        return (records.withWatermark("timestamp", delay)
                .dropDuplicatesWithinWatermark(RECORD_ID))
    return records.dropDuplicates(RECORD_ID)


# A sink holds one folder per micro-batch, ``batch_id=<n>``, which gets that name only when it
# is complete. The ids of the records written so far lie apart, under their topic partition and
# a block of offsets, so a batch looking for earlier copies reads only the blocks it falls in.
TOPIC_PARTITION = "topic_partition"
OFFSET_BLOCK = "offset_block"
BATCH_ID = "batch_id"
DEFAULT_BLOCK_OFFSETS = 1_000_000
_SEEN = "_seen"
_WRITING = "_writing"


def _block_paths(spark: SparkSession, sink: str, spans, block_offsets: int) -> list[str]:
    paths = []
    for r in spans:
        for block in range(r.lo // block_offsets, r.hi // block_offsets + 1):
            path = f"{sink}/{_SEEN}/{TOPIC_PARTITION}={r.partition}/{OFFSET_BLOCK}={block}"
            if path_exists(spark, path):
                paths.append(path)
    return paths


def new_records(batch: DataFrame, batch_id: int, sink: str,
                block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> DataFrame:
    """The records of one micro-batch that no earlier batch wrote to ``sink``
    (a sink written by :func:`record_sink_writer`).

    Copies inside the batch collapse to one row; copies of records an earlier
    batch delivered are removed by an anti-join on the record id. Only the
    offset blocks this batch's offsets fall in are listed and read, filtered to
    the offset span it covers in each topic partition, so the check stays small
    however long the stream runs, keeps no state, and never drops a record for
    arriving late. A replayed batch ignores its own earlier attempt, so it
    selects the same records again.
    """
    spark = batch.sparkSession
    batch = batch.dropDuplicates(RECORD_ID)
    if not path_exists(spark, f"{sink}/{_SEEN}"):
        return batch
    # One row per topic partition in the batch: bounded by the topic's partition count.
    spans = (batch.groupBy("topic", "partition")
             .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect())
    paths = _block_paths(spark, sink, spans, block_offsets)
    if not paths:
        return batch
    in_span = reduce(or_, [(F.col("topic") == r.topic) & (F.col("partition") == r.partition)
                           & F.col("offset").between(r.lo, r.hi) for r in spans])
    earlier = (spark.read.option("basePath", f"{sink}/{_SEEN}").parquet(*paths)
               .where((F.col(BATCH_ID) != F.lit(batch_id)) & in_span)
               .select(*RECORD_ID))
    return batch.join(earlier, RECORD_ID, "left_anti")


def by_folder(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the rows of each folder that ``columns`` name in few tasks.

    Otherwise every task writes a file into every folder, and the files grow as the product of
    both. Spark still splits a folder that holds much of the data between tasks.
    """
    return df.hint("rebalance", *columns) if columns else df


def note_records(df: DataFrame, batch_id: int, path: str,
                 block_offsets: int = DEFAULT_BLOCK_OFFSETS) -> None:
    """Note the ids of a batch's records, so that :func:`new_records` knows their copies.

    Note them before the batch is written: one that breaks off in between ignores its own notes
    when it is repeated, and a complete one is never without them.
    """
    ids = df.select(*RECORD_ID, F.col("partition").alias(TOPIC_PARTITION),
                    F.floor(F.col("offset") / F.lit(block_offsets)).alias(OFFSET_BLOCK),
                    F.lit(batch_id).cast("bigint").alias(BATCH_ID))
    (by_folder(ids, TOPIC_PARTITION, OFFSET_BLOCK).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(TOPIC_PARTITION, OFFSET_BLOCK, BATCH_ID).parquet(f"{path}/{_SEEN}"))


def record_sink_writer(path: str, fmt: str = "parquet", block_offsets: int = DEFAULT_BLOCK_OFFSETS,
                       partition_by: tuple[str, ...] = ()):
    """:func:`batch_writer` for broker records (with ``partition`` and ``offset``), which also
    notes their ids."""
    write_batch = batch_writer(path, fmt, partition_by)

    def write(df: DataFrame, batch_id: int) -> None:
        note_records(df, batch_id, path, block_offsets)
        write_batch(df, batch_id)
    return write


def run_to_end(writer, checkpoint: str) -> None:
    """Start ``writer`` on ``checkpoint``, process everything available, stop."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_every(writer, checkpoint: str, interval: str = "10 seconds"):
    """Start ``writer`` on ``checkpoint`` as a long-running query that takes a
    micro-batch every ``interval`` (with the source's per-trigger limit as its
    throttle) and return it; ``query.stop()`` ends it cleanly."""
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())


def batch_writer(path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()):
    """``foreachBatch`` body writing each micro-batch to ``<path>/batch_id=<id>``.

    The rows of a batch become visible together, when all are written. What a broken-off batch
    has written stays unseen. A replay carries the same records as the first attempt; if that
    was completed, it writes nothing, so streams that read ``path`` receive each row once.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        target = f"{path}/{BATCH_ID}={batch_id}"
        if path_exists(spark, target):
            return
        staged = f"{path}/{_WRITING}/{uuid.uuid4().hex[:12]}"
        by_folder(df, *partition_by).write.partitionBy(*partition_by).format(fmt).save(staged)
        publish_folder(spark, staged, target)
    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Everything written by :func:`batch_writer`, with its ``batch_id`` column."""
    if schema is None:
        return spark.read.format(fmt).load(path)
    if not any(name.startswith(BATCH_ID) for name in list_subdirs(spark, path)):
        return spark.createDataFrame([], f"{schema}, {BATCH_ID} bigint")
    return spark.read.format(fmt).schema(f"{schema}, {BATCH_ID} bigint").load(path)


def latest_per_key(df: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """The newest row of each key, by ``version`` (upsert semantics over an
    append-only table of updates)."""
    value_cols = [c for c in df.columns if c not in keys and c != version]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col(version)).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in value_cols])
