"""The ride topic: framed Avro records keyed by vendor.

Producing replays landed trip CSV lines as records; consuming decodes keys and
values with the registered writer schemas, keeps failed records aside with
their raw bytes and reason, and feeds running totals and per-minute counts.
Decoding and encoding run in Arrow batches on the executors (``mapInArrow``).
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions import avro
from cabflow.schemas import BROKER_RECORD_SCHEMA
from cabflow.session import fresh_dir, ship_package
from cabflow.sources.landed_csv import scan_typed
from cabflow.sources.tables import broker_topic_path, read_landed_lines, read_table
from cabflow.streaming.broker import (
    TopicSource,
    batch_writer,
    latest_per_key,
    new_records,
    note_records,
    record_sink_writer,
    read_batches,
    run_every,
    run_to_end,
)

RIDE_TOPIC = "taxi_rides"
KEY_FIELDS = [("vendorId", "int")]
VALUE_FIELDS = [("vendorId", "int"), ("passenger_count", "int"), ("trip_distance", "float"),
                ("payment_type", "int"), ("total_amount", "float")]


@dataclass
class Registry:
    """Registered writer schemas: schema id to flat record fields, for keys and values."""

    keys: dict[int, list[tuple[str, str]]]
    values: dict[int, list[tuple[str, str]]]

    @classmethod
    def from_table(cls, schemas: DataFrame) -> "Registry":
        """Build from a registry table (schema_id, subject, version, schema).

        A registry holds a handful of schemas, so it is read to the Spark driver
        and shipped to tasks inside the decoder.
        """
        keys, values = {}, {}
        for r in schemas.select("schema_id", "subject", "schema").collect():
            target = keys if r.subject.endswith("-key") else values
            target[int(r.schema_id)] = avro.record_fields(r.schema)
        return cls(keys, values)

    def id_for(self, fields, side: str) -> int:
        table = self.keys if side == "key" else self.values
        for sid, f in sorted(table.items(), reverse=True):
            if list(f) == list(fields):
                return sid
        raise KeyError(f"no registered {side} schema with fields {fields}")


DECODED_COLUMNS = ("key_vendorId int, vendorId int, passenger_count int, trip_distance float, "
                   "payment_type int, total_amount float, error string")


def decode_rides(records: DataFrame, registry: Registry) -> DataFrame:
    """Records with their key's vendor id, the five value fields and ``error``
    (null when the value decodes). Works on batch and streaming frames."""
    in_schema = records.schema
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in in_schema.fields)
    out_schema = f"{out_schema}, {DECODED_COLUMNS}"
    keys, values = registry.keys, registry.values
    ship_package(records.sparkSession)

    def decode(batches):
        for batch in batches:
            key_cols, _ = avro.decode_framed(batch.column("key"), keys, KEY_FIELDS)
            val_cols, code = avro.decode_framed(batch.column("value"), values, VALUE_FIELDS)
            outcome = avro.outcome_names(code)
            error = pc.if_else(pc.equal(outcome, avro.OK), pa.scalar(None, pa.string()), outcome)
            arrays = list(batch.columns) + [key_cols["vendorId"]] + [
                val_cols[n] for n, _ in VALUE_FIELDS] + [error]
            names = list(batch.schema.names) + ["key_vendorId"] + [
                n for n, _ in VALUE_FIELDS] + ["error"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return records.mapInArrow(decode, out_schema)


RIDE_TABLE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, key_vendorId int, "
    "vendorId int, passenger_count int, trip_distance float, payment_type int, "
    "total_amount float, error string")

RIDE_OUTPUT = ["topic", "partition", "offset", "timestamp", "key_vendorId", "vendorId",
               "passenger_count", "trip_distance", "payment_type", "total_amount", "error"]


def _ride_batch_writer(sink: str, rejects: str):
    """``foreachBatch`` body of the ride consumer: the batch's new records to
    ``sink``; failed ones also to ``rejects`` with raw bytes and reason."""
    def write(df: DataFrame, batch_id: int) -> None:
        fresh = new_records(df, batch_id, sink).persist()
        record_sink_writer(sink)(fresh.select(*RIDE_OUTPUT), batch_id)
        batch_writer(rejects)(fresh.where(F.col("error").isNotNull())
                              .select("topic", "partition", "offset", "timestamp", "key",
                                      "value", F.col("error").alias("reason")), batch_id)
        fresh.unpersist()
    return write


def consume_rides(spark: SparkSession, source: TopicSource, registry: Registry,
                  sink: str, rejects: str, checkpoint: str) -> DataFrame:
    """Subscribe from the earliest offset, decode, and write decoded records to
    ``sink`` and failed ones (raw bytes and reason) to ``rejects``. Runs over
    what the topic holds, then returns the sink's rows.

    Each micro-batch writes only records no earlier batch wrote
    (:func:`new_records`), and a replayed batch keeps what its first attempt
    completed, so a restart on the same checkpoint neither loses nor repeats
    records.
    """
    decoded = decode_rides(source.read_stream(spark), registry)
    run_to_end(decoded.writeStream.foreachBatch(_ride_batch_writer(sink, rejects)), checkpoint)
    return read_batches(spark, sink).select(*RIDE_OUTPUT)


def start_ride_consumer(spark: SparkSession, source: TopicSource, registry: Registry,
                        sink: str, rejects: str, checkpoint: str,
                        interval: str = "10 seconds"):
    """The ride consumer as a long-running query taking a micro-batch every
    ``interval``; same once-only delivery as :func:`consume_rides`. Returns the
    running query."""
    decoded = decode_rides(source.read_stream(spark), registry)
    return run_every(decoded.writeStream.foreachBatch(_ride_batch_writer(sink, rejects)),
                     checkpoint, interval)


# The columns that folder names hold come last, as Spark adds them to what it reads.
LAKE_RIDE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, key_vendorId int, "
    "vendorId int, passenger_count int, trip_distance float, payment_type int, "
    "total_amount float, batch_id bigint, period string")


def _utc_month(ts: str) -> Column:
    """``yyyy-MM`` in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(ts) / 86_400).cast("int")
    return F.left(F.date_from_unix_date(days).cast("string"), F.lit(7))


def land_rides(spark: SparkSession, source: TopicSource, registry: Registry, table: str,
               rejects: str, checkpoint: str) -> None:
    """Land what the topic holds in a lake table by ``period``, the month of the broker time.

    The table has every record that decodes, once. The rows of a micro-batch become visible
    together, so other jobs may read the table, also as a stream (:func:`lake_rides`), while
    this one runs, breaks off or is repeated. Failed records go to ``rejects`` with their raw
    bytes and the reason.
    """
    write_rides, write_rejects = batch_writer(table, partition_by=("period",)), batch_writer(rejects)

    def write(df: DataFrame, batch_id: int) -> None:
        # Looking for copies reads the batch more than once, so it comes before the decoding.
        fresh = decode_rides(new_records(df, batch_id, table), registry).persist()
        try:
            note_records(fresh, batch_id, table)
            write_rejects(fresh.where("error is not null").select(
                "topic", "partition", "offset", "timestamp", "key", "value",
                F.col("error").alias("reason")), batch_id)
            write_rides(fresh.where("error is null").select(
                _utc_month("timestamp").alias("period"), *RIDE_OUTPUT[:-1]), batch_id)
        finally:
            fresh.unpersist()

    run_to_end(source.read_stream(spark).writeStream.foreachBatch(write), checkpoint)


def lake_rides(spark: SparkSession, table: str, stream: bool = False) -> DataFrame:
    """The table of :func:`land_rides`, or a ``stream`` of the rows that it gets."""
    rides = (spark.readStream if stream else spark.read).schema(LAKE_RIDE_SCHEMA).parquet(table)
    return rides.select("period", *RIDE_OUTPUT[:-1])


def decoded_rides_stream(spark: SparkSession, decoded: str) -> DataFrame:
    """The decoded, once-only ride table written by :func:`consume_rides`, read as
    a stream of its new batches. The folder has to exist, but may still be empty."""
    return spark.readStream.schema(f"{RIDE_TABLE_SCHEMA}, batch_id bigint").parquet(decoded).drop("batch_id")


def _vendor_totals(spark: SparkSession, decoded: str) -> DataFrame:
    ok = decoded_rides_stream(spark, decoded).where(F.col("error").isNull())
    return ok.groupBy("vendorId").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum(F.col("passenger_count").cast("bigint")).alias("passengers"),
        F.sum(F.col("trip_distance").cast("double")).alias("distance"),
        F.sum(F.col("total_amount").cast("double")).alias("revenue"))


def vendor_totals_stream(spark: SparkSession, decoded: str, sink: str,
                         checkpoint: str) -> DataFrame:
    """Running per-vendor totals over the decoded ride table, kept in the
    checkpointed aggregation state.

    The input already holds each record once, so no watermark is needed and no
    record is ever dropped as late; the state holds one row per vendor. Every
    micro-batch appends the vendors it changed; the newest row per vendor is the
    current total. 32-bit values are widened exactly to double before summing.
    """
    totals = _vendor_totals(spark, decoded)
    run_to_end(totals.writeStream.outputMode("update").foreachBatch(batch_writer(sink)),
               checkpoint)
    return latest_per_key(read_batches(spark, sink), ["vendorId"])


def start_vendor_totals(spark: SparkSession, decoded: str, sink: str, checkpoint: str,
                        interval: str = "10 seconds"):
    """:func:`vendor_totals_stream` as a long-running query taking a micro-batch
    every ``interval``; read the current totals with ``latest_per_key``."""
    totals = _vendor_totals(spark, decoded)
    return run_every(totals.writeStream.outputMode("update").foreachBatch(batch_writer(sink)),
                     checkpoint, interval)


def _minute_counts(spark: SparkSession, decoded: str, delay: str | None) -> DataFrame:
    ok = decoded_rides_stream(spark, decoded).where(F.col("error").isNull())
    if delay:
        ok = ok.withWatermark("timestamp", delay)
    return (ok.groupBy(F.window("timestamp", "1 minute"), "vendorId")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.sum(F.col("trip_distance").cast("double")).alias("distance"))
            .select(F.col("window.start").alias("window_start"), "vendorId", "rides",
                    "distance"))


def minute_counts_stream(spark: SparkSession, decoded: str, sink: str, checkpoint: str,
                         delay: str | None = None) -> DataFrame:
    """Rides and distance per vendor and one-minute window of broker time, over
    the decoded ride table.

    Windows are tumbling and aligned to whole UTC minutes. Without ``delay`` every
    record counts in its own window however late it arrives; the window state
    grows with the minutes the topic spans (times vendors), not with its volume.
    With ``delay`` a watermark finalizes windows that far behind the newest
    record and lets Spark drop their state (and records arriving after that). A
    window's row is rewritten while it changes; the newest row per window wins.
    """
    counts = _minute_counts(spark, decoded, delay)
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink)),
               checkpoint)
    return latest_per_key(read_batches(spark, sink), ["window_start", "vendorId"])


def start_minute_counts(spark: SparkSession, decoded: str, sink: str, checkpoint: str,
                        delay: str | None = None, interval: str = "10 seconds"):
    """:func:`minute_counts_stream` as a long-running query taking a micro-batch
    every ``interval``; read the current counts with ``latest_per_key``."""
    counts = _minute_counts(spark, decoded, delay)
    return run_every(counts.writeStream.outputMode("update").foreachBatch(batch_writer(sink)),
                     checkpoint, interval)


def reject_summary(records: DataFrame, registry: Registry) -> DataFrame:
    """Distinct records and extra delivered copies per partition and decode outcome.

    Records are decoded where they are read; only the record id and its outcome
    are shuffled to count copies, never the message bytes. Copies are exact, so
    any copy's outcome is the record's.
    """
    decoded = decode_rides(records.select(*BROKER_RECORD_SCHEMA.fieldNames()), registry)
    outcome = F.coalesce(F.col("error"), F.lit(avro.OK))
    per_record = (decoded.select("topic", "partition", "offset", outcome.alias("outcome"))
                  .groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("copies"), F.any_value("outcome").alias("outcome")))
    return (per_record.groupBy("partition", "outcome")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("copies") - 1).cast("bigint").alias("duplicates")))


# ---------------------------------------------------------------------------
# Producing


def ride_records(lines: DataFrame) -> DataFrame:
    """Trip CSV data lines as the five ride fields, with the reason a line cannot
    be sent (null when it can).

    Integers must be whole numbers within 32-bit range (2.0 accepted, 2.5 not);
    distance and total are rounded to the nearest 32-bit float.
    """
    typed = scan_typed(lines)

    def whole_int(c):
        v = F.col(c).cast("double")
        return F.when((v == F.floor(v)) & (v >= -(2 ** 31)) & (v < 2 ** 31), v.cast("int"))

    fields = typed.select(
        "file_name", "line_no",
        whole_int("VendorID").alias("vendorId"),
        whole_int("passenger_count").alias("passenger_count"),
        F.col("trip_distance").cast("float").alias("trip_distance"),
        whole_int("payment_type").alias("payment_type"),
        F.col("total_amount").cast("float").alias("total_amount"))
    reason = F.lit(None).cast("string")
    for name, _ in reversed(VALUE_FIELDS):
        reason = F.when(F.col(name).isNull(), F.lit(name)).otherwise(reason)
    return fields.withColumn("reason", reason)


def encode_rides(rides: DataFrame, key_id: int, value_id: int) -> DataFrame:
    """Valid ride rows as framed Avro ``key`` and ``value`` bytes."""
    out_schema = "file_name string, line_no bigint, key binary, value binary"
    ship_package(rides.sparkSession)

    def encode(batches):
        for batch in batches:
            cols = {n: batch.column(n).to_numpy(zero_copy_only=False) for n, _ in VALUE_FIELDS}
            key = avro.encode_framed(key_id, KEY_FIELDS, {"vendorId": cols["vendorId"]})
            value = avro.encode_framed(value_id, VALUE_FIELDS, cols)
            yield pa.RecordBatch.from_arrays(
                [batch.column("file_name"), batch.column("line_no"), key, value],
                names=["file_name", "line_no", "key", "value"])

    return rides.select("file_name", "line_no", *[n for n, _ in VALUE_FIELDS]).mapInArrow(
        encode, out_schema)


def produce_rides(lines: DataFrame, registry: Registry, topic_sink: str, rejects: str,
                  topic: str = RIDE_TOPIC, partitions: int = 3, sink_format: str = "parquet",
                  sink_options: dict | None = None) -> DataFrame:
    """Replay trip CSV lines as framed ride records keyed by vendor.

    Sendable lines are encoded and written to the topic; lines that cannot be
    sent are written to ``rejects`` with their reason. With ``sink_format="kafka"``
    the broker's partitioner places each key. Otherwise the records are written
    as files with the record columns, one folder per topic partition
    (``partition=<n>``, a hash of the key modulo ``partitions``), so equal keys
    share a partition. Each task writes its own rows into those folders: a
    dominant vendor never funnels through one task, and nothing is shuffled.
    """
    rides = ride_records(lines).persist()
    try:
        bad = rides.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
        bad.write.mode("overwrite").parquet(rejects)
        good = rides.where(F.col("reason").isNull())
        framed = encode_rides(good, registry.id_for(KEY_FIELDS, "key"),
                              registry.id_for(VALUE_FIELDS, "value"))
        if sink_format == "kafka":
            (framed.select("key", "value").write.format("kafka")
             .options(**(sink_options or {})).option("topic", topic).save())
        else:
            partition = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
            (framed.select("file_name", "line_no", "key", "value",
                           F.lit(topic).alias("topic"), partition.alias("partition"))
             .write.mode("overwrite").format(sink_format).options(**(sink_options or {}))
             .partitionBy("partition").save(topic_sink))
    finally:
        rides.unpersist()
    spark = lines.sparkSession
    if sink_format == "kafka":
        return framed
    return (spark.read.format(sink_format).load(topic_sink)
            .select("file_name", "line_no", "key", "value"))


# ---------------------------------------------------------------------------
# Forms over a data folder


def _ride_source(folder: str) -> TopicSource:
    return TopicSource(path=broker_topic_path(folder, "ride_messages"))


def _registry(spark: SparkSession, folder: str) -> Registry:
    return Registry.from_table(read_table(spark, folder, "avro_schemas"))


def ride_stream_consume_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "ride-consume")
    return consume_rides(spark, _ride_source(folder), _registry(spark, folder),
                         f"{work}/decoded", f"{work}/rejects", f"{work}/checkpoint")


def _consume_into(spark: SparkSession, folder: str, work: str) -> str:
    consume_rides(spark, _ride_source(folder), _registry(spark, folder), f"{work}/decoded",
                  f"{work}/rejects", f"{work}/consume-checkpoint")
    return f"{work}/decoded"


def ride_stream_vendor_totals_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "ride-totals")
    return vendor_totals_stream(spark, _consume_into(spark, folder, work), f"{work}/totals",
                                f"{work}/checkpoint")


def ride_stream_minute_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "ride-minutes")
    return minute_counts_stream(spark, _consume_into(spark, folder, work), f"{work}/counts",
                                f"{work}/checkpoint")


def ride_reject_summary_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return reject_summary(read_table(spark, folder, "ride_messages"),
                          _registry(spark, folder))


def ride_stream_produce_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "ride-produce")
    return produce_rides(read_landed_lines(spark, folder), _registry(spark, folder),
                         f"{work}/topic", f"{work}/rejects")
