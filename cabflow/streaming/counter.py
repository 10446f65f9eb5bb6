"""The counter topic: unkeyed UTF-8 JSON messages ``{"number": n}``.

Producing emits the numbers 0..n-1 (a batch range, or a stream from the rate
source throttled to a number of messages per second) as JSON records; the
captured topic can also be republished, valid numbers only. Consuming decodes
each distinct record (bad messages are kept, flagged and copied with their raw
text to a reject table) and delivers it once across restarts. Sessions group
the messages into producer runs by gaps in broker time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.session import fresh_dir
from cabflow.sources.tables import broker_topic_path
from cabflow.streaming.broker import (
    TopicSource,
    batch_writer,
    latest_per_key,
    new_records,
    record_sink_writer,
    read_batches,
    run_every,
    run_to_end,
    unique_records,
)

COUNTER_TOPIC = "counter_demo"
INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
COUNTER_OUTPUT = ["topic", "partition", "offset", "timestamp", "number", "is_valid"]


def counter_number(value: Column) -> Column:
    """The integer member ``number`` of a JSON object held as UTF-8 bytes, else null.

    Invalid UTF-8, text that is not JSON, a root that is not an object, a missing
    member, and a member that is a string, fraction, null or out of bigint range
    all give null. Blanks and extra members are allowed.
    """
    text = F.when(F.is_valid_utf8(value), value.cast("string"))
    parsed = F.try_parse_json(text)
    member = F.try_variant_get(parsed, "$.number", "variant")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    is_integer = F.schema_of_variant(member).isin(*INTEGER_VARIANT_TYPES)
    return F.when(is_object & is_integer, F.try_variant_get(member, "$", "bigint"))


def decode_counters(records: DataFrame) -> DataFrame:
    """Records with ``number`` and ``is_valid``, plus the raw ``value``."""
    number = counter_number(F.col("value"))
    return records.select(*COUNTER_OUTPUT[:4], "value", number.alias("number"),
                          number.isNotNull().alias("is_valid"))


def _counter_batch_writer(sink: str, rejects: str):
    """``foreachBatch`` body of the counter consumer: the batch's new records,
    decoded, to ``sink``; invalid ones also to ``rejects`` with their raw text."""
    def write(df: DataFrame, batch_id: int) -> None:
        fresh = new_records(df, batch_id, sink).persist()
        record_sink_writer(sink)(fresh.select(*COUNTER_OUTPUT), batch_id)
        batch_writer(rejects)(fresh.where(~F.col("is_valid")).select(
            "topic", "partition", "offset", "timestamp",
            F.col("value").cast("string").alias("raw_text")), batch_id)
        fresh.unpersist()
    return write


def consume_counters(spark: SparkSession, source: TopicSource, sink: str, rejects: str,
                     checkpoint: str) -> DataFrame:
    """Subscribe from the earliest offset and write every distinct record, decoded,
    to ``sink``; invalid ones also go to ``rejects`` with their raw text. Runs
    over what the topic holds, then returns the sink's rows.

    A restart on the same checkpoint resumes after the last committed batch; each
    batch writes only records no earlier batch wrote (:func:`new_records`), and a
    replayed batch keeps what its first attempt completed, so each record lands
    once.
    """
    decoded = decode_counters(source.read_stream(spark))
    run_to_end(decoded.writeStream.foreachBatch(_counter_batch_writer(sink, rejects)),
               checkpoint)
    return read_batches(spark, sink).select(*COUNTER_OUTPUT)


def start_counter_consumer(spark: SparkSession, source: TopicSource, sink: str, rejects: str,
                           checkpoint: str, interval: str = "10 seconds"):
    """The counter consumer as a long-running query taking a micro-batch every
    ``interval``; same once-only delivery as :func:`consume_counters`. Returns
    the running query."""
    decoded = decode_counters(source.read_stream(spark))
    return run_every(decoded.writeStream.foreachBatch(_counter_batch_writer(sink, rejects)),
                     checkpoint, interval)


SESSION_COLUMNS = ["session_start", "session_end", "messages", "valid_messages",
                   "distinct_numbers", "min_number", "max_number"]
RECORD_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, number bigint, "
                 "is_valid boolean, hour bigint")
SESSION_SCHEMA = ("topic string, session_start timestamp, session_end timestamp, messages bigint, "
                  "valid_messages bigint, distinct_numbers bigint, min_number bigint, max_number bigint, "
                  "joined boolean")


def _hour(ts: str) -> Column:
    """Whole hours since the epoch."""
    return F.floor(F.unix_seconds(ts) / 3600)


def _spans(records: DataFrame, gap: str) -> DataFrame:
    """``topic``, ``start`` and ``end`` of the sessions within each clock hour, so that a busy
    topic is spread over many tasks."""
    return records.groupBy("topic", _hour("timestamp"), F.session_window("timestamp", gap)).agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"))


def _joined_spans(spans: DataFrame, gap: str) -> DataFrame:
    """``spans`` with ``session_start`` and ``session_end`` of the session each belongs to: those
    at most ``gap`` apart are one. A topic has a few spans an hour, whatever its volume."""
    in_order = Window.partitionBy("topic").orderBy("start")
    ended = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = ended.isNull() | (F.col("start") > ended + F.expr(f"INTERVAL {gap}"))
    numbered = spans.withColumn("opened", F.when(opens, F.col("start"))).withColumn(
        "session_start", F.last("opened", ignorenulls=True).over(in_order))
    return numbered.withColumn("session_end", F.max("end").over(
        Window.partitionBy("topic", "session_start"))).drop("opened")


def changed_sessions(fresh: DataFrame, known: DataFrame, records: DataFrame, gap: str) -> DataFrame:
    """The sessions that ``fresh`` records open, extend or join, counted anew.

    ``known`` holds the sessions so far and ``records`` all records by ``hour``, the fresh ones
    included; only the hours of changed sessions are read. A known session that another one has
    taken up is returned as ``joined``.
    """
    gap_length = F.expr(f"INTERVAL {gap}")
    new = _spans(fresh, gap)
    span = new.agg(F.min("start").alias("first"), F.max("end").alias("last")).first()
    near = known.where((F.col("session_start") <= F.lit(span.last) + gap_length)
                       & (F.col("session_end") >= F.lit(span.first) - gap_length))
    spans = new.unionByName(near.select(
        "topic", F.col("session_start").alias("start"), F.col("session_end").alias("end"),
        F.col("session_start").alias("known_start")), allowMissingColumns=True)
    has_new = F.max(F.col("known_start").isNull()).over(Window.partitionBy("topic", "session_start"))
    touched = _joined_spans(spans, gap).withColumn("has_new", has_new).where("has_new")
    sessions = touched.select("topic", "session_start", "session_end").distinct()
    hours = sessions.withColumn("hour", F.explode(F.sequence(_hour("session_start"), _hour("session_end"))))
    valid = F.when(F.col("is_valid"), F.col("number"))
    counted = records.join(hours, ["topic", "hour"]).where(
        F.col("timestamp").between(F.col("session_start"), F.col("session_end"))
    ).groupBy("topic", "session_start", "session_end").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("is_valid").alias("valid_messages"),
        F.nullif(F.count_distinct(valid), F.lit(0)).alias("distinct_numbers"),
        F.min(valid).alias("min_number"), F.max(valid).alias("max_number"), F.lit(False).alias("joined"))
    taken_up = touched.where("known_start > session_start").select(
        "topic", F.col("known_start").alias("session_start"), F.col("end").alias("session_end"),
        F.lit(True).alias("joined"))
    return counted.unionByName(taken_up, allowMissingColumns=True)


def current_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """The sessions as the batches so far have left them, with their ``topic``."""
    versions = read_batches(spark, f"{sink}/sessions", SESSION_SCHEMA)
    return latest_per_key(versions, ["topic", "session_start"]).where("not joined").drop("joined")


def _session_batch_writer(sink: str, gap: str):
    """``foreachBatch`` body: the batch's new records, then the sessions that they change."""
    records = f"{sink}/records"

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        fresh = new_records(df, batch_id, records).select(
            *COUNTER_OUTPUT, _hour("timestamp").alias("hour")).persist()
        try:
            if fresh.isEmpty():
                return
            record_sink_writer(records, partition_by=("hour",))(fresh, batch_id)
            batch_writer(f"{sink}/sessions")(changed_sessions(
                fresh, current_sessions(spark, sink), read_batches(spark, records, RECORD_SCHEMA), gap), batch_id)
        finally:
            fresh.unpersist()
    return write


def counter_sessions(spark: SparkSession, source: TopicSource, sink: str, checkpoint: str,
                     gap: str = "10 minutes") -> DataFrame:
    """Producer runs of the counter topic, one row per session: records whose consecutive
    broker times differ by at most ``gap``.

    Each micro-batch keeps its records and the sessions that they change below ``sink``. Every
    record counts, however late: it may extend or join sessions that were delivered before. A
    later call on the same folders reads only new records and the sessions beside them. The
    last session has its row too. Sessions of different topics are kept apart.
    """
    decoded = decode_counters(source.read_stream(spark))
    run_to_end(decoded.writeStream.foreachBatch(_session_batch_writer(sink, gap)), checkpoint)
    return current_sessions(spark, sink).select(*SESSION_COLUMNS)


# ---------------------------------------------------------------------------
# Producing


def counter_value(number: Column) -> Column:
    """``{"number": n}`` as UTF-8 JSON bytes."""
    return F.to_json(F.struct(number.cast("bigint").alias("number"))).cast("binary")


def counter_sequence(spark: SparkSession, total: int = 2000,
                     rows_per_second: int | None = None) -> DataFrame:
    """The numbers 0..``total``-1 as ``number``.

    Without ``rows_per_second`` a batch range, split over the cluster. With it, a
    stream from the rate source emitting that many numbers a second; it stops
    growing at ``total`` and is ended by stopping its query.
    """
    if rows_per_second is None:
        return spark.range(total).select(F.col("id").alias("number"))
    rate = (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
            .option("numPartitions", 1).load())
    return rate.where(F.col("value") < F.lit(total)).select(F.col("value").alias("number"))


def counter_records(numbers: DataFrame, topic: str = COUNTER_TOPIC) -> DataFrame:
    """Unkeyed counter records (``key`` null, ``value`` JSON) for the ``number``
    column, keeping any ``partition``/``offset`` columns the input carries."""
    extra = [c for c in ("partition", "offset") if c in numbers.columns]
    return numbers.select(F.lit(None).cast("binary").alias("key"),
                          counter_value(F.col("number")).alias("value"),
                          F.lit(topic).alias("topic"), *extra)


def publish_counters(numbers: DataFrame, sink: str, topic: str = COUNTER_TOPIC,
                     sink_format: str = "parquet", sink_options: dict | None = None,
                     checkpoint: str | None = None):
    """Publish the ``number`` column as counter messages.

    A batch frame is written once (Kafka with ``sink_format="kafka"``, else files
    with the record columns under ``sink``). A streaming frame starts a query
    with its own ``checkpoint`` and returns it; records reach Kafka or the file
    sink at least once and exactly once respectively.
    """
    records = counter_records(numbers, topic)
    options = dict(sink_options or {})
    if sink_format == "kafka":
        records = records.select("key", "value")
        options.setdefault("topic", topic)
    if numbers.isStreaming:
        writer = records.writeStream.format(sink_format).options(**options)
        if sink_format != "kafka":
            writer = writer.option("path", sink)
        return writer.option("checkpointLocation", checkpoint).start()
    writer = records.write.format(sink_format).options(**options)
    if sink_format == "kafka":
        writer.save()
    else:
        writer.mode("overwrite").save(sink)
    return None


def republish_counters(records: DataFrame, sink: str, topic: str = "counter_valid") -> DataFrame:
    """Republish each distinct valid counter record as a fresh JSON message.

    Copies are removed by record id and invalid messages left out; the new
    records keep the source partition and offset, so each one traces back to
    the record it came from. Returns the published records read back.
    """
    decoded = decode_counters(unique_records(records)).where(F.col("is_valid"))
    publish_counters(decoded.select("partition", "offset", "number"), sink, topic)
    return (records.sparkSession.read.parquet(sink)
            .select("topic", "partition", "offset", "value"))


def _counter_source(folder: str) -> TopicSource:
    return TopicSource(path=broker_topic_path(folder, "counter_messages"))


def counter_stream_consume_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "counter-consume")
    return consume_counters(spark, _counter_source(folder), f"{work}/decoded",
                            f"{work}/rejects", f"{work}/checkpoint")


def counter_stream_sessions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_dir(spark, "counter-sessions")
    return counter_sessions(spark, _counter_source(folder), f"{work}/sessions",
                            f"{work}/checkpoint")


def counter_stream_republish_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    records = TopicSource(path=broker_topic_path(folder, "counter_messages")).read_batch(spark)
    return republish_counters(records, fresh_dir(spark, "counter-republish"))
