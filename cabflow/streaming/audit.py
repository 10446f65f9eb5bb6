"""Auditing captured topics for lost, repeated and late records.

Offsets are looked at in order, as a record is late or a gap opens only in view of the records
before it. One topic partition may hold most records, so its offsets are cut into blocks: each
is swept by itself, from what the blocks before it have left (their latest time and last offset).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.sources.tables import read_table
from cabflow.streaming.broker import RECORD_ID

TOPIC = ["topic", "partition"]
BLOCK_OFFSETS = 100_000


def topic_capture_audit(records: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Per topic partition: distinct ``records`` and further ``copies``, the first and last
    offset, the ``missing_offsets`` between them and their unbroken runs (``gaps``), and the
    records that are late, with the largest lateness.

    A record is late when one with a lower offset has a later time, by the difference to the
    latest such time. Only offsets and times are read, never keys or values.
    """
    distinct = records.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros("timestamp")).alias("time")
    ).withColumn("block", F.floor(F.col("offset") / block_offsets))
    block, in_block = [*TOPIC, "block"], Window.partitionBy(*TOPIC, "block").orderBy("offset")
    before = Window.partitionBy(*TOPIC).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = distinct.groupBy(*block).agg(F.max("time").alias("latest"), F.max("offset").alias("last"))
    left = blocks.select(*block, F.max("latest").over(before).alias("latest_before"),
                         F.max("last").over(before).alias("last_before"))
    earlier = in_block.rowsBetween(Window.unboundedPreceding, -1)
    swept = distinct.withColumns({"latest": F.max("time").over(earlier),
                                  "previous": F.lag("offset").over(in_block)}).join(left, block)
    # Null for the first record of a partition: nothing precedes it.
    lateness = F.greatest("latest", "latest_before") - F.col("time")
    step = F.col("offset") - F.coalesce("previous", "last_before")
    return swept.groupBy(*TOPIC).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("rows") - 1).alias("copies"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.coalesce(F.sum(step - 1), F.lit(0)).alias("missing_offsets"), F.count_if(step > 1).alias("gaps"),
        F.count_if(lateness > 0).alias("late_records"),
        (F.greatest(F.max(lateness), F.lit(0)) / 1e6).alias("max_lateness_seconds"))


TOPIC_CAPTURE_AUDIT_SQL = """
WITH captured AS (
  SELECT topic, partition, "offset" AS place, timestamp FROM ride_messages
  UNION ALL SELECT topic, partition, "offset", timestamp FROM counter_messages),
records AS (
  SELECT topic, partition, place, count(*) AS n, epoch_us(max(timestamp)) AS time FROM captured GROUP BY ALL),
swept AS (
  SELECT *, place - lag(place) OVER w AS step,
         max(time) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - time AS lateness
  FROM records WINDOW w AS (PARTITION BY topic, partition ORDER BY place))
SELECT topic, partition, count(*) AS records, sum(n - 1)::BIGINT AS copies, min(place) AS first_offset,
       max(place) AS last_offset, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (step > 1) AS gaps, count(*) FILTER (lateness > 0) AS late_records,
       greatest(max(lateness), 0) / 1e6 AS max_lateness_seconds
FROM swept GROUP BY topic, partition
"""


def topic_capture_audit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    captures = [read_table(spark, folder, name).select(*RECORD_ID, "timestamp")
                for name in ("ride_messages", "counter_messages")]
    return topic_capture_audit(reduce(DataFrame.unionByName, captures))
