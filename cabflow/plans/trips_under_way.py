"""How many trips are under way at once, hour by hour.

A trip counts as one more at its start and one less at its end. Every hour is swept by itself:
trips that began earlier enter it at its first instant. Equal instants are added up before the
shuffle, and within an hour every minute is swept by a task of its own, from the number of trips
that the minutes before have left. So no task sorts more than the distinct instants of a minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.times import duration_micros, hour_start
from cabflow.sources.tables import read_trips

HOUR_MICROS = 3_600_000_000
LONGEST_HOURS = 24


def plausible_duration(longest_hours: int = LONGEST_HOURS) -> F.Column:
    """Whether a trip ends after its pickup, by at most ``longest_hours``."""
    micros = duration_micros("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return (micros > 0) & (micros <= longest_hours * HOUR_MICROS)


def trips_under_way_by_hour(trips: DataFrame) -> DataFrame:
    """Per clock hour with a trip under way: trips ``started``, the most at one instant
    (``peak_trips``) and on average (``avg_trips``).

    A trip is under way from its pickup up to, but without, its drop-off. Trips that end at or
    before their pickup, or more than a day after it, are left out.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    hours = F.sequence(hour_start(pickup), hour_start(dropoff - F.expr("INTERVAL 1 MICROSECOND")),
                       F.expr("INTERVAL 1 HOUR"))
    parts = trips.where(plausible_duration()).select(
        pickup.alias("pickup"), dropoff.alias("dropoff"), F.explode(hours).alias("hour"))
    next_hour = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    start, end = F.greatest("pickup", "hour"), F.least("dropoff", next_hour)
    changes = F.array(
        F.struct(start.alias("instant"), F.lit(1).alias("change"),
                 (F.col("pickup") >= F.col("hour")).cast("int").alias("started"),
                 duration_micros(start, end).alias("micros")),
        F.struct(end.alias("instant"), F.lit(-1).alias("change"), F.lit(0).alias("started"),
                 F.lit(0).cast("bigint").alias("micros")))
    instants = parts.select("hour", F.explode(changes).alias("c")).groupBy("hour", "c.instant").agg(
        *[F.sum(f"c.{name}").alias(name) for name in ("change", "started", "micros")]
    ).withColumn("minute", F.timestamp_diff("MINUTE", F.col("hour"), F.col("instant")))
    minutes = instants.groupBy("hour", "minute").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = minutes.select("hour", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("hour", "minute").orderBy("instant")
    swept = instants.withColumn("under_way", F.sum("change").over(within)).join(carried, ["hour", "minute"])
    return swept.groupBy("hour").agg(
        F.sum("started").alias("started"),
        F.max(F.col("under_way") + F.col("carried")).alias("peak_trips"),
        (F.sum("micros") / HOUR_MICROS).alias("avg_trips"))


TRIPS_UNDER_WAY_SQL = """
WITH rides AS (
  SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM trips
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOUR),
parts AS (
  SELECT pickup, dropoff, unnest(generate_series(
    date_trunc('hour', pickup), date_trunc('hour', dropoff - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour
  FROM rides),
changes AS (
  SELECT hour, greatest(pickup, hour) AS instant, 1 AS change FROM parts
  UNION ALL SELECT hour, least(dropoff, hour + INTERVAL 1 HOUR), -1 FROM parts),
swept AS (
  SELECT hour, sum(sum(change)) OVER (PARTITION BY hour ORDER BY instant) AS under_way
  FROM changes GROUP BY hour, instant)
SELECT hour, started, peak_trips, avg_trips
FROM (SELECT hour, count(*) FILTER (pickup >= hour) AS started,
             sum(date_diff('microsecond', greatest(pickup, hour), least(dropoff, hour + INTERVAL 1 HOUR)))
               / 3600000000.0 AS avg_trips FROM parts GROUP BY hour)
JOIN (SELECT hour, max(under_way)::BIGINT AS peak_trips FROM swept GROUP BY hour) USING (hour)
"""


def trips_under_way_by_hour_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return trips_under_way_by_hour(read_trips(spark, folder))
