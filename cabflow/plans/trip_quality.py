"""Data-quality reports on delivered trips and the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.text import DEFAULT_NULL_TOKENS
from cabflow.functions.times import period_label
from cabflow.operators.dimension import bounded_broadcast, clean_zones
from cabflow.operators.duplicates import repeated_rows, row_copies
from cabflow.plans.reconciliation import row_digest
from cabflow.schemas import DELIVERED_TRIP_COLUMNS
from cabflow.sources.tables import read_trips, read_zones

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def trip_rule_flags() -> dict[str, F.Column]:
    """Per-row rule violations checked before a month is published."""
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    return {
        "negative_total": F.col("total_amount") < 0,
        "bad_duration": (dropoff <= pickup)
        | (dropoff > pickup + F.expr("INTERVAL 24 HOURS")),
        "zero_distance": F.col("trip_distance") == 0,
        "missing_riders": F.col("passenger_count").isNull(),
        "missing_dropoff": F.col("DOLocationID").isNull(),
        "late": period_label(PICKUP) != F.col("file_month"),
    }


def trip_quality_report(trips: DataFrame) -> DataFrame:
    """Rule violations per delivered month; a row counts under every rule it breaks.

    Rows are told apart by a 128-bit digest of all their columns, and the rules that a row
    breaks are bits of one number. So the one shuffle that duplicate detection needs, and the
    memory of its tasks, hold a few numbers per distinct row instead of all its columns.
    """
    flags = trip_rule_flags()
    broken = sum((F.when(flag, F.lit(1 << bit)).otherwise(F.lit(0)) for bit, flag in enumerate(flags.values())),
                 F.lit(0))
    distinct_rows = row_copies(trips.select(
        "file_month", *row_digest(DELIVERED_TRIP_COLUMNS), broken.alias("broken")))
    copies = F.col("copies")
    aggs = [F.sum(copies).alias("rows"), F.sum(copies - 1).alias("duplicate_rows")]
    for bit, name in enumerate(flags):
        aggs.append(F.sum(F.when(F.col("broken").bitwiseAND(F.lit(1 << bit)) != 0, copies).otherwise(0)).alias(name))
    return distinct_rows.groupBy("file_month").agg(*aggs)


TRIP_QUALITY_REPORT_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY VendorID, tpep_pickup_datetime,
             tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
             store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
             mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
             congestion_surcharge, airport_fee, file_month) AS copies FROM trips),
g AS (SELECT DISTINCT * FROM c)
SELECT file_month, sum(copies) AS rows, sum(copies - 1) AS duplicate_rows,
  coalesce(sum(copies) FILTER (WHERE total_amount < 0), 0) AS negative_total,
  coalesce(sum(copies) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime
     OR tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOURS), 0) AS bad_duration,
  coalesce(sum(copies) FILTER (WHERE trip_distance = 0), 0) AS zero_distance,
  coalesce(sum(copies) FILTER (WHERE passenger_count IS NULL), 0) AS missing_riders,
  coalesce(sum(copies) FILTER (WHERE DOLocationID IS NULL), 0) AS missing_dropoff,
  coalesce(sum(copies) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> file_month), 0)
    AS late
FROM g GROUP BY file_month
"""


def duplicate_trip_rows(trips: DataFrame) -> DataFrame:
    """Trip rows delivered more than once (all 20 columns equal), with their copies."""
    return repeated_rows(trips.select(*DELIVERED_TRIP_COLUMNS))


DUPLICATE_TRIP_ROWS_SQL = """
SELECT *, count(*) AS copies FROM trips GROUP BY ALL HAVING count(*) >= 2
"""


def late_trip_rows(trips: DataFrame) -> DataFrame:
    """Trips delivered in a file month other than their pickup month."""
    t = trips.select("file_month", PICKUP, period_label(PICKUP).alias("pickup_month"))
    return (t.where(F.col("pickup_month") != F.col("file_month"))
            .groupBy("file_month", "pickup_month")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(PICKUP).alias("earliest_pickup"),
                 F.max(PICKUP).alias("latest_pickup")))


LATE_TRIP_ROWS_SQL = """
SELECT file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows,
       min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> file_month GROUP BY 1, 2
"""


def unmatched_zone_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip sides whose location id is null or missing from zones, per side and id.

    Each trip yields its two sides in one scan; an anti-join against the broadcast
    zone ids keeps the unmatched ones (a null id never matches).
    """
    sides = trips.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("side"), F.col("PULocationID").alias("location_id")),
        F.struct(F.lit("dropoff").alias("side"), F.col("DOLocationID").alias("location_id")),
    )).alias("s")).select("s.*")
    known = bounded_broadcast(zones.select(F.col("LocationID").alias("location_id")))
    return (sides.join(known, "location_id", "left_anti")
            .groupBy("side", "location_id").agg(F.count(F.lit(1)).alias("trips")))


UNMATCHED_ZONE_TRIPS_SQL = """
SELECT 'pickup' AS side, PULocationID AS location_id, count(*) AS trips FROM trips
WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM zones) GROUP BY 1, 2
UNION ALL
SELECT 'dropoff', DOLocationID, count(*) FROM trips
WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM zones) GROUP BY 1, 2
"""


def zone_name_collisions(zones: DataFrame, tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """Zone names held by two or more location ids, with those ids ascending."""
    z = clean_zones(zones, tokens).where(F.col("Zone").isNotNull())
    return (z.groupBy("Zone")
            .agg(F.array_sort(F.collect_list("LocationID")).alias("location_ids"),
                 F.count(F.lit(1)).alias("n_ids"))
            .where(F.col("n_ids") >= 2))


ZONE_NAME_COLLISIONS_SQL = """
SELECT Zone, list(LocationID ORDER BY LocationID) AS location_ids, count(*) AS n_ids
FROM zones WHERE Zone NOT IN ('NA', 'N/A', '') GROUP BY Zone HAVING count(*) >= 2
"""


def zone_null_tokens(zones: DataFrame, tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """The zone lookup with exact null tokens in its text columns set to null."""
    return clean_zones(zones, tokens)


ZONE_NULL_TOKENS_SQL = """
SELECT LocationID,
       CASE WHEN Borough IN ('NA', 'N/A', '') THEN NULL ELSE Borough END AS Borough,
       CASE WHEN Zone IN ('NA', 'N/A', '') THEN NULL ELSE Zone END AS Zone,
       CASE WHEN service_zone IN ('NA', 'N/A', '') THEN NULL ELSE service_zone END AS service_zone
FROM zones
"""


def trip_quality_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return trip_quality_report(read_trips(spark, folder))


def duplicate_trip_rows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_trip_rows(read_trips(spark, folder))


def late_trip_rows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_trip_rows(read_trips(spark, folder))


def unmatched_zone_trips_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_zone_trips(read_trips(spark, folder), read_zones(spark, folder))


def zone_name_collisions_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return zone_name_collisions(read_zones(spark, folder))


def zone_null_tokens_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return zone_null_tokens(read_zones(spark, folder))
