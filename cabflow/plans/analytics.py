"""The four trip questions, the exploration steps and the zone joins.

Every query is a lazy DataFrame plan: filters and column pruning reach the
Parquet scan, the zone dimension is broadcast, and aggregations combine
map-side before their single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.money import mean_cents_to_dollars, to_cents
from cabflow.functions.text import DEFAULT_NULL_TOKENS, or_unknown, route_label
from cabflow.functions.times import on_month_day
from cabflow.operators.dimension import (
    bounded_broadcast,
    clean_zones,
    join_both_sides,
    join_zone_side,
)
from cabflow.schemas import DELIVERED_TRIP_COLUMNS
from cabflow.sources.tables import read_trips, read_zones

# Zones as the SQL answers below see them: null tokens already applied.
CLEAN_ZONES_SQL = """
SELECT LocationID,
       CASE WHEN Borough IN ('NA', 'N/A', '') THEN NULL ELSE Borough END AS Borough,
       CASE WHEN Zone IN ('NA', 'N/A', '') THEN NULL ELSE Zone END AS Zone,
       CASE WHEN service_zone IN ('NA', 'N/A', '') THEN NULL ELSE service_zone END AS service_zone
FROM zones
"""


def trips_on_day(trips: DataFrame, month: int = 1, day: int = 15) -> DataFrame:
    """Number of trips picked up on ``month``/``day`` of any year; always one row."""
    return (trips.where(on_month_day("tpep_pickup_datetime", month, day))
            .agg(F.count(F.lit(1)).alias("count")))


TRIPS_ON_DAY_SQL = """
SELECT count(*) AS count FROM trips
WHERE month(tpep_pickup_datetime) = 1 AND day(tpep_pickup_datetime) = 15
"""


def max_tip_by_day(trips: DataFrame) -> DataFrame:
    """Largest tip per wall-clock pickup date, largest first (null maxima first)."""
    return (trips.groupBy(F.to_date("tpep_pickup_datetime").alias("date"))
            .agg(F.max("tip_amount").alias("maxtip"))
            .orderBy(F.desc_nulls_first("maxtip"), F.asc("date")))


MAX_TIP_BY_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, max(tip_amount) AS maxtip
FROM trips GROUP BY 1 ORDER BY maxtip DESC NULLS FIRST, date
"""


def top_destinations(trips: DataFrame, zones: DataFrame, pickup_zone: str = "Central Park",
                     month: int = 1, day: int = 14,
                     tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """Drop-off zone names ranked by trips from ``pickup_zone`` on ``month``/``day``.

    Groups by drop-off *name* (ids sharing a name merge); the missing name is
    labelled ``Unknown`` after grouping.
    """
    z = clean_zones(zones, tokens)
    picked = (trips.select("tpep_pickup_datetime", "PULocationID", "DOLocationID")
              .where(on_month_day("tpep_pickup_datetime", month, day)))
    # Only zones with the requested name take part on the pickup side, so the
    # pickup join is a broadcast filter. A name that is not a null token reads the
    # same before and after cleaning, so the test reaches the zone scan.
    if pickup_zone in tuple(tokens):
        origin = z.where(F.col("Zone") == F.lit(pickup_zone))
    else:
        origin = clean_zones(zones.where(F.col("Zone") == F.lit(pickup_zone)), tokens)
    joined = join_zone_side(picked, origin, "PULocationID", "pickup", ("Zone",))
    joined = join_zone_side(joined, z, "DOLocationID", "dropoff", ("Zone",))
    return (joined.groupBy("dropoff_zone")
            .agg(F.count(F.lit(1)).alias("DropOffCount"))
            .select(or_unknown("dropoff_zone").alias("DropOffZone"), "DropOffCount")
            .orderBy(F.desc("DropOffCount"), F.asc("DropOffZone")))


TOP_DESTINATIONS_SQL = f"""
WITH z AS ({CLEAN_ZONES_SQL})
SELECT coalesce(dz.Zone, 'Unknown') AS "DropOffZone", count(*) AS "DropOffCount"
FROM trips t
JOIN z pz ON t.PULocationID = pz.LocationID
JOIN z dz ON t.DOLocationID = dz.LocationID
WHERE month(t.tpep_pickup_datetime) = 1 AND day(t.tpep_pickup_datetime) = 14
  AND pz.Zone = 'Central Park'
GROUP BY dz.Zone
ORDER BY "DropOffCount" DESC, "DropOffZone"
"""


def costliest_routes(trips: DataFrame, zones: DataFrame,
                     tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """Average total per zone-name route ``pickup/drop-off``, highest first.

    Routes group by the joined label, so different id pairs with the same label
    merge. The mean is taken over whole cents and rounded half away from zero.
    """
    z = clean_zones(zones, tokens)
    joined = join_both_sides(trips.select("PULocationID", "DOLocationID", "total_amount"),
                             z, columns=("Zone",))
    return (joined.groupBy(route_label("pickup_zone", "dropoff_zone").alias("pickupdropoff"))
            .agg(F.sum(to_cents("total_amount")).alias("cents"),
                 F.count("total_amount").alias("n"))
            .select("pickupdropoff",
                    mean_cents_to_dollars(F.col("cents"), F.col("n")).alias("AverageCost"))
            .orderBy(F.desc_nulls_first("AverageCost"), F.asc("pickupdropoff")))


COSTLIEST_ROUTES_SQL = f"""
WITH z AS ({CLEAN_ZONES_SQL}),
g AS (
  SELECT coalesce(pz.Zone, 'Unknown') || '/' || coalesce(dz.Zone, 'Unknown') AS pickupdropoff,
         sum(CAST(round(t.total_amount * 100) AS BIGINT)) AS s, count(t.total_amount) AS n
  FROM trips t
  JOIN z pz ON t.PULocationID = pz.LocationID
  JOIN z dz ON t.DOLocationID = dz.LocationID
  GROUP BY 1)
SELECT pickupdropoff,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DOUBLE) / 100 END
         AS "AverageCost"
FROM g ORDER BY "AverageCost" DESC NULLS FIRST, pickupdropoff
"""


def join_dropoff_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each trip's drop-off id with the zone's Borough and Zone as stored, and its fares."""
    dim = bounded_broadcast(zones.select(F.col("LocationID").alias("DOLocationID"),
                                         "Borough", "Zone"))
    return (trips.select("DOLocationID", "fare_amount", "total_amount")
            .join(dim, "DOLocationID", "inner")
            .select("DOLocationID", "Borough", "Zone", "fare_amount", "total_amount"))


JOIN_DROPOFF_ZONE_SQL = """
SELECT t.DOLocationID, z.Borough, z.Zone, t.fare_amount, t.total_amount
FROM trips t JOIN zones z ON t.DOLocationID = z.LocationID
"""


def join_both_zones(trips: DataFrame, zones: DataFrame,
                    tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """Every trip with both ids matched, plus pickup/drop-off borough and zone names."""
    z = clean_zones(zones, tokens)
    out = join_both_sides(trips, z, columns=("Borough", "Zone"))
    return out.select(*DELIVERED_TRIP_COLUMNS, "pickup_borough", "pickup_zone",
                      "dropoff_borough", "dropoff_zone")


JOIN_BOTH_ZONES_SQL = f"""
WITH z AS ({CLEAN_ZONES_SQL})
SELECT t.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM trips t
JOIN z pz ON t.PULocationID = pz.LocationID
JOIN z dz ON t.DOLocationID = dz.LocationID
"""


def explore_trips_sql(spark: SparkSession, trips: DataFrame, view: str = "trips",
                      limit: int = 10) -> DataFrame:
    """Register trips as a temporary view and take a first look with SQL."""
    trips.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} LIMIT {int(limit)}")


def describe_table(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Column position, name and Spark SQL type of a table, in stored order.

    Reads only the schema, never rows.
    """
    rows = [(i, name, dtype) for i, (name, dtype) in enumerate(table.dtypes)]
    return spark.createDataFrame(rows, "position int, col_name string, data_type string")


def zone_join_input(spark: SparkSession, folder: str):
    return read_trips(spark, folder), read_zones(spark, folder)


def trips_on_day_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return trips_on_day(read_trips(spark, folder))


def max_tip_by_day_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return max_tip_by_day(read_trips(spark, folder))


def top_destinations_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_destinations(*zone_join_input(spark, folder))


def costliest_routes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return costliest_routes(*zone_join_input(spark, folder))


def join_dropoff_zone_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return join_dropoff_zone(*zone_join_input(spark, folder))


def join_both_zones_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return join_both_zones(*zone_join_input(spark, folder))


def explore_trips_sql_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return explore_trips_sql(spark, read_trips(spark, folder))


def describe_table_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return describe_table(spark, read_trips(spark, folder))
