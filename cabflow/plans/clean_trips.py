"""The analysis-ready trip table: every trip once, impossible trips set aside, zones attached."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.dimension import clean_zones, join_zone_side
from cabflow.plans.trips_under_way import plausible_duration
from cabflow.schemas import TRIP_COLUMNS
from cabflow.session import fresh_dir
from cabflow.sources.tables import read_trips, read_zones

KEPT = "kept"
NAMES = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]


@dataclass
class CleanTrips:
    """Where the table was written, and how many delivered rows its parts stand for."""

    path: str
    rows_kept: int
    rows_set_aside: int


def clean_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every distinct trip with its ``outcome``: ``kept``, or why it is impossible.

    Rows equal in all trip columns are one trip, also when different months delivered them; it
    has the first ``file_month`` and its number of ``copies``. ``negative_total`` goes before
    ``bad_duration`` (not above zero, or over a day). Zone names are null where the lookup has a
    null token or lacks the id; no trip is lost for want of a zone.
    """
    distinct = trips.groupBy(*TRIP_COLUMNS).agg(
        F.min("file_month").alias("file_month"), F.count(F.lit(1)).alias("copies"))
    outcome = F.when(F.col("total_amount") < 0, "negative_total").when(
        plausible_duration(), KEPT).otherwise("bad_duration")
    named = distinct.withColumn("outcome", outcome)
    lookup = clean_zones(zones)
    for column, side in (("PULocationID", "pickup"), ("DOLocationID", "dropoff")):
        named = join_zone_side(named, lookup, column, side, how="left")
    return named.select(*TRIP_COLUMNS, "file_month", "copies", *NAMES, "outcome")


def write_clean_trips(trips: DataFrame, zones: DataFrame, path: str) -> CleanTrips:
    """Write :func:`clean_trips` in one pass, partitioned by ``outcome``.

    Raises an error if the copies of all written trips do not add up to the delivered rows.
    """
    delivered, written = Observation("delivered"), Observation("written")
    copies, is_kept = F.col("copies"), F.col("outcome") == KEPT
    result = clean_trips(trips.observe(delivered, F.count(F.lit(1)).alias("rows")), zones).observe(
        written, F.sum(F.when(is_kept, copies)).alias("kept"), F.sum(F.when(~is_kept, copies)).alias("aside"))
    result.write.partitionBy("outcome").parquet(path)
    kept, aside = written.get["kept"] or 0, written.get["aside"] or 0
    if kept + aside != delivered.get["rows"]:
        raise RuntimeError(f"{delivered.get['rows']} trips delivered, but {kept} kept and {aside} set aside")
    return CleanTrips(path, kept, aside)


CLEAN_TRIP_TABLE_SQL = f"""
SELECT {', '.join(f't.{name}' for name in TRIP_COLUMNS)}, file_month, copies,
       p.Borough AS pickup_borough, p.Zone AS pickup_zone, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone
FROM (SELECT {', '.join(TRIP_COLUMNS)}, min(file_month) AS file_month, count(*) AS copies
      FROM trips GROUP BY {', '.join(TRIP_COLUMNS)}) t
LEFT JOIN (SELECT LocationID, CASE WHEN Borough NOT IN ('NA', 'N/A', '') THEN Borough END AS Borough,
                  CASE WHEN Zone NOT IN ('NA', 'N/A', '') THEN Zone END AS Zone FROM zones) p
  ON PULocationID = p.LocationID
LEFT JOIN (SELECT LocationID, CASE WHEN Borough NOT IN ('NA', 'N/A', '') THEN Borough END AS Borough,
                  CASE WHEN Zone NOT IN ('NA', 'N/A', '') THEN Zone END AS Zone FROM zones) d
  ON DOLocationID = d.LocationID
WHERE (total_amount >= 0 OR total_amount IS NULL) AND tpep_dropoff_datetime > tpep_pickup_datetime
  AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOUR
"""


def clean_trip_table_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The kept trips, read back from the written table."""
    trips, zones = read_trips(spark, folder), read_zones(spark, folder)
    path = fresh_dir(spark, "clean-trips")
    # Typed by the query: a table without kept trips has no folder to read a schema from.
    schema = clean_trips(trips, zones).schema
    write_clean_trips(trips, zones, path)
    return spark.read.schema(schema).parquet(path).where(F.col("outcome") == KEPT).drop("outcome")
