"""Estimates and samples over trips.

* Distinct routes per day use HyperLogLog++ (``approx_count_distinct``): one
  fixed-size sketch per day, merged across tasks, never the set of routes.
* Fare quantiles use Spark's mergeable quantile summaries (``percentile_approx``)
  with a rank error of 1/accuracy.
* The most travelled routes are counted exactly: the key space is zone pairs,
  bounded by the zone count squared, so a partial count per task is already small
  and exact counts satisfy any estimate bound.
* The sample is a per-row Bernoulli draw from a seeded hash of each row's
  stored position.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.operators.dimension import bounded_broadcast
from cabflow.sources.tables import read_trips, read_zones

PICKUP = "tpep_pickup_datetime"


def approx_distinct_routes_daily(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and estimated distinct (pickup, drop-off) id pairs per pickup date."""
    routed = trips.where(F.col("DOLocationID").isNotNull())
    return (routed.groupBy(F.to_date(PICKUP).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd)
                 .cast("bigint").alias("routes_estimate")))


def approx_fare_quantiles_by_borough(trips: DataFrame, zones: DataFrame,
                                     accuracy: int = 10_000) -> DataFrame:
    """Trips and approximate median and 90th-percentile fare per pickup borough."""
    dim = bounded_broadcast(zones.select(F.col("LocationID").alias("PULocationID"), "Borough"))
    joined = trips.select("PULocationID", "fare_amount").join(dim, "PULocationID", "inner")
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (joined.groupBy("Borough")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("Borough", "trips", F.col("q")[0].alias("p50_fare"),
                    F.col("q")[1].alias("p90_fare")))


def approx_top_routes(trips: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most travelled (pickup, drop-off) id pairs with their trip counts."""
    counts = (trips.where(F.col("DOLocationID").isNotNull())
              .groupBy("PULocationID", "DOLocationID")
              .agg(F.count(F.lit(1)).alias("est_trips")))
    order = [F.desc("est_trips"), F.asc("PULocationID"), F.asc("DOLocationID")]
    # Sort plus limit plans as a per-task top-k followed by a final merge.
    best = counts.orderBy(*order).limit(top)
    return (best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "PULocationID", "DOLocationID", "est_trips"))


APPROX_TOP_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY est_trips DESC, PULocationID, DOLocationID) AS INTEGER)
         AS rank, PULocationID, DOLocationID, est_trips
FROM (SELECT PULocationID, DOLocationID, count(*) AS est_trips FROM trips
      WHERE DOLocationID IS NOT NULL GROUP BY 1, 2)
ORDER BY est_trips DESC, PULocationID, DOLocationID LIMIT 20
"""


def _row_position(df: DataFrame) -> list[Column] | None:
    """Columns that identify each stored row wherever the files are split: the
    path of the file and the row's position in it. None when ``df`` is not a file scan."""
    try:
        df.select("_metadata.file_path", "_metadata.row_index").schema
    except AnalysisException:
        return None
    return [F.col("_metadata.file_path"), F.col("_metadata.row_index")]


def stratified_trip_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each trip kept independently with probability ``fraction``.

    Over stored files the draw is a 64-bit hash of the seed, the file's path and the
    row's position in that file, mapped to [0, 1): no shuffle, and the same seed
    over the same files gives the same sample however the files are split into
    tasks (Spark's ``sample`` seeds each task, so its result follows the split).
    Copies of a row sit at other positions and are drawn on their own.
    Independent draws keep every delivered month's share near ``fraction``.
    Frames that are not file scans fall back to ``sample``.
    """
    position = _row_position(trips)
    if position is None:
        return trips.sample(withReplacement=False, fraction=fraction, seed=seed)
    draw = F.xxhash64(F.lit(seed), *position)
    # The low 53 bits of the hash as a uniform double in [0, 1).
    uniform = (draw.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53)))
    return trips.where(uniform < F.lit(fraction))


def approx_distinct_routes_daily_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_routes_daily(read_trips(spark, folder))


def approx_fare_quantiles_by_borough_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_fare_quantiles_by_borough(read_trips(spark, folder), read_zones(spark, folder))


def approx_top_routes_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_routes(read_trips(spark, folder))


def stratified_trip_sample_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_trip_sample(read_trips(spark, folder))
