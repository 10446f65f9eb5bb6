"""Trip-level reports: volume, demand, money, durations and rankings.

Design notes for large inputs:

* Every report aggregates before anything else, so the one shuffle carries
  partial aggregates (map-side combine), not trips. The busiest pickup zone
  holding a tenth of all trips costs one partial row per task.
* Window functions (rankings, rolling sums, percentiles) run only over the
  aggregated rows, which are bounded by zones x days or zones x zones.
* Joins to the zone dimension are guarded broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.money import to_cents
from cabflow.functions.times import (
    duration_hours,
    duration_minutes,
    duration_seconds,
    hour_start,
)
from cabflow.operators.dimension import (
    bounded_broadcast,
    clean_zones,
    join_both_sides,
    join_zone_side,
)
from cabflow.operators.ranking import top_n_per_group
from cabflow.sources.tables import read_trips, read_zones

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _count() -> F.Column:
    return F.count(F.lit(1))


def daily_trip_volume(trips: DataFrame) -> DataFrame:
    """Trips, riders, revenue and mean distance per wall-clock pickup date."""
    return (trips.groupBy(F.to_date(PICKUP).alias("pickup_date"))
            .agg(_count().alias("trips"),
                 F.coalesce(F.sum("passenger_count"), F.lit(0.0)).alias("passengers"),
                 F.sum("total_amount").alias("revenue"),
                 F.avg("trip_distance").alias("avg_distance")))


DAILY_TRIP_VOLUME_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       coalesce(sum(passenger_count), 0.0) AS passengers, sum(total_amount) AS revenue,
       avg(trip_distance) AS avg_distance
FROM trips GROUP BY 1
"""


def hourly_zone_demand(trips: DataFrame) -> DataFrame:
    """Pickups, riders and mean fare per pickup zone and clock hour."""
    return (trips.groupBy("PULocationID",
                          hour_start(PICKUP).alias("pickup_hour"))
            .agg(_count().alias("pickups"),
                 F.sum("passenger_count").alias("passengers"),
                 F.avg("fare_amount").alias("avg_fare")))


HOURLY_ZONE_DEMAND_SQL = """
SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
       count(*) AS pickups, sum(passenger_count) AS passengers, avg(fare_amount) AS avg_fare
FROM trips GROUP BY 1, 2
"""


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance between pickup and drop-off boroughs.

    Both zone sides are broadcast, so every trip is labelled where it is read
    (two hash lookups) and the partial aggregate of each task holds at most
    boroughs x boroughs rows; only those cross the single shuffle.
    """
    labelled = join_both_sides(trips.select("PULocationID", "DOLocationID", "total_amount",
                                            "trip_distance"),
                               clean_zones(zones), columns=("Borough",))
    return (labelled.groupBy("pickup_borough", "dropoff_borough")
            .agg(_count().alias("trips"), F.sum("total_amount").alias("revenue"),
                 F.avg("trip_distance").alias("avg_distance")))


BOROUGH_FLOWS_SQL = """
WITH z AS (SELECT LocationID,
                  CASE WHEN Borough IN ('NA', 'N/A', '') THEN NULL ELSE Borough END AS Borough
           FROM zones)
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, count(*) AS trips,
       sum(t.total_amount) AS revenue, avg(t.trip_distance) AS avg_distance
FROM trips t JOIN z pz ON t.PULocationID = pz.LocationID
JOIN z dz ON t.DOLocationID = dz.LocationID
GROUP BY 1, 2
"""


def tips_by_payment_type(trips: DataFrame) -> DataFrame:
    """Tipping per payment type: trips, tipped trips, mean tip and tip share of fares.

    The share is null where fares and voids cancel out, which whole cents tell exactly."""
    return (trips.groupBy("payment_type")
            .agg(_count().alias("trips"),
                 F.count(F.when(F.col("tip_amount") > 0, 1)).alias("tipped"),
                 F.avg("tip_amount").alias("avg_tip"),
                 F.sum("tip_amount").alias("_tips"), F.sum("fare_amount").alias("_fares"),
                 F.sum(to_cents("fare_amount")).alias("_fare_cents"))
            .select("payment_type", "trips", "tipped", "avg_tip",
                    F.when(F.col("_fare_cents") != 0, F.col("_tips") / F.col("_fares"))
                    .alias("tip_share")))


TIPS_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped,
       avg(tip_amount) AS avg_tip,
       CASE WHEN sum(round(fare_amount * 100)) <> 0 THEN sum(tip_amount) / sum(fare_amount) END AS tip_share
FROM trips GROUP BY 1
"""


def tip_rate_by_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean card tip rate per pickup zone, with the zone's names as stored."""
    card = trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    per_zone = (card.groupBy("PULocationID")
                .agg(_count().alias("card_trips"),
                     F.avg(F.col("tip_amount") / F.col("fare_amount")).alias("avg_tip_rate"),
                     F.count(F.when(F.col("tip_amount") == 0, 1)).alias("zero_tip_trips")))
    dim = bounded_broadcast(zones.select(F.col("LocationID").alias("PULocationID"),
                                         "Borough", "Zone"))
    return (per_zone.join(dim, "PULocationID", "left")
            .select("PULocationID", "Borough", "Zone", "card_trips", "avg_tip_rate",
                    "zero_tip_trips"))


TIP_RATE_BY_PICKUP_ZONE_SQL = """
SELECT t.PULocationID, z.Borough, z.Zone, count(*) AS card_trips,
       avg(t.tip_amount / t.fare_amount) AS avg_tip_rate,
       count(*) FILTER (WHERE t.tip_amount = 0) AS zero_tip_trips
FROM trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID
WHERE t.payment_type = 1 AND t.fare_amount > 0
GROUP BY t.PULocationID, z.Borough, z.Zone
"""


def route_stats_by_id(trips: DataFrame) -> DataFrame:
    """Volume, mean total, distance and minutes per (pickup id, drop-off id)."""
    return (trips.where(F.col("DOLocationID").isNotNull())
            .groupBy("PULocationID", "DOLocationID")
            .agg(_count().alias("trips"), F.avg("total_amount").alias("avg_total"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.avg(duration_minutes(PICKUP, DROPOFF)).alias("avg_minutes")))


ROUTE_STATS_BY_ID_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS trips, avg(total_amount) AS avg_total,
       avg(trip_distance) AS avg_distance,
       avg((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0)
         AS avg_minutes
FROM trips WHERE DOLocationID IS NOT NULL GROUP BY 1, 2
"""


def borough_hourly_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups, riders and revenue per pickup borough and clock hour.

    The zone dimension is broadcast, so each trip is labelled where it is read
    and each task's partial aggregate holds boroughs x hours rows, whatever the
    trip volume or how many trips one zone holds. Trips whose pickup id has no
    zone are left out (inner join); borough null tokens read as null.
    """
    labelled = join_zone_side(
        trips.select("PULocationID", hour_start(PICKUP).alias("pickup_hour"),
                     "passenger_count", "total_amount"),
        clean_zones(zones), "PULocationID", "pickup", ("Borough",))
    return (labelled.groupBy("pickup_borough", "pickup_hour")
            .agg(_count().alias("pickups"), F.sum("passenger_count").alias("passengers"),
                 F.sum("total_amount").alias("revenue")))


BOROUGH_HOURLY_DEMAND_SQL = """
WITH z AS (SELECT LocationID,
                  CASE WHEN Borough IN ('NA', 'N/A', '') THEN NULL ELSE Borough END AS Borough
           FROM zones)
SELECT z.Borough AS pickup_borough, date_trunc('hour', t.tpep_pickup_datetime) AS pickup_hour,
       count(*) AS pickups, sum(t.passenger_count) AS passengers,
       sum(t.total_amount) AS revenue
FROM trips t JOIN z ON t.PULocationID = z.LocationID
GROUP BY 1, 2
"""

# A trip counts for pricing when it moved, was charged and took time; longer
# than this many miles is taken as a meter error.
MAX_PLAUSIBLE_MILES = 100.0


def fare_per_mile_by_route(trips: DataFrame, max_miles: float = MAX_PLAUSIBLE_MILES) -> DataFrame:
    """Metered fare per mile for each (pickup id, drop-off id) route.

    Only plausible trips count: a known drop-off id, distance above 0 and at
    most ``max_miles``, a positive fare, and a drop-off after the pickup.
    ``fare_per_mile`` is total fare over total miles, so long trips weigh by
    their distance; ``avg_trip_fare_per_mile`` is the plain mean of per-trip
    rates, which short, expensive hops pull up. Comparing the two flags routes
    priced out of line.
    """
    plausible = (F.col("DOLocationID").isNotNull()
                 & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= F.lit(max_miles))
                 & (F.col("fare_amount") > 0) & (F.col(DROPOFF) > F.col(PICKUP)))
    return (trips.where(plausible)
            .groupBy("PULocationID", "DOLocationID")
            .agg(_count().alias("trips"), F.sum("fare_amount").alias("fare"),
                 F.sum("trip_distance").alias("miles"),
                 F.avg(F.col("fare_amount") / F.col("trip_distance"))
                 .alias("avg_trip_fare_per_mile"))
            .select("PULocationID", "DOLocationID", "trips", "fare", "miles",
                    (F.col("fare") / F.col("miles")).alias("fare_per_mile"),
                    "avg_trip_fare_per_mile"))


FARE_PER_MILE_BY_ROUTE_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS trips, sum(fare_amount) AS fare,
       sum(trip_distance) AS miles, sum(fare_amount) / sum(trip_distance) AS fare_per_mile,
       avg(fare_amount / trip_distance) AS avg_trip_fare_per_mile
FROM trips
WHERE DOLocationID IS NOT NULL AND trip_distance > 0 AND trip_distance <= 100
  AND fare_amount > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
GROUP BY 1, 2
"""


def duration_by_hour(trips: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th percentile and maximum trip duration per
    pickup hour of day.

    Durations are first counted per (hour, whole second) - a histogram whose size
    is bounded by distinct durations, not trips - and the percentiles are read off
    its running counts. No group's raw values are ever collected in one place.
    """
    d = (trips.select(F.hour(PICKUP).alias("pickup_hour_of_day"),
                      duration_seconds(PICKUP, DROPOFF).alias("seconds"))
         .where(F.col("seconds") >= 0))
    hist = d.groupBy("pickup_hour_of_day", "seconds").agg(_count().alias("n"))
    by_hour = Window.partitionBy("pickup_hour_of_day")
    running = by_hour.orderBy("seconds").rowsBetween(Window.unboundedPreceding,
                                                     Window.currentRow)
    hist = (hist.withColumn("cum", F.sum("n").over(running))
            .withColumn("total", F.sum("n").over(by_hour)))

    def nearest_rank(q: float) -> F.Column:
        return F.min(F.when(F.col("cum") >= F.ceil(F.col("total") * F.lit(q)),
                            F.col("seconds")))

    return (hist.groupBy("pickup_hour_of_day")
            .agg(F.sum("n").alias("trips"),
                 nearest_rank(0.5).cast("bigint").alias("p50_seconds"),
                 nearest_rank(0.9).cast("bigint").alias("p90_seconds"),
                 F.max("seconds").cast("bigint").alias("max_seconds"))
            .select(F.col("pickup_hour_of_day").cast("int"), "trips", "p50_seconds",
                    "p90_seconds", "max_seconds"))


DURATION_BY_HOUR_SQL = """
WITH d AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS h,
         CAST(trunc((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime))
                    / 1000000.0) AS BIGINT) AS s
  FROM trips),
r AS (
  SELECT h, s, row_number() OVER (PARTITION BY h ORDER BY s) AS rn,
         count(*) OVER (PARTITION BY h) AS n
  FROM d WHERE s >= 0)
SELECT h AS pickup_hour_of_day, max(n) AS trips,
       min(s) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_seconds,
       min(s) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_seconds,
       max(s) AS max_seconds
FROM r GROUP BY h
"""


def speed_by_hour(trips: DataFrame) -> DataFrame:
    """Total distance over total hours per pickup hour of day, for plausible trips."""
    ok = trips.where((F.col(DROPOFF) > F.col(PICKUP)) & (F.col("trip_distance") > 0)
                     & (F.col("trip_distance") <= 100))
    return (ok.groupBy(F.hour(PICKUP).cast("int").alias("pickup_hour_of_day"))
            .agg(_count().alias("trips"),
                 (F.sum("trip_distance") / F.sum(duration_hours(PICKUP, DROPOFF)))
                 .alias("avg_mph")))


SPEED_BY_HOUR_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour_of_day, count(*) AS trips,
       sum(trip_distance)
         / sum((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600000000.0)
         AS avg_mph
FROM trips
WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance > 0
  AND trip_distance <= 100
GROUP BY 1
"""


def monthly_vendor_revenue(trips: DataFrame) -> DataFrame:
    """Trips and money per delivered file month and vendor; voids count as negatives."""
    return (trips.groupBy("file_month", "VendorID")
            .agg(_count().alias("trips"), F.sum("fare_amount").alias("fares"),
                 F.sum("tip_amount").alias("tips"), F.sum("tolls_amount").alias("tolls"),
                 F.sum("total_amount").alias("revenue"),
                 F.count(F.when(F.col("total_amount") < 0, 1)).alias("voided")))


MONTHLY_VENDOR_REVENUE_SQL = """
SELECT file_month, VendorID, count(*) AS trips, sum(fare_amount) AS fares,
       sum(tip_amount) AS tips, sum(tolls_amount) AS tolls, sum(total_amount) AS revenue,
       count(*) FILTER (WHERE total_amount < 0) AS voided
FROM trips GROUP BY 1, 2
"""


def airport_pickups_daily(trips: DataFrame, zones: DataFrame,
                          service_zone: str = "Airports") -> DataFrame:
    """Daily pickups, airport fees and mean total at airport pickup zones."""
    airports = bounded_broadcast(
        zones.where(F.col("service_zone") == F.lit(service_zone))
        .select(F.col("LocationID").alias("PULocationID")))
    return (trips.join(airports, "PULocationID", "left_semi")
            .groupBy("PULocationID", F.to_date(PICKUP).alias("pickup_date"))
            .agg(_count().alias("pickups"),
                 F.coalesce(F.sum("airport_fee"), F.lit(0.0)).alias("airport_fees"),
                 F.avg("total_amount").alias("avg_total")))


AIRPORT_PICKUPS_DAILY_SQL = """
SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS pickups,
       coalesce(sum(airport_fee), 0.0) AS airport_fees, avg(total_amount) AS avg_total
FROM trips
WHERE PULocationID IN (SELECT LocationID FROM zones WHERE service_zone = 'Airports')
GROUP BY 1, 2
"""


def zone_net_flow_daily(trips: DataFrame) -> DataFrame:
    """Pickups against drop-offs per zone and day.

    One scan: each trip yields its pickup event and, when the drop-off id is
    known, its drop-off event; both are counted in one aggregation.
    """
    events = trips.select(F.explode(F.array(
        F.struct(F.col("PULocationID").alias("location_id"),
                 F.to_date(PICKUP).alias("day"),
                 F.lit(1).alias("p"), F.lit(0).alias("d")),
        F.struct(F.col("DOLocationID").alias("location_id"),
                 F.to_date(DROPOFF).alias("day"),
                 F.lit(0).alias("p"),
                 F.when(F.col("DOLocationID").isNotNull(), 1).otherwise(0).alias("d")),
    )).alias("e")).select("e.*")
    events = events.where(F.col("location_id").isNotNull())
    return (events.groupBy("location_id", "day")
            .agg(F.sum("p").cast("bigint").alias("pickups"),
                 F.sum("d").cast("bigint").alias("dropoffs"))
            .withColumn("net_flow", F.col("dropoffs") - F.col("pickups")))


ZONE_NET_FLOW_DAILY_SQL = """
WITH p AS (SELECT PULocationID AS location_id, CAST(tpep_pickup_datetime AS DATE) AS day,
                  count(*) AS n FROM trips GROUP BY 1, 2),
d AS (SELECT DOLocationID AS location_id, CAST(tpep_dropoff_datetime AS DATE) AS day,
             count(*) AS n FROM trips WHERE DOLocationID IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(p.location_id, d.location_id) AS location_id, coalesce(p.day, d.day) AS day,
       coalesce(p.n, 0) AS pickups, coalesce(d.n, 0) AS dropoffs,
       coalesce(d.n, 0) - coalesce(p.n, 0) AS net_flow
FROM p FULL OUTER JOIN d ON p.location_id = d.location_id AND p.day = d.day
"""


def revenue_by_rate_code(trips: DataFrame) -> DataFrame:
    """Trips, mean fare, mean distance and revenue per rate code (null is a group)."""
    return (trips.groupBy("RatecodeID")
            .agg(_count().alias("trips"), F.avg("fare_amount").alias("avg_fare"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.sum("total_amount").alias("revenue")))


REVENUE_BY_RATE_CODE_SQL = """
SELECT RatecodeID, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, sum(total_amount) AS revenue
FROM trips GROUP BY 1
"""


def zone_rank_by_month(trips: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` pickup zones by trips in each delivered month."""
    counts = trips.groupBy("file_month", "PULocationID").agg(_count().alias("trips"))
    ranked = top_n_per_group(counts, ["file_month"],
                             [F.desc("trips"), F.asc("PULocationID")], top)
    return ranked.select("file_month", "rank", "PULocationID", "trips")


ZONE_RANK_BY_MONTH_SQL = """
SELECT file_month, rank, PULocationID, trips FROM (
  SELECT file_month, PULocationID, count(*) AS trips,
         CAST(row_number() OVER (PARTITION BY file_month
                                 ORDER BY count(*) DESC, PULocationID) AS INTEGER) AS rank
  FROM trips GROUP BY 1, 2)
WHERE rank <= 10
"""


def top_destinations_by_zone(trips: DataFrame, top: int = 3) -> DataFrame:
    """Each pickup zone's ``top`` drop-off zones with their share of its trips."""
    counts = (trips.where(F.col("DOLocationID").isNotNull())
              .groupBy("PULocationID", "DOLocationID").agg(_count().alias("trips")))
    counts = counts.withColumn(
        "share", F.col("trips") / F.sum("trips").over(Window.partitionBy("PULocationID")))
    ranked = top_n_per_group(counts, ["PULocationID"],
                             [F.desc("trips"), F.asc("DOLocationID")], top)
    return ranked.select("PULocationID", "rank", "DOLocationID", "trips", "share")


TOP_DESTINATIONS_BY_ZONE_SQL = """
SELECT PULocationID, rank, DOLocationID, trips, share FROM (
  SELECT PULocationID, DOLocationID, count(*) AS trips,
         count(*) / sum(count(*)) OVER (PARTITION BY PULocationID) AS share,
         CAST(row_number() OVER (PARTITION BY PULocationID
                                 ORDER BY count(*) DESC, DOLocationID) AS INTEGER) AS rank
  FROM trips WHERE DOLocationID IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 3
"""


def month_over_month_volume(trips: DataFrame) -> DataFrame:
    """Trips per delivered month and the change from the previous month present.

    The window runs over one row per month, so its single partition stays tiny.
    """
    monthly = trips.groupBy("file_month").agg(_count().alias("trips"))
    prev = F.lag("trips").over(Window.orderBy("file_month"))
    return (monthly.withColumn("prev_trips", prev)
            .withColumn("change_pct",
                        F.lit(100.0) * (F.col("trips") - F.col("prev_trips"))
                        / F.col("prev_trips")))


MONTH_OVER_MONTH_VOLUME_SQL = """
SELECT file_month, trips, prev_trips, 100.0 * (trips - prev_trips) / prev_trips AS change_pct
FROM (SELECT file_month, count(*) AS trips,
             lag(count(*)) OVER (ORDER BY file_month) AS prev_trips
      FROM trips GROUP BY 1)
"""


def rolling_7day_zone_trips(trips: DataFrame, days: int = 7) -> DataFrame:
    """Daily pickups per zone with a trailing ``days``-calendar-day total."""
    daily = (trips.groupBy("PULocationID", F.to_date(PICKUP).alias("pickup_date"))
             .agg(_count().alias("trips")))
    trailing = (Window.partitionBy("PULocationID")
                .orderBy(F.unix_date("pickup_date"))
                .rangeBetween(-(days - 1), 0))
    return daily.withColumn("trips_7d", F.sum("trips").over(trailing))


ROLLING_7DAY_ZONE_TRIPS_SQL = """
SELECT PULocationID, pickup_date, trips,
       sum(trips) OVER (PARTITION BY PULocationID ORDER BY pickup_date
                        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS trips_7d
FROM (SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
             count(*) AS trips
      FROM trips GROUP BY 1, 2)
"""


def passenger_count_mix(trips: DataFrame) -> DataFrame:
    """Share of all trips per passenger count; null counts form one group."""
    counts = trips.groupBy("passenger_count").agg(_count().alias("trips"))
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


PASSENGER_COUNT_MIX_SQL = """
SELECT passenger_count, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM trips GROUP BY 1
"""


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Trips, mean total and mean minutes per pickup day of week and clock hour,
    the weekly demand pattern (days numbered 1 = Monday to 7 = Sunday).

    A small grid (7 x 24 groups), so every task's partial aggregate is tiny.
    """
    return (trips.groupBy((F.weekday(F.to_date(PICKUP)) + 1).cast("int").alias("pickup_weekday"),
                          F.hour(PICKUP).cast("int").alias("pickup_hour_of_day"))
            .agg(_count().alias("trips"), F.avg("total_amount").alias("avg_total"),
                 F.avg(duration_minutes(PICKUP, DROPOFF)).alias("avg_minutes")))


WEEKDAY_HOUR_DEMAND_SQL = """
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS pickup_weekday,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour_of_day,
       count(*) AS trips, avg(total_amount) AS avg_total,
       avg((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0)
         AS avg_minutes
FROM trips GROUP BY 1, 2
"""


def payment_mix_by_month(trips: DataFrame) -> DataFrame:
    """Trips, their share of the month and revenue per payment type in each
    delivered month, to follow the move between cash and card."""
    counts = (trips.groupBy("file_month", "payment_type")
              .agg(_count().alias("trips"), F.sum("total_amount").alias("revenue")))
    month = Window.partitionBy("file_month")
    return counts.select("file_month", "payment_type", "trips",
                         (F.col("trips") / F.sum("trips").over(month)).alias("share"), "revenue")


PAYMENT_MIX_BY_MONTH_SQL = """
SELECT file_month, payment_type, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share,
       sum(total_amount) AS revenue
FROM trips GROUP BY 1, 2
"""


def daily_trip_volume_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return daily_trip_volume(read_trips(spark, folder))


def hourly_zone_demand_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_zone_demand(read_trips(spark, folder))


def borough_flows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return borough_flows(read_trips(spark, folder), read_zones(spark, folder))


def tips_by_payment_type_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return tips_by_payment_type(read_trips(spark, folder))


def tip_rate_by_pickup_zone_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return tip_rate_by_pickup_zone(read_trips(spark, folder), read_zones(spark, folder))


def route_stats_by_id_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return route_stats_by_id(read_trips(spark, folder))


def duration_by_hour_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return duration_by_hour(read_trips(spark, folder))


def speed_by_hour_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return speed_by_hour(read_trips(spark, folder))


def monthly_vendor_revenue_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_vendor_revenue(read_trips(spark, folder))


def airport_pickups_daily_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return airport_pickups_daily(read_trips(spark, folder), read_zones(spark, folder))


def zone_net_flow_daily_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return zone_net_flow_daily(read_trips(spark, folder))


def revenue_by_rate_code_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return revenue_by_rate_code(read_trips(spark, folder))


def zone_rank_by_month_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return zone_rank_by_month(read_trips(spark, folder))


def top_destinations_by_zone_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_destinations_by_zone(read_trips(spark, folder))


def month_over_month_volume_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return month_over_month_volume(read_trips(spark, folder))


def rolling_7day_zone_trips_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_7day_zone_trips(read_trips(spark, folder))


def passenger_count_mix_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return passenger_count_mix(read_trips(spark, folder))


def borough_hourly_demand_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return borough_hourly_demand(read_trips(spark, folder), read_zones(spark, folder))


def fare_per_mile_by_route_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return fare_per_mile_by_route(read_trips(spark, folder))


def weekday_hour_demand_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_hour_demand(read_trips(spark, folder))


def payment_mix_by_month_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return payment_mix_by_month(read_trips(spark, folder))
