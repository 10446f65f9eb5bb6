"""Forecasting hourly pickups per zone for the latest week from the weeks before it.

The expected count of an hour of the week is a mean over the weeks so far, recent ones counting
more. A quiet zone has few pickups in any one hour, so its mean is drawn towards what its overall
volume and the city's weekly rhythm suggest, as if that had been seen for some weeks, too.
Everything after the first aggregation is bounded by zones and hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.times import hour_start, period_label
from cabflow.sources.tables import read_trips

WEEK_HOURS = 168
#: Weight of a week against the one after it.
FADING = 0.9
#: For how many weeks of full weight the zone's volume and the city's rhythm count.
PRIOR_WEEKS = 4.0


def zone_demand_forecast(trips: DataFrame, fading: float = FADING, prior_weeks: float = PRIOR_WEEKS) -> DataFrame:
    """``actual`` and ``forecast`` pickups per zone and hour of the test week: the seven dates
    that end with the latest pickup date.

    Only trips picked up in the month of their file count, as stray times would shift the week.
    Zones without an earlier pickup have no rows. The forecast reads nothing of the test week
    but its dates.
    """
    hourly = trips.where(period_label("tpep_pickup_datetime") == F.col("file_month")).groupBy(
        "PULocationID", hour_start("tpep_pickup_datetime").alias("pickup_hour")).agg(F.count(F.lit(1)).alias("n"))
    span = hourly.agg(F.to_date(F.min("pickup_hour")).alias("first"),
                      F.date_sub(F.to_date(F.max("pickup_hour")), 6).alias("start")).first()
    if span.start is None:
        return hourly.select("PULocationID", "pickup_hour", F.col("n").alias("actual"), F.lit(0.0).alias("forecast"))
    start = F.lit(span.start).cast("timestamp_ntz")
    hours_ago = F.timestamp_diff("HOUR", F.col("pickup_hour"), start)
    weeks = max(1, -((span.first - span.start).days // 7))
    exposure = sum(fading ** week for week in range(weeks))
    past = hourly.where(F.col("pickup_hour") < start).select(
        "PULocationID", F.pmod(-hours_ago, F.lit(WEEK_HOURS)).alias("hour_of_week"),
        (F.col("n") * F.pow(F.lit(fading), F.floor((hours_ago - 1) / WEEK_HOURS))).alias("n"))
    zones = past.groupBy("PULocationID").agg((F.sum("n") / exposure).alias("per_week"))
    own = past.groupBy("PULocationID", "hour_of_week").agg(F.sum("n").alias("seen"))
    city = past.groupBy("hour_of_week").agg(F.sum("n").alias("city_seen"))
    total = past.agg(F.sum("n")).first()[0]
    grid = zones.withColumn("hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
    expected = F.col("per_week") * F.coalesce("city_seen", F.lit(0.0)) / F.lit(total)
    forecast = (F.coalesce("seen", F.lit(0.0)) + prior_weeks * expected) / (exposure + prior_weeks)
    pickup_hour = F.timestamp_add("HOUR", F.col("hour_of_week"), start)
    return grid.join(F.broadcast(city), "hour_of_week", "left").join(own, ["PULocationID", "hour_of_week"], "left") \
        .select("PULocationID", pickup_hour.alias("pickup_hour"), forecast.alias("forecast")) \
        .join(hourly, ["PULocationID", "pickup_hour"], "left") \
        .select("PULocationID", "pickup_hour", F.coalesce("n", F.lit(0)).alias("actual"), "forecast")


def zone_demand_forecast_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return zone_demand_forecast(read_trips(spark, folder))
