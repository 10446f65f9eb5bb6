"""A calendar day's hourly pickups against the usual ones for its weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.tables import read_trips


def day_against_usual(trips: DataFrame, month: int = 1, day: int = 15, year: int | None = None) -> DataFrame:
    """Pickups per hour of every date on the given month and day, in any year or only in
    ``year``, beside the mean of the other dates of that year, month and weekday.

    All 24 hours have a row. Without another such date, or without pickups on any in the hour,
    there is no change in percent. Trips are reduced to hours of the month in one shuffle.
    """
    pickup = F.col("tpep_pickup_datetime")
    wanted = F.month(pickup) == month
    if year is not None:
        wanted &= F.year(pickup) == year
    hourly = trips.where(wanted).groupBy(
        F.to_date(pickup).alias("pickup_date"), F.hour(pickup).alias("pickup_hour_of_day")
    ).agg(F.count(F.lit(1)).alias("trips"))
    like = {"year": F.year("pickup_date"), "weekday": F.weekday("pickup_date")}
    hourly = hourly.withColumns(like)
    dates = hourly.groupBy(*like).agg(F.count_distinct("pickup_date").alias("dates"))
    totals = hourly.groupBy(*like, "pickup_hour_of_day").agg(F.sum("trips").alias("total"))
    grid = hourly.where(F.dayofmonth("pickup_date") == day).select("pickup_date", *like).distinct().withColumn(
        "pickup_hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    own = F.coalesce("trips", F.lit(0))
    usual = F.when(F.col("dates") > 1, (F.coalesce("total", F.lit(0)) - own) / (F.col("dates") - 1))
    return (grid.join(hourly.drop(*like), ["pickup_date", "pickup_hour_of_day"], "left")
            .join(dates, [*like]).join(totals, [*like, "pickup_hour_of_day"], "left")
            .select("pickup_date", "pickup_hour_of_day", own.alias("trips"), usual.alias("usual_trips"))
            .withColumn("change_pct", F.when(F.col("usual_trips") > 0, 100 * (F.col("trips") - F.col("usual_trips"))
                                             / F.col("usual_trips"))))


DAY_AGAINST_USUAL_SQL = """
WITH h AS (
  SELECT tpep_pickup_datetime::DATE AS d, hour(tpep_pickup_datetime) AS h, count(*) AS n FROM trips
  WHERE month(tpep_pickup_datetime) = 1 GROUP BY ALL),
days AS (SELECT DISTINCT d FROM h),
grid AS (SELECT d, unnest(range(24)) AS h FROM days),
filled AS (SELECT d, h, coalesce(n, 0) AS n FROM grid LEFT JOIN h USING (d, h)),
compared AS (
  SELECT a.d, a.h, any_value(a.n) AS n, avg(b.n) AS usual
  FROM filled a LEFT JOIN filled b
    ON a.h = b.h AND a.d <> b.d AND year(a.d) = year(b.d) AND dayofweek(a.d) = dayofweek(b.d)
  WHERE day(a.d) = 15 GROUP BY a.d, a.h)
SELECT d AS pickup_date, h::INT AS pickup_hour_of_day, n AS trips, usual AS usual_trips,
  CASE WHEN usual > 0 THEN 100 * (n - usual) / usual END AS change_pct
FROM compared
"""


def day_against_usual_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return day_against_usual(read_trips(spark, folder))
