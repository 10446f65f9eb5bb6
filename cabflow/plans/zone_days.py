"""A daily summary per pickup zone, kept up to date as monthly files arrive.

Each delivery adds one folder and changes nothing written before:

    <table>/delivery=<number>/file_month=<month>/kind=parts/pickup_month=<month>
    <table>/delivery=<number>/file_month=<month>/kind=days/pickup_month=<month>

``parts`` holds what the delivered trips add up to per day and pair of zones. Parts can be added
up across months, so a late trip meets the other trips of its day without any raw trip being
read again. ``days`` holds the summary of the days that the delivery touched: those it has trips
of and those that the earlier delivery of the same month had. Of each day, the latest delivery
counts. The folder is written under a name that readers skip and then renamed, so a delivery
is seen whole or not at all, and one that broke off is simply made again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.times import period_label
from cabflow.operators.dimension import bounded_broadcast
from cabflow.sources.files import list_subdirs, publish_folder

DELIVERY, FILE_MONTH = "delivery=", "file_month="
PARTITIONS = "delivery int, file_month string, kind string, pickup_month string"
MEASURES = "trips bigint, passengers double, revenue double, largest_total double"
PARTS_SCHEMA = f"PULocationID bigint, pickup_date date, DOLocationID bigint, {MEASURES}, {PARTITIONS}"
DAYS_SCHEMA = f"PULocationID bigint, pickup_date date, {MEASURES}, dropoff_zones bigint, {PARTITIONS}"


def _deliveries(spark: SparkSession, table: str) -> dict[int, str]:
    """Number and month of every completed delivery."""
    return {int(name.removeprefix(DELIVERY)): month.removeprefix(FILE_MONTH)
            for name in list_subdirs(spark, table) if name.startswith(DELIVERY)
            for month in list_subdirs(spark, f"{table}/{name}")}


def _read(spark: SparkSession, table: str, numbers: dict[int, str], kind: str, schema: str) -> DataFrame:
    paths = [f"{table}/{DELIVERY}{n}/{FILE_MONTH}{month}/kind={kind}" for n, month in numbers.items()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*paths)


def _sums() -> list[Column]:
    return [F.sum("trips").alias("trips"), F.sum("passengers").alias("passengers"),
            F.sum("revenue").alias("revenue"), F.max("largest_total").alias("largest_total")]


def deliver_month(trips: DataFrame, month: str, table: str) -> int:
    """Bring the summary in ``table`` up to date with ``trips``, the whole file of ``month``.

    An earlier delivery of the month is replaced. Trips without a pickup time belong to no day.
    If another run publishes a delivery in the meantime, this one adds its days up again.
    Returns the delivery's number.
    """
    spark = trips.sparkSession
    table = table.rstrip("/")
    pickup = F.col("tpep_pickup_datetime")
    parts = trips.where(pickup.isNotNull()).groupBy(
        "PULocationID", F.to_date(pickup).alias("pickup_date"), "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("passenger_count"), F.lit(0.0)).alias("passengers"),
        F.sum("total_amount").alias("revenue"), F.max("total_amount").alias("largest_total"))
    staged = f"{table}/_delivering-{uuid.uuid4().hex[:12]}"
    parts_folder = f"{staged}/{FILE_MONTH}{month}/kind=parts"
    _write(parts, parts_folder)
    new = spark.read.schema(PARTS_SCHEMA).option("basePath", parts_folder).parquet(parts_folder)
    while True:
        done = _deliveries(spark, table)
        latest = {m: n for n, m in sorted(done.items())}
        replaced = {latest[month]: month} if month in latest else {}
        others = {n: m for m, n in latest.items() if m != month}
        days = new.select("pickup_date").union(
            _read(spark, table, replaced, "parts", PARTS_SCHEMA).select("pickup_date")).distinct()
        # A list as long as the calendar. It keeps the scan to the folders of these months.
        months = [r[0] for r in days.select(period_label("pickup_date")).distinct().collect()]
        stored = _read(spark, table, others, "parts", PARTS_SCHEMA).where(F.col("pickup_month").isin(months))
        touched = new.unionByName(stored).join(bounded_broadcast(days), "pickup_date", "left_semi")
        # One row without trips per day, so that a day left without any is still told apart.
        marks = days.withColumn("trips", F.lit(0).cast("bigint"))
        pairs = touched.unionByName(marks, allowMissingColumns=True).groupBy(
            "PULocationID", "pickup_date", "DOLocationID").agg(*_sums())
        summary = pairs.groupBy("PULocationID", "pickup_date").agg(
            *_sums(), F.count("DOLocationID").alias("dropoff_zones"))
        number = max(done, default=0) + 1
        _write(summary, f"{staged}/{FILE_MONTH}{month}/kind=days")
        if publish_folder(spark, staged, f"{table}/{DELIVERY}{number}"):
            return number


def _write(df: DataFrame, folder: str) -> None:
    (df.withColumn("pickup_month", period_label("pickup_date"))
     .write.mode("overwrite").partitionBy("pickup_month").parquet(folder))


def zone_days(spark: SparkSession, table: str) -> DataFrame:
    """The summary: one row per pickup zone and day with a trip in the latest delivery of any
    month. ``dropoff_zones`` counts the different zones that the trips went to."""
    days = _read(spark, table.rstrip("/"), _deliveries(spark, table.rstrip("/")), "days", DAYS_SCHEMA)
    latest = F.max("delivery").over(Window.partitionBy("pickup_date"))
    return days.withColumn("latest", latest).where("delivery = latest and trips > 0").select(
        "PULocationID", "pickup_date", "trips", "passengers", "revenue", "largest_total", "dropoff_zones")
