"""How the values of each trip column are spread in a month, against the month before.

A supplier that swaps two codes, drops a charge or changes a unit delivers a file that loads
without complaint. It shows in the spread of the values. All columns are compared in one pass:
trips are counted per month, column and value before anything is shuffled, and the shares of
two months are compared in whole numbers, so equal spreads differ by exactly 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.operators.dimension import bounded_broadcast
from cabflow.schemas import TRIP_COLUMNS, TRIP_TIME_COLUMNS
from cabflow.sources.tables import read_trips

#: Columns whose values are codes: no value lies between two others.
CODE_COLUMNS = ("VendorID", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type")
WHOLE = "decimal(19,0)"


def value_counts(trips: DataFrame) -> DataFrame:
    """Rows per ``file_month``, ``column_name`` and value. A value is a ``number`` or, in a text
    column, a ``text``; both are null for the rows that lack one (null or not a number)."""
    text = {name for name, kind in trips.dtypes if kind == "string"}
    cells = [F.struct(
        F.lit(name).alias("column_name"),
        (F.col(name) if name in text else F.lit(None).cast("string")).alias("text"),
        (F.lit(None).cast("double") if name in text
         else F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))).alias("number"))
        for name in TRIP_COLUMNS if name not in TRIP_TIME_COLUMNS]
    return trips.select("file_month", F.inline(F.array(*cells))).groupBy(
        "file_month", "column_name", "text", "number").agg(F.count(F.lit(1)).alias("n"))


def month_drift_report(trips: DataFrame) -> DataFrame:
    """Per month and column: the share of rows without a value, that of the closest earlier month,
    and the ``drift`` between the values of both, from 0 (spread alike) to 1 (nothing in common).

    For codes, drift is the share of rows that would have to change their value (total variation
    distance); for amounts it is the largest gap between the two cumulative shares (the
    Kolmogorov-Smirnov statistic). It is null where either month has no values.
    """
    counts = value_counts(trips)
    present = F.when(F.coalesce(F.col("text"), F.col("number").cast("string")).isNotNull(), F.col("n"))
    of_column = Window.partitionBy("column_name").orderBy("file_month")
    months = counts.groupBy("file_month", "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(present), F.lit(0)).alias("present")
    ).withColumns({f"prev_{name}": F.lag(name).over(of_column) for name in ("file_month", "rows", "present")})

    # A value's shares n / present and m / prev_present are compared as n * prev_present and
    # m * present, which are whole numbers.
    values = counts.where(F.col("text").isNotNull() | F.col("number").isNotNull()).withColumnRenamed(
        "file_month", "counted_month")
    pairs = months.where("present > 0 and prev_present > 0")
    sides = pairs.select("column_name", "file_month", F.inline(F.array(
        F.struct(F.col("file_month").alias("counted_month"), F.col("prev_present").cast(WHOLE).alias("weight")),
        F.struct(F.col("prev_file_month").alias("counted_month"), (-F.col("present")).cast(WHOLE).alias("weight")))))
    gaps = values.join(bounded_broadcast(sides), ["column_name", "counted_month"]).groupBy(
        "file_month", "column_name", "text", "number").agg(
        F.sum(F.col("n").cast(WHOLE) * F.col("weight")).alias("gap"))

    is_code = F.col("column_name").isin(*CODE_COLUMNS)
    codes = gaps.where(is_code).groupBy("file_month", "column_name").agg(
        (F.sum(F.abs("gap")).cast("double") / 2).alias("distance"))
    # Every whole number has a task of its own for the values from it to the next, which starts
    # from what the values below add up to.
    amounts = gaps.where(~is_code).withColumn("block", F.floor("number"))
    below = Window.partitionBy("file_month", "column_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = amounts.groupBy("file_month", "column_name", "block").agg(F.sum("gap").alias("gap")).select(
        "file_month", "column_name", "block", F.coalesce(F.sum("gap").over(below), F.lit(0)).alias("carried"))
    within = Window.partitionBy("file_month", "column_name", "block").orderBy("number")
    steps = amounts.withColumn("so_far", F.sum("gap").over(within)).join(
        blocks, ["file_month", "column_name", "block"])
    spreads = steps.groupBy("file_month", "column_name").agg(
        F.max(F.abs(F.col("carried") + F.col("so_far"))).cast("double").alias("distance"))

    scale = F.col("present").cast("double") * F.col("prev_present")
    return months.join(codes.unionByName(spreads), ["file_month", "column_name"], "left").select(
        "file_month", "column_name",
        (1 - F.col("present") / F.col("rows")).alias("missing_share"),
        (1 - F.col("prev_present") / F.col("prev_rows")).alias("prev_missing_share"),
        F.when(scale > 0, F.col("distance") / scale).alias("drift"))


def month_drift_report_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return month_drift_report(read_trips(spark, folder))
