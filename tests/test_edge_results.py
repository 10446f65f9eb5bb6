"""Hand-made cases with answers worked out by hand. All trips and files are made up."""

from __future__ import annotations

import uuid

from cabflow.functions.money import mean_cents_to_dollars, to_cents
from cabflow.plans import sketches, trip_reports
from cabflow.session import fresh_dir
from pyspark.sql import functions as F
from tests.builders import trip, trips_df


def test_fares_that_cancel_out_give_no_tip_share(spark):
    trips = trips_df(spark, [trip("2024-01-05 10:00", fare=fare, tip=1.0) for fare in (0.1, 0.2, -0.3)])
    assert trip_reports.tips_by_payment_type(trips).first().tip_share is None


def test_absurd_totals_do_not_overflow(spark):
    totals = spark.createDataFrame([(1e20,), (10.0,)], "total double")
    row = totals.agg(mean_cents_to_dollars(F.sum(to_cents("total")), F.count("*")).alias("mean")).first()
    assert abs(row.mean - 5e19) < 1e6


def test_files_of_the_same_name_are_sampled_on_their_own(spark):
    root = fresh_dir(spark, "sample")
    name = f"part-{uuid.uuid4().hex}"
    trips = trips_df(spark, [trip("2024-01-05 10:00", vendor=i) for i in range(4000)]).coalesce(1)
    drawn = []
    for folder in ("a", "b"):
        trips.orderBy("VendorID").coalesce(1).write.parquet(f"{root}/{folder}")
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{root}/{folder}")
        files = path.getFileSystem(conf)
        part = next(s.getPath() for s in files.listStatus(path) if s.getPath().getName().endswith(".parquet"))
        files.rename(part, jvm.org.apache.hadoop.fs.Path(path, f"{name}.parquet"))
        stored = spark.read.parquet(f"{root}/{folder}/{name}.parquet")
        drawn.append({r.VendorID for r in sketches.stratified_trip_sample(stored, fraction=0.1).collect()})
    assert drawn[0] != drawn[1] and min(map(len, drawn)) > 250
