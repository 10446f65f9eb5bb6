"""Occupancy, reconciliation, the clean trip table and the forecast. All trips are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cabflow.plans.clean_trips import write_clean_trips
from cabflow.plans.demand_forecast import zone_demand_forecast
from cabflow.plans.reconciliation import compare, differing_rows, reconcile
from cabflow.plans.trip_quality import trip_quality_report
from cabflow.plans.trips_under_way import trips_under_way_by_hour
from cabflow.streaming.audit import topic_capture_audit
from tests.builders import trip, trips_df, zones_df


def test_a_trip_that_ends_as_another_starts_does_not_overlap_it(spark):
    rows = [trip("2024-01-01 08:30:00", "2024-01-01 09:00:00"), trip("2024-01-01 09:00:00", "2024-01-01 09:15:00"),
            trip("2024-01-01 09:15:00", "2024-01-01 11:15:00"), trip("2024-01-01 09:20:00", "2024-01-01 09:20:00.500000"),
            trip("2024-01-01 12:00:00", "2024-01-01 12:00:00"), trip("2024-01-01 12:00:00", "2024-01-03 12:00:00")]
    found = {r.hour.hour: tuple(r)[1:] for r in trips_under_way_by_hour(trips_df(spark, rows)).collect()}
    assert found == {8: (1, 1, 0.5), 9: (3, 2, pytest.approx(1 + 0.5 / 3600)), 10: (0, 1, 1.0), 11: (0, 1, 0.25)}


def test_capture_audit_carries_over_blocks_of_offsets(spark):
    start = dt.datetime(2024, 1, 1)
    seconds = {0: 0, 1: 50, 2: 10, 5: 60, 11: 55, 12: 61}  # offsets 3, 4 and 6 to 10 are lost
    rows = [("t", 0, at, start + dt.timedelta(seconds=s)) for at, s in seconds.items()]
    records = spark.createDataFrame([*rows, rows[2], ("u", 1, 7, start)],
                                    "topic string, partition int, offset bigint, timestamp timestamp")
    for block in (3, 100_000):
        found = sorted(map(tuple, topic_capture_audit(records, block).collect()))
        assert found == [("t", 0, 6, 1, 0, 12, 7, 2, 2, 40.0), ("u", 1, 1, 0, 7, 7, 0, 0, 0, 0.0)]


def test_reconciliation_counts_rows_and_their_copies(spark):
    same, changed = trip("2024-01-01 08:00:00", do=None), trip("2024-01-01 09:00:00", total=20.0)
    delivered = trips_df(spark, [same, same, same, changed, trip("2024-02-01 08:00:00")])
    # One copy lost, one wrong value, and a month that nobody delivered. The two null fields of
    # the last row stand elsewhere than those of the first.
    stored = trips_df(spark, [same, same, trip("2024-01-01 09:00:00", total=21.0), trip("2024-03-01 08:00:00", tip=None)])
    sides = [df.withColumnRenamed("file_month", "period") for df in (delivered, stored)]
    assert sorted(map(tuple, reconcile(*sides).collect())) == [
        ("2024-01", 4, 3, 2, 1, 50.0, 41.0), ("2024-02", 1, 0, 1, 0, 10.0, 0.0), ("2024-03", 0, 1, 0, 1, 0.0, 10.0)]
    rows = {(r.period, r.total_amount, r.missing, r.surplus) for r in differing_rows(*sides).collect()}
    assert rows == {("2024-01", 10.0, 1, 0), ("2024-01", 20.0, 1, 0), ("2024-01", 21.0, 0, 1),
                    ("2024-02", 10.0, 1, 0), ("2024-03", 10.0, 0, 1)}


def test_one_written_comparison_gives_both_results_without_the_trips(spark, tmp_path):
    twice, no_total, no_month = (trip("2024-01-01 08:00:00"), trip("2024-01-01 09:00:00", total=None),
                                 (*trip("2024-01-01 10:00:00")[:-1], None))
    sides = [trips_df(spark, rows).withColumnRenamed("file_month", "period") for rows in (
        [twice, twice, no_total, no_total, no_month, trip("2024-02-01 08:00:00")],
        [twice, twice, no_total, trip("2024-02-01 08:00:00", tip=None), trip("2024-02-01 08:00:00", tip=None)])]
    compare(*sides).write.parquet(str(tmp_path / "compared"))
    compared = spark.read.parquet(str(tmp_path / "compared"))
    assert compared.count() == 5  # four rows that differ, and one line for the equal rows of January
    nobody = [side.limit(0) for side in sides]
    for found in (reconcile(*sides), reconcile(*nobody, compared)):
        assert set(map(tuple, found.collect())) == {
            (None, 1, 0, 1, 0, 10.0, 0.0), ("2024-01", 4, 3, 1, 0, 20.0, 20.0), ("2024-02", 1, 2, 1, 2, 10.0, 20.0)}
    for found in (differing_rows(*sides), differing_rows(*sides, compared)):  # rows without a month are only counted
        assert {(r.period, r.total_amount, r.tip_amount is None, r.missing, r.surplus) for r in found.collect()} == {
            ("2024-01", None, False, 1, 0), ("2024-02", 10.0, False, 1, 0), ("2024-02", 10.0, True, 0, 2)}


def test_clean_table_keeps_each_trip_once_and_adds_up(spark, tmp_path):
    late = trip("2024-01-31 23:00:00", pu=1, do=None, file_month="2024-02")
    rows = [late, late, (*late[:-1], "2024-01"), trip("2024-01-02 10:00:00", total=-5.0),
            trip("2024-01-02 10:00:00", "2024-01-02 09:00:00"), trip("2024-01-03 10:00:00", pu=2, do=99)]
    zones = zones_df(spark, [(1, "North", "NA", "x"), (2, "N/A", "Old Town", "x")])
    path = str(tmp_path / "clean")
    result = write_clean_trips(trips_df(spark, rows), zones, path)
    assert (result.rows_kept, result.rows_set_aside) == (4, 2)
    found = {(r.outcome, r.file_month, r.copies, r.pickup_borough, r.pickup_zone, r.dropoff_borough)
             for r in spark.read.parquet(path).collect()}
    assert found == {("kept", "2024-01", 3, "North", None, None), ("kept", "2024-01", 1, None, "Old Town", None),
                     ("negative_total", "2024-01", 1, "North", None, None),
                     ("bad_duration", "2024-01", 1, "North", None, None)}


@pytest.fixture(scope="module")
def rhythm(spark):
    """Eight weeks of two zones with busy mornings; the second zone is quiet."""
    chance, rows = random.Random(4), []
    for day in range(56):
        for hour in range(24):
            for zone, mean in ((1, 9 if 7 <= hour <= 9 else 2), (2, 0.2)):
                pickup = dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)
                # At least one trip at the end fixes the test week.
                n = max(int(chance.gauss(mean, mean ** 0.5) + chance.random()), int(day == 55 and zone == 1))
                rows += [trip(pickup.isoformat(), pu=zone)] * n
    return trips_df(spark, rows).cache()


def test_forecast_beats_last_week(rhythm):
    found = zone_demand_forecast(rhythm).toPandas()
    assert len(found) == 2 * 168 and (found["forecast"] >= 0).all()
    hourly = rhythm.groupBy("PULocationID", F.col("tpep_pickup_datetime").alias("pickup_hour")).count().toPandas()
    hourly["pickup_hour"] += dt.timedelta(days=7)
    both = found.merge(hourly, how="left", on=["PULocationID", "pickup_hour"]).fillna(0)
    assert ((both.forecast - both.actual) ** 2).sum() < 0.8 * ((both["count"] - both.actual) ** 2).sum()
    assert 0.5 < found.forecast.sum() / found.actual.sum() < 2


def test_forecast_reads_nothing_of_the_test_week(rhythm):
    last_day = F.to_date("tpep_pickup_datetime") == "2024-02-25"
    before = F.col("tpep_pickup_datetime") < "2024-02-19"
    changed = rhythm.where(before).unionByName(rhythm.where(last_day & (F.col("PULocationID") == 1)).limit(1))
    forecasts = [{(r.PULocationID, r.pickup_hour): r.forecast for r in zone_demand_forecast(trips).collect()}
                 for trips in (rhythm, changed)]
    assert forecasts[0] == pytest.approx(forecasts[1])


def _shuffles(df, capsys):
    """What the plan's exchanges carry, as ``explain`` prints it."""
    df.explain("formatted")
    return [part.split("Input [")[1].split("]:")[1].splitlines()[0]
            for part in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in part]


def test_whole_trips_are_shuffled_only_for_periods_that_differ(spark, capsys):
    rows = trips_df(spark, [trip("2022-01-01 08:00")]).withColumnRenamed("file_month", "period")
    differing_rows(rows, rows.limit(0)).explain()
    assert "LeftSemi" in capsys.readouterr().out


def test_only_periods_that_differ_are_read_again(spark, capsys, tmp_path):
    trips_df(spark, [trip("2022-01-01 08:00"), trip("2022-02-01 08:00")]).withColumnRenamed(
        "file_month", "period").write.parquet(str(tmp_path / "trips"))
    delivered = spark.read.parquet(str(tmp_path / "trips"))
    for stored, pushed in ((delivered.where("period = '2022-01'"), "EqualTo(period,2022-02)"), (delivered, None)):
        compared = compare(delivered, stored).localCheckpoint()
        found = differing_rows(delivered, stored, compared)
        assert [r.period for r in found.collect()] == (["2022-02"] if pushed else [])
        found.explain()
        plan = capsys.readouterr().out
        assert pushed in plan if pushed else "FileScan" not in plan


def test_the_quality_report_shuffles_no_whole_trips(spark, capsys):
    shuffled = _shuffles(trip_quality_report(trips_df(spark, [trip("2022-01-01 08:00")])), capsys)
    assert shuffled and not any("tpep_pickup_datetime" in columns for columns in shuffled)
