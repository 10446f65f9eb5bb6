"""Edge cases of the trip questions on hand-made rows (all made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabflow.operators import duplicates
from cabflow.plans import analytics, trip_quality, trip_reports
from tests.builders import trip, trips_df, zones_df

ZONES = [
    (1, "Northgate", "Central Park", "Yellow Zone"),
    (2, "Northgate", "A/B", "Yellow Zone"),
    (3, "Eastmere", "C", "Boro Zone"),
    (4, "Eastmere", "A", "Boro Zone"),
    (5, "Eastmere", "B/C", "Boro Zone"),
    (6, "Westhaven", "Shared Name", "Boro Zone"),
    (7, "Westhaven", "Shared Name", "Airports"),
    (8, "Unknown", "NV", "N/A"),
    (9, "Unknown", "NA", "N/A"),
    (10, "N/A", "", "Airports"),
]


def test_trips_on_day_counts_any_year_and_pickup_day_only(spark):
    df = trips_df(spark, [
        trip("2024-01-15 08:00:00"),
        trip("2023-01-15 23:59:59"),
        trip("2024-01-14 23:50:00", "2024-01-15 00:10:00"),
        trip("2024-02-15 10:00:00"),
    ])
    assert analytics.trips_on_day(df).collect()[0]["count"] == 2
    assert analytics.trips_on_day(df, 1, 14).collect()[0]["count"] == 1


def test_trips_on_day_gives_zero_row_on_empty_input(spark):
    df = trips_df(spark, [trip("2024-03-01 08:00:00")])
    assert [tuple(r) for r in analytics.trips_on_day(df).collect()] == [(0,)]


def test_max_tip_puts_all_null_day_first(spark):
    df = trips_df(spark, [
        trip("2024-01-01 08:00:00", tip=None),
        trip("2024-01-02 08:00:00", tip=5.0),
        trip("2024-01-03 08:00:00", tip=-2.0),
        trip("2024-01-04 08:00:00", tip=5.0),
    ])
    rows = [(str(r.date), r.maxtip) for r in analytics.max_tip_by_day(df).collect()]
    assert rows == [("2024-01-01", None), ("2024-01-02", 5.0), ("2024-01-04", 5.0),
                    ("2024-01-03", -2.0)]


def test_costliest_routes_merge_equal_labels_and_round_cents(spark):
    zones = zones_df(spark, ZONES)
    df = trips_df(spark, [
        trip("2024-01-01 08:00:00", pu=2, do=3, total=1.00),   # A/B -> C
        trip("2024-01-01 09:00:00", pu=4, do=5, total=1.01),   # A -> B/C
        trip("2024-01-01 10:00:00", pu=3, do=3, total=-1.00),
        trip("2024-01-01 11:00:00", pu=3, do=3, total=-1.01),
        trip("2024-01-01 12:00:00", pu=9, do=10, total=3.0),   # NA and empty names
        trip("2024-01-01 13:00:00", pu=1, do=None, total=99.0),  # dropped: null id
        trip("2024-01-01 14:00:00", pu=1, do=77, total=99.0),    # dropped: unknown id
    ])
    rows = {r.pickupdropoff: r.AverageCost
            for r in analytics.costliest_routes(df, zones).collect()}
    assert rows == {"A/B/C": 1.01, "C/C": -1.01, "Unknown/Unknown": 3.0}


def test_top_destinations_group_by_name_and_label_unknown(spark):
    zones = zones_df(spark, ZONES)
    df = trips_df(spark, [
        trip("2024-01-14 08:00:00", pu=1, do=6),
        trip("2024-01-14 09:00:00", pu=1, do=7),
        trip("2024-01-14 09:00:00", pu=1, do=7),
        trip("2023-01-14 09:30:00", pu=1, do=9),
        trip("2024-01-14 10:00:00", pu=2, do=6),    # other pickup zone
        trip("2024-01-15 10:00:00", pu=1, do=6),    # other day
    ])
    rows = [tuple(r) for r in analytics.top_destinations(df, zones).collect()]
    assert rows == [("Shared Name", 3), ("Unknown", 1)]


def test_join_both_zones_applies_null_tokens_and_drops_unmatched(spark):
    zones = zones_df(spark, ZONES)
    df = trips_df(spark, [
        trip("2024-01-01 08:00:00", pu=8, do=10),
        trip("2024-01-01 08:00:00", pu=8, do=None),
        trip("2024-01-01 08:00:00", pu=99, do=1),
    ])
    rows = analytics.join_both_zones(df, zones).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.pickup_zone, r.dropoff_borough, r.dropoff_zone) == ("NV", None, None)


def test_join_dropoff_zone_keeps_raw_text(spark):
    zones = zones_df(spark, ZONES)
    df = trips_df(spark, [trip("2024-01-01 08:00:00", do=9), trip("2024-01-01 08:00:00", do=None)])
    rows = [tuple(r) for r in analytics.join_dropoff_zone(df, zones).collect()]
    assert rows == [(9, "Unknown", "NA", 8.0, 10.0)]


def test_duration_percentiles_are_nearest_rank(spark):
    rows = [trip(f"2024-01-01 08:00:{i:02d}", f"2024-01-01 08:{10 + i:02d}:{i:02d}")
            for i in range(10)]
    rows.append(trip("2024-01-01 08:30:00", "2024-01-01 08:20:00"))  # negative, excluded
    out = trip_reports.duration_by_hour(trips_df(spark, rows)).collect()
    assert [tuple(r) for r in out] == [(8, 10, 14 * 60, 18 * 60, 19 * 60)]


def test_rolling_window_counts_calendar_days(spark):
    df = trips_df(spark, [
        trip("2024-01-01 08:00:00"), trip("2024-01-01 09:00:00"),
        trip("2024-01-07 08:00:00"), trip("2024-01-08 08:00:00"),
    ])
    rows = {str(r.pickup_date): (r.trips, r.trips_7d)
            for r in trip_reports.rolling_7day_zone_trips(df).collect()}
    assert rows == {"2024-01-01": (2, 2), "2024-01-07": (1, 3), "2024-01-08": (1, 2)}


def test_quality_report_counts_every_rule(spark):
    dup = trip("2024-01-01 08:00:00", file_month="2024-01")
    df = trips_df(spark, [
        dup, dup, dup,
        trip("2024-01-02 08:00:00", "2024-01-02 08:00:00", total=-5.0, distance=0.0,
             passengers=None, do=None),
        trip("2023-12-31 23:00:00", "2024-01-02 00:00:00", file_month="2024-01"),
    ])
    r = trip_quality.trip_quality_report(df).collect()[0].asDict()
    assert r == {"file_month": "2024-01", "rows": 5, "duplicate_rows": 2, "negative_total": 1,
                 "bad_duration": 2, "zero_distance": 1, "missing_riders": 1,
                 "missing_dropoff": 1, "late": 1}


def test_unmatched_sides_count_once_per_side(spark):
    zones = zones_df(spark, ZONES)
    df = trips_df(spark, [trip("2024-01-01 08:00:00", pu=99, do=None),
                          trip("2024-01-01 08:00:00", pu=1, do=2)])
    rows = {(r.side, r.location_id): r.trips
            for r in trip_quality.unmatched_zone_trips(df, zones).collect()}
    assert rows == {("pickup", 99): 1, ("dropoff", None): 1}


def test_zone_name_collisions_skip_null_tokens(spark):
    rows = [tuple(r) for r in
            trip_quality.zone_name_collisions(zones_df(spark, ZONES)).collect()]
    assert rows == [("Shared Name", [6, 7], 2)]


def test_month_day_label_matches_the_day_filter(spark):
    from cabflow.functions.text import month_day_label
    from cabflow.functions.times import on_month_day
    df = trips_df(spark, [trip("2024-01-15 00:00:00"), trip("2019-01-15 23:59:59.999999"),
                          trip("2024-01-16 00:00:00"), trip("2024-11-05 12:00:00")])
    got = [(r.label, r.on_day) for r in df.select(
        month_day_label("tpep_pickup_datetime").alias("label"),
        on_month_day("tpep_pickup_datetime", 1, 15).alias("on_day")).collect()]
    assert got == [("jan-15", True), ("jan-15", True), ("jan-16", False), ("nov-05", False)]


def test_repeated_rows_are_grouped_by_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "ROWS_A_TASK", 100)
    # The second copies have another zero, which is equal.
    rows = spark.range(1000, numPartitions=1).select(
        F.nullif(F.col("id") % 600, F.lit(7)).alias("n"),
        F.when(F.col("id") < 600, F.lit(0.0)).otherwise(F.lit(-0.0)).alias("x"))
    found = duplicates.repeated_rows(rows)
    assert found.rdd.getNumPartitions() == 11
    assert {(r.n, r.x, r.copies) for r in found.collect()} == {(None if n == 7 else n, 0.0, 2) for n in range(400)}
