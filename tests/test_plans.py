"""Physical plans: no Python in the batch queries, broadcast zone joins, pruned
scans, and tables read in their own splits."""

from __future__ import annotations

import os

import pytest

from cabflow.plans import analytics, sketches, trip_quality, trip_reports
from cabflow.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas")

TRIP_QUERIES = [
    analytics.trips_on_day_from_tables, analytics.max_tip_by_day_from_tables,
    analytics.top_destinations_from_tables, analytics.costliest_routes_from_tables,
    analytics.join_both_zones_from_tables, analytics.join_dropoff_zone_from_tables,
    trip_reports.daily_trip_volume_from_tables, trip_reports.hourly_zone_demand_from_tables,
    trip_reports.borough_flows_from_tables, trip_reports.borough_hourly_demand_from_tables,
    trip_reports.duration_by_hour_from_tables, trip_reports.rolling_7day_zone_trips_from_tables,
    trip_reports.top_destinations_by_zone_from_tables,
    trip_reports.fare_per_mile_by_route_from_tables,
    sketches.approx_distinct_routes_daily_from_tables,
    sketches.approx_fare_quantiles_by_borough_from_tables,
    trip_quality.trip_quality_report_from_tables, trip_quality.unmatched_zone_trips_from_tables,
]

ZONE_JOINS = [
    analytics.top_destinations_from_tables, analytics.costliest_routes_from_tables,
    analytics.join_both_zones_from_tables, analytics.join_dropoff_zone_from_tables,
    trip_reports.borough_flows_from_tables, trip_reports.borough_hourly_demand_from_tables,
    sketches.approx_fare_quantiles_by_borough_from_tables,
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("query", TRIP_QUERIES, ids=[q.__name__ for q in TRIP_QUERIES])
def test_batch_queries_stay_in_the_jvm(spark, folder, query):
    plan = executed_plan(query(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("query", ZONE_JOINS, ids=[q.__name__ for q in ZONE_JOINS])
def test_zone_joins_broadcast_the_dimension(spark, folder, query):
    plan = executed_plan(query(spark, folder))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan


def test_scans_read_only_the_columns_a_query_uses(spark, folder):
    plan = executed_plan(analytics.trips_on_day_from_tables(spark, folder))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan
    plan = executed_plan(analytics.top_destinations_from_tables(spark, folder))
    assert "struct<tpep_pickup_datetime:timestamp_ntz,PULocationID:bigint,DOLocationID:bigint>" \
        in plan
    assert "PushedFilters: [IsNotNull(Zone), EqualTo(Zone,Central Park)" in plan


def test_tables_keep_their_splits_unless_a_number_is_asked_for(spark, folder):
    assert "Exchange" not in executed_plan(read_table(spark, folder, "trips"))
    assert read_table(spark, folder, "trips", partitions=5).rdd.getNumPartitions() == 5


def test_broadcast_needs_both_row_and_byte_bounds(spark):
    from cabflow.operators.dimension import fits_broadcast
    # A made-up dimension of ten rows with 1,000-character names.
    dim = spark.createDataFrame([(i, "x" * 1000) for i in range(10)], "id bigint, name string")
    assert fits_broadcast(dim)
    assert not fits_broadcast(dim, max_rows=9)
    assert not fits_broadcast(dim, max_bytes=10 * 1000)
    assert fits_broadcast(dim, max_bytes=10 * 1008)


def test_shuffle_partitions_follow_the_input_size():
    from cabflow.session import shuffle_partitions_for
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 1024 ** 4) == 819_200
    assert shuffle_partitions_for(10 * 1024 ** 3, partition_bytes=1024 ** 3, minimum=1) == 10


ONE_SHUFFLE = [
    trip_reports.daily_trip_volume_from_tables, trip_reports.hourly_zone_demand_from_tables,
    trip_reports.borough_flows_from_tables, trip_reports.borough_hourly_demand_from_tables,
    trip_reports.route_stats_by_id_from_tables, trip_reports.weekday_hour_demand_from_tables,
    analytics.join_both_zones_from_tables, trip_quality.unmatched_zone_trips_from_tables,
]


@pytest.mark.parametrize("query", ONE_SHUFFLE, ids=[q.__name__ for q in ONE_SHUFFLE])
def test_reports_shuffle_once_after_combining_map_side(spark, folder, query):
    plan = executed_plan(query(spark, folder))
    shuffles = plan.count("Exchange hashpartitioning")
    assert shuffles <= 1, plan
    if shuffles:
        assert "HashAggregate" in plan.split("Exchange hashpartitioning", 1)[1], plan
