"""The lake, the database loads and the CSV export, checked by exact round
trips over small trip tables built here (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from cabflow.plans import trip_layouts
from cabflow.schemas import TRIP_COLUMNS
from cabflow.sources.files import double_text as double_column_text
from tests.builders import trip, trips_df, zones_df

ZONES = [(1, "EWR", "Newark Airport", "EWR"), (2, "Queens", "Jamaica Bay", "Boro Zone"),
         (43, "Manhattan", "Central Park", "Yellow Zone"), (264, "Unknown", "NV", "N/A"),
         (265, "Unknown", "NA", "N/A"), (7, "Queens", "Astoria, \"East\"", "")]


def made_up_trips():
    rows = [
        trip("2024-01-03 10:00:00", pu=43, do=1, total=12.5),
        trip("2024-01-03 10:00:00", pu=43, do=1, total=12.5),           # exact copy
        trip("2024-01-05 23:59:59.123456", "2024-01-06 00:20:00.5", pu=1, do=None),
        trip("2023-12-31 23:50:00", pu=2, do=265, file_month="2024-01"),  # late row
        trip("2024-01-07 08:00:00", pu=264, do=43, total=-18.2, fare=-15.0, tip=-1.0),
        trip("2024-01-09 09:00:00", pu=7, do=7, passengers=None, rate=None, airport_fee=None,
             total=1e20, distance=123456789.125),
        trip("2024-02-01 00:00:00", pu=1, do=2, vendor=6, total=0.1 + 0.2),
        trip("2024-02-11 12:00:00", pu=2, do=1, tip=None),
    ]
    return rows


@pytest.fixture()
def trips(spark):
    return trips_df(spark, made_up_trips())


@pytest.fixture()
def zones(spark):
    return zones_df(spark, ZONES)


def month_rows(trips, period):
    return trips.where(F.col("file_month") == period).select(*TRIP_COLUMNS).collect()


def double_text(x):
    """Python's shortest round-trip text, written without an exponent."""
    if x is None:
        return ""
    text = repr(float(x))
    if "e" in text:
        text = format(float(x), "f").rstrip("0")
        text = text + "0" if text.endswith(".") else text
    return text


def test_row_index_is_dense_in_the_stated_order(spark, trips):
    many = trips.union(trips).union(trips).repartition(5)
    got = trip_layouts.row_index(many).orderBy("row_index").collect()
    assert [r.row_index for r in got] == list(range(24))
    keys = [(r.file_month, r.tpep_pickup_datetime) for r in got]
    assert keys == sorted(keys)


@settings(max_examples=5, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50, max_size=200))
def test_double_text_reads_back_to_the_same_value(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", double_column_text(F.col("x")).alias("t")).collect():
        assert float(r.t) == r.x and "." in r.t


def test_only_doubles_with_an_exponent_go_through_a_decimal(spark, capsys):
    texts = {2.0: "2.0", -0.0: "-0.0", 1e7: "10000000.0", -12345678.9: "-12345678.9", 1e-4: "0.0001", 1e24: "1.0E24",
             1.5e-15: "1.5E-15", float("inf"): "Infinity", float("nan"): "NaN", None: None}
    df = spark.createDataFrame([(x,) for x in texts], "x double").select(double_column_text(F.col("x")).alias("t"))
    assert [r.t for r in df.collect()] == list(texts.values())
    df.explain()
    before_casts = re.split(r"try_cast\(x#\d+ as decimal", capsys.readouterr().out)[:-1]
    assert before_casts and all(part.endswith("E) THEN cast(") for part in before_casts)
