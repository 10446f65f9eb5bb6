"""Reading CSV files by path, and loading landed files once. All lines are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from cabflow.plans import file_loads

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
          "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
          "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge,airport_fee")
TRIP = "2,2024-01-01 10:00:00,2024-01-01 10:20:00,1.0,2.5,1.0,N,43,,1,12.5,0,0.5,2,0,1,16,2.5,0"
OTHER = '1,2024-01-02 08:00:00,2024-01-02 08:05:00,NA,1,1.0,"Y,es",132,7,2,5,0,0.5,0,0,1,6.5,0,0'
TRIP_ROW = (2, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 20), 1.0, 2.5, 1.0, "N", 43, None, 1,
            12.5, 0.0, 0.5, 2.0, 0.0, 1.0, 16.0, 2.5, 0.0)
OTHER_ROW = (1, dt.datetime(2024, 1, 2, 8), dt.datetime(2024, 1, 2, 8, 5), None, 1.0, 1.0, "Y,es", 132, 7, 2,
             5.0, 0.0, 0.5, 0.0, 0.0, 1.0, 6.5, 0.0, 0.0)


@pytest.fixture
def folder(tmp_path):
    files = {
        "trips_plain.csv": [HEADER, TRIP, OTHER, OTHER],
        "trips_indexed.csv": ["," + HEADER, "0," + TRIP, "", "1," + OTHER, ""],
        "trips_marked.csv": ["﻿," + HEADER, "0," + TRIP],
        "trips_cut.csv": ["﻿" + HEADER, '1,"2024-01-01', '10:00:00",x', TRIP],
        "trips_header_only.csv": [HEADER],
        "zone_lookup.csv": ['"LocationID","Borough","Zone","service_zone"\r', '1,"North","A, B","N/A"\r',
                            '2,"NA"," Old Town ",""\r'],
        "notes.csv": ["not", "read"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    return str(tmp_path)


def landed(spark, *names):
    lines = [HEADER, TRIP, TRIP, OTHER]
    return spark.createDataFrame(
        [(name, at, line) for name in names for at, line in enumerate(lines, 1)],
        "file_name string, line_no bigint, line string")


def contents(spark, table):
    trips = sorted((r.file_name, r.line_no, r.total_amount) for r in file_loads.loaded_trips(spark, table).collect())
    rejects = sorted(map(tuple, file_loads.rejected_lines(spark, table).collect()))
    return trips, rejects


def test_each_landed_file_is_loaded_once(spark, tmp_path):
    table = str(tmp_path / "table")
    assert contents(spark, table) == ([], [])
    one, two = landed(spark, "trips_a.csv"), landed(spark, "trips_a.csv", "trips_b.csv", "other.csv")
    assert file_loads.load_new_files(one, table) == file_loads.FileLoad(1, 2, 1)
    assert file_loads.load_new_files(two, table) == file_loads.FileLoad(1, 2, 1)
    assert file_loads.load_new_files(two, table) == file_loads.FileLoad(0, 0, 0)
    names = ["trips_a.csv", "trips_b.csv"]
    assert contents(spark, table) == (
        [(name, at, 16.0) for name in names for at in (2, 3)],
        [(name, 4, OTHER, "store_and_fwd_flag") for name in names])


@pytest.mark.parametrize("step", ["quarantine_trip_lines", "publish_folder"])
def test_a_load_that_broke_off_is_done_again_whole(spark, tmp_path, monkeypatch, step):
    table = str(tmp_path / "table")
    whole = getattr(file_loads, step)

    def broken(*args):
        if step == "quarantine_trip_lines":
            whole(*args)  # all lines are written, but never published
        raise RuntimeError("stopped")

    lines = landed(spark, "trips_a.csv", "trips_b.csv")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(file_loads, step, broken)
        file_loads.load_new_files(lines, table)
    assert contents(spark, table) == ([], [])
    assert file_loads.load_new_files(lines, table).rows_loaded == 4
    assert len(contents(spark, table)[0]) == 4
