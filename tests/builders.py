"""Small trip and zone tables built in tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from cabflow.schemas import ZONE_SCHEMA

TRIP_DDL = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, "
    "airport_fee double, file_month string")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def trip(pickup: str, dropoff: str | None = None, pu: int | None = 1, do: int | None = 2,
         total: float = 10.0, tip: float | None = 1.0, fare: float = 8.0, vendor: int = 2,
         passengers: float | None = 1.0, distance: float = 1.0, payment: int = 1,
         file_month: str | None = None, airport_fee: float | None = 0.0,
         rate: float | None = 1.0):
    p = ts(pickup)
    d = ts(dropoff) if dropoff else p + dt.timedelta(minutes=10)
    return (vendor, p, d, passengers, distance, rate, "N", pu, do, payment, fare, 0.5, 0.5,
            tip, 0.0, 1.0, total, 2.5, airport_fee, file_month or p.strftime("%Y-%m"))


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_DDL)


def zones_df(spark, rows):
    """rows: (LocationID, Borough, Zone, service_zone)."""
    return spark.createDataFrame(rows, ZONE_SCHEMA)
