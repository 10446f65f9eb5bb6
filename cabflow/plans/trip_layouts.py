"""Row layouts of trips for loads and exports: dense row numbers and the
warehouse projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.row_index import dense_row_index
from cabflow.schemas import DELIVERED_TRIP_COLUMNS, TRIP_FIELDS, WAREHOUSE_TRIP_NAMES
from cabflow.sources.tables import read_trips

# Default numbering order: delivery month, times, vendor, zones, total, then
# every remaining column, so that only identical rows tie.
ROW_INDEX_ORDER: tuple[str, ...] = (
    "file_month", "tpep_pickup_datetime", "tpep_dropoff_datetime", "VendorID",
    "PULocationID", "DOLocationID", "total_amount",
)


def row_index(trips: DataFrame, order: Sequence[str] = ROW_INDEX_ORDER) -> DataFrame:
    """Trips numbered 0..n-1 without gaps, ascending with nulls first on ``order``
    and then on every other column.

    Only identical rows tie, and they are interchangeable, so a last sort key
    taken from each row's position in its input partition breaks the ties. It
    lets the range partitioning of the sort split a row repeated a great many
    times over several tasks instead of sorting all its copies in one.
    """
    rest = [c for c in trips.columns if c not in order]
    keys = [F.asc_nulls_first(c) for c in list(order) + rest]
    keys.append(F.monotonically_increasing_id())
    out = dense_row_index(trips, keys, "row_index")
    return out.select("row_index", *trips.columns)


ROW_INDEX_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_month NULLS FIRST,
         tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST,
         VendorID NULLS FIRST, PULocationID NULLS FIRST, DOLocationID NULLS FIRST,
         total_amount NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
         RatecodeID NULLS FIRST, store_and_fwd_flag NULLS FIRST, payment_type NULLS FIRST,
         fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST,
         tip_amount NULLS FIRST, tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST,
         congestion_surcharge NULLS FIRST, airport_fee NULLS FIRST) - 1 AS BIGINT) AS row_index,
       *
FROM trips
"""


def warehouse_projection(trips: DataFrame) -> DataFrame:
    """The 19 trip columns renamed by position to the warehouse names, integers
    widened to bigint and floating columns to double; ``file_month`` dropped."""
    cols = []
    for i, ((name, dtype), target) in enumerate(zip(TRIP_FIELDS, WAREHOUSE_TRIP_NAMES)):
        source = F.col(trips.columns[i])
        cols.append(source.cast(dtype).alias(target))
    return trips.select(*cols)


WAREHOUSE_PROJECTION_SQL = """
SELECT VendorID, tpep_pickup_datetime AS tPepPickupDatetime,
       tpep_dropoff_datetime AS tPepDropoffDatetime, passenger_count AS PassengerCount,
       trip_distance AS TripDistance, RatecodeID AS RateCodeID,
       store_and_fwd_flag AS StoreAndFwdFlag, PULocationID, DOLocationID,
       payment_type AS PaymentType, fare_amount AS FareAmount, extra AS Extra,
       mta_tax AS MtaTax, tip_amount AS TipAmount, tolls_amount AS TollsAmount,
       improvement_surcharge AS ImprovementSurcharge, total_amount AS TotalAmount,
       congestion_surcharge AS CongestionSurcharge, airport_fee AS AirportFee
FROM trips
"""


def row_index_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return row_index(read_trips(spark, folder).select(*DELIVERED_TRIP_COLUMNS))


def warehouse_projection_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse_projection(read_trips(spark, folder))
