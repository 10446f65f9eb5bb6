"""Column layouts shared by every reader and writer.

Positions matter: CSV files and the warehouse bind trip columns by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 trip columns in file order, with their Spark types.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]

TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# Trips as delivered: the 19 columns plus the month of the file that delivered them.
DELIVERED_TRIP_COLUMNS: list[str] = TRIP_COLUMNS + ["file_month"]

# Columns the CSV loader types as 32-bit integers (the database load layout).
TRIP_INT_COLUMNS = ("VendorID", "PULocationID", "DOLocationID", "payment_type")
TRIP_TIME_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
TRIP_MONEY_COLUMNS = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
)

# Trip schema of the database load: integers as int, everything else as in TRIP_SCHEMA.
LOAD_TRIP_SCHEMA = T.StructType([
    T.StructField(n, T.IntegerType() if n in TRIP_INT_COLUMNS else t, True)
    for n, t in TRIP_FIELDS
])

# Warehouse column names, bound by position to the 19 trip columns.
WAREHOUSE_TRIP_NAMES: list[str] = [
    "VendorID", "tPepPickupDatetime", "tPepDropoffDatetime", "PassengerCount",
    "TripDistance", "RateCodeID", "StoreAndFwdFlag", "PULocationID", "DOLocationID",
    "PaymentType", "FareAmount", "Extra", "MtaTax", "TipAmount", "TollsAmount",
    "ImprovementSurcharge", "TotalAmount", "CongestionSurcharge", "AirportFee",
]

ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.LongType(), True),
    T.StructField("Borough", T.StringType(), True),
    T.StructField("Zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])
ZONE_COLUMNS: list[str] = [f.name for f in ZONE_SCHEMA.fields]
# Warehouse column names, bound by position to the zone columns.
WAREHOUSE_ZONE_NAMES: list[str] = ["LocationID", "Borough", "Zone", "ServiceZone"]
ZONE_TEXT_COLUMNS = ("Borough", "Zone", "service_zone")

# Columns of a broker record as the Kafka source presents them.
BROKER_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Text written for a timestamp in every trip CSV.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
