"""Declared schemas and column groups of the trip tables.

Trip files are read under ``TRIP_SCHEMA`` instead of trusting whatever the
Parquet footers say, so that every job sees the same names and types.  Times
are ``timestamp_ntz``: the stored wall clock, independent of the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 trip columns, in their stored order, with the declared types.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# The zone lookup as the trip jobs receive it: header-named text columns.
ZONE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.StringType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

PAYMENT_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("payment_type", T.LongType()),
        T.StructField("description", T.StringType()),
    ]
)

RATE_CODE_SCHEMA = T.StructType(
    [
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("description", T.StringType()),
    ]
)

DROPOFF = "tpep_dropoff_datetime"
PICKUP = "tpep_pickup_datetime"

# The six measures the cleaning rule requires to be non-negative, in the
# order in which a rejected row names the first one it breaks.
CLEAN_MEASURES = [
    "tip_amount",
    "tolls_amount",
    "trip_distance",
    "total_amount",
    "passenger_count",
    "fare_amount",
]

# Columns that are NULL together on rows sent without the in-vehicle record.
SPARSE_COLUMNS = [
    "passenger_count",
    "RatecodeID",
    "store_and_fwd_flag",
    "congestion_surcharge",
    "airport_fee",
]

# Default study period: January to June 2022, half-open, on the stored clock.
PERIOD_START = "2022-01-01 00:00:00"
PERIOD_END = "2022-07-01 00:00:00"

# Wall clock of the "_local" questions: the stored clock read as UTC and
# shown in Athens, as the trips were first analysed.
LOCAL_ZONE = "Europe/Athens"
