"""Schemas, header aliases, null tokens and rule names shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 canonical trip columns, in the order of the typed staging table.
TRIP_COLUMNS = [
    "tripduration", "starttime", "stoptime",
    "start_station_id", "start_station_name",
    "start_station_latitude", "start_station_longitude",
    "end_station_id", "end_station_name",
    "end_station_latitude", "end_station_longitude",
    "bikeid", "usertype", "birth_year", "gender",
    "ride_id", "rideable_type",
]

TRIP_TYPES = {
    "tripduration": T.LongType(),
    "starttime": T.TimestampNTZType(),
    "stoptime": T.TimestampNTZType(),
    "start_station_id": T.IntegerType(),
    "start_station_name": T.StringType(),
    "start_station_latitude": T.DoubleType(),
    "start_station_longitude": T.DoubleType(),
    "end_station_id": T.IntegerType(),
    "end_station_name": T.StringType(),
    "end_station_latitude": T.DoubleType(),
    "end_station_longitude": T.DoubleType(),
    "bikeid": T.LongType(),
    "usertype": T.StringType(),
    "birth_year": T.IntegerType(),
    "gender": T.IntegerType(),
    "ride_id": T.StringType(),
    "rideable_type": T.StringType(),
}

TRIPS_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType(), True)]
    + [T.StructField(c, TRIP_TYPES[c], True) for c in TRIP_COLUMNS]
)

STAGED_COLUMNS = ["source"] + TRIP_COLUMNS

DIM_STATION_SCHEMA = T.StructType([
    T.StructField("station_id", T.IntegerType(), True),
    T.StructField("station_name", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
])

FACT_SCHEMA = T.StructType([
    T.StructField("trip_date", T.DateType(), True),
    T.StructField("station_id", T.IntegerType(), True),
    T.StructField("trips_started", T.LongType(), True),
    T.StructField("trips_ended", T.LongType(), True),
    T.StructField("avg_trip_duration_sec", T.LongType(), True),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), True),
    T.StructField("rows_read", T.LongType(), True),
    T.StructField("rows_loaded", T.LongType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
])

LOAD_HISTORY_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), True),
    T.StructField("attempt_at", T.TimestampNTZType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("rows_read", T.LongType(), True),
    T.StructField("rows_loaded", T.LongType(), True),
    T.StructField("error", T.StringType(), True),
])

# Header spellings of the legacy layout (trips up to early 2021), mapped to
# canonical columns.
LEGACY_HEADERS = {
    "tripduration": "tripduration",
    "starttime": "starttime", "start time": "starttime",
    "stoptime": "stoptime", "stop time": "stoptime",
    "start station id": "start_station_id",
    "start station name": "start_station_name",
    "start station latitude": "start_station_latitude",
    "start station longitude": "start_station_longitude",
    "end station id": "end_station_id",
    "end station name": "end_station_name",
    "end station latitude": "end_station_latitude",
    "end station longitude": "end_station_longitude",
    "bikeid": "bikeid",
    "usertype": "usertype",
    "birth year": "birth_year",
    "gender": "gender",
}

# Header spellings of the modern layout (ride ids and vehicle types).
MODERN_HEADERS = {
    "ride_id": "ride_id",
    "rideable_type": "rideable_type",
    "started_at": "starttime",
    "ended_at": "stoptime",
    "start_station_id": "start_station_id",
    "start_station_name": "start_station_name",
    "start_lat": "start_station_latitude",
    "start_lng": "start_station_longitude",
    "end_station_id": "end_station_id",
    "end_station_name": "end_station_name",
    "end_lat": "end_station_latitude",
    "end_lng": "end_station_longitude",
    "member_casual": "usertype",
}

HEADER_ALIASES = {**LEGACY_HEADERS, **MODERN_HEADERS}

# Field texts the loader treats as missing values (exact match after trimming).
NULL_TOKENS = ["", "NULL", "null", "\\N", "N/A", "na"]

# Rider-type spellings folded into the two standard rider types.
SUBSCRIBER_SPELLINGS = ["member", "subscriber", "annual member"]
CUSTOMER_SPELLINGS = ["casual", "customer", "one day", "day pass"]

# Staging-table rules, by name, in the order they are listed.
RULE_NAMES = [
    "duration_nonneg",
    "start_station_positive", "end_station_positive",
    "start_lat_range", "end_lat_range",
    "start_lon_range", "end_lon_range",
    "birth_year_range", "gender_code",
]

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
