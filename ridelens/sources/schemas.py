"""Declared schemas of the five source tables.

Reading with a declared schema (instead of trusting whatever the files say)
keeps a mistyped or missing column from silently flowing into every query.
"""

from __future__ import annotations

from pyspark.sql import types as T

RIDES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("rider_id", T.LongType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("utc_offset", T.IntegerType()),
        T.StructField("service", T.StringType()),
        T.StructField("origin_lat", T.DoubleType()),
        T.StructField("origin_lon", T.DoubleType()),
        T.StructField("dest_lat", T.DoubleType()),
        T.StructField("dest_lon", T.DoubleType()),
        T.StructField("distance", T.LongType()),
        T.StructField("duration", T.LongType()),
        T.StructField("cancelled", T.IntegerType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

DRIVERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("home_block", T.LongType()),
        T.StructField("home_lat", T.DoubleType()),
        T.StructField("home_lon", T.DoubleType()),
        T.StructField("vehicle_make", T.StringType()),
        T.StructField("vehicle_model", T.StringType()),
        T.StructField("vehicle_year", T.IntegerType()),
        T.StructField("vehicle_color", T.StringType()),
        T.StructField("vehicle_grand", T.BooleanType()),
        T.StructField("vehicle_noir", T.BooleanType()),
        T.StructField("vehicle_elite", T.BooleanType()),
    ]
)

RIDERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("student", T.BooleanType()),
        T.StructField("home_block", T.LongType()),
        T.StructField("home_lat", T.DoubleType()),
        T.StructField("home_lon", T.DoubleType()),
    ]
)

RIDE_REVIEWS = T.StructType(
    [
        T.StructField("ride_id", T.LongType()),
        T.StructField("review", T.StringType()),
    ]
)

DEMOGRAPHICS = T.StructType(
    [
        T.StructField("block_group", T.LongType()),
        T.StructField("median_income", T.IntegerType()),
        T.StructField("median_age", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "rides": RIDES,
    "drivers": DRIVERS,
    "riders": RIDERS,
    "ride_reviews": RIDE_REVIEWS,
    "demographics": DEMOGRAPHICS,
}

TABLE_NAMES = tuple(SCHEMAS)
