"""Drivers who could have taken a cancelled ride."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.calendar import start_micros
from ridelens.functions.ratings import is_cancelled, is_completed
from ridelens.operators.versions import CURRENT_RIDES_SQL, current_rides

EARTH_METRES = 6_371_000.0
DAY_MICROS = 86_400_000_000


def great_circle_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance over the globe between two points in degrees (haversine formula)."""
    across = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    along = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(across + along, F.lit(1.0))))


def _position(lat: Column, lon: Column) -> list[Column]:
    """The point in metres from the earth's centre, where no date line or pole needs care."""
    flat = F.cos(F.radians(lat)) * EARTH_METRES
    return [flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), F.sin(F.radians(lat)) * EARTH_METRES]


def waiting_drivers(rides: DataFrame, wait: timedelta) -> DataFrame:
    """Where and when drivers wait after a completed ride: from its end until the next ride starts.

    ``since`` and ``until`` (not included) are microseconds since 1970; a driver counts as waiting for at most
    ``wait`` (included). Rides that overlap, or end at once, leave no time to wait. What comes later in a driver's day is
    found within that day, and on later days from one row per day, so a driver with very many rides is spread over tasks.
    """
    seconds = F.coalesce(F.col("duration"), F.lit(0)).cast("long")
    done = current_rides(rides).where(is_completed("cancelled"))
    done = done.select("driver_id", "id", start_micros().alias("start"), (start_micros() + seconds * 1_000_000).alias("since"), "dest_lat", "dest_lon")
    done = done.withColumn("day", F.floor(F.col("since") / DAY_MICROS))
    # The next moment at which the driver is busy or has ended another ride.
    taken = F.least("start", "since")
    days = done.groupBy("driver_id", "day").agg(F.min(taken).alias("taken"))
    later_days = Window.partitionBy("driver_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("driver_id", "day", F.min("taken").over(later_days).alias("later"))
    rest_of_day = Window.partitionBy("driver_id", "day").orderBy("since", "id").rowsBetween(1, Window.unboundedFollowing)
    waits = done.withColumn("next", F.min(taken).over(rest_of_day)).join(days, ["driver_id", "day"])
    limit = F.col("since") + int(wait.total_seconds() * 1_000_000) + 1
    waits = waits.withColumn("until", F.least("next", "later", limit))
    return waits.where(F.col("until") > F.col("since")).select("driver_id", "since", "until", "dest_lat", "dest_lon")


def cancelled_ride_alternatives(rides: DataFrame, wait: timedelta = timedelta(minutes=30), metres: float = 3000.0) -> DataFrame:
    """For each cancelled ride, how many other drivers were free close by when it should have started, and the closest.

    Free close by is a driver who ended a ride at most ``wait`` before, at most ``metres`` from the cancelled ride's
    origin, and hasn't started another. Rides and drivers meet in cells of time and space about as large as these limits.
    """
    if wait <= timedelta(0) or metres <= 0:
        raise ValueError("wait and metres must be positive")
    span, edge = int(wait.total_seconds() * 1_000_000) + 1, 2 * metres
    cancelled = current_rides(rides).where(is_cancelled("cancelled"))
    cancelled = cancelled.select("id", F.col("driver_id").alias("own"), start_micros().alias("at"), "origin_lat", "origin_lon")

    asked = cancelled.withColumn("slot", F.floor(F.col("at") / span))
    for axis, value in zip("xyz", _position(F.col("origin_lat"), F.col("origin_lon"))):
        reach = metres + 1  # a metre for rounding
        asked = asked.withColumn(axis, F.explode(F.sequence(F.floor((value - reach) / edge), F.floor((value + reach) / edge))))
    free = waiting_drivers(rides, wait)
    for axis, value in zip("xyz", _position(F.col("dest_lat"), F.col("dest_lon"))):
        free = free.withColumn(axis, F.floor(value / edge))
    free = free.withColumn("slot", F.explode(F.sequence(F.floor(F.col("since") / span), F.floor((F.col("until") - 1) / span))))

    near = asked.join(free, ["slot", "x", "y", "z"]).where("since <= at AND at < until AND driver_id <> own")
    distance = great_circle_metres(F.col("origin_lat"), F.col("origin_lon"), F.col("dest_lat"), F.col("dest_lon"))
    near = near.select("id", distance.alias("metres"), "driver_id").where(F.col("metres") <= metres)
    best = near.groupBy("id").agg(F.count("*").alias("free"), F.min(F.struct("metres", "driver_id")).alias("best"))
    return cancelled.select("id").join(best, "id", "left").select(
        "id", F.coalesce("free", F.lit(0)).cast("long").alias("free_drivers"),
        F.col("best.driver_id").alias("nearest_driver"), F.col("best.metres").alias("nearest_metres"),
    )


CANCELLED_RIDE_ALTERNATIVES_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """,
r AS (
  SELECT *, date_time - to_minutes(utc_offset) AS start_at,
         date_time - to_minutes(utc_offset) + to_seconds(coalesce(duration, 0)) AS end_at
  FROM current_rides
),
c AS (SELECT * FROM r WHERE cancelled = 1),
d AS (SELECT * FROM r WHERE cancelled = 0),
l AS (
  SELECT c.id, c.start_at AS t, d.driver_id, d.end_at,
         2 * 6371000 * asin(sqrt(sin(radians(d.dest_lat - c.origin_lat) / 2) ** 2
           + cos(radians(c.origin_lat)) * cos(radians(d.dest_lat)) * sin(radians(d.dest_lon - c.origin_lon) / 2) ** 2)) AS metres
  FROM c JOIN d ON d.end_at <= c.start_at AND d.end_at >= c.start_at - INTERVAL 30 MINUTE AND d.driver_id <> c.driver_id
  QUALIFY row_number() OVER (PARTITION BY c.id, d.driver_id ORDER BY d.end_at DESC, d.id DESC) = 1
),
f AS (
  SELECT * FROM l WHERE metres <= 3000
    AND NOT EXISTS (SELECT 1 FROM d WHERE d.driver_id = l.driver_id AND d.start_at <= l.t AND l.t < d.end_at)
)
SELECT c.id, count(f.driver_id) AS free_drivers,
       arg_min(f.driver_id, {'m': f.metres, 'd': f.driver_id}) AS nearest_driver, min(f.metres) AS nearest_metres
FROM c LEFT JOIN f ON f.id = c.id GROUP BY c.id
"""
)
