"""Expected rides per service level and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.versions import current_rides

WEEK = 168
EPOCH = dt.datetime(1970, 1, 1)


def _hour(local: Column) -> Column:
    """Whole hours of a local time since 1970."""
    return F.unix_date(local.cast("date")).cast("long") * 24 + F.hour(local)


def hourly_demand_forecast(
    rides: DataFrame, cutoff: dt.datetime, days: int = 14, *, half_life_days: float = 28.0, prior_rides: float = 20.0
) -> DataFrame:
    """Forecast the rides per service and hour of the ``days`` days from ``cutoff``, beside those that came.

    The forecast is a rate for each hour of the week, from rides before ``cutoff`` only, a week's weight
    halving every ``half_life_days``. Few rides make poor rates, so each rate is drawn toward a simpler
    one as if that had been seen in ``prior_rides`` rides: a service's hour toward the week's shape over all
    services, and this toward the day's level times the hour's. Hours without rides count as such, from
    the first ride on. ``cutoff`` is a whole hour of local time.
    """
    if cutoff.minute or cutoff.second or cutoff.microsecond:
        raise ValueError("cutoff must be a whole hour")
    start = int((cutoff - EPOCH).total_seconds()) // 3600
    booked = current_rides(rides).groupBy("service", _hour(F.col("date_time")).alias("hour")).agg(F.count("*").alias("rides"))
    past = booked.where(F.col("hour") < start)
    slot = F.pmod(F.col("hour"), F.lit(WEEK)).cast("int").alias("slot")
    weight = F.pow(F.lit(0.5), (start - F.col("hour")) / (24 * half_life_days))
    seen = past.groupBy("service", slot).agg(F.sum(F.col("rides") * weight).alias("seen"))
    hours = past.agg(F.min("hour").alias("first")).where("first IS NOT NULL").select(F.explode(F.sequence("first", F.lit(start - 1).cast("long"))).alias("hour"))
    lengths = hours.groupBy(slot).agg(F.sum(weight).alias("length"))

    def drawn(seen: Column, length: Column, prior: Column) -> Column:
        return F.coalesce(F.try_divide(seen + prior_rides, length + F.try_divide(F.lit(prior_rides), prior)), F.lit(0.0))

    # From here on there is a row for each hour of the week, or each of these and service.
    week = F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("slot")
    services = past.select("service").distinct().select("service", week)
    same = services["service"].eqNullSafe(seen["service"]) & (services["slot"] == seen["slot"])
    grid = services.join(seen, same, "left").select(services["service"], services["slot"], F.coalesce("seen", F.lit(0.0)).alias("seen"))
    grid = grid.join(lengths, "slot", "left").withColumn("length", F.coalesce("length", F.lit(0.0)))

    shape = grid.groupBy("slot").agg(F.sum("seen").alias("all_seen"), F.first("length").alias("all_length"))
    rate = lambda *keys: F.try_divide(F.sum("all_seen").over(Window.partitionBy(*keys)), F.sum("all_length").over(Window.partitionBy(*keys)))
    whole, day, hour = rate(F.lit(0)), rate(F.floor(F.col("slot") / 24)), rate(F.col("slot") % 24)
    simple = F.coalesce(F.try_divide(F.coalesce(day, whole) * F.coalesce(hour, whole), whole), F.lit(0.0))
    shape = shape.withColumn("whole", whole).withColumn("simple", simple)
    shape = shape.select("slot", F.try_divide(drawn(F.col("all_seen"), F.col("all_length"), F.col("simple")), F.col("whole")).alias("shape"))
    own = Window.partitionBy("service")
    level = F.try_divide(F.sum("seen").over(own), F.sum("length").over(own))
    rates = grid.withColumn("level", level).join(shape, "slot")
    rates = rates.select("service", "slot", drawn(F.col("seen"), F.col("length"), F.col("level") * F.col("shape")).alias("forecast"))

    ahead = F.explode(F.sequence(F.lit(start).cast("long"), F.lit(start + 24 * days - 1).cast("long"))).alias("hour")
    coming = past.select("service").distinct().select("service", ahead).withColumn("slot", F.pmod(F.col("hour"), F.lit(WEEK)).cast("int"))
    came = booked.where(F.col("hour") >= start)
    table = coming.alias("c").join(rates.alias("r"), F.expr("c.service <=> r.service AND c.slot = r.slot"))
    table = table.join(came.alias("a"), F.expr("c.service <=> a.service AND c.hour = a.hour"), "left")
    begins = F.timestamp_add("HOUR", F.col("c.hour"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return table.select("c.service", begins.alias("hour_start"), F.coalesce("a.rides", F.lit(0)).cast("long").alias("rides"), "forecast")
