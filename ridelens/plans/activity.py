"""Drivers and riders over time: working shifts, monthly ratings, returning riders.

Rides are first reduced to rows whose number is bounded by time (a driver's stretches of a
few hours, a rider's months), so the later steps that need order see few rows even for a
driver who carries a tenth of all rides.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.calendar import daypart, start_micros
from ridelens.functions.ratings import is_completed, valid_rating
from ridelens.operators.versions import CURRENT_RIDES_SQL, current_rides

SHIFT_GAP = timedelta(hours=4)

# --------------------------------------------------------------------------
# Shifts


def driver_shifts(rides: DataFrame, gap: timedelta = SHIFT_GAP) -> DataFrame:
    """Each driver's completed rides as shifts, with length, driving time and mean rating.

    A ride opens a shift when it starts more than ``gap`` after the latest end among the
    driver's earlier rides. Rides that start within one stretch of the length ``gap`` can't be
    further apart than that, so they always share a shift: they become one row by plain
    grouping. Only these rows are put in order. A missing duration counts as 0.
    """
    width = int(gap.total_seconds() * 1_000_000)
    if width <= 0:
        raise ValueError("gap must be positive")
    rating = valid_rating("star_rating")
    seconds = F.coalesce(F.col("duration"), F.lit(0)).cast("long")
    done = current_rides(rides).where(is_completed("cancelled"))
    done = done.select("driver_id", start_micros().alias("start"), seconds.alias("seconds"), rating.cast("long").alias("rating"))
    stretches = done.groupBy("driver_id", F.floor(F.col("start") / width).alias("stretch")).agg(
        F.min("start").alias("start"),
        F.max(F.greatest(F.col("start") + F.col("seconds") * 1_000_000, F.col("start"))).alias("end"),
        F.count("*").alias("rides"),
        F.sum("seconds").alias("seconds"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("stars"),
    )
    in_order = Window.partitionBy("driver_id").orderBy("stretch")
    latest = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = stretches.withColumn("opens", F.coalesce(F.col("start") > latest + width, F.lit(True)).cast("int"))
    numbered = opened.withColumn("shift", F.sum("opens").over(in_order))
    return numbered.groupBy("driver_id", "shift").agg(
        F.timestamp_micros(F.min("start")).alias("shift_start"),
        F.timestamp_micros(F.max("end")).alias("shift_end"),
        F.sum("rides").alias("rides"),
        F.sum("seconds").alias("driving_seconds"),
        F.sum("rated").alias("rated"),
        (F.sum("stars") / F.nullif(F.sum("rated"), F.lit(0))).alias("mean_rating"),
    ).drop("shift")


DRIVER_SHIFTS_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """,
r AS (
  SELECT driver_id, star_rating, coalesce(duration, 0) AS seconds,
         CAST(date_time - to_minutes(utc_offset) AS TIMESTAMP) AS start_at,
         CAST(date_time - to_minutes(utc_offset) + to_seconds(coalesce(duration, 0)) AS TIMESTAMP) AS end_at
  FROM current_rides WHERE cancelled = 0
),
s AS (
  SELECT *, max(end_at) OVER (PARTITION BY driver_id ORDER BY start_at
                              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS latest
  FROM r
),
n AS (
  SELECT *, sum(CASE WHEN latest IS NULL OR start_at > latest + INTERVAL 4 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY driver_id ORDER BY start_at RANGE UNBOUNDED PRECEDING) AS turn
  FROM (SELECT DISTINCT driver_id, start_at, latest FROM s)
)
SELECT s.driver_id, timezone('UTC', min(s.start_at)) AS shift_start, timezone('UTC', max(s.end_at)) AS shift_end, CAST(count(*) AS BIGINT) AS rides,
       CAST(sum(s.seconds) AS BIGINT) AS driving_seconds,
       CAST(count(*) FILTER (WHERE s.star_rating BETWEEN 1 AND 5) AS BIGINT) AS rated,
       avg(s.star_rating) FILTER (WHERE s.star_rating BETWEEN 1 AND 5) AS mean_rating
FROM s JOIN n ON n.driver_id = s.driver_id AND n.start_at = s.start_at
GROUP BY s.driver_id, n.turn
"""
)

# --------------------------------------------------------------------------
# Monthly ratings against comparable rides


def driver_monthly_ratings(rides: DataFrame) -> DataFrame:
    """Each driver's mean rating per month beside what comparable rides get, and the month before.

    Comparable are all rated rides of the same month, service and part of the day. Rides
    are counted per driver and such group once; the groups' means come from these counts
    and are joined to them, not to rides. ``rating_index`` above 1 means better than
    expected; ``previous_index`` is null unless the driver has a row for the calendar month before.
    """
    rated = current_rides(rides).where(is_completed("cancelled") & valid_rating("star_rating").isNotNull())
    month = F.trunc(F.col("date_time").cast("date"), "month").alias("month")
    group = ["month", "service", "daypart"]
    cells = rated.groupBy("driver_id", month, "service", daypart("date_time").alias("daypart")).agg(
        F.count("*").alias("rides"), F.sum(F.col("star_rating").cast("long")).alias("stars")
    )
    usual = cells.groupBy(*group).agg((F.sum("stars") / F.sum("rides")).alias("usual"))
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"u.{k}")) for k in group]
    months = cells.alias("c").join(usual.alias("u"), same).groupBy("c.driver_id", "c.month").agg(
        F.sum("rides").alias("rated"), F.sum("stars").alias("stars"), F.sum(F.col("rides") * F.col("usual")).alias("expected")
    )
    months = months.select(
        "driver_id", "month", "rated",
        (F.col("stars") / F.col("rated")).alias("mean_rating"),
        (F.col("expected") / F.col("rated")).alias("expected_rating"),
        (F.col("stars") / F.col("expected")).alias("rating_index"),
    )
    in_order = Window.partitionBy("driver_id").orderBy("month")  # a row for each month
    follows = F.lag("month").over(in_order) == F.add_months("month", -1)
    return months.withColumn("previous_index", F.when(follows, F.lag("rating_index").over(in_order)))


DRIVER_MONTHLY_RATINGS_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """,
r AS (
  SELECT driver_id, star_rating, service, CAST(date_trunc('month', date_time) AS DATE) AS month,
         CASE WHEN hour(date_time) BETWEEN 6 AND 12 THEN 1 WHEN hour(date_time) BETWEEN 13 AND 18 THEN 2
              WHEN hour(date_time) >= 19 THEN 3 ELSE 4 END AS part
  FROM current_rides WHERE cancelled = 0 AND star_rating BETWEEN 1 AND 5
),
e AS (SELECT *, avg(star_rating) OVER (PARTITION BY month, service, part) AS usual FROM r),
m AS (
  SELECT driver_id, month, CAST(count(*) AS BIGINT) AS rated, avg(star_rating) AS mean_rating, avg(usual) AS expected_rating,
         avg(star_rating) / avg(usual) AS rating_index
  FROM e GROUP BY driver_id, month
)
SELECT m.*, p.rating_index AS previous_index
FROM m LEFT JOIN m p ON p.driver_id = m.driver_id AND p.month = m.month - INTERVAL 1 MONTH
"""
)

# --------------------------------------------------------------------------
# Returning riders


def rider_retention(rides: DataFrame) -> DataFrame:
    """Of the riders who first rode in a month, how many ride in each later month.

    A rider becomes one small set of months, from which both the first month and all later
    ones follow.
    """
    done = current_rides(rides).where(is_completed("cancelled"))
    months = done.select("rider_id", (F.year("date_time") * 12 + F.month("date_time") - 1).alias("month"))
    riders = months.groupBy("rider_id").agg(F.collect_set("month").alias("months"))
    active = riders.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = active.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count("*").alias("active_riders"))
    sizes = counts.where("months_since = 0").select("cohort", F.col("active_riders").alias("cohort_riders"))
    return counts.join(sizes, "cohort").select(
        F.make_date(F.expr("cohort div 12").cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "months_since", "cohort_riders", "active_riders",
        (F.col("active_riders") / F.col("cohort_riders")).alias("retention"),
    )


RIDER_RETENTION_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """,
r AS (SELECT DISTINCT rider_id, CAST(date_trunc('month', date_time) AS DATE) AS month FROM current_rides WHERE cancelled = 0),
c AS (SELECT *, min(month) OVER (PARTITION BY rider_id) AS cohort FROM r)
SELECT cohort AS cohort_month, CAST(date_diff('month', cohort, month) AS INT) AS months_since,
       CAST((SELECT count(DISTINCT rider_id) FROM c x WHERE x.cohort = c.cohort) AS BIGINT) AS cohort_riders,
       CAST(count(*) AS BIGINT) AS active_riders,
       count(*) / (SELECT count(DISTINCT rider_id) FROM c x WHERE x.cohort = c.cohort) AS retention
FROM c GROUP BY cohort, month
"""
)
