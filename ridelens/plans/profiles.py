"""Rating profiles: how star ratings vary with the ride, the driver and the rider.

A profile is, per value of one attribute, the number of valid (1-5) ratings,
their mean and their sample standard deviation, over completed current
rides. Profiles by a driver or rider attribute reduce rides to exact
per-driver (per-rider) moments first, then join the dimension, so the fleet
account's share of rides never crosses a join as individual rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.calendar import age_years, daypart
from ridelens.functions.ratings import (
    high_rating_label,
    is_cancelled,
    is_completed,
    normalized_make,
    valid_rating,
)
from ridelens.operators.moments import finish_moments, merge_moments, rating_moments
from ridelens.operators.relational import attach, driver_home_income, rating_profile, reviewed_ride_ids
from ridelens.operators.versions import CURRENT_RIDES_SQL, current_rides
from ridelens.plans.exploration import DAYPART_SQL, age_sql


def completed_current(rides: DataFrame) -> DataFrame:
    """Completed (``cancelled = 0``) current rides."""
    return current_rides(rides).where(is_completed("cancelled"))


_PROFILE_COLUMNS = """CAST(count(r) AS BIGINT) AS rating_count, avg(r) AS mean_rating, stddev_samp(r) AS stddev_rating"""
_RATED = "CASE WHEN star_rating BETWEEN 1 AND 5 THEN star_rating END"


def _profile_sql(key_expr: str, key_name: str, source: str, where: str = "cancelled = 0") -> str:
    return (
        "WITH"
        + CURRENT_RIDES_SQL
        + f""",
kept AS (SELECT {key_expr} AS k, {_RATED} AS r FROM {source} WHERE {where})
SELECT k AS {key_name}, {_PROFILE_COLUMNS}
FROM kept GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
    )


# --------------------------------------------------------------------------
# By review presence


def rating_by_reviewed(spark: SparkSession, rides: DataFrame, reviews: DataFrame, view: str = "rating_by_reviewed") -> DataFrame:
    """Rating profile of completed current rides by whether the ride was reviewed (0/1).

    The profile is registered as a temporary view named ``view`` and the
    result is read back through SQL, so it can be queried by name.
    """
    done = completed_current(rides).select("id", "star_rating")
    ids = reviewed_ride_ids(reviews).withColumn("__hit", F.lit(1))
    flagged = done.join(ids, done["id"] == ids["ride_id"], "left").select(
        F.coalesce(F.col("__hit"), F.lit(0)).alias("reviewed"), valid_rating("star_rating").alias("rating")
    )
    rating_profile(flagged, "reviewed", "rating", sort=False).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM `{view}` ORDER BY reviewed")


RATING_BY_REVIEWED_SQL = _profile_sql(
    "CAST(id IN (SELECT ride_id FROM ride_reviews) AS INT)", "reviewed", "current_rides"
)

# --------------------------------------------------------------------------
# By ride attributes (no join)


def rating_by_daypart(rides: DataFrame) -> DataFrame:
    """Rating profile of completed current rides per part of the day."""
    done = completed_current(rides).select(daypart("date_time").alias("daypart"), valid_rating().alias("rating"))
    return rating_profile(done, "daypart", "rating")


RATING_BY_DAYPART_SQL = _profile_sql(DAYPART_SQL, "daypart", "current_rides")


def rating_by_service(rides: DataFrame) -> DataFrame:
    """Rating profile of completed current rides per service level (null = standard)."""
    done = completed_current(rides).select("service", valid_rating().alias("rating"))
    return rating_profile(done, "service", "rating")


RATING_BY_SERVICE_SQL = _profile_sql("service", "service", "current_rides")

# --------------------------------------------------------------------------
# By driver attributes (pre-aggregated per driver)


def _driver_moments(rides: DataFrame) -> DataFrame:
    """Exact rating moments of completed current rides per driver id."""
    return completed_current(rides).groupBy("driver_id").agg(*rating_moments())


def _profile_by_driver(rides: DataFrame, drivers: DataFrame, attribute, name: str) -> DataFrame:
    matched = attach(_driver_moments(rides), drivers, "driver_id", "id", [attribute.alias(name)])
    out = finish_moments(matched.groupBy(name).agg(*merge_moments()))
    return out.orderBy(F.col(name).asc_nulls_first())


def rating_by_vehicle_year(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rating profile of completed current rides per model year of the driver's vehicle."""
    return _profile_by_driver(rides, drivers, F.col("vehicle_year"), "vehicle_year")


RATING_BY_VEHICLE_YEAR_SQL = _profile_sql(
    "d.vehicle_year", "vehicle_year", "current_rides c JOIN drivers d ON d.id = c.driver_id"
)


def rating_by_driver_age(rides: DataFrame, drivers: DataFrame, as_of=None) -> DataFrame:
    """Rating profile of completed current rides per driver age in whole years on ``as_of``."""
    return _profile_by_driver(rides, drivers, age_years("birth_date", as_of), "age")


RATING_BY_DRIVER_AGE_SQL = _profile_sql(
    age_sql("d.birth_date", "2023-07-01"), "age", "current_rides c JOIN drivers d ON d.id = c.driver_id"
)


def rating_by_driver_income(rides: DataFrame, drivers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Rating profile of completed current rides per median income of the driver's home block."""
    with_income = driver_home_income(drivers.select("id", "home_block"), demographics)
    return _profile_by_driver(rides, with_income, F.col("driver_median_income"), "driver_median_income")


RATING_BY_DRIVER_INCOME_SQL = _profile_sql(
    "g.median_income",
    "driver_median_income",
    "current_rides c JOIN drivers d ON d.id = c.driver_id LEFT JOIN demographics g ON g.block_group = d.home_block",
)


def high_rating_share_by_make(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Share of five-star rides per normalised make, among completed rated rides."""
    per_driver = (
        completed_current(rides)
        .where(F.col("star_rating").between(1, 5))
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("rated"), F.count_if(F.col("star_rating") == 5).alias("five_star"))
    )
    matched = attach(per_driver, drivers, "driver_id", "id", [normalized_make().alias("vehicle_make")])
    out = matched.groupBy("vehicle_make").agg(
        F.sum("rated").cast("bigint").alias("rated"), F.sum("five_star").cast("bigint").alias("five_star")
    )
    return out.withColumn("five_star_share", F.col("five_star") / F.col("rated"))


HIGH_RATING_SHARE_BY_MAKE_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT lower(trim(d.vehicle_make)) AS vehicle_make, CAST(count(*) AS BIGINT) AS rated,
       CAST(coalesce(count_if(star_rating = 5), 0) AS BIGINT) AS five_star,
       coalesce(count_if(star_rating = 5), 0) / count(*) AS five_star_share
FROM current_rides c JOIN drivers d ON d.id = c.driver_id
WHERE cancelled = 0 AND star_rating BETWEEN 1 AND 5
GROUP BY 1
"""
)


def driver_scorecard(drivers: DataFrame, rides: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per driver (inactive ones too): ride, cancellation, rating and review totals.

    Current rides meet their review flags on ``id`` (both sides already
    partitioned by ride id after deduplication), are reduced per driver with
    map-side partial aggregation, and only then meet the drivers table.
    """
    cur = current_rides(rides).select("id", "driver_id", "cancelled", "star_rating")
    ids = reviewed_ride_ids(reviews).withColumn("__hit", F.lit(1))
    flagged = cur.join(ids, cur["id"] == ids["ride_id"], "left")
    done = is_completed("cancelled")
    rated = done & F.col("star_rating").between(1, 5)
    per_driver = flagged.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(done).alias("completed"),
        F.count_if(is_cancelled("cancelled")).alias("cancelled"),
        F.count_if(rated).alias("rated"),
        F.sum(F.when(rated, F.col("star_rating"))).alias("__sum"),
        F.count_if(rated & (F.col("star_rating") == 5)).alias("__five"),
        F.count(F.col("__hit")).alias("reviewed_rides"),
    )
    d = drivers.select("id", normalized_make().alias("vehicle_make"))
    joined = d.join(per_driver, d["id"] == per_driver["driver_id"], "left")
    zero = F.lit(0).cast("bigint")
    rated_n = F.coalesce(F.col("rated"), zero)
    return joined.select(
        "id",
        "vehicle_make",
        F.coalesce(F.col("rides"), zero).alias("rides"),
        F.coalesce(F.col("completed"), zero).alias("completed"),
        F.coalesce(F.col("cancelled"), zero).alias("cancelled"),
        rated_n.alias("rated"),
        F.when(rated_n > 0, F.col("__sum") / rated_n).alias("mean_rating"),
        F.when(rated_n > 0, F.col("__five") / rated_n).alias("five_star_share"),
        F.coalesce(F.col("reviewed_rides"), zero).alias("reviewed_rides"),
    )


DRIVER_SCORECARD_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """,
per_driver AS (
  SELECT driver_id, count(*) AS rides, coalesce(count_if(cancelled = 0), 0) AS completed,
         coalesce(count_if(cancelled = 1), 0) AS cancelled,
         coalesce(count_if(cancelled = 0 AND star_rating BETWEEN 1 AND 5), 0) AS rated,
         sum(CASE WHEN cancelled = 0 AND star_rating BETWEEN 1 AND 5 THEN star_rating END) AS s,
         coalesce(count_if(cancelled = 0 AND star_rating = 5), 0) AS five,
         coalesce(count_if(id IN (SELECT ride_id FROM ride_reviews)), 0) AS reviewed_rides
  FROM current_rides GROUP BY driver_id
)
SELECT d.id, lower(trim(d.vehicle_make)) AS vehicle_make,
       CAST(coalesce(p.rides, 0) AS BIGINT) AS rides,
       CAST(coalesce(p.completed, 0) AS BIGINT) AS completed,
       CAST(coalesce(p.cancelled, 0) AS BIGINT) AS cancelled,
       CAST(coalesce(p.rated, 0) AS BIGINT) AS rated,
       CASE WHEN p.rated > 0 THEN p.s / p.rated END AS mean_rating,
       CASE WHEN p.rated > 0 THEN p.five / p.rated END AS five_star_share,
       CAST(coalesce(p.reviewed_rides, 0) AS BIGINT) AS reviewed_rides
FROM drivers d LEFT JOIN per_driver p ON p.driver_id = d.id
"""
)

# --------------------------------------------------------------------------
# By rider segment


def rider_segment_ratings(rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Rating profile of completed current rides per rider (student flag, sex); null sex is a group."""
    per_rider = (
        completed_current(rides)
        .groupBy("rider_id")
        .agg(F.count(F.lit(1)).alias("rides"), *rating_moments())
    )
    matched = attach(per_rider, riders, "rider_id", "id", ["student", "sex"])
    out = matched.groupBy("student", "sex").agg(F.sum("rides").cast("bigint").alias("rides"), *merge_moments())
    return finish_moments(out).drop("stddev_rating")


RIDER_SEGMENT_RATINGS_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + f"""
SELECT s.student, s.sex, CAST(count(*) AS BIGINT) AS rides,
       CAST(count({_RATED}) AS BIGINT) AS rating_count, avg({_RATED}) AS mean_rating
FROM current_rides c JOIN riders s ON s.id = c.rider_id
WHERE cancelled = 0
GROUP BY 1, 2
"""
)

# --------------------------------------------------------------------------
# Five-star label


def high_rating_labels(rides: DataFrame) -> DataFrame:
    """Completed current rides rated 1-5 with ``high_rating`` 1.0 for five stars, else 0.0."""
    kept = completed_current(rides).where(F.col("star_rating").between(1, 5))
    return kept.select("id", "star_rating", high_rating_label("star_rating").alias("high_rating"))


HIGH_RATING_LABELS_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT id, star_rating, CASE WHEN star_rating > 4 THEN 1.0 ELSE 0.0 END::DOUBLE AS high_rating
FROM current_rides WHERE cancelled = 0 AND star_rating BETWEEN 1 AND 5
"""
)


def rating_label_crosstab(rides: DataFrame) -> DataFrame:
    """Completed current rides per stored rating, split by the derived five-star label.

    Missing combinations are 0. One grouped aggregate with two conditional
    counts (the long form of ``DataFrame.crosstab``).
    """
    kept = completed_current(rides).select("star_rating", high_rating_label("star_rating").alias("high_rating"))
    return kept.groupBy("star_rating").agg(
        F.count_if(F.col("high_rating") == 0.0).alias("n_low"),
        F.count_if(F.col("high_rating") == 1.0).alias("n_high"),
    )


RATING_LABEL_CROSSTAB_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT star_rating, CAST(coalesce(count_if(NOT coalesce(star_rating > 4, false)), 0) AS BIGINT) AS n_low,
       CAST(coalesce(count_if(coalesce(star_rating > 4, false)), 0) AS BIGINT) AS n_high
FROM current_rides WHERE cancelled = 0 GROUP BY star_rating
"""
)
