"""Exploratory analyses of rides, drivers, riders and reviews.

Each function takes source DataFrames and returns a DataFrame; none collects
rows. Ride-level questions are asked of the current rides (latest version
per id). Where a question groups by a driver or rider attribute, rides are
first reduced per driver (or rider) id, so the join to the dimension carries
one row per id instead of every ride of the hot fleet account.

Beside each analysis, a SQL text states the same result over views named
after the source tables; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.calendar import age_years, daypart
from ridelens.functions.ratings import is_cancelled, is_completed, normalized_make
from ridelens.operators.relational import attach, attach_salted, hot_keys, reviewed_ride_ids
from ridelens.operators.versions import CURRENT_RIDES_SQL, current_rides

# --------------------------------------------------------------------------
# Drivers without rides


def inactive_driver_ids(drivers: DataFrame, rides: DataFrame) -> DataFrame:
    """Distinct driver ids that no rides row names (cancelled and repeated rows included).

    The set difference is planned as a distinct on each side followed by an
    anti join: the rides side is reduced to distinct driver ids map-side
    before anything is shuffled.
    """
    ids = drivers.select("id").distinct()
    active = rides.select(F.col("driver_id").alias("id")).distinct()
    return ids.join(active, ids["id"].eqNullSafe(active["id"]), "left_anti")


def inactive_drivers(drivers: DataFrame, rides: DataFrame) -> DataFrame:
    """Number of drivers with no ride, as one row ``inactive_drivers``."""
    return inactive_driver_ids(drivers, rides).agg(F.count(F.lit(1)).alias("inactive_drivers"))


INACTIVE_DRIVER_IDS_SQL = """
SELECT id FROM drivers EXCEPT SELECT driver_id FROM rides
"""

INACTIVE_DRIVERS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS inactive_drivers
FROM (SELECT id FROM drivers EXCEPT SELECT driver_id FROM rides)
"""

# --------------------------------------------------------------------------
# Rating by vehicle make


def rating_by_make(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Current rides per (stored star rating, normalised make) cell; empty cells have no row."""
    per_driver = current_rides(rides).groupBy("driver_id", "star_rating").agg(F.count(F.lit(1)).alias("n"))
    matched = attach(per_driver, drivers, "driver_id", "id", [normalized_make("vehicle_make").alias("vehicle_make")])
    return matched.groupBy("star_rating", "vehicle_make").agg(F.sum("n").cast("bigint").alias("rides"))


def rating_by_make_matrix(rides: DataFrame, drivers: DataFrame, makes: list[str] | None = None) -> DataFrame:
    """The same counts as a matrix: one row per stored rating, one column per make.

    Empty cells are null. Without ``makes``, the column values are the
    distinct normalised makes of the drivers table (a bounded list: one entry
    per make), sorted, so the pivot needs no discovery pass over the rides.
    """
    cells = rating_by_make(rides, drivers)
    if makes is None:
        found = drivers.select(normalized_make().alias("m")).where(F.col("m").isNotNull()).distinct()
        makes = sorted(r.m for r in found.collect())
    return cells.groupBy("star_rating").pivot("vehicle_make", makes).agg(F.sum("rides"))


RATING_BY_MAKE_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT r.star_rating, lower(trim(d.vehicle_make)) AS vehicle_make, CAST(count(*) AS BIGINT) AS rides
FROM current_rides r JOIN drivers d ON d.id = r.driver_id
GROUP BY 1, 2
"""
)

# --------------------------------------------------------------------------
# Student rides by time


def _student_rides(rides: DataFrame, riders: DataFrame, part) -> DataFrame:
    """Current rides of students with a recorded sex, counted per (sex, part)."""
    per_rider = (
        current_rides(rides)
        .select("rider_id", part.alias("part"))
        .groupBy("rider_id", "part")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    students = riders.where(F.col("student") & F.col("sex").isNotNull())
    matched = attach(per_rider, students, "rider_id", "id", ["sex"])
    return matched.groupBy("sex", "part").agg(F.sum("n").cast("bigint").alias("rides"))


def student_rides_by_daypart(rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Rides of students of known sex per (sex, daypart); cancelled rides included."""
    return _student_rides(rides, riders, daypart("date_time")).withColumnRenamed("part", "daypart")


def student_rides_by_month(rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Rides of students of known sex per (sex, month 1-12)."""
    return _student_rides(rides, riders, F.month("date_time")).withColumnRenamed("part", "month")


def student_rides_by_weekday(rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Rides of students of known sex per (sex, weekday 1 = Sunday .. 7)."""
    return _student_rides(rides, riders, F.dayofweek("date_time")).withColumnRenamed("part", "dayofweek")


DAYPARTS = ("morning", "afternoon", "evening", "midnight")


def student_rides_matrix(rides: DataFrame, riders: DataFrame, by: str = "daypart") -> DataFrame:
    """Student rides as a matrix: one row per sex, one column per ``by`` value, empty cells null.

    The columns are fixed (the four dayparts in day order, months 1-12 or
    weekdays 1-7), so the schema does not depend on the data and the pivot
    needs no discovery pass.
    """
    long, values = {
        "daypart": (student_rides_by_daypart, list(DAYPARTS)),
        "month": (student_rides_by_month, list(range(1, 13))),
        "dayofweek": (student_rides_by_weekday, list(range(1, 8))),
    }[by]
    matrix = long(rides, riders).groupBy("sex").pivot(by, values).agg(F.sum("rides"))
    return matrix.select("sex", *[F.col(f"`{v}`").alias(str(v)) for v in values])


DAYPART_SQL = """CASE WHEN hour(date_time) BETWEEN 6 AND 12 THEN 'morning'
     WHEN hour(date_time) BETWEEN 13 AND 18 THEN 'afternoon'
     WHEN hour(date_time) BETWEEN 19 AND 23 THEN 'evening'
     ELSE 'midnight' END"""

_STUDENT_RIDES_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT s.sex, {part} AS {name}, CAST(count(*) AS BIGINT) AS rides
FROM current_rides r JOIN riders s ON s.id = r.rider_id
WHERE s.student AND s.sex IS NOT NULL
GROUP BY 1, 2
"""
)

STUDENT_RIDES_BY_DAYPART_SQL = _STUDENT_RIDES_SQL.format(part=DAYPART_SQL, name="daypart")
STUDENT_RIDES_BY_MONTH_SQL = _STUDENT_RIDES_SQL.format(part="CAST(month(date_time) AS INT)", name="month")
STUDENT_RIDES_BY_WEEKDAY_SQL = _STUDENT_RIDES_SQL.format(
    part="CAST(dayofweek(date_time) + 1 AS INT)", name="dayofweek"
)

def _student_matrix_sql(part: str, values: list) -> str:
    cells = ",\n       ".join(
        f"CAST(sum(CASE WHEN part = {v!r} THEN 1 END) AS BIGINT) AS \"{v}\"" for v in values
    )
    return (
        "WITH"
        + CURRENT_RIDES_SQL
        + f"""
SELECT s.sex,
       {cells}
FROM (SELECT rider_id, {part} AS part FROM current_rides) r JOIN riders s ON s.id = r.rider_id
WHERE s.student AND s.sex IS NOT NULL
GROUP BY s.sex
"""
    )


STUDENT_RIDES_DAYPART_MATRIX_SQL = _student_matrix_sql(DAYPART_SQL, list(DAYPARTS))
STUDENT_RIDES_MONTH_MATRIX_SQL = _student_matrix_sql("CAST(month(date_time) AS INT)", list(range(1, 13)))
STUDENT_RIDES_WEEKDAY_MATRIX_SQL = _student_matrix_sql("CAST(dayofweek(date_time) + 1 AS INT)", list(range(1, 8)))

# --------------------------------------------------------------------------
# Missing distances


def missing_distance_audit(rides: DataFrame) -> DataFrame:
    """Distinct (cancelled, distance) pairs among rides rows with no distance."""
    return rides.where(F.col("distance").isNull()).select("cancelled", "distance").distinct()


MISSING_DISTANCE_AUDIT_SQL = """
SELECT DISTINCT cancelled, distance FROM rides WHERE distance IS NULL
"""


def rides_missing_distance(rides: DataFrame) -> DataFrame:
    """Current rides whose distance is null, whatever their cancelled flag."""
    return current_rides(rides).where(F.col("distance").isNull())


RIDES_MISSING_DISTANCE_SQL = "WITH" + CURRENT_RIDES_SQL + "\nSELECT * FROM current_rides WHERE distance IS NULL\n"

# --------------------------------------------------------------------------
# Reviews of rides


def ride_review_flags(rides: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each current ride with ``reviewed`` (boolean) and ``reviewed_int`` (0/1).

    An empty or white-space review still counts; several reviews count once.
    """
    cur = current_rides(rides).select("id", "cancelled")
    ids = reviewed_ride_ids(reviews).withColumn("__hit", F.lit(True))
    joined = cur.join(ids, cur["id"] == ids["ride_id"], "left")
    reviewed = F.coalesce(F.col("__hit"), F.lit(False))
    return joined.select("id", "cancelled", reviewed.alias("reviewed"), reviewed.cast("int").alias("reviewed_int"))


RIDE_REVIEW_FLAGS_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT r.id, r.cancelled,
       r.id IN (SELECT ride_id FROM ride_reviews) AS reviewed,
       CAST(r.id IN (SELECT ride_id FROM ride_reviews) AS INT) AS reviewed_int
FROM current_rides r
"""
)


def review_coverage(rides: DataFrame, reviews: DataFrame) -> DataFrame:
    """Current rides with and without a review, cancelled rides included."""
    flags = ride_review_flags(rides, reviews)
    return flags.groupBy("reviewed").agg(F.count(F.lit(1)).alias("rides"))


REVIEW_COVERAGE_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT id IN (SELECT ride_id FROM ride_reviews) AS reviewed, CAST(count(*) AS BIGINT) AS rides
FROM current_rides GROUP BY 1
"""
)


def reviews_with_ratings(reviews: DataFrame, rides: DataFrame) -> DataFrame:
    """Every review with the stored rating of its ride's current version (null when unknown).

    Each text crosses one shuffle. Much-reviewed rides are split by the place of the
    review in the table, so that copies of one review spread over tasks as well.
    """
    cur = current_rides(rides).select("id", "star_rating")
    place = F.monotonically_increasing_id()
    joined = attach_salted(reviews, cur, "ride_id", "id", ["star_rating"], hot_keys(reviews, "ride_id"), "left", salt_by=place)
    return joined.select("ride_id", "review", "star_rating")


REVIEWS_WITH_RATINGS_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT v.ride_id, v.review, r.star_rating
FROM ride_reviews v LEFT JOIN current_rides r ON r.id = v.ride_id
"""
)


def orphan_reviews(reviews: DataFrame, rides: DataFrame) -> DataFrame:
    """Reviews (copies included) whose ride id matches no rides row.

    The unmatched ride ids are found first, from ids alone; only reviews that name one
    are then kept, so texts of known rides never leave the scan when these ids are few.
    """
    named = reviews.select("ride_id").distinct()
    unknown = named.join(rides.select(F.col("id").alias("ride_id")).distinct(), "ride_id", "left_anti")
    unknown = unknown.select(F.col("ride_id").alias("__unknown"))
    same = F.col("ride_id").eqNullSafe(F.col("__unknown"))
    return reviews.join(unknown, same, "left_semi").select("ride_id", "review")


ORPHAN_REVIEWS_SQL = """
SELECT ride_id, review FROM ride_reviews v
WHERE NOT EXISTS (SELECT 1 FROM rides r WHERE r.id = v.ride_id)
"""

# --------------------------------------------------------------------------
# Ride-level joins


def rides_with_drivers(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Current rides with a known driver, with the make as stored.

    Drivers with very many rides (the fleet account) are salted
    across tasks; see ``attach_salted``.
    """
    cur = current_rides(rides).select("id", "driver_id", "star_rating")
    return attach_salted(cur, drivers, "driver_id", "id", ["vehicle_make"], hot_keys(rides, "driver_id"))


RIDES_WITH_DRIVERS_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT r.id, r.driver_id, r.star_rating, d.vehicle_make
FROM current_rides r JOIN drivers d ON d.id = r.driver_id
"""
)


def rides_with_riders(rides: DataFrame, riders: DataFrame) -> DataFrame:
    """Current rides with a known rider, with the rider's student flag and sex.

    Riders with very many rides are salted as in ``rides_with_drivers``.
    """
    cur = current_rides(rides).select("id", "rider_id", "date_time")
    return attach_salted(cur, riders, "rider_id", "id", ["student", "sex"], hot_keys(rides, "rider_id"))


RIDES_WITH_RIDERS_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT r.id, r.rider_id, r.date_time, s.student, s.sex
FROM current_rides r JOIN riders s ON s.id = r.rider_id
"""
)

# --------------------------------------------------------------------------
# Filters and counts


def completed_rides(rides: DataFrame) -> DataFrame:
    """Current rides with ``cancelled = 0``; null and 1 flags are dropped."""
    return current_rides(rides).where(is_completed("cancelled"))


COMPLETED_RIDES_SQL = "WITH" + CURRENT_RIDES_SQL + "\nSELECT * FROM current_rides WHERE cancelled = 0\n"


def completed_ride_count(rides: DataFrame) -> DataFrame:
    """Number of distinct rides whose current version is completed."""
    return completed_rides(rides).agg(F.count(F.lit(1)).alias("completed_rides"))


COMPLETED_RIDE_COUNT_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + "\nSELECT CAST(count(*) AS BIGINT) AS completed_rides FROM current_rides WHERE cancelled = 0\n"
)


def riders_with_known_sex(riders: DataFrame) -> DataFrame:
    """Riders whose sex is recorded (any non-null text)."""
    return riders.dropna(subset=["sex"])


RIDERS_WITH_KNOWN_SEX_SQL = "SELECT * FROM riders WHERE sex IS NOT NULL"


def rides_per_driver(rides: DataFrame) -> DataFrame:
    """Current rides per driver id, with completed and cancelled counts.

    A plain grouped aggregate: partial aggregation map-side means the fleet
    account's tenth of all rides is reduced before the shuffle.
    """
    return (
        current_rides(rides)
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count_if(is_completed("cancelled")).alias("completed"),
            F.count_if(is_cancelled("cancelled")).alias("cancelled"),
        )
    )


RIDES_PER_DRIVER_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT driver_id, CAST(count(*) AS BIGINT) AS rides,
       CAST(coalesce(count_if(cancelled = 0), 0) AS BIGINT) AS completed,
       CAST(coalesce(count_if(cancelled = 1), 0) AS BIGINT) AS cancelled
FROM current_rides GROUP BY driver_id
"""
)

# --------------------------------------------------------------------------
# Calendar


def ride_calendar_parts(rides: DataFrame) -> DataFrame:
    """Weekday (1 = Sunday), month and hour of each current ride's local start."""
    t = F.col("date_time")
    return current_rides(rides).select(
        "id",
        F.dayofweek(t).alias("dayofweek"),
        F.month(t).alias("month"),
        F.hour(t).alias("hour"),
    )


RIDE_CALENDAR_PARTS_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT id, CAST(dayofweek(date_time) + 1 AS INT) AS dayofweek,
       CAST(month(date_time) AS INT) AS month, CAST(hour(date_time) AS INT) AS hour
FROM current_rides
"""
)


def ride_daypart(rides: DataFrame) -> DataFrame:
    """Hour and part of the day of each current ride."""
    return current_rides(rides).select("id", F.hour("date_time").alias("hour"), daypart("date_time").alias("daypart"))


RIDE_DAYPART_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + "\nSELECT id, CAST(hour(date_time) AS INT) AS hour, "
    + DAYPART_SQL
    + " AS daypart\nFROM current_rides\n"
)


def driver_ages(drivers: DataFrame, as_of=None) -> DataFrame:
    """Each driver's age in whole years on ``as_of`` (default: today)."""
    return drivers.select("id", "birth_date", age_years("birth_date", as_of).alias("age"))


def age_sql(birth: str, as_of: str) -> str:
    """Whole years in SQL: floor of months elapsed (a part month = day difference / 31) over 12."""
    a = f"DATE '{as_of}'"
    return f"""CAST(floor((12 * (year({a}) - year({birth})) + (month({a}) - month({birth}))
      + CASE WHEN day({a}) = day(last_day({a})) AND day({birth}) = day(last_day({birth})) THEN 0
             ELSE (day({a}) - day({birth})) / 31.0 END) / 12) AS INT)"""


DRIVER_AGES_SQL = "SELECT id, birth_date, " + age_sql("birth_date", "2023-07-01") + " AS age FROM drivers"

# --------------------------------------------------------------------------
# Volume and distribution


def rating_distribution(rides: DataFrame) -> DataFrame:
    """Current rides per stored star rating (null and out-of-range values included) and share.

    The share's total is taken over the already aggregated rows (one per
    rating value), so the global window runs over a handful of rows.
    """
    counts = current_rides(rides).groupBy("star_rating").agg(F.count(F.lit(1)).alias("rides"))
    total = F.sum("rides").over(Window.partitionBy())
    return counts.select("star_rating", "rides", (F.col("rides") / total).alias("share"))


RATING_DISTRIBUTION_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT star_rating, CAST(count(*) AS BIGINT) AS rides,
       count(*) / sum(count(*)) OVER () AS share
FROM current_rides GROUP BY star_rating
"""
)


def monthly_ride_volume(rides: DataFrame) -> DataFrame:
    """Per calendar month of the local start: rides, completions, cancellations,
    distinct riders and drivers, and distance driven on completed rides."""
    cur = current_rides(rides)
    completed = is_completed("cancelled")
    return cur.groupBy(F.trunc(F.to_date("date_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(completed).alias("completed"),
        F.count_if(is_cancelled("cancelled")).alias("cancelled"),
        F.count_distinct("rider_id").alias("riders"),
        F.count_distinct("driver_id").alias("drivers"),
        F.coalesce(F.sum(F.when(completed, F.col("distance"))), F.lit(0)).cast("bigint").alias("total_distance"),
    )


MONTHLY_RIDE_VOLUME_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """
SELECT CAST(date_trunc('month', date_time) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS rides,
       CAST(coalesce(count_if(cancelled = 0), 0) AS BIGINT) AS completed,
       CAST(coalesce(count_if(cancelled = 1), 0) AS BIGINT) AS cancelled,
       CAST(count(DISTINCT rider_id) AS BIGINT) AS riders,
       CAST(count(DISTINCT driver_id) AS BIGINT) AS drivers,
       CAST(coalesce(sum(CASE WHEN cancelled = 0 THEN distance END), 0) AS BIGINT) AS total_distance
FROM current_rides GROUP BY 1
"""
)


def cancellation_by_daypart(rides: DataFrame) -> DataFrame:
    """Share of current rides cancelled per part of the day (null flags left out)."""
    cur = current_rides(rides).where(F.col("cancelled").isin(0, 1))
    out = cur.groupBy(daypart("date_time").alias("daypart")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(is_cancelled("cancelled")).alias("cancelled"),
    )
    return out.withColumn("cancel_rate", F.col("cancelled") / F.col("rides"))


CANCELLATION_BY_DAYPART_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + "\nSELECT "
    + DAYPART_SQL
    + """ AS daypart, CAST(count(*) AS BIGINT) AS rides,
       CAST(coalesce(count_if(cancelled = 1), 0) AS BIGINT) AS cancelled,
       coalesce(count_if(cancelled = 1), 0) / count(*) AS cancel_rate
FROM current_rides WHERE cancelled IN (0, 1) GROUP BY 1
"""
)
