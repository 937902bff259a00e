"""Do star ratings depend on the vehicle or on being reviewed? Chi-square tests of independence.

Rides are counted per driver, review flag and rating before they meet the drivers table, and
all factors are tested from one small table of counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.ratings import is_completed, normalized_make, valid_rating
from ridelens.operators.relational import attach, reviewed_ride_ids
from ridelens.operators.versions import CURRENT_RIDES_SQL, current_rides

RATINGS = (1, 2, 3, 4, 5)


def chi_square_tail(statistic: float, degrees: int) -> float:
    """Chance that a chi-square variable with ``degrees`` degrees of freedom reaches ``statistic``.

    This is the upper incomplete gamma function at half of both, which for whole degrees is a finite sum.
    """
    if degrees <= 0 or statistic <= 0:
        return 1.0
    half, odd = statistic / 2, degrees % 2
    powers = (odd / 2 + j for j in range(degrees // 2))
    terms = math.fsum(math.exp(-half + i * math.log(half) - math.lgamma(i + 1)) for i in powers)
    return min(1.0, terms + (math.erfc(math.sqrt(half)) if odd else 0.0))


def rating_factor_tests(rides: DataFrame, drivers: DataFrame, reviews: DataFrame) -> DataFrame:
    """For make, colour, model year and being reviewed: does the star rating depend on it, and how strongly?

    A row per factor with Pearson's chi-square statistic, its degrees of freedom and p-value, and
    Cramér's V (0: independent, 1: fully dependent). Rides without a value count only for
    other factors. A factor with a single value, or none, has the statistic 0 and no V.
    """
    rated = current_rides(rides).where(is_completed("cancelled") & valid_rating("star_rating").isNotNull())
    ids = reviewed_ride_ids(reviews).withColumn("hit", F.lit(True))
    flagged = rated.join(ids, rated["id"] == ids["ride_id"], "left").select("driver_id", "star_rating", F.col("hit").isNotNull().alias("reviewed"))
    counts = flagged.groupBy("driver_id", "star_rating", "reviewed").agg(F.count("*").alias("n"))
    vehicle = [normalized_make("vehicle_make").alias("vehicle_make"), "vehicle_color", "vehicle_year"]
    known = attach(counts, drivers, "driver_id", "id", vehicle)
    factors = [F.struct(F.lit(c).alias("factor"), F.col(c).cast("string").alias("value")) for c in ("vehicle_make", "vehicle_color", "vehicle_year", "reviewed")]
    values = known.select(F.inline(F.array(*factors)), "star_rating", "n").groupBy("factor", "value").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("star_rating") == r, F.col("n"))), F.lit(0)) for r in RATINGS]).alias("observed")
    )
    values = values.withColumn("observed", F.when(F.col("value").isNotNull(), F.col("observed")).otherwise(F.array_repeat(F.lit(0).cast("long"), len(RATINGS))))
    whole = Window.partitionBy("factor")  # a row for each value of the factor
    row = F.aggregate("observed", F.lit(0).cast("long"), lambda a, x: a + x)
    totals = F.array(*[F.sum(F.col("observed")[i]).over(whole) for i in range(len(RATINGS))])
    table = values.select("factor", "observed", row.alias("row"), totals.alias("totals")).withColumn("all", F.sum("row").over(whole))
    expected = lambda total: F.try_divide(total * F.col("row"), F.col("all"))
    share = F.zip_with("observed", "totals", lambda o, t: F.when(t * F.col("row") > 0, F.try_divide((o - expected(t)) ** 2, expected(t))).otherwise(0.0))
    tested = table.withColumn("share", F.aggregate(share, F.lit(0.0), lambda a, x: a + x)).groupBy("factor").agg(
        F.sum("row").alias("rides"),
        F.sum("share").alias("statistic"),
        F.count_if(F.col("row") > 0).cast("int").alias("values"),
        F.size(F.filter(F.first("totals"), lambda t: t > 0)).alias("ratings"),
    )
    degrees = F.greatest(F.col("values") - 1, F.lit(0)) * F.greatest(F.col("ratings") - 1, F.lit(0))
    tail = F.udf(lambda statistic, degrees: chi_square_tail(statistic, degrees), "double")  # called once for each factor
    tested = tested.withColumn("degrees", degrees).withColumn("statistic", F.when(F.col("degrees") > 0, F.col("statistic")).otherwise(0.0))
    strength = F.sqrt(F.try_divide("statistic", F.col("rides") * (F.least("values", "ratings") - 1)))
    return tested.select(
        "factor", "rides", "statistic", "degrees", tail("statistic", "degrees").alias("p_value"),
        F.when(F.col("degrees") > 0, strength).alias("cramers_v"),
    )


#: The same without the p-value, which SQL has no function for.
RATING_FACTOR_STATISTICS_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + """,
r AS (
  SELECT c.star_rating AS stars, lower(trim(d.vehicle_make)) AS vehicle_make, d.vehicle_color,
         CAST(d.vehicle_year AS VARCHAR) AS vehicle_year,
         CASE WHEN c.id IN (SELECT ride_id FROM ride_reviews) THEN 'yes' ELSE 'no' END AS reviewed
  FROM current_rides c JOIN drivers d ON d.id = c.driver_id WHERE c.cancelled = 0 AND c.star_rating BETWEEN 1 AND 5
),
f AS (UNPIVOT r ON vehicle_make, vehicle_color, vehicle_year, reviewed INTO NAME factor VALUE val),
v AS (SELECT factor, val, count(*) AS n FROM f GROUP BY ALL),
s AS (SELECT factor, stars, count(*) AS n FROM f GROUP BY ALL),
o AS (SELECT factor, val, stars, count(*) AS n FROM f GROUP BY ALL),
t AS (SELECT factor, count(*) AS n, count(DISTINCT val) AS k, count(DISTINCT stars) AS l FROM f GROUP BY factor),
x AS (
  SELECT v.factor, sum((coalesce(o.n, 0) - v.n * s.n / t.n) ** 2 / (v.n * s.n / t.n)) AS statistic
  FROM v JOIN s ON s.factor = v.factor JOIN t ON t.factor = v.factor
  LEFT JOIN o ON o.factor = v.factor AND o.val = v.val AND o.stars = s.stars
  GROUP BY v.factor
)
SELECT t.factor, CAST(t.n AS BIGINT) AS rides, x.statistic, CAST((k - 1) * (l - 1) AS INT) AS degrees,
       sqrt(x.statistic / (t.n * (least(k, l) - 1))) AS cramers_v
FROM t JOIN x ON x.factor = t.factor
"""
)
