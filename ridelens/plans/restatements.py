"""How far monthly figures moved after they were first reported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.ratings import is_completed, valid_rating

DAY_MICROS = 86_400_000_000


def restated_monthly_figures(rides: DataFrame, days_after: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Each month's ride count and mean rating as known some days after its end, beside the final ones.

    A report is drawn at midnight (UTC), ``days_after`` days after the first day of the next month.
    A version of a ride counts from its own arrival until the next version's, so every version
    finds the reports it was part of by itself: one shuffle by ride id serves all reports. An exact
    copy is followed by its equal at once and counts in none. Months that only an outdated version
    names are listed too.
    """
    if not days_after:
        raise ValueError("days_after must name at least one report")
    stars = F.when(is_completed("cancelled"), valid_rating("star_rating")).cast("long")
    month = F.trunc(F.col("date_time").cast("date"), "month")
    versions = rides.select("id", F.unix_micros("ingested_at").alias("since"), month.alias("month"), stars.alias("stars"))
    following = F.lead("since").over(Window.partitionBy("id").orderBy("since"))
    versions = versions.withColumn("until", following)
    midnight = F.unix_date(F.add_months("month", 1)).cast("long") * DAY_MICROS
    last = F.col("until").isNull()

    def figures(counts, name: str) -> list:
        return [F.count_if(counts).alias(f"rides_{name}"), F.avg(F.when(counts, F.col("stars"))).alias(f"mean_{name}")]

    sums = figures(last, "final")
    for days in days_after:
        drawn = midnight + days * DAY_MICROS
        sums += figures((F.col("since") <= drawn) & (last | (F.col("until") > drawn)), str(days))
    reports = [
        F.struct(F.lit(days).cast("int").alias("days_after"), F.col(f"rides_{days}").alias("rides"), F.col(f"mean_{days}").alias("mean_rating"))
        for days in days_after
    ]
    return versions.groupBy("month").agg(*sums).select(
        "month", F.inline(F.array(*reports)), F.col("rides_final").alias("final_rides"), F.col("mean_final").alias("final_mean_rating")
    )


RESTATED_MONTHLY_FIGURES_SQL = """
WITH v AS (
  SELECT DISTINCT id, ingested_at, CAST(date_trunc('month', date_time) AS DATE) AS month,
         CASE WHEN cancelled = 0 AND star_rating BETWEEN 1 AND 5 THEN star_rating END AS stars
  FROM rides
),
p AS (
  SELECT month, d AS days_after, timezone('UTC', month + INTERVAL 1 MONTH + to_days(d)) AS drawn
  FROM (SELECT DISTINCT month FROM v), (SELECT unnest([1, 7, 30]) AS d)
),
k AS (
  SELECT p.month AS reported, p.days_after, v.month, v.stars FROM p JOIN v ON v.ingested_at <= p.drawn
  QUALIFY row_number() OVER (PARTITION BY p.month, p.days_after, v.id ORDER BY v.ingested_at DESC) = 1
),
f AS (SELECT month, stars FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1)
SELECT p.month, CAST(p.days_after AS INT) AS days_after,
       (SELECT count(*) FROM k WHERE k.reported = p.month AND k.days_after = p.days_after AND k.month = p.month) AS rides,
       (SELECT avg(stars) FROM k WHERE k.reported = p.month AND k.days_after = p.days_after AND k.month = p.month) AS mean_rating,
       (SELECT count(*) FROM f WHERE f.month = p.month) AS final_rides,
       (SELECT avg(stars) FROM f WHERE f.month = p.month) AS final_mean_rating
FROM p
"""
