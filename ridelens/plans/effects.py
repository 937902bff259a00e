"""What a review, the vehicle's age, the service level and the time of day do to a ride's rating.

Least squares needs only sums of products. Rides are first counted per driver and
combination of values; all later steps work on these counts.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.calendar import daypart
from ridelens.functions.ratings import is_completed, valid_rating
from ridelens.operators.relational import attach, reviewed_ride_ids
from ridelens.operators.versions import current_rides
from ridelens.session import reliable_checkpoint


def least_squares(products: list[list[Fraction]]) -> tuple[list[int], list[list[Fraction]]]:
    """Solve a regression from the products of its terms, the target being the last one.

    Terms are taken in order by Gauss-Jordan steps; one that earlier terms explain fully leaves nothing
    over and is passed by. Returns the terms taken and the final table: among them it holds
    the inverse of their products, in the last column their coefficients. Fractions keep it exact.
    """
    table, taken = [list(row) for row in products], []
    for k in range(len(table) - 1):
        left = table[k][k]
        if not left:
            continue
        taken.append(k)
        table[k] = [Fraction(1) / left if j == k else value / left for j, value in enumerate(table[k])]
        for i, row in enumerate(table):
            if i != k:
                share = row[k]
                table[i] = [-share * table[k][k] if j == k else value - share * table[k][j] for j, value in enumerate(row)]
    return taken, table


def rating_effects(spark: SparkSession, rides: DataFrame, drivers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Stars that each term adds to a completed ride's rating when the others stay equal.

    Standard errors allow for a driver's rides being alike (clustered by driver). The baseline is a ride of
    the standard service (null) in the morning. A term that is a combination of earlier ones
    has null figures, as all have without rides. Rides of unknown drivers, or of vehicles without a year, are left out.
    There is a term for each service level, so their number must stay small.
    """
    rated = current_rides(rides).where(is_completed("cancelled") & valid_rating("star_rating").isNotNull())
    ids = reviewed_ride_ids(reviews).withColumn("hit", F.lit(True))
    flagged = rated.join(ids, rated["id"] == ids["ride_id"], "left").withColumn("reviewed", F.col("hit").isNotNull())
    counts = flagged.groupBy("driver_id", "reviewed", "service", daypart("date_time").alias("daypart")).agg(
        F.count("*").alias("n"), F.sum(F.col("star_rating").cast("long")).alias("stars")
    )
    counts = reliable_checkpoint(attach(counts, drivers, "driver_id", "id", ["vehicle_year"]).dropna(subset=["vehicle_year"]), "driver_id")
    services = sorted(r.service for r in counts.select("service").distinct().collect() if r.service is not None)

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("long")

    terms = {"intercept": F.lit(1).cast("long"), "reviewed": flag(F.col("reviewed")), "vehicle_year": F.col("vehicle_year").cast("long")}
    terms |= {f"service={s}": flag(F.col("service") == s) for s in services}
    terms |= {f"daypart={d}": flag(F.col("daypart") == d) for d in ("afternoon", "evening", "midnight")}
    values = list(terms.values())

    def total(product: Column) -> Column:
        return F.sum(product.cast("decimal(38,0)"))  # whole numbers, so the sums are exact

    size = len(values)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = counts.agg(*[total(values[i] * values[j] * F.col("n")) for i, j in pairs], *[total(v * F.col("stars")) for v in values]).first()
    products = [[Fraction(0)] * (size + 1) for _ in range(size + 1)]
    for (i, j), value in zip(pairs + [(i, size) for i in range(size)], sums):
        products[i][j] = products[j][i] = Fraction(int(value or 0))
    taken, solved = least_squares(products)
    estimates = {k: float(solved[k][size]) for k in taken}
    errors = {}
    if taken:
        mix = lambda weights: reduce(add, [values[k] * F.lit(float(w)) for k, w in zip(taken, weights)])
        missed = F.col("stars") - F.col("n") * mix(estimates.values())
        shifts = [F.sum(mix([solved[i][j] for j in taken]) * missed).alias(f"shift{i}") for i in taken]
        row = counts.groupBy("driver_id").agg(*shifts).agg(*[F.sqrt(F.sum(F.col(f"shift{i}") ** 2)) for i in taken]).first()
        errors = dict(zip(taken, row))
    found = [(name, estimates.get(k), errors.get(k)) for k, name in enumerate(terms)]
    return spark.createDataFrame(found, "term string, estimate double, std_error double")
