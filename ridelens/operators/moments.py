"""Mergeable rating moments, for profiles that aggregate before a join.

A rating profile per driver attribute (make, vehicle year, age, income) would
naively join every ride to its driver and then aggregate; with one fleet
account holding a tenth of all rides that join has one huge key. Instead the
rides are first reduced to exact integer moments per driver (count, sum, sum
of squares of valid ratings), which is a map-side-combined aggregate; the
much smaller per-driver table is joined to the drivers and the moments are
added up per attribute. Sums of squares are exact integers, so the variance
computed from them has no cancellation error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.ratings import valid_rating

_N, _S, _SS = "__n", "__s", "__ss"


def rating_moments(rating: Column | None = None) -> list[Column]:
    """Aggregate expressions: count, sum and sum of squares of valid (1-5) ratings."""
    r = valid_rating("star_rating") if rating is None else rating
    return [
        F.count(r).alias(_N),
        F.sum(r.cast("bigint")).alias(_S),
        F.sum((r * r).cast("bigint")).alias(_SS),
    ]


def merge_moments() -> list[Column]:
    """Aggregate expressions that add moments produced by ``rating_moments``."""
    return [F.sum(_N).alias(_N), F.sum(_S).alias(_S), F.sum(_SS).alias(_SS)]


def finish_moments(df: DataFrame) -> DataFrame:
    """Replace moment columns by ``rating_count``, ``mean_rating``, ``stddev_rating``.

    Mean is null without ratings; the sample standard deviation is null
    below two ratings.
    """
    n = F.coalesce(F.col(_N), F.lit(0)).cast("bigint")
    s = F.col(_S).cast("decimal(38,0)")
    ss = F.col(_SS).cast("decimal(38,0)")
    nd = n.cast("decimal(38,0)")
    # Exact integer numerator, then one rounding to double.
    numerator = (nd * ss - s * s).cast("double")
    var = numerator / (n.cast("double") * (n - F.lit(1)).cast("double"))
    keep = [c for c in df.columns if c not in (_N, _S, _SS)]
    return df.select(
        *keep,
        n.alias("rating_count"),
        F.when(n > 0, F.col(_S).cast("double") / n).alias("mean_rating"),
        F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev_rating"),
    )
