"""Words and two-word phrases of reviews that go with better or worse ratings."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ridelens.functions.ratings import is_completed, valid_rating
from ridelens.functions.text import remove_stop_words, tokenize
from ridelens.operators.relational import attach_salted, hot_keys
from ridelens.operators.versions import current_rides
from ridelens.session import reliable_checkpoint


def words_and_pairs(text: Column | str) -> Column:
    """The distinct words of a text without stop words, and the distinct pairs of neighbours among them."""
    words = remove_stop_words(tokenize(text))
    fewer = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, fewer), F.slice(words, 2, fewer), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


@F.pandas_udf(DoubleType())
def _one_degree_tail(statistic: pd.Series) -> pd.Series:
    """Chance that a chi-square variable with one degree of freedom exceeds each value."""
    return (statistic / 2).map(lambda half: math.erfc(math.sqrt(half)))


def largest_rank(tested: DataFrame, rate: float) -> tuple[int, int]:
    """How many of the smallest ``p_value``s stand at a false discovery rate, and the number of rows.

    That is the largest rank k whose p-value is at most ``rate`` * k / rows. Counting the values below the
    bound of an upper limit gives a lower limit that is never too low; it is repeated until it stays.
    No table has to be put in order for this.
    """
    rows = rank = tested.count()
    while rank:
        below = tested.where(F.col("p_value") <= rate * rank / rows).count()
        if below == rank:
            break
        rank = below
    return rank, rows


def telling_review_phrases(rides: DataFrame, reviews: DataFrame, least_rides: int = 20, rate: float = 0.05) -> DataFrame:
    """Mean rating of reviewed rides with and without each phrase, and which differences are real.

    ``p_value`` tests the correlation of having the phrase with the rating; ``telling`` marks the phrases
    that stand when so many are tested at once (false discovery ``rate``). A phrase counts once for each ride.
    Only rides with several reviews need their phrases compared for that; all
    others are counted before anything is shuffled.
    """
    rated = current_rides(rides).where(is_completed("cancelled") & valid_rating("star_rating").isNotNull()).select("id", "star_rating")
    named = reviews.groupBy("ride_id").agg((F.count("*") > 1).alias("several"))
    rated = rated.join(named, rated["id"] == named["ride_id"]).select("id", F.col("star_rating").cast("long").alias("stars"), "several")
    rated = reliable_checkpoint(rated)
    n, total, squares = rated.agg(F.count("*"), F.coalesce(F.sum("stars"), F.lit(0)), F.coalesce(F.sum(F.col("stars") ** 2), F.lit(0.0))).first()
    texts = attach_salted(reviews, rated, "ride_id", "id", ["stars", "several"], hot_keys(reviews, "ride_id"), salt_by="review")
    found = texts.select(F.explode(words_and_pairs("review")).alias("phrase"), "stars", F.when(F.col("several"), F.col("ride_id")).alias("ride"))
    once = found.groupBy("phrase", "ride").agg(F.count("*").alias("n"), F.sum("stars").alias("sum"), F.min("stars").alias("one"))
    alone = F.col("ride").isNull()
    counts = once.groupBy("phrase").agg(
        F.sum(F.when(alone, F.col("n")).otherwise(1)).alias("rides"), F.sum(F.when(alone, F.col("sum")).otherwise(F.col("one"))).alias("sum")
    )
    k, with_sum = F.col("rides").cast("double"), F.col("sum")
    spread = k * (n - k) * (n * squares - float(total) ** 2)
    statistic = F.when(spread > 0, (n - 1) * (n * with_sum - k * total) ** 2 / spread).otherwise(0.0)
    tested = counts.where(F.col("rides") >= least_rides).select(
        "phrase", "rides", (with_sum / k).alias("mean_with"),
        F.try_divide(total - with_sum, n - k).alias("mean_without"),
        _one_degree_tail(statistic).alias("p_value"),
    )
    tested = reliable_checkpoint(tested, "phrase")
    rank, rows = largest_rank(tested, rate)
    return tested.withColumn("telling", F.col("p_value") <= rate * rank / rows if rank else F.lit(False))
