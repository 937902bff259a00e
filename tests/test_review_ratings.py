"""Ratings predicted from review words: better than the mean, and a function of the words alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelens.operators.features import keyed_split
from ridelens.plans.review_ratings import predict_rating_from_review
from ridelens.sources.tables import read_table


def test_quality_and_laws(spark, sf001):
    rides, reviews = (read_table(spark, sf001, t) for t in ("rides", "ride_reviews"))
    got = predict_rating_from_review(spark, rides, reviews).toPandas().set_index("id")
    error, spread = got.star_rating - got.prediction, got.star_rating - got.star_rating.mean()
    assert len(got) > 150 and got.prediction.notna().all() and 1 - (error**2).sum() / (spread**2).sum() > 0.05

    # Copies, case and white space change nothing, and neither do the ratings of held-out rides.
    louder = reviews.withColumn("review", F.concat(F.lit("\n "), F.upper("review"), F.lit("  ")))
    _, test = keyed_split(rides, 0.8)
    other = rides.withColumn("star_rating", F.when(F.col("id").isin(got.index.tolist()), F.lit(1)).otherwise(F.col("star_rating")))
    again = predict_rating_from_review(spark, other, reviews.unionAll(louder)).toPandas().set_index("id")
    assert (again.prediction - got.prediction).abs().max() < 1e-6
    assert test.count()


def test_unknown_words_and_no_words(spark, sf0001):
    rides, reviews = (read_table(spark, sf0001, t) for t in ("rides", "ride_reviews"))
    texts = F.when(F.col("ride_id") % 3 == 0, "").when(F.col("ride_id") % 3 == 1, "\U0001f642 !").otherwise(F.concat(F.lit("word"), F.col("ride_id").cast("string")))
    got = predict_rating_from_review(spark, rides, reviews.withColumn("review", texts)).collect()
    assert got and len({r.prediction for r in got}) == 1
    assert predict_rating_from_review(spark, rides.limit(0), reviews).count() == 0
