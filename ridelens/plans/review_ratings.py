"""Predict a ride's star rating from the words of its reviews.

Each reviewed ride is the set of vocabulary words in its reviews; a linear regression
with an L1 penalty gives a weight to the words that tell something. The vocabulary and the weights come from the
training rides alone.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.ratings import is_completed, valid_rating
from ridelens.functions.text import tokenize
from ridelens.operators.features import keyed_split
from ridelens.operators.models import fit_lasso
from ridelens.operators.text_mining import top_terms
from ridelens.operators.versions import current_rides
from ridelens.session import reliable_checkpoint


def reviewed_ride_words(rides: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rated rides that a review names (id, star_rating), and their distinct words (id, word).

    Copies and repeated words fall together before anything is shuffled, so neither very long
    texts nor a ride with very many reviews make a large row.
    """
    rated = current_rides(rides).where(is_completed("cancelled") & valid_rating("star_rating").isNotNull()).select("id", "star_rating")
    named = reviews.select(F.col("ride_id").alias("id")).distinct()
    words = reviews.select(F.col("ride_id").alias("id"), F.explode(tokenize("review")).alias("word")).distinct()
    return rated.join(named, "id", "left_semi"), words


def predict_rating_from_review(
    spark: SparkSession, rides: DataFrame, reviews: DataFrame, *, vocabulary: int = 2000, least_rides: int = 3, penalty: float = 0.02, seed: int = 12345
) -> DataFrame:
    """Fit on about 80 percent of the reviewed, rated rides; predict the rating of the others.

    ``vocabulary``: at most so many words, the most frequent, each in ``least_rides`` training
    rides or more. A ride without known words gets the prediction for an empty text.
    Predictions are neither rounded nor clipped. Without training rides there is no result.
    """
    rated, words = reviewed_ride_words(rides, reviews)
    rated = reliable_checkpoint(rated)
    train, _ = keyed_split(rated, 0.8, seed)
    found = top_terms(words.join(train, "id", "left_semi").select(F.array("word").alias("words")), "words", vocabulary)
    known = [r.term for r in found.where(F.col("occurrences") >= least_rides).orderBy("term_index").collect()]  # bounded by ``vocabulary``
    listed = F.broadcast(spark.createDataFrame([(w,) for w in known], "word string"))
    sets = words.join(listed, "word").groupBy("id").agg(F.collect_list("word").alias("words"))
    rows = rated.join(sets, "id", "left").withColumn("words", F.coalesce("words", F.array().cast("array<string>")))
    encoder = CountVectorizerModel.from_vocabulary(known or [""], "words", "features", binary=True)
    rows = reliable_checkpoint(encoder.transform(rows).select("id", "star_rating", "features"))
    train, test = keyed_split(rows.withColumn("label", F.col("star_rating").cast("double")), 0.8, seed)
    if train.isEmpty():
        return test.select("id", "star_rating", F.col("label").alias("prediction")).where("false")
    return fit_lasso(train, penalty).transform(test).select("id", "star_rating", "prediction")
