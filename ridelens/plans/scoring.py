"""Fitted rating models that are kept and applied to new rides.

A saved model holds the category lists, the feature assembly and the predictor in one
``pyspark.ml`` pipeline, so new rides are encoded exactly as the training rides were.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.ratings import high_rating_label, is_completed
from ridelens.operators import models as M
from ridelens.operators.evaluation import class_probability
from ridelens.operators.features import driver_features, encode, feature_rows, rated
from ridelens.operators.relational import attach_salted, hot_keys, reviewed_ride_ids
from ridelens.operators.versions import current_rides
from ridelens.plans.modeling import TUNING_SEED, Sources
from ridelens.session import reliable_checkpoint

UNSEEN = ("error", "skip", "first", "last")


def _training_rows(src: Sources, as_of) -> tuple[PipelineModel, DataFrame]:
    encoder, encoded = encode(reliable_checkpoint(feature_rows(src.rides, src.drivers, src.reviews, src.demographics, as_of)))
    return encoder, rated(encoded)


def fit_star_rating_model(spark: SparkSession, src: Sources, as_of=None) -> PipelineModel:
    """The lasso with the best 3-fold penalty, fitted on all rated rides."""
    encoder, rows = _training_rows(src, as_of)
    return PipelineModel([*encoder.stages, M.tune_lasso_kfold(spark, rows, seed=TUNING_SEED).model])


def fit_high_rating_model(spark: SparkSession, src: Sources, as_of=None, grid=None, hard_labels: bool = False) -> PipelineModel:
    """The forest of ``grid`` with the best 3-fold AUC, fitted on all rated rides.

    ``hard_labels`` compares the candidates by the AUC of their 0/1 predictions.
    """
    encoder, rows = _training_rows(src, as_of)
    rows = rows.withColumn("label", high_rating_label("star_rating"))
    return PipelineModel([*encoder.stages, M.tune_forest(spark, rows, grid, seed=TUNING_SEED, hard_labels=hard_labels).model])


def score_rows(model: PipelineModel, rows: DataFrame, unseen: str = "error") -> DataFrame:
    """``prediction`` for feature rows, and ``probability_1`` if the model is a classifier.

    ``unseen`` says what becomes of a colour or make that the training rides did not have:
    ``error`` fails the job, ``skip`` leaves the ride out, ``first`` takes it for the most frequent
    known category and ``last`` for the rarest one, whose one-hot slots are all zero.
    """
    if unseen not in UNSEEN:
        raise ValueError(f"unseen must be one of {UNSEEN}, not {unseen!r}")
    indexer = model.stages[0]
    for column, known in zip(indexer.getInputCols(), indexer.labelsArray, strict=True):
        if unseen == "skip":
            rows = rows.where(F.col(column).isin(list(known)))
        elif unseen != "error":
            instead = known[0] if unseen == "first" else known[-1]
            rows = rows.withColumn(column, F.when(F.col(column).isin(list(known)), F.col(column)).otherwise(instead))
    scored = model.transform(rows)
    chance = [class_probability("probability", 1).alias("probability_1")] if "probability" in scored.columns else []
    return scored.select("id", *chance, "prediction")


def score_rides(model: PipelineModel, src: Sources, as_of=None, unseen: str = "error") -> DataFrame:
    """Predictions for all completed rides of ``src`` that can be encoded, rated or not."""
    return score_rows(model, feature_rows(src.rides, src.drivers, src.reviews, src.demographics, as_of), unseen)


def score_new_rides(spark: SparkSession, src: Sources, cutoff: str, folder: str, as_of=None) -> DataFrame:
    """Learn from the rides before ``cutoff``, save both models, and score the rides from then on.

    The models are saved to ``folder`` as ``star_rating`` and ``high_rating``, each with its
    category lists, and loaded again for scoring. Returns ``id``, ``predicted_rating`` and
    ``probability_5`` for every completed ride of a known driver, rated or not.

    A null colour and a category that the past rides didn't have are taken for the most frequent known
    one, whose effect is known best. Both scores are null where the median income at the driver's home is unknown.

    Features belong to the driver, but for the review flag. So each driver is scored twice,
    with and without a review, and rides only look up their score.
    """
    done = current_rides(src.rides).where(is_completed("cancelled"))
    past = Sources(done.where(F.col("date_time") < F.lit(cutoff).cast("timestamp_ntz")), src.drivers, src.reviews, src.demographics)
    encoder, rows = _training_rows(past, as_of)
    if rows.isEmpty():
        raise ValueError(f"no rated ride before {cutoff} has all features")
    forest = M.fit_forest(rows.withColumn("label", high_rating_label("star_rating")))
    # Folds by driver show which penalty also suits drivers without past rides.
    alike = rows.withColumn("driver", F.xxhash64("age", "driver_median_income", "vehicle_year", "vehicle_color", "vehicle_make"))
    models = {"star_rating": M.tune_lasso_kfold(spark, alike, seed=TUNING_SEED, key="driver").model, "high_rating": forest}
    for name, model in models.items():
        PipelineModel([*encoder.stages, model]).save(f"{folder}/{name}")

    both = driver_features(src.drivers, src.demographics, as_of).withColumn("reviewed", F.explode(F.array(F.lit(0), F.lit(1))))
    both = both.withColumn("id", F.struct("driver", "reviewed"))
    told = both.where("driver_median_income is not null")
    rating, chance = (score_rows(PipelineModel.load(f"{folder}/{name}"), told, unseen="first") for name in models)
    scores = both.select("id").join(rating.select("id", F.col("prediction").alias("predicted_rating")), "id", "left")
    scores = scores.join(chance.select("id", F.col("probability_1").alias("probability_5")), "id", "left")
    scores = scores.groupBy("id.driver").agg(
        *[F.max(F.when(F.col("id.reviewed") == r, F.struct("predicted_rating", "probability_5"))).alias(f"score_{r}") for r in (0, 1)]
    )

    new = done.where(F.col("date_time") >= F.lit(cutoff).cast("timestamp_ntz")).select("id", "driver_id")
    named = reviewed_ride_ids(src.reviews).withColumnRenamed("ride_id", "id").withColumn("reviewed", F.lit(True))
    found = attach_salted(new.join(named, "id", "left"), scores, "driver_id", "driver", ["score_0", "score_1"], hot_keys(src.rides, "driver_id"))
    score = F.when(F.col("reviewed"), F.col("score_1")).otherwise(F.col("score_0"))
    return found.select("id", score["predicted_rating"].alias("predicted_rating"), score["probability_5"].alias("probability_5"))


def forest_grid_selection(
    spark: SparkSession, table: DataFrame, num_trees: tuple[int, ...] = (20, 100), max_depths: tuple[int, ...] = (3, 5), **others
) -> M.Tuned:
    """The forest with the best AUC of its predicted classes, over three folds of ``table``.

    Each pair of tree count and depth is a candidate; ``others`` are more parameters of a forest, each
    with its values. A parameter that a forest doesn't have is refused. Of equals, the shallower and then the smaller forest
    wins. It is fitted again on the whole table.
    """
    grid = [{"maxDepth": d, "numTrees": n} for d in sorted(max_depths) for n in sorted(num_trees)]
    for name, values in others.items():
        grid = [point | {name: value} for point in grid for value in values]
    return M.tune_forest(spark, table, grid, seed=TUNING_SEED, hard_labels=True)
