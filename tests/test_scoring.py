"""Saved models predict the same after loading; unseen categories follow the caller's choice."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ridelens.operators.features import feature_rows
from ridelens.operators.versions import current_rides
from ridelens.plans import scoring
from ridelens.plans.modeling import Sources, classification_table, lasso_holdout_summary
from ridelens.sources.tables import read_table

AS_OF = "2023-07-01"


@pytest.fixture(scope="module")
def src(spark, sf0001):
    return Sources(*(read_table(spark, sf0001, t) for t in ("rides", "drivers", "ride_reviews", "demographics")))


@pytest.fixture(scope="module")
def model(spark, src):
    return scoring.fit_star_rating_model(spark, src, AS_OF)


def test_loaded_model_scores_all_rides_alike(spark, src, model, scratch):
    model.save(f"{scratch}/model")
    before = scoring.score_rides(model, src, AS_OF)
    after = scoring.score_rides(PipelineModel.load(f"{scratch}/model"), src, AS_OF)
    rows = {r.id: r.prediction for r in before.collect()}
    assert rows and rows == {r.id: r.prediction for r in after.collect()}


def test_unseen_make(spark, src, model):
    rows = feature_rows(src.rides, src.drivers, src.reviews, src.demographics, AS_OF).limit(5)
    known = model.stages[0].labelsArray[1]
    new = rows.withColumn("vehicle_make", F.lit("a make without rides"))
    rarest = rows.withColumn("vehicle_make", F.lit(known[-1]))
    assert scoring.score_rows(model, new, "skip").count() == 0
    got, want = (sorted(map(tuple, scoring.score_rows(model, r, "last").collect())) for r in (new, rarest))
    assert len(got) == 5 and got == want
    with pytest.raises(Py4JJavaError, match="Unseen label"):
        scoring.score_rows(model, new).collect()
    with pytest.raises(ValueError):
        scoring.score_rows(model, new, "keep")


def test_forest_is_chosen_from_a_grid(spark, src):
    forest = scoring.fit_high_rating_model(spark, src, AS_OF, grid=[{"numTrees": 2, "maxDepth": 1}, {"numTrees": 3, "maxDepth": 3}], hard_labels=True)
    scored = scoring.score_rides(forest, src, AS_OF)
    assert scored.columns == ["id", "probability_1", "prediction"]
    assert scored.where("probability_1 between 0 and 1").count() == scored.count() > 0


@pytest.fixture(scope="module")
def larger(spark, sf001):
    return Sources(*(read_table(spark, sf001, t) for t in ("rides", "drivers", "ride_reviews", "demographics")))


def test_new_rides_are_scored_by_saved_models(spark, larger, scratch):
    incomplete = larger.drivers.withColumn("vehicle_color", F.when(F.col("id") % 5 != 0, F.col("vehicle_color")))
    incomplete = incomplete.withColumn("home_block", F.when(F.col("id") % 7 != 0, F.col("home_block")).otherwise(-1))
    src = Sources(larger.rides, incomplete, larger.reviews, larger.demographics)
    got = scoring.score_new_rides(spark, src, "2023-06-01", f"{scratch}/models", AS_OF)
    PipelineModel.load(f"{scratch}/models/star_rating"), PipelineModel.load(f"{scratch}/models/high_rating")

    new = current_rides(larger.rides).where("cancelled = 0 and date_time >= '2023-06-01'").join(incomplete.withColumnRenamed("id", "driver_id"), "driver_id")
    rows = new.join(got, "id", "left").toPandas()
    assert len(rows) == got.count() == new.count()
    known = set(larger.demographics.where("median_income is not null").toPandas().block_group)
    assert (rows.predicted_rating.notna() == rows.home_block.isin(known)).all() and (rows.probability_5.notna() == rows.predicted_rating.notna()).all()
    assert rows[rows.vehicle_color.isna()].predicted_rating.notna().any()
    rated = rows[rows.star_rating.between(1, 5) & rows.predicted_rating.notna()]
    assert ((rated.star_rating - rated.predicted_rating) ** 2).mean() ** 0.5 < rated.star_rating.std()
    high, low = (rated[(rated.star_rating == 5) == side].probability_5.to_numpy() for side in (True, False))
    wins = (high[:, None] > low).mean() + (high[:, None] == low).mean() / 2
    assert wins > 0.6


def test_forest_selection(spark, larger):
    table = classification_table(larger, AS_OF)
    tuned = scoring.forest_grid_selection(spark, table, num_trees=(3, 2), max_depths=(2, 1))
    curve = [tuple(r) for r in tuned.curve.collect()]
    assert [c[:2] for c in curve] == [(2, 1), (3, 1), (2, 2), (3, 2)] and sum(c[3] for c in curve) == 1
    best = max(range(4), key=lambda i: curve[i][2])  # the first of equals: shallower, then smaller
    assert curve[best][3] and tuned.model.getNumTrees == curve[best][0]
    with pytest.raises(AttributeError):
        scoring.forest_grid_selection(spark, table, elasticNetParam=(0.5,))


def test_winner_of_the_holdout_is_summarised(spark, larger):
    figures = {r.name: r.value for r in lasso_holdout_summary(spark, larger, AS_OF).collect()}
    assert figures["coef_0"] < 0 and figures["train_r2"] > 0.05 and 0 < figures["train_rmse"] < 2
