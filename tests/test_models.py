"""Model jobs on the sf0.01 tables: optimality, tuning curves, quality floors and laws."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.ml.regression import LinearRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ridelens import jobs
from ridelens.operators import models as M
from ridelens.operators.features import keyed_split
from ridelens.plans import modeling as md
from ridelens.session import reliable_checkpoint

AS_OF = "2023-07-01"


@pytest.fixture(scope="module")
def src(spark, sf001):
    return jobs._sources(spark, sf001)


@pytest.fixture(scope="module")
def table(src):
    return md.regression_table(src, AS_OF)


def _xy(table):
    pdf = table.select(vector_to_array("features").alias("x"), "label").toPandas()
    return np.array(pdf.x.tolist()), pdf.label.to_numpy()


def test_lasso_meets_optimality_conditions(spark, src, table):
    coefs = {r.slot: r.coefficient for r in md.lasso_fit(spark, src, AS_OF).collect()}
    x, y = _xy(table)
    b, w = coefs[-1], np.array([coefs[j] for j in range(x.shape[1])])
    resid = y - b - x @ w
    n = len(y)
    lam = 0.02
    sigma = x.std(axis=0)
    grad = -(x * resid[:, None]).sum(axis=0) / n
    assert abs(resid.mean()) < 1e-4
    for j in range(x.shape[1]):
        if sigma[j] == 0:
            assert w[j] == 0
        elif w[j] != 0:
            assert grad[j] + lam * sigma[j] * np.sign(w[j]) == pytest.approx(0, abs=2e-3 * max(1.0, sigma[j]))
        else:
            assert abs(grad[j]) <= lam * sigma[j] * 1.01 + 1e-4


def test_single_feature_lasso_closed_form(spark, table):
    one = table.select(vector_to_array("features")[3].alias("x"), "label")
    from pyspark.ml.feature import VectorAssembler

    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(one)
    lam = 0.04
    model = M.fit_lasso(df, lam)
    pdf = one.toPandas()
    sx = pdf.x.std(ddof=0)
    z = ((pdf.x - pdf.x.mean()) * (pdf.label - pdf.label.mean())).mean() / sx
    slope = np.sign(z) * max(abs(z) - lam, 0) / sx
    assert model.coefficients[0] == pytest.approx(slope, rel=1e-4, abs=1e-6)


def test_tuning_curves_have_one_choice(spark, src):
    curves = (
        md.lasso_holdout_tuning(spark, src, AS_OF),
        md.lasso_kfold_tuning(spark, src, AS_OF),
        md.lasso_pre_ride_kfold_tuning(spark, src, AS_OF),
    )
    for curve in curves:
        rows = curve.collect()
        assert [r.reg_param for r in rows] == list(M.REG_PARAMS)
        assert sum(r.chosen for r in rows) == 1
        metric = curve.columns[1]
        best = min(rows, key=lambda r: (r[metric], r.reg_param))
        assert best.chosen


def test_rating_regression_quality_and_summary(spark, src):
    rep = md.rating_regression(spark, src, AS_OF)
    row = rep.result.first()
    assert row.best_reg_param_holdout in M.REG_PARAMS and row.best_reg_param_kfold in M.REG_PARAMS
    preds = rep.test_predictions.toPandas()
    assert row.test_rows == len(preds)
    std = preds.star_rating.std(ddof=0)
    assert row.test_r2 > 0.05
    assert row.test_rmse < std
    summary = {r.name: r.value for r in rep.summary.collect()}
    assert {r.stage for r in rep.summary.collect()} == {"train"}
    assert "intercept" in summary and "train_r2" in summary and "train_rmse" in summary
    train_ids = md.keyed_train_test_split(src, AS_OF).where("split = 'train'")
    assert train_ids.join(rep.test_predictions, "id").count() == 0


def test_pre_ride_regression_laws(spark, src):
    row = md.rating_regression_pre_ride(spark, src, AS_OF).first()
    assert row.test_r2 >= -0.01
    assert row.best_reg_param in M.REG_PARAMS


def test_forest_grid_rejects_foreign_parameters(spark, table):
    lr = LinearRegression()
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.1]).build()
    with pytest.raises(ValueError):
        M.check_forest_grid(M.forest(), grid)


def test_high_rating_classification_quality(spark, src):
    rep = md.high_rating_classification(spark, src, AS_OF)
    row = rep.result.first()
    scores = rep.test_scores.toPandas()
    assert row.test_rows == len(scores)
    assert row.auc > 0.6
    share = max(scores.high_rating.mean(), 1 - scores.high_rating.mean())
    assert row.accuracy >= share - 0.02
    assert scores.probability_1.between(0, 1).all()
    assert ((scores.probability_1 > 0.5) == (scores.prediction == 1.0)).all()
    curve = rep.tuning_curve.collect()
    assert len(curve) == 1 and curve[0].chosen and 0 <= curve[0].mean_auc <= 1
    assert rep.roc_points.where(F.col("threshold").isNull()).count() == 1


def test_forest_importances_laws(spark, src):
    imp = {r.slot: r.importance for r in md.forest_feature_importances(spark, src, AS_OF).collect()}
    assert all(v >= 0 for v in imp.values())
    assert sum(imp.values()) == pytest.approx(1.0)
    colour_slots = range(4, 4 + 6)
    assert all(imp[0] > imp[j] for j in colour_slots if j in imp)


def test_lasso_summary_metrics_recompute_from_coefficients(spark, src, table):
    from ridelens.operators.features import keyed_split

    rep = md.rating_regression(spark, src, AS_OF, with_holdout=False)
    figures = {r.name: r.value for r in rep.summary.collect()}
    train, _ = keyed_split(table, 0.8, md.SPLIT_SEED)
    x, y = _xy(train)
    w = np.array([figures[f"coef_{j}"] for j in range(x.shape[1])])
    pred = figures["intercept"] + x @ w
    rmse = float(np.sqrt(np.mean((y - pred) ** 2)))
    r2 = 1 - float(np.sum((y - pred) ** 2) / np.sum((y - y.mean()) ** 2))
    assert figures["train_rmse"] == pytest.approx(rmse, rel=1e-9)
    assert figures["train_r2"] == pytest.approx(r2, rel=1e-9)


def test_forest_fit_has_100_shallow_trees(spark, src):
    trees = md.forest_fit(spark, src, AS_OF).collect()
    assert len(trees) == 100
    assert all(t.depth <= 5 and t.nodes >= 1 and t.weight == 1.0 for t in trees)


def test_predicted_scores_are_consistent(spark, src):
    scored = md.predict_high_rating(spark, src, AS_OF).toPandas()
    assert scored.probability_1.between(0, 1).all()
    assert ((scored.probability_1 > 0.5) == (scored.prediction == 1.0)).all()
    assert set(scored.high_rating.unique()) <= {0.0, 1.0}


def test_forest_grid_of_plain_values_picks_the_better(spark):
    """The label depends on two features at once, which a tree of depth 0 cannot tell."""
    rows = [(i, float((i % 2) ^ (i // 2 % 2)), Vectors.dense([i % 2, i // 2 % 2])) for i in range(240)]
    df = spark.createDataFrame(rows, ["id", "label", "features"])
    tuned = M.tune_forest(spark, df, [{"numTrees": 5, "maxDepth": 0}, {"numTrees": 5, "maxDepth": 3}])
    got = [(r.num_trees, r.max_depth, r.chosen) for r in tuned.curve.orderBy("max_depth").collect()]
    assert got == [(5, 0, False), (5, 3, True)]
    assert tuned.model.getMaxDepth() == 3


def _many_equal(spark, rows=3000):
    """Rows with two features that tell most labels, in 12 kinds."""
    return spark.range(rows).select(
        "id",
        array_to_vector(F.array((F.col("id") % 2).cast("double"), (F.col("id") % 3).cast("double"))).alias("features"),
        F.when(F.col("id") % 7 == 0, 1 - F.col("id") % 2).otherwise(F.col("id") % 2).cast("double").alias("label"),
    )


def test_forest_of_many_equal_rows_holds_few(spark, monkeypatch):
    monkeypatch.setattr(M, "SINGLE_DRAWS", 100, raising=False)
    tuned = M.tune_forest(spark, _many_equal(spark), [{"numTrees": 5, "maxDepth": d} for d in (0, 2)], hard_labels=True)
    drawn = tuned.model.summary.predictions
    assert drawn.count() <= 100 + 12 * 3  # batches, and a rest for each kind and fold
    assert drawn.agg(F.sum("weight")).first()[0] == pytest.approx(3000)
    assert [(r.max_depth, r.chosen) for r in tuned.curve.collect()] == [(0, False), (2, True)]


def test_auc_over_batches_is_that_of_the_single_rows(spark, monkeypatch):
    rows = _many_equal(spark)
    single = M.tune_forest(spark, rows, [{"numTrees": 20, "maxDepth": 2}]).curve.first().mean_auc
    monkeypatch.setattr(M, "SINGLE_DRAWS", 300, raising=False)
    tuned = M.tune_forest(spark, rows, [{"numTrees": 20, "maxDepth": 2}])
    assert tuned.curve.first().mean_auc == pytest.approx(single, abs=0.02)
    assert tuned.model.summary.predictions.count() < 3000


@pytest.mark.parametrize("tune", [M.tune_lasso_kfold, M.tune_lasso_holdout])
def test_lasso_tuning_fits_equal_rows_once(spark, tune):
    rows = _many_equal(spark)
    tuned = tune(spark, rows, grid=(0.02, 0.1))
    assert tuned.model.summary.numInstances <= 12 * 3  # each kind of row once in a fold
    single = M.fit_lasso(rows, tuned.best_param)
    assert tuned.model.intercept == pytest.approx(single.intercept, rel=1e-6)
    assert list(tuned.model.coefficients) == pytest.approx(list(single.coefficients), rel=1e-6)


@pytest.fixture(scope="module")
def busy(spark):
    """2000 rides of eight drivers: copies, unrated and cancelled rides, one driver without a known colour."""
    day = dt.datetime(2023, 5, 1)
    rides = [(i, i * i % 8, (i * 7 + i * i % 8) % 6 or None, int(i % 17 == 0), day) for i in range(2000)]
    cars = [("red", "Ash"), ("blue", "ash "), ("red", "Birch"), ("grey", "Birch"), ("blue", "Cedar"), (None, "Ash"), ("grey", "Ash"), ("red", "Elm")]
    drivers = [(d, dt.date(1960 + 3 * d, 1, 1), 2010 + d % 5, colour, make, d % 3) for d, (colour, make) in enumerate(cars)]
    return md.Sources(
        spark.createDataFrame(rides + rides[:50], "id long, driver_id long, star_rating int, cancelled int, ingested_at timestamp"),
        spark.createDataFrame(drivers, "id long, birth_date date, vehicle_year int, vehicle_color string, vehicle_make string, home_block long"),
        spark.createDataFrame([(i,) for i in range(0, 2000, 3)], "ride_id long"),
        spark.createDataFrame([(0, 30000), (1, 52000), (2, 41000)], "block_group long, median_income int"),
    )


@pytest.fixture()
def saved(monkeypatch):
    """How many rows each checkpoint of a rating model's table holds."""
    counts = []

    def counted(df, *args):
        rows = reliable_checkpoint(df, *args)
        counts.append(rows.count())
        return rows

    monkeypatch.setattr(md, "reliable_checkpoint", counted)
    return counts


def test_kfold_tuning_saves_counts_of_rides(spark, busy, saved):
    curve = [tuple(r) for r in md.lasso_kfold_tuning(spark, busy, AS_OF).collect()]
    assert len(saved) == 1 and saved[0] <= 8 * 2 * 6 * 3  # driver, review flag, rating or none, fold
    single = M.tune_lasso_kfold(spark, md.regression_table(busy, AS_OF), seed=md.TUNING_SEED).curve.collect()
    assert [c for _, _, c in curve] == [r.chosen for r in single]
    assert [m for _, m, _ in curve] == pytest.approx([r.mean_rmse for r in single], rel=1e-9)


def test_test_rides_are_predicted_from_counts_of_the_others(spark, busy, saved):
    report = md.rating_regression(spark, busy, AS_OF, with_holdout=False)
    got = {r.id: (r.star_rating, r.prediction) for r in report.test_predictions.collect()}
    assert len(saved) == 1 and saved[0] <= 8 * 2 * 6 * 3 * 2
    train, test = keyed_split(md.regression_table(busy, AS_OF), 0.8, md.SPLIT_SEED)
    want = M.tune_lasso_kfold(spark, train, seed=md.TUNING_SEED).model.transform(test).collect()
    assert {i: stars for i, (stars, _) in got.items()} == {r.id: r.star_rating for r in want}
    assert [got[r.id][1] for r in want] == pytest.approx([r.prediction for r in want], rel=1e-6)
    assert report.result.first().test_rows == len(want)


def test_every_row_counts_in_a_forest_of_batches(spark, monkeypatch):
    monkeypatch.setattr(M, "SINGLE_DRAWS", 100)
    rows = _many_equal(spark)
    drawn = M.fit_forest(rows, M.forest(num_trees=3)).summary.predictions.groupBy("features", "label").agg(F.sum("weight").alias("n"))
    want = rows.groupBy("features", "label").count()
    got, want = ({(r[0], r[1]): r[2] for r in df.collect()} for df in (drawn, want))
    assert got == pytest.approx(want)


def test_a_checkpoint_writes_its_rows_once(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    rows = spark.range(25_000)
    saved = reliable_checkpoint(rows)
    assert len(set(os.listdir(folder)) - before) == 1
    assert saved.rdd.getNumPartitions() == 3 and saved.count() == 25_000
    assert not rows.select("*").storageLevel.useMemory  # nothing stays held
