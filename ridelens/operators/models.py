"""Model fitting and tuning on Spark ML.

The lasso is ``LinearRegression`` with ``elasticNetParam = 1`` and
standardisation on; Spark minimises
(1/2n)·Σ(y − b − Σ w_j x_j)² + λ·Σ σ_j |w_j| (the intercept unpenalised) with
OWL-QN, aggregating gradients on the executors. The random forest is
``RandomForestClassifier`` (executors build split histograms).

Tuning uses keyed splits and folds, so results repeat whatever the
partitioning. Rides differ only by driver, review flag and rating, so many have
equal features and labels. Tuning first takes those together, with their number
as weight, and then passes over the few different rows instead of all rides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.evaluation import regression_metrics
from ridelens.operators.features import keyed_folds, keyed_split
from ridelens.session import ROWS_PER_PARTITION, reliable_checkpoint

REG_PARAMS = (0.0, 0.02, 0.04, 0.06, 0.08, 0.1)
FOREST_SEED = 42
#: Rows that a forest draws one by one; of a larger table, equal rows are drawn in batches.
SINGLE_DRAWS = 500_000
#: Different rows that share a partition for the lasso, whose many passes take longer to start than to add these up.
LASSO_ROWS_PER_PARTITION = 50_000


def equal_rows(df: DataFrame, *keys: str) -> DataFrame:
    """One row for all that agree in ``features``, ``label`` and ``keys``, with their number as ``weight``.

    Rows that stand for several already, by a ``weight`` of their own, count as so many.
    Least squares and evaluation by weight give what they give over the single rows.
    """
    number = F.sum("weight") if "weight" in df.columns else F.count(F.lit(1)).cast("double")
    return df.groupBy("features", "label", *keys).agg(number.alias("weight"))


def _kept(rows: DataFrame, *keys: str, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Rows that are unique by features, label and ``keys``, checkpointed in an order that these alone decide."""
    return reliable_checkpoint(rows.withColumn("id", F.xxhash64("features", "label", *keys)), "id", rows_per_partition)


def lasso(
    reg_param: float = 0.02, label: str = "label", features: str = "features", weight: str = ""
) -> LinearRegression:
    """L1-penalised least squares with intercept and standardised features; ``weight`` names a column of row weights."""
    return LinearRegression(
        featuresCol=features,
        labelCol=label,
        weightCol=weight,
        elasticNetParam=1.0,
        regParam=reg_param,
        standardization=True,
        fitIntercept=True,
        maxIter=200,
        tol=1e-9,
    )


def fit_lasso(df: DataFrame, reg_param: float = 0.02, weight: str = "") -> LinearRegressionModel:
    return lasso(reg_param, weight=weight).fit(df)


def coefficient_rows(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """One row per term: slot -1 for the intercept, slot j for coefficient j.

    The model has d+1 numbers (d features), so this is a small driver-side table.
    """
    rows = [(-1, float(model.intercept))] + [(j, float(w)) for j, w in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(rows, "slot int, coefficient double")


def _rmse_evaluator() -> RegressionEvaluator:
    return RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse", weightCol="weight")


@dataclass
class Tuned:
    """A tuning result: the curve (one row per candidate) and the refit best model."""

    curve: DataFrame
    best_param: float
    model: object


def tune_lasso_holdout(
    spark: SparkSession, df: DataFrame, grid=REG_PARAMS, train_ratio: float = 0.75, seed: int = 54321
) -> Tuned:
    """Choose λ by RMSE on one keyed train/validation split, then refit on all of ``df``.

    Ties go to the smaller λ. ``curve`` has reg_param, validation_rmse, chosen.
    Rows counted by ``weight`` have no id to split by: their column ``fitted`` says which are for training.
    """
    from concurrent.futures import ThreadPoolExecutor

    parts = (df.where("fitted"), df.where("not fitted")) if "fitted" in df.columns else keyed_split(df, train_ratio, seed)
    train, valid = (_kept(equal_rows(part), rows_per_partition=LASSO_ROWS_PER_PARTITION) for part in parts)

    def score(lam: float) -> float:
        return _rmse_evaluator().evaluate(fit_lasso(train, lam, "weight").transform(valid))

    # Each candidate is an independent distributed fit; submit a few at once.
    with ThreadPoolExecutor(max_workers=4) as pool:
        scores = list(pool.map(score, grid))
    best = min(range(len(grid)), key=lambda i: (scores[i], grid[i]))
    curve = spark.createDataFrame(
        [(float(lam), float(s), i == best) for i, (lam, s) in enumerate(zip(grid, scores))],
        "reg_param double, validation_rmse double, chosen boolean",
    )
    return Tuned(curve, float(grid[best]), fit_lasso(train.unionByName(valid), grid[best], "weight"))


def tune_lasso_kfold(
    spark: SparkSession, df: DataFrame, grid=REG_PARAMS, folds: int = 3, seed: int = 54321, key: str = "id"
) -> Tuned:
    """Choose λ by mean RMSE over keyed folds (``CrossValidator`` with a fold column); refit on ``df``.

    Rows with one ``key`` share a fold. Rows that have a ``fold`` already stay in it.
    """
    est = lasso(weight="weight")
    maps = ParamGridBuilder().addGrid(est.regParam, list(grid)).build()
    cv = CrossValidator(
        estimator=est,
        estimatorParamMaps=maps,
        evaluator=_rmse_evaluator(),
        foldCol="fold",
        numFolds=folds,
        parallelism=4,
    )
    folded = df if "fold" in df.columns else keyed_folds(df, folds, seed, key)
    rows = _kept(equal_rows(folded, "fold"), "fold", rows_per_partition=LASSO_ROWS_PER_PARTITION)
    model: CrossValidatorModel = cv.fit(rows)
    metrics = list(model.avgMetrics)
    best = min(range(len(grid)), key=lambda i: (metrics[i], grid[i]))
    curve = spark.createDataFrame(
        [(float(lam), float(m), i == best) for i, (lam, m) in enumerate(zip(grid, metrics))],
        "reg_param double, mean_rmse double, chosen boolean",
    )
    best_model = model.bestModel if grid[best] == model.bestModel.getRegParam() else fit_lasso(rows, grid[best], "weight")
    return Tuned(curve, float(grid[best]), best_model)


def regression_summary(spark: SparkSession, model: LinearRegressionModel, train: DataFrame) -> DataFrame:
    """Intercept, coefficients and training R² and RMSE, each labelled with ``stage`` = train.

    The training metrics are recomputed from the model's own predictions on
    ``train``, where each row counts by its ``weight`` if there is one.
    """
    coefs = [("intercept", float(model.intercept))] + [
        (f"coef_{j}", float(w)) for j, w in enumerate(model.coefficients.toArray())
    ]
    terms = spark.createDataFrame(coefs, "name string, value double").select("name", F.lit("train").alias("stage"), "value")
    m = regression_metrics(model.transform(train), "label", "prediction", "weight" if "weight" in train.columns else "")
    figures = m.select(
        F.explode(
            F.array(
                F.struct(F.lit("train_r2").alias("name"), F.col("r2").alias("value")),
                F.struct(F.lit("train_rmse").alias("name"), F.col("rmse").alias("value")),
            )
        ).alias("f")
    ).select("f.name", F.lit("train").alias("stage"), "f.value")
    return terms.unionByName(figures)


# --------------------------------------------------------------------------
# Random forest


def forest(num_trees: int = 100, max_depth: int = 5, seed: int = FOREST_SEED) -> RandomForestClassifier:
    """A random forest of the five-star label (Spark's defaults otherwise: 32 bins, Gini)."""
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        probabilityCol="probability",
    )


def forest_rows(df: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``df`` as a forest draws them for its trees: features, label, ``keys`` and ``weight``.

    Up to ``SINGLE_DRAWS`` rows are drawn one by one. Of more rows, equal ones are drawn in
    batches, as large as it takes to make so many draws. Every row counts in its batch's
    weight, and a forest then holds a sample count per tree for each batch, not for each row.
    """
    size = -(-df.count() // SINGLE_DRAWS)
    if size <= 1:
        return df.withColumn("weight", F.lit(1.0))
    batches = F.ceil(F.col("weight") / size).cast("int")
    drawn = equal_rows(df, *keys).withColumn("batch", F.explode(F.sequence(F.lit(1), batches)))
    drawn = drawn.withColumn("weight", F.col("weight") / batches)
    return _kept(drawn, *keys, "batch")


def fit_forest(df: DataFrame, est: RandomForestClassifier | None = None) -> RandomForestClassificationModel:
    """Fit ``est`` (by default 100 trees of depth 5) on all rows of ``df``."""
    return (est or forest()).copy().setWeightCol("weight").fit(forest_rows(df))


def check_forest_grid(est: RandomForestClassifier, maps: list[dict]) -> None:
    """Reject candidate settings that are not parameters of this forest."""
    for m in maps:
        for p in m:
            if p.parent != est.uid or not est.hasParam(p.name):
                raise ValueError(f"parameter {p.name} does not belong to the random forest")


def auc_evaluator(hard_labels: bool = False) -> BinaryClassificationEvaluator:
    """Exact area under the ROC curve (no score binning).

    By default of P(class 1); with ``hard_labels`` of the 0/1 predictions,
    which equals balanced accuracy (TPR + TNR) / 2.
    """
    return BinaryClassificationEvaluator(
        rawPredictionCol="prediction" if hard_labels else "probability",
        labelCol="label",
        metricName="areaUnderROC",
        weightCol="weight",
        numBins=0,
    )


def tune_forest(
    spark: SparkSession,
    df: DataFrame,
    grid: list[dict] | None = None,
    folds: int = 3,
    seed: int = 54321,
    est: RandomForestClassifier | None = None,
    hard_labels: bool = False,
    parallelism: int = 4,
) -> Tuned:
    """Cross-validate forests by mean AUC over keyed folds; refit the best on all of ``df``.

    By default there is one candidate (100 trees of depth 5). A grid is a list of
    candidates, each with values by parameter name, such as
    ``[{"maxDepth": 3}, {"maxDepth": 5}]``; other models' parameters are refused.
    Every (candidate, fold) fit is an independent distributed job; up to
    ``parallelism`` of them are submitted at once so short stages of one fit
    overlap with another's. With a single candidate the final refit does not
    depend on the scores and runs alongside the folds.
    """
    from concurrent.futures import ThreadPoolExecutor

    est = (est or forest()).copy().setWeightCol("weight")
    grid = grid if grid is not None else [{"numTrees": 100, "maxDepth": 5}]
    maps = [{est.getParam(k) if isinstance(k, str) else k: v for k, v in point.items()} for point in grid]
    check_forest_grid(est, maps)
    data = forest_rows(keyed_folds(df, folds, seed), "fold")
    evaluator = auc_evaluator(hard_labels)

    def score(args):
        i, f = args
        model = est.fit(data.where(F.col("fold") != f), maps[i])
        return i, evaluator.evaluate(model.transform(data.where(F.col("fold") == f)))

    def refit(i):
        return est.fit(data, maps[i])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        early = pool.submit(refit, 0) if len(maps) == 1 else None
        results = list(pool.map(score, [(i, f) for i in range(len(maps)) for f in range(folds)]))
        metrics = [0.0] * len(maps)
        for i, m in results:
            metrics[i] += m / folds
        best = max(range(len(maps)), key=lambda i: metrics[i])
        model = early.result() if early is not None else refit(best)
    rows = []
    for i, m in enumerate(maps):
        trees = int(m.get(est.numTrees, est.getNumTrees()))
        depth = int(m.get(est.maxDepth, est.getMaxDepth()))
        rows.append((trees, depth, float(metrics[i]), i == best))
    curve = spark.createDataFrame(rows, "num_trees int, max_depth int, mean_auc double, chosen boolean")
    return Tuned(curve, float(best), model)


def feature_importances(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """One row per feature slot: its share of the total impurity decrease across trees."""
    imp = model.featureImportances.toArray()
    return spark.createDataFrame([(j, float(v)) for j, v in enumerate(imp)], "slot int, importance double")


def forest_structure(spark: SparkSession, model: RandomForestClassificationModel) -> DataFrame:
    """One row per tree of a fitted forest: its weight, depth and number of nodes."""
    rows = [
        (i, float(w), int(t.depth), int(t.numNodes))
        for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))
    ]
    return spark.createDataFrame(rows, "tree int, weight double, depth int, nodes int")
