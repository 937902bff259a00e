"""Rating models: features, keyed splits, a tuned lasso and a tuned random forest.

Regression predicts the star rating (1-5) with an L1-penalised linear model
whose penalty is chosen on a holdout split and by 3-fold cross-validation.
Classification predicts whether a ride gets five stars with a 100-tree
random forest chosen by 3-fold AUC. Every metric is labelled train,
validation or test. The ``reviewed`` feature is only known once a ride is
over; ``rating_regression_pre_ride`` drops it to model what is known before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions.ratings import high_rating_label, is_completed, normalized_make, valid_rating
from ridelens.operators import models as M
from ridelens.operators.evaluation import (
    class_probability,
    confusion_counts,
    hard_label_auc,
    metrics_from_counts,
    regression_metrics,
    roc_auc,
    roc_curve,
)
from ridelens.operators.features import (
    PRE_RIDE_NUMERIC_FEATURES,
    counted_feature_rows,
    encode,
    feature_rows,
    fold_number,
    key_fraction,
    key_fraction_sql,
    keyed_split,
    one_hot_slots,
    rated,
)
from ridelens.operators.relational import attach
from ridelens.operators.versions import CURRENT_RIDES_SQL, current_rides
from ridelens.plans.exploration import age_sql
from ridelens.session import reliable_checkpoint

SPLIT_SEED = 12345
TUNING_SEED = 54321


@dataclass
class Sources:
    """The four tables the models read."""

    rides: DataFrame
    drivers: DataFrame
    reviews: DataFrame
    demographics: DataFrame


def _encoded(src: Sources, as_of, numeric=None, stable: bool = False) -> DataFrame:
    rows = feature_rows(src.rides, src.drivers, src.reviews, src.demographics, as_of)
    if stable:
        # The raw rows carry all the shuffles; checkpoint them once, then fit
        # and apply the row-local encodings on top of the checkpoint.
        rows = reliable_checkpoint(rows)
    _, encoded = encode(rows, numeric)
    return encoded


def regression_table(src: Sources, as_of, numeric=None) -> DataFrame:
    """Rated feature rows (id, star_rating, features, label) over checkpointed raw rows."""
    enc = _encoded(src, as_of, numeric, stable=True)
    return enc.where(valid_rating("star_rating").isNotNull()).select(
        "id", "star_rating", "features", F.col("star_rating").cast("double").alias("label")
    )


def counted_regression_table(
    src: Sources, as_of, numeric=None, keys: dict[str, Column] | None = None
) -> tuple[PipelineModel, DataFrame]:
    """The encoding of all feature rows, and the rated ones (features, label, ``keys``) counted by ``weight``.

    Rides are counted before they are encoded, and only the counts are checkpointed.
    """
    rows = counted_feature_rows(src.rides, src.drivers, src.reviews, src.demographics, as_of, keys)
    rows = reliable_checkpoint(rows.withColumn("id", F.xxhash64(*rows.columns)), "id", M.LASSO_ROWS_PER_PARTITION)
    encoder, encoded = encode(rows, numeric, "weight")
    return encoder, rated(encoded).select("features", "label", "weight", *(keys or {}))


def classification_table(src: Sources, as_of) -> DataFrame:
    """Rated feature rows with the five-star label (1.0 for 5, 0.0 for 1-4) over checkpointed raw rows."""
    enc = _encoded(src, as_of, stable=True)
    return enc.where(valid_rating("star_rating").isNotNull()).select(
        "id", "star_rating", "features", high_rating_label("star_rating").alias("label")
    )


# --------------------------------------------------------------------------
# Features and splits


def ride_feature_vectors(src: Sources, as_of) -> DataFrame:
    """Each feature row's id, feature vector (as doubles) and stored star rating."""
    enc = _encoded(src, as_of)
    return enc.select("id", vector_to_array("features").alias("features"), "star_rating")


def _feature_rows_sql(as_of: str) -> str:
    return f"""rows AS (
  SELECT c.id, c.star_rating, CASE WHEN c.id IN (SELECT ride_id FROM ride_reviews) THEN 1 ELSE 0 END AS reviewed,
         {age_sql("d.birth_date", as_of)} AS age, g.median_income AS income, d.vehicle_year,
         d.vehicle_color AS color, lower(trim(d.vehicle_make)) AS make
  FROM current_rides c JOIN drivers d ON d.id = c.driver_id JOIN demographics g ON g.block_group = d.home_block
  WHERE c.cancelled = 0 AND d.vehicle_color IS NOT NULL AND g.median_income IS NOT NULL
)"""


RIDE_FEATURE_VECTORS_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + ",\n"
    + _feature_rows_sql("2023-07-01")
    + """,
ci AS (SELECT color, row_number() OVER (ORDER BY count(*) DESC, color) - 1 AS ix FROM rows GROUP BY color),
mi AS (SELECT make, row_number() OVER (ORDER BY count(*) DESC, make) - 1 AS ix FROM rows GROUP BY make),
SELECT r.id,
       list_concat([r.reviewed, r.age, r.income, r.vehicle_year]::DOUBLE[],
                   list_transform(range((SELECT count(*) FROM ci) - 1),
                                  lambda i: CASE WHEN i = ci.ix THEN 1.0 ELSE 0.0 END)::DOUBLE[],
                   list_transform(range((SELECT count(*) FROM mi) - 1),
                                  lambda i: CASE WHEN i = mi.ix THEN 1.0 ELSE 0.0 END)::DOUBLE[]) AS features,
       r.star_rating
FROM rows r JOIN ci USING (color) JOIN mi USING (make)
"""
)


def keyed_train_test_split(src: Sources, as_of, weights=(0.8, 0.2), seed: int = SPLIT_SEED) -> DataFrame:
    """Each rated feature row's side of the split, a fixed function of (seed, ride id)."""
    rows = feature_rows(src.rides, src.drivers, src.reviews, src.demographics, as_of)
    side = F.when(key_fraction("id", seed) < weights[0], "train").otherwise("test")
    return rows.where(valid_rating("star_rating").isNotNull()).select("id", side.alias("split"))


KEYED_TRAIN_TEST_SPLIT_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + ",\n"
    + _feature_rows_sql("2023-07-01")
    + f"""
SELECT id, CASE WHEN {key_fraction_sql("id", SPLIT_SEED)} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM rows WHERE star_rating BETWEEN 1 AND 5
"""
)


def _vehicle_rows(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Completed current rides with a known driver, reduced per driver first (the fleet
    account's rides meet the drivers table as one row)."""
    per_driver = (
        current_rides(rides).where(is_completed("cancelled")).groupBy("driver_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return attach(
        per_driver, drivers, "driver_id", "id", ["vehicle_color", normalized_make().alias("vehicle_make")]
    )


def _weighted_indexes(rows: DataFrame, feature: str) -> DataFrame:
    counts = (
        rows.where(F.col(feature).isNotNull())
        .groupBy(F.col(feature).alias("category"))
        .agg(F.sum("n").cast("bigint").alias("rides"))
    )
    order = Window.orderBy(F.col("rides").desc(), F.col("category").asc())
    return counts.select(
        F.lit(feature).alias("feature"), "category", "rides", (F.row_number().over(order) - 1).cast("int").alias("index")
    )


def vehicle_category_indexes(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Colour and make categories numbered by completed rides carried (ties by name)."""
    rows = _vehicle_rows(rides, drivers)
    return _weighted_indexes(rows, "vehicle_color").unionByName(_weighted_indexes(rows, "vehicle_make"))


_VEHICLE_ROWS_SQL = """vr AS (
  SELECT d.vehicle_color, lower(trim(d.vehicle_make)) AS vehicle_make
  FROM current_rides c JOIN drivers d ON d.id = c.driver_id WHERE c.cancelled = 0
),
ix AS (
  SELECT 'vehicle_color' AS feature, vehicle_color AS category, CAST(count(*) AS BIGINT) AS rides,
         CAST(row_number() OVER (ORDER BY count(*) DESC, vehicle_color) - 1 AS INT) AS index
  FROM vr WHERE vehicle_color IS NOT NULL GROUP BY vehicle_color
  UNION ALL
  SELECT 'vehicle_make', vehicle_make, CAST(count(*) AS BIGINT),
         CAST(row_number() OVER (ORDER BY count(*) DESC, vehicle_make) - 1 AS INT)
  FROM vr GROUP BY vehicle_make
)"""

VEHICLE_CATEGORY_INDEXES_SQL = "WITH" + CURRENT_RIDES_SQL + ",\n" + _VEHICLE_ROWS_SQL + "\nSELECT * FROM ix\n"


def vehicle_one_hot(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each colour and make category with its index and one-hot slot vector (n-1 slots)."""
    return one_hot_slots(vehicle_category_indexes(rides, drivers)).select("feature", "category", "index", "slots")


VEHICLE_ONE_HOT_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + ",\n"
    + _VEHICLE_ROWS_SQL
    + """,
n AS (SELECT feature, count(*) AS n FROM ix GROUP BY feature)
SELECT ix.feature, ix.category, ix.index,
       list_transform(range(n.n - 1), lambda i: CASE WHEN i = ix.index THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS slots
FROM ix JOIN n USING (feature)
"""
)

# --------------------------------------------------------------------------
# Regression


def _placed(*names: str) -> dict[str, Column]:
    """Where a ride's id puts it: in the ``train`` part, in the ``fitted`` part of the holdout, in a ``fold``."""
    places = {
        "train": key_fraction("id", SPLIT_SEED) < 0.8,
        "fitted": key_fraction("id", TUNING_SEED) < 0.75,
        "fold": fold_number("id", 3, TUNING_SEED),
    }
    return {name: places[name] for name in names}


def lasso_fit(spark: SparkSession, src: Sources, as_of, reg_param: float = 0.02) -> DataFrame:
    """Lasso coefficients (slot -1 intercept, then one per feature) fit on all rated rows."""
    _, table = counted_regression_table(src, as_of)
    return M.coefficient_rows(spark, M.fit_lasso(table, reg_param, "weight"))


def lasso_holdout_tuning(spark: SparkSession, src: Sources, as_of) -> DataFrame:
    """Validation RMSE per penalty on one keyed 75/25 split of all rated rows."""
    _, table = counted_regression_table(src, as_of, keys=_placed("fitted"))
    return M.tune_lasso_holdout(spark, table).curve


def lasso_holdout_summary(spark: SparkSession, src: Sources, as_of) -> DataFrame:
    """Intercept, coefficients and training R² and RMSE of the lasso that wins the 75/25 holdout.

    The holdout is cut from the train part of the 80/20 split; the winner is fitted again on all of it.
    """
    _, table = counted_regression_table(src, as_of, keys=_placed("train", "fitted"))
    train = table.where("train")
    return M.regression_summary(spark, M.tune_lasso_holdout(spark, train).model, train)


def lasso_kfold_tuning(spark: SparkSession, src: Sources, as_of, numeric=None) -> DataFrame:
    """Mean 3-fold RMSE per penalty over all rated rows (``numeric`` picks the numeric features)."""
    _, table = counted_regression_table(src, as_of, numeric, _placed("fold"))
    return M.tune_lasso_kfold(spark, table).curve


def lasso_pre_ride_kfold_tuning(spark: SparkSession, src: Sources, as_of) -> DataFrame:
    """The 3-fold tuning curve of the lasso without the review flag (facts known before the ride ends)."""
    return lasso_kfold_tuning(spark, src, as_of, numeric=PRE_RIDE_NUMERIC_FEATURES)


@dataclass
class RegressionReport:
    """Everything the rating regression produces."""

    holdout_curve: DataFrame
    kfold_curve: DataFrame
    summary: DataFrame
    test_predictions: DataFrame
    result: DataFrame


def rating_regression(spark: SparkSession, src: Sources, as_of, numeric=None, with_holdout: bool = True) -> RegressionReport:
    """Keyed 80/20 split; tune the lasso on train (holdout and 3 folds); score the k-fold winner on test.

    Tuning and metrics read the counted rides. Single rides are only read for the test predictions.
    """
    keys = _placed("train", "fold", *(["fitted"] if with_holdout else []))
    encoder, table = counted_regression_table(src, as_of, numeric, keys)
    train = table.where("train")
    holdout = M.tune_lasso_holdout(spark, train) if with_holdout else None
    kfold = M.tune_lasso_kfold(spark, train)
    model = kfold.model
    m = regression_metrics(model.transform(table.where("not train")), "label", "prediction", "weight")
    _, test = keyed_split(feature_rows(src.rides, src.drivers, src.reviews, src.demographics, as_of), 0.8, SPLIT_SEED)
    scored = model.transform(rated(encoder.transform(test)))
    result = m.select(
        *([F.lit(holdout.best_param).alias("best_reg_param_holdout")] if holdout else []),
        F.lit(kfold.best_param).alias("best_reg_param_kfold"),
        F.col("rows").alias("test_rows"),
        F.col("rmse").alias("test_rmse"),
        F.col("r2").alias("test_r2"),
    )
    return RegressionReport(
        holdout_curve=holdout.curve if holdout else None,
        kfold_curve=kfold.curve,
        summary=M.regression_summary(spark, model, train),
        test_predictions=scored.select("id", "star_rating", "prediction"),
        result=result,
    )


def write_report(report, folder: str) -> dict[str, str]:
    """Write every table of a report (dataclass of DataFrames) to ``folder/<part>``; returns the paths."""
    import dataclasses

    paths = {}
    for field in dataclasses.fields(report):
        value = getattr(report, field.name)
        if isinstance(value, DataFrame):
            path = f"{folder.rstrip('/')}/{field.name}"
            value.write.mode("errorifexists").parquet(path)
            paths[field.name] = path
    return paths


def rating_regression_pre_ride(spark: SparkSession, src: Sources, as_of) -> DataFrame:
    """The rating regression without the review flag: only facts known before the ride ends."""
    rep = rating_regression(spark, src, as_of, numeric=PRE_RIDE_NUMERIC_FEATURES, with_holdout=False)
    return rep.result.withColumnRenamed("best_reg_param_kfold", "best_reg_param")


# --------------------------------------------------------------------------
# Classification


@dataclass
class ClassificationReport:
    """Everything the five-star classification produces."""

    label_check: DataFrame
    tuning_curve: DataFrame
    model: object
    test_scores: DataFrame
    roc_points: DataFrame
    result: DataFrame


def label_check(rides: DataFrame) -> DataFrame:
    """Completed current rides per stored rating and five-star label (a crosstab in long form)."""
    done = current_rides(rides).where(is_completed("cancelled"))
    return done.groupBy("star_rating", high_rating_label("star_rating").alias("high_rating")).agg(
        F.count(F.lit(1)).alias("rides")
    )


def high_rating_classification(spark: SparkSession, src: Sources, as_of, grid=None) -> ClassificationReport:
    """Keyed 80/20 split; 3-fold-tuned 100-tree forest on train; test AUC and confusion metrics."""
    table = classification_table(src, as_of)
    train, test = keyed_split(table, 0.8, SPLIT_SEED)
    tuned = M.tune_forest(spark, train, grid, seed=TUNING_SEED)
    scored = tuned.model.transform(test).select(
        "id",
        F.col("label").alias("high_rating"),
        class_probability("probability", 1).alias("probability_1"),
        "prediction",
    )
    scored = scored.persist()
    # All metrics read the rides per score, far fewer rows than rides.
    alike = scored.groupBy("high_rating", "probability_1", "prediction").agg(F.count(F.lit(1)).alias("rides")).persist()
    auc = roc_auc(alike, "high_rating", "probability_1", weight="rides")
    hard = hard_label_auc(alike, "high_rating", "prediction", weight="rides")
    counts = confusion_counts(alike, "high_rating", "prediction", weight="rides")
    cls = metrics_from_counts(counts)
    # One-row results combined as scalar subqueries.
    result = counts.select(
        (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("test_rows"),
        auc.select("auc").scalar().alias("auc"),
        hard.select("hard_label_auc").scalar().alias("hard_label_auc"),
        *[cls.select(c).scalar().alias(c) for c in ("accuracy", "precision", "recall", "f1")],
    )
    return ClassificationReport(
        label_check=label_check(src.rides),
        tuning_curve=tuned.curve,
        model=tuned.model,
        test_scores=scored,
        roc_points=roc_curve(alike, "high_rating", "probability_1", weight="rides"),
        result=result,
    )


def forest_kfold_tuning(spark: SparkSession, src: Sources, as_of, grid=None) -> DataFrame:
    """Mean 3-fold AUC per forest candidate over all labelled rows."""
    return M.tune_forest(spark, classification_table(src, as_of), grid, seed=TUNING_SEED).curve


def _tuned_forest_on_train(spark: SparkSession, src: Sources, as_of):
    table = classification_table(src, as_of)
    train, test = keyed_split(table, 0.8, SPLIT_SEED)
    return M.tune_forest(spark, train, seed=TUNING_SEED).model, test


def predict_high_rating(spark: SparkSession, src: Sources, as_of) -> DataFrame:
    """Test rides scored by the tuned forest: probability of five stars and predicted class."""
    model, test = _tuned_forest_on_train(spark, src, as_of)
    return model.transform(test).select(
        "id",
        F.col("label").alias("high_rating"),
        class_probability("probability", 1).alias("probability_1"),
        "prediction",
    )


def forest_feature_importances(spark: SparkSession, src: Sources, as_of) -> DataFrame:
    """Impurity-decrease share per feature slot of the tuned forest."""
    model, _ = _tuned_forest_on_train(spark, src, as_of)
    return M.feature_importances(spark, model)


def forest_fit(spark: SparkSession, src: Sources, as_of) -> DataFrame:
    """Fit one 100-tree forest on all labelled rows and describe its trees."""
    model = M.fit_forest(classification_table(src, as_of))
    return M.forest_structure(spark, model)
