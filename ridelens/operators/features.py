"""Feature engineering for the rating models.

Feature rows are completed current rides with a known driver whose vehicle
colour and home-block income are known. Features, in order: ``reviewed``
(0/1), driver ``age`` in whole years at ``as_of``, ``driver_median_income``,
``vehicle_year``, then one-hot slots for colour and make. Categories are
indexed by falling frequency over the feature rows, ties alphabetical; with
n categories there are n-1 slots and the last category is all zeros.

The encoding is a ``pyspark.ml`` pipeline (StringIndexer, OneHotEncoder,
VectorAssembler): fitting it runs one distributed count per categorical
column and keeps only the category lists (bounded by the number of
categories) on the driver.

Features belong to the driver, but for the review flag. What only needs to know
how many rides have the same features reads ``counted_feature_rows``, which
counts rides per driver and so joins and encodes far fewer rows than rides.

Splits and folds are keyed: a row's side is a fixed function of
``(seed, id)`` (the first 32 bits of an MD5), so it does not change with
partitioning, row order, reruns or added rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.calendar import age_years
from ridelens.functions.ratings import is_completed, normalized_make, valid_rating
from ridelens.operators.relational import attach, attach_salted, driver_home_income, hot_keys, reviewed_ride_ids
from ridelens.operators.versions import current_rides

NUMERIC_FEATURES = ["reviewed", "age", "driver_median_income", "vehicle_year"]
PRE_RIDE_NUMERIC_FEATURES = ["age", "driver_median_income", "vehicle_year"]
CATEGORICAL_FEATURES = ["vehicle_color", "vehicle_make"]


def driver_features(drivers: DataFrame, demographics: DataFrame, as_of=None) -> DataFrame:
    """What is known of each ``driver`` and the vehicle, as features; colour and income may be null."""
    known = drivers.select(
        F.col("id").alias("driver"),
        age_years("birth_date", as_of).alias("age"),
        "vehicle_year",
        "vehicle_color",
        normalized_make("vehicle_make").alias("vehicle_make"),
        "home_block",
    )
    return driver_home_income(known, demographics).drop("home_block")


def _completed_with_flag(rides: DataFrame, reviews: DataFrame) -> DataFrame:
    """Completed current rides (id, driver_id, star_rating) with ``reviewed`` as 0 or 1."""
    done = current_rides(rides).where(is_completed("cancelled")).select("id", "driver_id", "star_rating")
    ids = reviewed_ride_ids(reviews).withColumn("__hit", F.lit(1))
    return done.join(ids, done["id"] == ids["ride_id"], "left").select(
        "id", "driver_id", "star_rating", F.coalesce(F.col("__hit"), F.lit(0)).alias("reviewed")
    )


def _encodable_drivers(drivers: DataFrame, demographics: DataFrame, as_of=None) -> DataFrame:
    return driver_features(drivers, demographics, as_of).where("vehicle_color is not null and driver_median_income is not null")


def feature_rows(
    rides: DataFrame, drivers: DataFrame, reviews: DataFrame, demographics: DataFrame, as_of=None
) -> DataFrame:
    """Raw feature columns, one row per completed current ride that can be encoded.

    Columns: id, star_rating (as stored), reviewed, age, driver_median_income,
    vehicle_year, vehicle_color, vehicle_make (trimmed, lower case).
    """
    flagged = _completed_with_flag(rides, reviews)
    d = _encodable_drivers(drivers, demographics, as_of)
    cols = [c for c in d.columns if c != "driver"]
    joined = attach_salted(flagged, d, "driver_id", "driver", cols, hot_keys(rides, "driver_id"))
    return joined.select(
        "id", "star_rating", "reviewed", "age", "driver_median_income", "vehicle_year", "vehicle_color", "vehicle_make"
    )


def counted_feature_rows(
    rides: DataFrame, drivers: DataFrame, reviews: DataFrame, demographics: DataFrame, as_of=None, keys: dict[str, Column] | None = None
) -> DataFrame:
    """``feature_rows`` without ids: one row for a driver's rides that agree, with their number as ``weight``.

    ``keys`` names more columns, computed from the ride's ``id``, in which rides must agree (a fold, a side of a split).
    """
    keys = keys or {}
    flagged = _completed_with_flag(rides, reviews).withColumns(keys)
    alike = flagged.groupBy("driver_id", "star_rating", "reviewed", *keys).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    d = _encodable_drivers(drivers, demographics, as_of)
    return attach(alike, d, "driver_id", "driver", [c for c in d.columns if c != "driver"]).drop("driver_id")


def completed_stage():
    """A pipeline stage keeping completed rides (``cancelled = 0``; boolean flags work too)."""
    from pyspark.ml.feature import SQLTransformer

    return SQLTransformer(statement="SELECT * FROM __THIS__ WHERE CAST(cancelled AS INT) = 0")


def encoding_pipeline(numeric: list[str] | None = None, output: str = "features") -> Pipeline:
    """Index colour and make by frequency, one-hot them (last category dropped), assemble."""
    numeric = list(NUMERIC_FEATURES if numeric is None else numeric)
    ix = [f"{c}_ix" for c in CATEGORICAL_FEATURES]
    cd = [f"{c}_cd" for c in CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=ix, stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=ix, outputCols=cd, dropLast=True),
            VectorAssembler(inputCols=numeric + cd, outputCol=output),
        ]
    )


def _by_weight(rows: DataFrame, column: str, weight: str) -> list[str]:
    """The categories of ``column`` by falling total ``weight``, ties alphabetical."""
    totals = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.sum(weight).alias("__total"))
    return [r[0] for r in totals.orderBy(F.col("__total").desc(), F.col(column).asc()).collect()]


def encode(rows: DataFrame, numeric: list[str] | None = None, weight: str = "") -> tuple[PipelineModel, DataFrame]:
    """Fit the encoding on ``rows`` and return (model, rows with a ``features`` vector).

    ``weight`` names a column that says how many rows a row stands for.
    """
    pipeline = encoding_pipeline(numeric)
    if weight:
        indexer, *others = pipeline.getStages()
        columns = zip(indexer.getInputCols(), indexer.getOutputCols())
        known = [StringIndexerModel.from_labels(_by_weight(rows, c, weight), c, ix) for c, ix in columns]
        pipeline = Pipeline(stages=[*known, *others])
    model = pipeline.fit(rows)
    return model, model.transform(rows)


def rated(encoded: DataFrame) -> DataFrame:
    """Rows with a valid (1-5) rating, with ``label`` as a double."""
    return encoded.where(valid_rating("star_rating").isNotNull()).withColumn("label", F.col("star_rating").cast("double"))


def key_fraction(key: str | Column, seed: int) -> Column:
    """A repeatable pseudo-random number in [0, 1) from ``(seed, key)``: MD5's first 32 bits."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def key_fraction_sql(key: str, seed: int) -> str:
    """The same number in DuckDB SQL."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


def keyed_split(df: DataFrame, train_weight: float = 0.8, seed: int = 12345, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Disjoint (train, test) parts: train when the key's fraction is below ``train_weight``."""
    f = key_fraction(key, seed)
    return df.where(f < train_weight), df.where(f >= train_weight)


def train_test_split(
    df: DataFrame, weights=(0.8, 0.2), seed: int = 12345, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test) of about the given weights.

    With ``key`` the split is keyed (repeatable whatever the partitioning);
    without it, Spark's ``randomSplit``, which can move with partitioning.
    """
    if key is not None:
        return keyed_split(df, weights[0] / (weights[0] + weights[1]), seed, key)
    train, test = df.randomSplit(list(weights), seed)
    return train, test


def fold_number(key: str | Column, folds: int = 3, seed: int = 54321) -> Column:
    """An integer fold number 0..folds-1 fixed by ``(seed, key)``."""
    return F.floor(key_fraction(key, seed) * folds).cast("int")


def keyed_folds(df: DataFrame, folds: int = 3, seed: int = 54321, key: str = "id", name: str = "fold") -> DataFrame:
    """Add each row's ``fold_number``."""
    return df.withColumn(name, fold_number(key, folds, seed))


def one_hot_slots(indexes: DataFrame) -> DataFrame:
    """Add ``slots``: n-1 doubles with 1.0 at the category's index (the last category all zeros)."""
    n = F.count(F.lit(1)).over(Window.partitionBy("feature"))
    with_n = indexes.withColumn("__n", n)
    slots = F.transform(
        F.sequence(F.lit(0), F.col("__n") - 2),
        lambda i: F.when(i == F.col("index"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    empty = F.array().cast("array<double>")
    return with_n.withColumn("slots", F.when(F.col("__n") > 1, slots).otherwise(empty)).drop("__n")
