"""Feature vectors, category indexes, one-hot slots and keyed splits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelens import jobs
from ridelens.functions import age_years, daypart
from ridelens.operators.features import encoding_pipeline, key_fraction, keyed_folds, keyed_split, one_hot_slots
from ridelens.plans import modeling as md
from tests.sql_check import assert_same

CASES = [
    (jobs.ride_feature_vectors, md.RIDE_FEATURE_VECTORS_SQL),
    (jobs.keyed_train_test_split, md.KEYED_TRAIN_TEST_SPLIT_SQL),
    (jobs.vehicle_category_indexes, md.VEHICLE_CATEGORY_INDEXES_SQL),
    (jobs.vehicle_one_hot, md.VEHICLE_ONE_HOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_indexer_orders_by_frequency_then_name(spark):
    df = spark.createDataFrame([("b", "x"), ("a", "y"), ("c", "x"), ("c", "x")], "vehicle_color string, vehicle_make string")
    df = df.withColumn("reviewed", F.lit(0)).withColumn("age", F.lit(1)).withColumn(
        "driver_median_income", F.lit(2)
    ).withColumn("vehicle_year", F.lit(3))
    model = encoding_pipeline().fit(df)
    assert list(model.stages[0].labelsArray[0]) == ["c", "a", "b"]
    vecs = {r.vehicle_color: r.vehicle_color_cd.toArray().tolist() for r in model.transform(df).collect()}
    assert vecs == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}


def test_one_hot_slots_last_category_all_zero(spark):
    idx = spark.createDataFrame([("f", "c", 5, 0), ("f", "a", 1, 1), ("f", "b", 1, 2)], "feature string, category string, rides bigint, index int")
    got = {r.category: r.slots for r in one_hot_slots(idx).collect()}
    assert got == {"c": [1.0, 0.0], "a": [0.0, 1.0], "b": [0.0, 0.0]}


def test_keyed_split_ignores_partitioning(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "id")
    a_train, a_test = keyed_split(ids.repartition(1), 0.8, 12345)
    b_train, b_test = keyed_split(ids.repartition(4), 0.8, 12345)
    assert sorted(r.id for r in a_test.collect()) == sorted(r.id for r in b_test.collect())
    assert a_train.join(a_test, "id").count() == 0
    assert a_train.count() + a_test.count() == 5000
    assert abs(a_test.count() / 5000 - 0.2) < 0.02
    folds = keyed_folds(ids, 3, 54321).groupBy("fold").count().collect()
    assert sorted(r.fold for r in folds) == [0, 1, 2]


def test_key_fraction_in_unit_interval(spark):
    vals = spark.range(0, 1000).select(key_fraction("id", 7).alias("f")).agg(F.min("f"), F.max("f")).first()
    assert 0.0 <= vals[0] and vals[1] < 1.0


def test_age_month_end_rule(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], "b date")
    got = [df.select(age_years("b", d)).first()[0] for d in ("2023-02-28", "2024-02-28")]
    assert got == [23, 23]


def test_daypart_boundaries(spark):
    hours = [5, 6, 12, 13, 18, 19, 23, 0]
    rows = [(dt.datetime(2024, 1, 7, h, 30),) for h in hours] + [(None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(daypart("t")).collect()]
    assert got == ["midnight", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "midnight", "midnight"]


def test_weekday_sunday_is_one(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 10, 0),)], "t timestamp_ntz")
    assert df.select(F.dayofweek("t")).first()[0] == 1
