"""Edge cases of the small operators: set difference, flags, pivots, crosstabs, profiles, joins."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ridelens.functions import is_completed, presence_flag
from ridelens.operators.features import completed_stage, train_test_split
from ridelens.operators.relational import crosstab_counts, pivot_count, rating_profile, sql_over_view
from ridelens.operators.versions import current_rides, key_difference
from ridelens.plans.exploration import reviews_with_ratings


def test_key_difference_is_distinct_and_null_safe(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(2,), (None,)], "k int")
    assert [r.k for r in key_difference(left, right).collect()] == [1]


def test_completed_filter_takes_int_boolean_and_null(spark):
    ints = spark.createDataFrame([(0,), (1,), (None,)], "cancelled int")
    bools = spark.createDataFrame([(False,), (True,), (None,)], "cancelled boolean")
    assert [r.cancelled for r in ints.where(is_completed("cancelled")).collect()] == [0]
    assert [r.cancelled for r in bools.where(is_completed("cancelled")).collect()] == [False]
    assert [r.cancelled for r in completed_stage().transform(bools).collect()] == [False]


def test_presence_flag_counts_empty_text(spark):
    df = spark.createDataFrame([(None,), ("",), ("ok",)], "review string")
    assert [r[0] for r in df.select(presence_flag("review").cast("int")).collect()] == [0, 1, 1]


def test_pivot_leaves_empty_cells_null_and_crosstab_zero(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "y")], "r string, c string")
    piv = {r.r: (r.x, r.y) for r in pivot_count(df, "r", "c", ["x", "y"]).collect()}
    assert piv == {"a": (1, None), "b": (None, 1)}
    ct = {r.r: (r.x, r.y) for r in crosstab_counts(df, "r", "c", {"x": "x", "y": "y"}).collect()}
    assert ct == {"a": (1, 0), "b": (0, 1)}


def test_profile_of_one_rating_has_null_stddev(spark):
    df = spark.createDataFrame([("g", 4), ("g", None)], "f string, rating int")
    row = rating_profile(df, "f", "rating").first()
    assert (row.rating_count, row.mean_rating, row.stddev_rating) == (1, 4.0, None)


def test_sql_over_view(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert sql_over_view(df, "xs", "SELECT sum(x) AS s FROM xs").first().s == 3


def test_review_without_ride_keeps_null_rating(spark):
    # Made-up rides and reviews: one correction, one orphan review.
    rides = spark.createDataFrame(
        [(10, 3, "2023-01-01 00:00:00"), (10, 5, "2023-01-02 00:00:00")], "id long, star_rating int, ingested_at string"
    ).withColumn("ingested_at", F.to_timestamp("ingested_at"))
    reviews = spark.createDataFrame([(10, "fine"), (99, "who?")], "ride_id long, review string")
    got = {r.ride_id: r.star_rating for r in reviews_with_ratings(reviews, rides).collect()}
    assert got == {10: 5, 99: None}
    assert current_rides(rides).count() == 1


def test_random_and_keyed_splits(spark):
    ids = spark.range(0, 2000)
    tr, te = train_test_split(ids, (0.8, 0.2), 1)
    assert tr.count() + te.count() == 2000 and tr.join(te, "id").count() == 0
    ktr, kte = train_test_split(ids, (0.8, 0.2), 1, key="id")
    assert ktr.count() + kte.count() == 2000


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from ridelens.operators.relational import attach, attach_salted, hot_keys

    # Made-up facts: key 7 holds most rows; key 9 has no dimension row.
    facts = spark.createDataFrame([(i, 7 if i % 4 else (i % 3), ) for i in range(400)] + [(1000, 9)], "id long, k long")
    dim = spark.createDataFrame([(7, "seven"), (0, "zero"), (1, "one"), (2, "two")], "key long, name string")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys(facts, "k", 0.2)
    assert [tuple(r) for r in hot.collect()] == [(7, math.ceil(300 * 4 * partitions / 401))]
    for how in ("inner", "left"):
        plain = attach(facts, dim, "k", "key", ["name"], how)
        salted = attach_salted(facts, dim, "k", "key", ["name"], hot, how)
        assert sorted(salted.collect()) == sorted(plain.collect())


@pytest.mark.parametrize("share", [0.01, 0.05, 0.2])
def test_hot_keys_never_exceed_their_bound(spark, share):
    import random

    from ridelens.operators.relational import hot_keys

    rnd = random.Random(11)
    # Made-up skewed keys: a few heavy keys and a long tail.
    keys = [rnd.choice([1, 2, 3]) if rnd.random() < 0.4 else rnd.randrange(4, 2000) for _ in range(5000)]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k for r in hot_keys(df, "k", share).collect()}
    assert len(got) <= int(1 / share)
    counts = {k: keys.count(k) for k in set(keys)}
    assert got == {k for k, n in counts.items() if n >= share * len(keys)}
