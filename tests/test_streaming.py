"""Streaming jobs: final tables equal the batch answers, across restarts and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridelens import jobs
from ridelens.plans import exploration as ex
from ridelens.plans import quality as qa
from ridelens.sources import read_table
from ridelens.streaming import fold_deltas, read_table_snapshot
from ridelens.streaming import maintained as rs
from tests.sql_check import assert_same

CASES = [
    (jobs.stream_clean_rides, qa.CLEAN_RIDES_SQL),
    (jobs.stream_rating_by_make, ex.RATING_BY_MAKE_SQL),
    (jobs.stream_hourly_ride_counts, rs.HOURLY_RIDE_COUNTS_SQL),
    (jobs.stream_driver_scorecard, rs.DRIVER_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_over_whole_table_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.fixture(scope="module")
def landed(spark, odd):
    """The odd rides table landed as five files in arrival order (one folder per landing)."""
    import tempfile

    base = tempfile.mkdtemp(prefix="ridelens-landing-")
    rides = read_table(spark, odd, "rides").withColumn("__part", F.ntile(5).over(Window.orderBy("ingested_at")))
    for i in range(1, 6):
        rides.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(os.path.join(base, f"part{i}"))
    return base


def _land(landed: str, target: str, parts) -> None:
    os.makedirs(target, exist_ok=True)
    for i in parts:
        src = os.path.join(landed, f"part{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(target, f"part{i}-{name}"))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_restart_loses_and_doubles_nothing(spark, odd, landed, scratch, job, sql):
    source = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    _land(landed, source, [1, 2])
    job(spark, odd, out_root=out, source=source)
    _land(landed, source, [3, 4, 5])
    result = job(spark, odd, out_root=out, source=source)
    assert_same(result, odd, sql)


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    # Made-up signed changes, for the replay check only.
    deltas = spark.createDataFrame([(1, 1, 5), (2, 1, 4), (3, -1, 4)], "id long, sign int, star_rating int")
    root = os.path.join(scratch, "counts")
    for _ in range(2):
        fold_deltas(spark, deltas, 0, root, ["star_rating"], {"rides": F.col("sign")})
    got = {r.star_rating: r.rides for r in read_table_snapshot(spark, root).collect()}
    assert got == {5: 1}


def test_correction_after_a_restart_with_an_earlier_clock(spark):
    # A made-up history: the second run's clock is a day behind the first one's.
    rows = "array(named_struct('version', 1L, 'arrived', named_struct('run', 0L, 'at', timestamp'2024-01-02'), 'star_rating', 5),"
    rows += " named_struct('version', 2L, 'arrived', named_struct('run', 1L, 'at', timestamp'2024-01-01'), 'star_rating', 3))"
    batch = spark.sql(f"SELECT 7L AS id, {rows} AS history")
    got = rs.history_deltas(batch, ["star_rating"]).collect()
    assert sorted((r.sign, r.star_rating) for r in got) == [(-1, 5), (1, 3)]


def test_retention_keeps_the_newest_snapshots_it_made(spark, scratch):
    from ridelens.sources import snapshots as snap
    from ridelens.streaming.maintained import SnapshotRetention

    # Made-up signed changes, for the retention check only.
    deltas = spark.createDataFrame([(1, 1, 5)], "id long, sign int, star_rating int")
    root = os.path.join(scratch, "kept")
    keep = SnapshotRetention(spark, root, keep=2)
    for batch_id in range(4):
        fold_deltas(spark, deltas, batch_id, root, ["star_rating"], {"rides": F.col("sign")}, keep)
    assert [n for n, _, ok in snap.list_snapshots(spark, root) if ok] == [2, 3]
    assert {r.star_rating: r.rides for r in read_table_snapshot(spark, root).collect()} == {5: 4}
