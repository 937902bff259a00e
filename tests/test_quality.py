"""Data quality jobs: SQL equality, the clean table's upsert law, schema checks, CSV round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridelens import jobs
from ridelens.plans import quality as qa
from ridelens.sources import SchemaMismatch, read_table
from ridelens.sources.tables import check_schema
from tests.sql_check import assert_same, duckdb_result

CASES = [
    (jobs.validate_rides, qa.VALIDATE_RIDES_SQL),
    (jobs.clean_rides, qa.CLEAN_RIDES_SQL),
    (jobs.duplicate_ride_audit, qa.DUPLICATE_RIDE_AUDIT_SQL),
    (jobs.column_null_audit, qa.COLUMN_NULL_AUDIT_SQL),
    (jobs.referential_integrity_audit, qa.REFERENTIAL_INTEGRITY_AUDIT_SQL),
    (jobs.build_joined_all, qa.BUILD_JOINED_ALL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_clean_rides_upsert_in_batches_equals_one_run(spark, odd, scratch):
    rides = read_table(spark, odd, "rides")
    drivers = read_table(spark, odd, "drivers")
    riders = read_table(spark, odd, "riders")
    cut = rides.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    root = os.path.join(scratch, "clean")
    qa.merge_clean_rides(spark, rides.where(F.col("ingested_at") <= cut), drivers, riders, root)
    qa.merge_clean_rides(spark, rides.where(F.col("ingested_at") > cut), drivers, riders, root)
    # A rerun with rows that were already loaded changes nothing.
    qa.merge_clean_rides(spark, rides.where(F.col("ingested_at") > cut), drivers, riders, root)
    batched = qa.read_clean_rides(spark, root)
    whole = qa.clean_rides(rides, drivers, riders).clean
    assert batched.count() == whole.count()
    assert batched.exceptAll(whole).count() == 0 and whole.exceptAll(batched).count() == 0
    assert batched.groupBy("id").count().where("count > 1").count() == 0
    quarantined = qa.read_quarantine(spark, root)
    assert quarantined.where(F.size("broken_rules") == 0).count() == 0
    assert quarantined.join(batched, "id").count() == 0


def _clean_ids(spark, root):
    return sorted(map(tuple, qa.read_clean_rides(spark, root).select("id", "date_time", "star_rating").collect()))


def test_clean_rides_survive_a_load_that_dies(spark, odd, scratch, monkeypatch):
    tables = [read_table(spark, odd, name) for name in ("rides", "drivers", "riders")]
    root = os.path.join(scratch, "clean")
    qa.merge_clean_rides(spark, *tables, root)
    before = _clean_ids(spark, root)

    def die(*_):
        raise RuntimeError("made-up crash before the load is published")

    later = tables[0].withColumn("ingested_at", F.col("ingested_at") + F.expr("interval 1 year")).withColumn("star_rating", F.lit(2))
    for write in (lambda: qa.merge_clean_rides(spark, later, *tables[1:], root), lambda: qa.compact_clean_rides(spark, root)):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(qa.snap, "commit", die)
            write()
        assert _clean_ids(spark, root) == before
    qa.merge_clean_rides(spark, later, *tables[1:], root)
    assert {rating for _, _, rating in _clean_ids(spark, root)} == {2}


def test_correction_may_move_a_ride_to_another_day(spark, odd, scratch):
    rides, drivers, riders = (read_table(spark, odd, name) for name in ("rides", "drivers", "riders"))
    moved = rides.withColumn("ingested_at", F.col("ingested_at") + F.expr("interval 1 year")).withColumn(
        "date_time", F.col("date_time") + F.expr("interval 3 days")
    )
    root = os.path.join(scratch, "clean")
    qa.merge_clean_rides(spark, rides, drivers, riders, root)
    qa.compact_clean_rides(spark, root)
    qa.merge_clean_rides(spark, moved, drivers, riders, root)
    # Late old versions change nothing, before and after compaction.
    qa.merge_clean_rides(spark, rides, drivers, riders, root)
    want = sorted(map(tuple, qa.clean_rides(moved, drivers, riders).clean.select("id", "date_time", "star_rating").collect()))
    assert _clean_ids(spark, root) == want
    qa.compact_clean_rides(spark, root)
    assert _clean_ids(spark, root) == want


def test_load_ride_tables_counts_stored_rows(spark, odd):
    got = {r.table_name: r.rows for r in jobs.load_ride_tables(spark, odd).collect()}
    for name, n in got.items():
        want = duckdb_result(odd, f"SELECT count(*) AS n FROM {name}").n[0]
        assert n == want


def test_mistyped_table_fails(spark, scratch):
    # A made-up drivers table whose vehicle_year is stored as text.
    bad = spark.createDataFrame([(1, "2020")], "id bigint, vehicle_year string")
    with pytest.raises(SchemaMismatch):
        check_schema(bad.schema, read_table.__globals__["SCHEMAS"]["drivers"], "drivers")
    path = os.path.join(scratch, "drivers.parquet")
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "drivers")


def test_csv_round_trip_equals_riders(spark, odd, scratch):
    riders = read_table(spark, odd, "riders")
    back = jobs.read_csv_inferred(spark, odd, os.path.join(scratch, "riders_csv"))
    assert back.schema.simpleString() == riders.schema.simpleString()
    assert back.exceptAll(riders).count() == 0 and riders.exceptAll(back).count() == 0
