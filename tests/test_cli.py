"""The command-line runner lists jobs and writes a job's result to a new folder."""

from __future__ import annotations

import os

from ridelens.__main__ import describe, job_names, main


def test_every_job_is_listed_with_a_description():
    names = job_names()
    assert "rating_by_make" in names and "stream_driver_scorecard" in names
    assert all(describe(n) for n in names)


def test_run_writes_the_result(spark, sf0001, scratch, capsys):
    out = os.path.join(scratch, "rating_by_make")
    assert main(["rating_by_make", sf0001, out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["star_rating", "vehicle_make", "rides"]
    assert back.count() > 0
    assert main(["--list"]) == 0
    assert "rating_by_make" in capsys.readouterr().out
