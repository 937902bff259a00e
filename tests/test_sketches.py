"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from ridelens import jobs
from tests.sql_check import duckdb_result


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_riders_within_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = duckdb_result(data_dir, "SELECT driver_id, count(DISTINCT rider_id) AS n FROM rides GROUP BY driver_id")
    truth = dict(zip(exact.driver_id, exact.n))
    got = {r.driver_id: r.riders for r in jobs.approx_distinct_riders_per_driver(spark, data_dir).collect()}
    assert set(got) == set(truth)
    errors = [abs(got[d] - n) / n for d, n in truth.items() if n > 0]
    assert max(errors) <= 0.15
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distance_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """WITH c AS (SELECT * FROM rides QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1)
             SELECT service, distance FROM c WHERE cancelled = 0 AND distance IS NOT NULL"""
    rows = duckdb_result(data_dir, sql)
    out = jobs.approx_distance_quantiles_by_service(spark, data_dir).collect()
    assert len(out) == rows.service.fillna("<null>").nunique()
    for r in out:
        values = sorted(rows[rows.service.isna()].distance if r.service is None else rows[rows.service == r.service].distance)
        n = len(values)
        assert r.rides == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
