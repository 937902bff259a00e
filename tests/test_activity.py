"""Shifts, monthly ratings, retention and factor tests against SQL, and on small made-up rides."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ridelens import jobs
from ridelens.plans import activity as ac
from ridelens.plans import factors as fa
from ridelens.sources.schemas import SCHEMAS
from tests.sql_check import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["driver_shifts", "driver_monthly_ratings", "rider_retention"])
def test_equals_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, data), data, getattr(ac, f"{name.upper()}_SQL"))


def made_up(spark, *rides: dict):
    """Rides with these values; all other columns have harmless ones."""
    usual = {"driver_id": 1, "rider_id": 1, "utc_offset": 0, "cancelled": 0, "duration": 600, "star_rating": 5, "ingested_at": dt.datetime(2024, 1, 1)}
    names = SCHEMAS["rides"].fieldNames()
    return spark.createDataFrame([tuple(({"id": i} | usual | r).get(c) for c in names) for i, r in enumerate(rides)], SCHEMAS["rides"])


def test_shifts_of_the_busiest_driver_hold_all_rides(spark, sf001):
    shifts = jobs.driver_shifts(spark, sf001)
    busiest = jobs.completed_rides(spark, sf001).groupBy("driver_id").count().orderBy(F.desc("count")).first()
    own = shifts.where(F.col("driver_id") == busiest.driver_id)
    assert own.agg(F.sum("rides")).first()[0] == busiest["count"] > 100
    assert not own.where("shift_end < shift_start").count()


def test_clock_change_and_long_rides(spark):
    at = lambda day, hour, minute=0: dt.datetime(2023, 3, day, hour, minute)
    rides = made_up(
        spark,
        {"date_time": at(11, 23), "utc_offset": -360, "duration": 0},
        {"date_time": at(12, 4), "utc_offset": -300, "duration": 0},  # five hours by the clock, four in fact
        {"driver_id": 2, "date_time": at(1, 0), "duration": 20 * 3600, "star_rating": None},
        {"driver_id": 2, "date_time": at(1, 9), "duration": None, "star_rating": 3},
        {"driver_id": 2, "date_time": at(1, 23, 59), "star_rating": 0},  # the first ride ended at 20:00
        {"driver_id": 2, "date_time": at(2, 4, 9), "star_rating": None},  # a gap one second too long comes next
        {"driver_id": 2, "date_time": at(2, 8, 19) + dt.timedelta(seconds=1), "star_rating": None},
    )
    got = sorted((r.driver_id, r.rides, r.driving_seconds, r.rated, r.mean_rating) for r in ac.driver_shifts(rides).collect())
    assert got == [(1, 2, 0, 2, 5.0), (2, 1, 600, 0, None), (2, 4, 73200, 1, 3.0)]
    with pytest.raises(ValueError):
        ac.driver_shifts(rides, dt.timedelta(0))


def test_month_without_rides_has_no_successor(spark):
    months = [1, 2, 4, 5]
    rides = made_up(spark, *[{"date_time": dt.datetime(2023, m, 3), "star_rating": m % 5 + 1, "driver_id": d, "service": None} for m in months for d in (1, 2)])
    got = {(r.driver_id, r.month.month): r.previous_index for r in ac.driver_monthly_ratings(rides).collect()}
    assert got == {(d, m): 1.0 if m in (2, 5) else None for d in (1, 2) for m in months}


def test_returning_rider_counts_again(spark):
    rides = made_up(spark, *[{"rider_id": r, "date_time": dt.datetime(y, m, 1)} for r, y, m in [(1, 2022, 12), (1, 2023, 2), (1, 2023, 2), (2, 2022, 12), (3, 2023, 2)]])
    got = sorted(map(tuple, ac.rider_retention(rides).collect()))
    first, second = dt.date(2022, 12, 1), dt.date(2023, 2, 1)
    assert got == [(first, 0, 2, 2, 1.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0)]


def test_factor_statistics_equal_sql(spark, sf001, odd):
    for data in (sf001, odd):
        assert_same(jobs.rating_factor_tests(spark, data).drop("p_value"), data, fa.RATING_FACTOR_STATISTICS_SQL)


@pytest.mark.parametrize(
    ("statistic", "degrees", "tail"),
    # critical values of printed chi-square tables, and exact cases
    [(3.841459, 1, 0.05), (5.991465, 2, 0.05), (16.918978, 9, 0.05), (124.342113, 100, 0.05), (6.634897, 1, 0.01), (2 * math.log(4), 2, 0.25), (0, 4, 1), (1e6, 3, 0)],
)
def test_known_p_values(statistic, degrees, tail):
    assert fa.chi_square_tail(statistic, degrees) == pytest.approx(tail, abs=1e-6)


def test_factor_with_one_value(spark):
    rides = made_up(spark, *[{"date_time": dt.datetime(2023, 1, 1), "star_rating": s} for s in (1, 5, 5)])
    drivers = spark.createDataFrame([(1, " Veltra", None, 2020)], "id long, vehicle_make string, vehicle_color string, vehicle_year int")
    reviews = spark.createDataFrame([(0, "made up")], "ride_id long, review string")
    got = {r.factor: tuple(r)[1:] for r in fa.rating_factor_tests(rides, drivers, reviews).collect()}
    assert got["vehicle_make"] == (3, 0.0, 0, 1.0, None) and got["vehicle_color"] == (0, 0.0, 0, 1.0, None)
    assert got["reviewed"][:3] == (3, pytest.approx(3.0), 1) and got["reviewed"][4] == pytest.approx(1.0)
