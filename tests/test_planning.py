"""Restated figures, rating effects, telling phrases, demand forecasts and cancelled rides, against plain recomputations."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens import jobs
from ridelens.functions.stopwords import ENGLISH_STOP_WORDS
from ridelens.plans import cancellations as ca
from ridelens.plans import demand as de
from ridelens.plans import effects as ef
from ridelens.plans import phrases as ph
from ridelens.plans import restatements as rs
from ridelens.sources import read_table
from tests.sql_check import assert_same, duckdb_result
from tests.test_activity import made_up

RATED_SQL = """
SELECT c.* FROM (SELECT * FROM rides QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1) c
WHERE cancelled = 0 AND star_rating BETWEEN 1 AND 5"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restated_figures_equal_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(jobs.restated_monthly_figures(spark, data), data, rs.RESTATED_MONTHLY_FIGURES_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cancelled_ride_alternatives_equal_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(jobs.cancelled_ride_alternatives(spark, data), data, ca.CANCELLED_RIDE_ALTERNATIVES_SQL)


def test_report_keeps_what_it_knew(spark):
    start, utc = dt.datetime(2023, 1, 5), dt.timezone.utc
    rides = made_up(
        spark,
        {"id": 1, "date_time": start, "star_rating": 5, "ingested_at": dt.datetime(2023, 2, 2, tzinfo=utc)},  # as the report is drawn
        {"id": 1, "date_time": start, "star_rating": 5, "ingested_at": dt.datetime(2023, 2, 2, tzinfo=utc)},
        {"id": 1, "date_time": dt.datetime(2023, 2, 1), "star_rating": 1, "ingested_at": dt.datetime(2023, 2, 5, tzinfo=utc)},
        {"id": 2, "date_time": start, "star_rating": 2, "ingested_at": dt.datetime(2023, 2, 9, tzinfo=utc)},
    )
    got = {(r.month.month, r.days_after): tuple(r)[2:] for r in rs.restated_monthly_figures(rides).collect()}
    assert got[1, 1] == (1, 5.0, 1, 2.0) and got[1, 7] == (0, None, 1, 2.0) and got[1, 30] == (1, 2.0, 1, 2.0)
    assert got[2, 1] == (1, 1.0, 1, 1.0)


def test_free_drivers_close_by(spark):
    noon = dt.datetime(2023, 3, 1, 12)
    ended = lambda minutes: noon - dt.timedelta(minutes=minutes + 10)  # rides last ten minutes
    place = {"origin_lat": 0.0, "origin_lon": 180.0, "dest_lat": 0.0, "dest_lon": -179.99, "utc_offset": 0}
    rides = made_up(
        spark,
        place | {"date_time": noon, "cancelled": 1, "driver_id": 1},
        place | {"date_time": ended(30), "driver_id": 2},  # just in time, across the date line
        place | {"date_time": ended(31), "driver_id": 3},
        place | {"date_time": ended(5), "driver_id": 4, "dest_lon": 179.999},
        place | {"date_time": ended(5), "driver_id": 5},
        place | {"date_time": noon, "driver_id": 5},  # busy from noon on
        place | {"date_time": ended(0), "driver_id": 6, "dest_lon": 179.9},  # too far
        place | {"date_time": ended(5), "driver_id": 1},  # the cancelled ride's own driver
        place | {"date_time": ended(9), "driver_id": 7},
        place | {"date_time": ended(3), "driver_id": 7, "dest_lat": 5.0},  # has left since
        place | {"date_time": noon + dt.timedelta(days=1), "cancelled": 1, "driver_id": 1},
    )
    got = {r.id: tuple(r)[1:] for r in ca.cancelled_ride_alternatives(rides).collect()}
    assert got[0] == (2, 4, pytest.approx(111.19, abs=0.01)) and got[10] == (0, None, None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_effects_equal_a_plain_regression(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = duckdb_result(data, f"""SELECT r.driver_id, r.star_rating, r.service, hour(r.date_time) AS h, d.vehicle_year,
        r.id IN (SELECT ride_id FROM ride_reviews) AS reviewed FROM ({RATED_SQL}) r JOIN drivers d ON d.id = r.driver_id WHERE d.vehicle_year IS NOT NULL""")
    terms = {"intercept": np.ones(len(rows)), "reviewed": rows.reviewed, "vehicle_year": rows.vehicle_year}
    terms |= {f"service={s}": rows.service == s for s in sorted(rows.service.dropna().unique())}
    terms |= {"daypart=afternoon": rows.h.between(13, 18), "daypart=evening": rows.h >= 19, "daypart=midnight": rows.h < 6}
    x = np.column_stack([np.asarray(v, dtype=float) for v in terms.values()])
    x[:, 2] -= 2000  # for precision; moves the intercept alone
    inverse = np.linalg.inv(x.T @ x)
    weights = inverse @ x.T @ rows.star_rating.to_numpy(float)
    missed = x * (rows.star_rating.to_numpy(float) - x @ weights)[:, None]
    drivers = np.array([missed[rows.driver_id == d].sum(0) for d in rows.driver_id.unique()])
    back = np.eye(len(terms))
    back[0, 2] = -2000
    errors = np.sqrt(np.diag(back @ inverse @ drivers.T @ drivers @ inverse @ back.T))
    got = {r.term: (r.estimate, r.std_error) for r in jobs.rating_effects(spark, data).collect()}
    assert list(got) == list(terms)
    for name, estimate, error in zip(terms, back @ weights, errors):
        assert got[name] == (pytest.approx(estimate, abs=1e-6), pytest.approx(error, abs=1e-6)), name


def test_terms_that_say_nothing_new(spark):
    rides = made_up(spark, *[{"driver_id": d, "date_time": dt.datetime(2023, 1, 1, h), "star_rating": s} for d, h, s in [(1, 8, 4), (1, 20, 5), (2, 8, 2), (2, 20, 3)]])
    drivers = spark.createDataFrame([(1, 2020), (2, 2020)], "id long, vehicle_year int")
    reviews = spark.createDataFrame([], "ride_id long, review string")
    got = {r.term: r.estimate for r in ef.rating_effects(spark, rides, drivers, reviews).collect()}
    assert got == {"intercept": 3.0, "reviewed": None, "vehicle_year": None, "daypart=afternoon": None, "daypart=evening": 1.0, "daypart=midnight": None}
    none = ef.rating_effects(spark, rides.where("false"), drivers, reviews).collect()
    assert len(none) == 6 and all(r.estimate is None and r.std_error is None for r in none)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_phrases_equal_a_plain_count(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = duckdb_result(data, f"SELECT r.id, r.star_rating AS stars, v.review FROM ({RATED_SQL}) r JOIN ride_reviews v ON v.ride_id = r.id")
    stars, having = {}, defaultdict(set)
    for ride, rating, text in rows.itertuples(index=False):
        stars[ride] = rating
        words = [w for w in re.findall("[a-z0-9_]+", (text or "").lower()) if w not in ENGLISH_STOP_WORDS]
        for phrase in words + [f"{a} {b}" for a, b in zip(words, words[1:])]:
            having[phrase].add(ride)
    y, order = np.array(list(stars.values()), float), {ride: i for i, ride in enumerate(stars)}
    want = {}
    for phrase, found in having.items():
        if len(found) >= 20:
            has = np.zeros(len(y))
            has[[order[r] for r in found]] = 1
            r = np.corrcoef(has, y)[0, 1] if 0 < has.sum() < len(y) and y.std() else 0.0
            want[phrase] = (len(found), y[has == 1].mean(), y[has == 0].mean() if len(found) < len(y) else None, math.erfc(math.sqrt((len(y) - 1) * r * r / 2)))
    by_chance = sorted(w[3] for w in want.values())
    bound = max((p for k, p in enumerate(by_chance, 1) if p <= 0.05 * k / len(want)), default=-1)
    got = {r.phrase: tuple(r)[1:] for r in jobs.telling_review_phrases(spark, data).collect()}
    assert got.keys() == want.keys()
    for phrase, (rides, with_it, without, p) in want.items():
        mean = None if without is None else pytest.approx(without)
        assert got[phrase][:4] == (rides, pytest.approx(with_it), mean, pytest.approx(p, abs=1e-9)), phrase
        assert got[phrase][4] == (p <= bound * (1 + 1e-9)), phrase


def test_largest_rank_may_pass_over_smaller_misses(spark):
    values = lambda *p: spark.createDataFrame([(x,) for x in p], "p_value double")
    assert ph.largest_rank(values(0.03, 0.03, 0.04, 0.9), 0.05) == (0, 4)
    assert ph.largest_rank(values(0.03, 0.031, 0.032, 0.04), 0.05) == (4, 4)
    assert ph.largest_rank(values(), 0.05) == (0, 0)


def test_forecast_beats_the_mean_and_ignores_the_future(spark, sf001):
    got = jobs.hourly_demand_forecast(spark, sf001).toPandas()
    services = got.service.fillna("standard")
    assert set(services.value_counts()) == {336} and not got.duplicated(["service", "hour_start"]).any()
    past = duckdb_result(sf001, """SELECT coalesce(service, 'standard') AS service, count(*) AS n FROM
        (SELECT * FROM rides QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1)
        WHERE date_time < TIMESTAMP '2023-06-17' GROUP BY 1""").set_index("service").n
    mean = services.map(past) / (24 * (dt.date(2023, 6, 17) - dt.date(2023, 1, 1)).days)
    assert got.rides.sum() >= 1000 and ((got.rides - got.forecast) ** 2).sum() < 0.9 * ((got.rides - mean) ** 2).sum()

    rides = read_table(spark, sf001, "rides").where(F.col("date_time") < F.lit("2023-06-17").cast("timestamp_ntz"))
    alone = de.hourly_demand_forecast(rides.union(rides), jobs.DEMAND_CUTOFF).toPandas()
    keys = ["service", "hour_start"]
    both = got.fillna({"service": ""}).merge(alone.fillna({"service": ""}), on=keys)
    assert len(both) == len(got) and np.allclose(both.forecast_x, both.forecast_y) and not alone.rides.any()


def test_forecast_from_a_single_ride(spark):
    rides = made_up(spark, {"date_time": dt.datetime(2023, 6, 16, 22), "service": None})
    got = de.hourly_demand_forecast(rides, jobs.DEMAND_CUTOFF).collect()
    assert len(got) == 336 and all(r.forecast is not None and r.forecast >= 0 for r in got)
    assert not de.hourly_demand_forecast(rides.where("false"), jobs.DEMAND_CUTOFF).count()
    with pytest.raises(ValueError):
        de.hourly_demand_forecast(rides, dt.datetime(2023, 6, 17, 0, 30))
