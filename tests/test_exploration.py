"""Every deterministic job equals its SQL text run on DuckDB, on clean and on odd data.

The odd folder holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from ridelens import jobs
from ridelens.plans import exploration as ex
from ridelens.plans import profiles as pr
from tests.sql_check import assert_same


def driver_ages(spark, data_dir):
    """Ages on the fixed date that the SQL text names."""
    return jobs.driver_ages(spark, data_dir, jobs.DEFAULT_AS_OF)


CASES = [
    (jobs.inactive_drivers, ex.INACTIVE_DRIVERS_SQL),
    (jobs.inactive_driver_ids, ex.INACTIVE_DRIVER_IDS_SQL),
    (jobs.rating_by_make, ex.RATING_BY_MAKE_SQL),
    (jobs.student_rides_by_daypart, ex.STUDENT_RIDES_BY_DAYPART_SQL),
    (jobs.student_rides_by_month, ex.STUDENT_RIDES_BY_MONTH_SQL),
    (jobs.student_rides_by_weekday, ex.STUDENT_RIDES_BY_WEEKDAY_SQL),
    (jobs.student_rides_daypart_matrix, ex.STUDENT_RIDES_DAYPART_MATRIX_SQL),
    (jobs.student_rides_month_matrix, ex.STUDENT_RIDES_MONTH_MATRIX_SQL),
    (jobs.student_rides_weekday_matrix, ex.STUDENT_RIDES_WEEKDAY_MATRIX_SQL),
    (jobs.missing_distance_audit, ex.MISSING_DISTANCE_AUDIT_SQL),
    (jobs.rides_missing_distance, ex.RIDES_MISSING_DISTANCE_SQL),
    (jobs.review_coverage, ex.REVIEW_COVERAGE_SQL),
    (jobs.ride_review_flags, ex.RIDE_REVIEW_FLAGS_SQL),
    (jobs.reviews_with_ratings, ex.REVIEWS_WITH_RATINGS_SQL),
    (jobs.orphan_reviews, ex.ORPHAN_REVIEWS_SQL),
    (jobs.rides_with_drivers, ex.RIDES_WITH_DRIVERS_SQL),
    (jobs.rides_with_riders, ex.RIDES_WITH_RIDERS_SQL),
    (jobs.completed_rides, ex.COMPLETED_RIDES_SQL),
    (jobs.completed_ride_count, ex.COMPLETED_RIDE_COUNT_SQL),
    (jobs.riders_with_known_sex, ex.RIDERS_WITH_KNOWN_SEX_SQL),
    (jobs.rides_per_driver, ex.RIDES_PER_DRIVER_SQL),
    (jobs.ride_calendar_parts, ex.RIDE_CALENDAR_PARTS_SQL),
    (jobs.ride_daypart, ex.RIDE_DAYPART_SQL),
    (driver_ages, ex.DRIVER_AGES_SQL),
    (jobs.rating_distribution, ex.RATING_DISTRIBUTION_SQL),
    (jobs.monthly_ride_volume, ex.MONTHLY_RIDE_VOLUME_SQL),
    (jobs.cancellation_by_daypart, ex.CANCELLATION_BY_DAYPART_SQL),
    (jobs.rating_by_reviewed, pr.RATING_BY_REVIEWED_SQL),
    (jobs.rating_by_vehicle_year, pr.RATING_BY_VEHICLE_YEAR_SQL),
    (jobs.rating_by_daypart, pr.RATING_BY_DAYPART_SQL),
    (jobs.rating_by_service, pr.RATING_BY_SERVICE_SQL),
    (jobs.rating_by_driver_age, pr.RATING_BY_DRIVER_AGE_SQL),
    (jobs.rating_by_driver_income, pr.RATING_BY_DRIVER_INCOME_SQL),
    (jobs.high_rating_share_by_make, pr.HIGH_RATING_SHARE_BY_MAKE_SQL),
    (jobs.driver_scorecard, pr.DRIVER_SCORECARD_SQL),
    (jobs.rider_segment_ratings, pr.RIDER_SEGMENT_RATINGS_SQL),
    (jobs.high_rating_labels, pr.HIGH_RATING_LABELS_SQL),
    (jobs.rating_label_crosstab, pr.RATING_LABEL_CROSSTAB_SQL),
]

ORDERED = {jobs.rating_by_reviewed, jobs.rating_by_vehicle_year, jobs.rating_by_driver_age, jobs.rating_by_driver_income}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql, ordered=job in ORDERED)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rating_matrix_equals_long_form(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    matrix = jobs.rating_by_make_matrix(spark, data_dir)
    makes = matrix.columns[1:]
    assert makes == sorted(makes)
    cells = {}
    for row in matrix.collect():
        for m in makes:
            if row[m] is not None:
                cells[(row.star_rating, m)] = row[m]
    long = {(r.star_rating, r.vehicle_make): r.rides for r in jobs.rating_by_make(spark, data_dir).collect()}
    assert cells == long


@pytest.mark.parametrize(
    "matrix,long,by",
    [
        (jobs.student_rides_daypart_matrix, jobs.student_rides_by_daypart, "daypart"),
        (jobs.student_rides_month_matrix, jobs.student_rides_by_month, "month"),
        (jobs.student_rides_weekday_matrix, jobs.student_rides_by_weekday, "dayofweek"),
    ],
)
def test_student_matrices_equal_long_forms(spark, odd, matrix, long, by):
    m = matrix(spark, odd)
    values = m.columns[1:]
    cells = {(r.sex, v): r[v] for r in m.collect() for v in values if r[v] is not None}
    want = {(r.sex, str(r[by])): r.rides for r in long(spark, odd).collect()}
    assert cells == want
