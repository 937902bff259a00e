"""Entry points over a data folder: each job takes ``(spark, data_dir)``.

``data_dir`` holds one Parquet table per source (``rides.parquet``,
``drivers.parquet``, ...). Every job reads the tables it needs with their
declared schemas and returns a lazy DataFrame; callers decide whether to
write, show or collect it. Jobs that must write (clean tables, exports,
streams) take their output folders as arguments and default to a fresh
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridelens.plans import activity as ac
from ridelens.plans import cancellations as ca
from ridelens.plans import demand as de
from ridelens.plans import effects as ef
from ridelens.plans import exploration as ex
from ridelens.plans import factors as fa
from ridelens.plans import modeling as md
from ridelens.plans import phrases as ph
from ridelens.plans import profiles as pr
from ridelens.plans import quality as qa
from ridelens.plans import restatements as rs
from ridelens.plans import review_ratings as rr
from ridelens.plans import reviews as rv
from ridelens.plans import scoring as sc
from ridelens.plans import sketches as sk
from ridelens.session import output_root
from ridelens import streaming as st
from ridelens.sources.tables import csv_round_trip, read_table, read_tables, table_path
from ridelens.sources.tables import load_ride_tables as _load_ride_tables

# Age checks are pinned to this date so that results repeat from day to day.
DEFAULT_AS_OF = "2023-07-01"
# Demand is forecast from here on, two weeks before the end of the first half year.
DEMAND_CUTOFF = dt.datetime(2023, 6, 17)


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# ---------------------------------------------------------------- loading


def load_ride_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per source table, each read with its declared schema."""
    return _load_ride_tables(spark, data_dir)


# ---------------------------------------------------------------- exploration


def inactive_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers, rides = _t(spark, data_dir, "drivers", "rides")
    return ex.inactive_drivers(drivers, rides)


def inactive_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers, rides = _t(spark, data_dir, "drivers", "rides")
    return ex.inactive_driver_ids(drivers, rides)


def rating_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, drivers = _t(spark, data_dir, "rides", "drivers")
    return ex.rating_by_make(rides, drivers)


def rating_by_make_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, drivers = _t(spark, data_dir, "rides", "drivers")
    return ex.rating_by_make_matrix(rides, drivers)


def student_rides_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, riders = _t(spark, data_dir, "rides", "riders")
    return ex.student_rides_by_daypart(rides, riders)


def student_rides_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, riders = _t(spark, data_dir, "rides", "riders")
    return ex.student_rides_by_month(rides, riders)


def student_rides_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, riders = _t(spark, data_dir, "rides", "riders")
    return ex.student_rides_by_weekday(rides, riders)


def student_rides_daypart_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student rides per sex (rows) and daypart (columns), empty cells null."""
    rides, riders = _t(spark, data_dir, "rides", "riders")
    return ex.student_rides_matrix(rides, riders, "daypart")


def student_rides_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student rides per sex (rows) and month 1-12 (columns), empty cells null."""
    rides, riders = _t(spark, data_dir, "rides", "riders")
    return ex.student_rides_matrix(rides, riders, "month")


def student_rides_weekday_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student rides per sex (rows) and weekday 1-7, Sunday first (columns), empty cells null."""
    rides, riders = _t(spark, data_dir, "rides", "riders")
    return ex.student_rides_matrix(rides, riders, "dayofweek")


def missing_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return ex.missing_distance_audit(rides)


def rides_missing_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return ex.rides_missing_distance(rides)


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, reviews = _t(spark, data_dir, "rides", "ride_reviews")
    return ex.review_coverage(rides, reviews)


def ride_review_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, reviews = _t(spark, data_dir, "rides", "ride_reviews")
    return ex.ride_review_flags(rides, reviews)


def reviews_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews, rides = _t(spark, data_dir, "ride_reviews", "rides")
    return ex.reviews_with_ratings(reviews, rides)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews, rides = _t(spark, data_dir, "ride_reviews", "rides")
    return ex.orphan_reviews(reviews, rides)


def rides_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, drivers = _t(spark, data_dir, "rides", "drivers")
    return ex.rides_with_drivers(rides, drivers)


def rides_with_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, riders = _t(spark, data_dir, "rides", "riders")
    return ex.rides_with_riders(rides, riders)


def completed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return ex.completed_rides(rides)


def completed_ride_count(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return ex.completed_ride_count(rides)


def riders_with_known_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    (riders,) = _t(spark, data_dir, "riders")
    return ex.riders_with_known_sex(riders)


def rides_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return ex.rides_per_driver(rides)


def ride_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return ex.ride_calendar_parts(rides)


def ride_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return ex.ride_daypart(rides)


def driver_ages(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    (drivers,) = _t(spark, data_dir, "drivers")
    return ex.driver_ages(drivers, as_of)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return ex.rating_distribution(rides)


def monthly_ride_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return ex.monthly_ride_volume(rides)


def cancellation_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return ex.cancellation_by_daypart(rides)


# ---------------------------------------------------------------- profiles


def rating_by_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, reviews = _t(spark, data_dir, "rides", "ride_reviews")
    return pr.rating_by_reviewed(spark, rides, reviews)


def rating_by_vehicle_year(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, drivers = _t(spark, data_dir, "rides", "drivers")
    return pr.rating_by_vehicle_year(rides, drivers)


def rating_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return pr.rating_by_daypart(rides)


def rating_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return pr.rating_by_service(rides)


def rating_by_driver_age(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    rides, drivers = _t(spark, data_dir, "rides", "drivers")
    return pr.rating_by_driver_age(rides, drivers, as_of)


def rating_by_driver_income(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, drivers, demographics = _t(spark, data_dir, "rides", "drivers", "demographics")
    return pr.rating_by_driver_income(rides, drivers, demographics)


def high_rating_share_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, drivers = _t(spark, data_dir, "rides", "drivers")
    return pr.high_rating_share_by_make(rides, drivers)


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    drivers, rides, reviews = _t(spark, data_dir, "drivers", "rides", "ride_reviews")
    return pr.driver_scorecard(drivers, rides, reviews)


def rider_segment_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, riders = _t(spark, data_dir, "rides", "riders")
    return pr.rider_segment_ratings(rides, riders)


def high_rating_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return pr.high_rating_labels(rides)


def rating_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return pr.rating_label_crosstab(rides)


# ---------------------------------------------------------------- data quality


def validate_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, drivers, riders = _t(spark, data_dir, "rides", "drivers", "riders")
    return qa.validate_rides(rides, drivers, riders)


def clean_rides(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert all rides rows into the clean rides store and return the clean table.

    The store at ``table_root`` (default: a new folder under
    ``spark.checkpoint.dir``) keeps clean and quarantined current versions;
    ``quality.read_quarantine`` reads the quarantined ones with their rules.
    """
    rides, drivers, riders = _t(spark, data_dir, "rides", "drivers", "riders")
    root = table_root or output_root(spark, "clean_rides")
    qa.merge_clean_rides(spark, rides, drivers, riders, root)
    return qa.read_clean_rides(spark, root)


def duplicate_ride_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return qa.duplicate_ride_audit(rides)


def column_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.column_null_audit(read_tables(spark, data_dir))


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.referential_integrity_audit(read_tables(spark, data_dir))


def build_joined_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the denormalised ride table to ``out_dir`` (default: new shared folder) and read it back."""
    rides, drivers, riders, reviews, demographics = _t(
        spark, data_dir, "rides", "drivers", "riders", "ride_reviews", "demographics"
    )
    target = out_dir or output_root(spark, "joined_all")
    qa.build_joined_all(rides, drivers, riders, reviews, demographics).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def read_csv_inferred(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export riders to a headed CSV folder and read it back with inferred types."""
    (riders,) = _t(spark, data_dir, "riders")
    target = out_dir or output_root(spark, "riders_csv")
    return csv_round_trip(spark, riders, target)


# ---------------------------------------------------------------- review text


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    (reviews,) = _t(spark, data_dir, "ride_reviews")
    return rv.review_tokens(reviews)


def review_tokens_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    (reviews,) = _t(spark, data_dir, "ride_reviews")
    return rv.review_tokens_without_stop_words(reviews)


def review_token_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    (reviews,) = _t(spark, data_dir, "ride_reviews")
    return rv.review_token_preview(reviews)


def top_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    (reviews,) = _t(spark, data_dir, "ride_reviews")
    return rv.top_review_terms(reviews)


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (reviews,) = _t(spark, data_dir, "ride_reviews")
    return rv.review_term_counts(reviews)


def keyword_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews, rides = _t(spark, data_dir, "ride_reviews", "rides")
    return rv.keyword_rating_effect(reviews, rides)


def review_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews, rides = _t(spark, data_dir, "ride_reviews", "rides")
    return rv.review_keyword_report(reviews, rides)


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews, rides = _t(spark, data_dir, "ride_reviews", "rides")
    return rv.review_length_by_rating(reviews, rides)


def approx_top_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    (reviews,) = _t(spark, data_dir, "ride_reviews")
    return rv.approx_top_review_terms(reviews)


# ---------------------------------------------------------------- drivers and riders over time


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return ac.driver_shifts(rides)


def driver_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return ac.driver_monthly_ratings(rides)


def rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return ac.rider_retention(rides)


def rating_factor_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, drivers, reviews = _t(spark, data_dir, "rides", "drivers", "ride_reviews")
    return fa.rating_factor_tests(rides, drivers, reviews)


# ---------------------------------------------------------------- models


def predict_rating_from_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reviewed rides with the star rating that the words of their reviews suggest."""
    rides, reviews = _t(spark, data_dir, "rides", "ride_reviews")
    return rr.predict_rating_from_review(spark, rides, reviews)


def score_new_rides(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-06-01", as_of: str = DEFAULT_AS_OF, model_dir: str | None = None
) -> DataFrame:
    """Scores of the rides from ``cutoff`` on, by models fitted on earlier rides and saved to ``model_dir``."""
    return sc.score_new_rides(spark, _sources(spark, data_dir), cutoff, model_dir or output_root(spark, "models"), as_of)


def forest_grid_selection(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """AUC of the predicted classes for forests of 20 and 100 trees, 3 and 5 deep, on the train part."""
    train, _ = md.keyed_split(md.classification_table(_sources(spark, data_dir), as_of), 0.8, md.SPLIT_SEED)
    return sc.forest_grid_selection(spark, train).curve.withColumnRenamed("mean_auc", "mean_hard_auc")


def lasso_holdout_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return md.lasso_holdout_summary(spark, _sources(spark, data_dir), as_of)


def forest_tree_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Depth and number of nodes of each tree of the five-star forest."""
    return md.forest_fit(spark, _sources(spark, data_dir), as_of).select("tree", "depth", "nodes")


def _sources(spark: SparkSession, data_dir: str) -> md.Sources:
    rides, drivers, reviews, demographics = _t(spark, data_dir, "rides", "drivers", "ride_reviews", "demographics")
    return md.Sources(rides, drivers, reviews, demographics)


def ride_feature_vectors(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return md.ride_feature_vectors(_sources(spark, data_dir), as_of)


def keyed_train_test_split(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return md.keyed_train_test_split(_sources(spark, data_dir), as_of)


def vehicle_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, drivers = _t(spark, data_dir, "rides", "drivers")
    return md.vehicle_category_indexes(rides, drivers)


def vehicle_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    rides, drivers = _t(spark, data_dir, "rides", "drivers")
    return md.vehicle_one_hot(rides, drivers)


def lasso_fit(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return md.lasso_fit(spark, _sources(spark, data_dir), as_of)


def lasso_holdout_tuning(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return md.lasso_holdout_tuning(spark, _sources(spark, data_dir), as_of)


def lasso_kfold_tuning(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return md.lasso_kfold_tuning(spark, _sources(spark, data_dir), as_of)


def lasso_pre_ride_kfold_tuning(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return md.lasso_pre_ride_kfold_tuning(spark, _sources(spark, data_dir), as_of)


def lasso_model_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Intercept, coefficients and training R² and RMSE of the 3-fold-tuned lasso, labelled train."""
    return md.rating_regression(spark, _sources(spark, data_dir), as_of, with_holdout=False).summary


def predict_star_rating(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Held-out rides with the tuned lasso's unrounded star-rating prediction."""
    return md.rating_regression(spark, _sources(spark, data_dir), as_of, with_holdout=False).test_predictions


def rating_regression(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, report_dir: str | None = None
) -> DataFrame:
    """Tuned lasso of star ratings; writes the curves, training summary and test predictions.

    The parts go to ``report_dir`` (default: a new folder under the shared
    checkpoint folder); the returned row holds both chosen penalties and the
    test RMSE and R².
    """
    report = md.rating_regression(spark, _sources(spark, data_dir), as_of)
    paths = md.write_report(report, report_dir or output_root(spark, "rating_regression"))
    return spark.read.parquet(paths["result"])


def rating_regression_pre_ride(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return md.rating_regression_pre_ride(spark, _sources(spark, data_dir), as_of)


def forest_fit(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return md.forest_fit(spark, _sources(spark, data_dir), as_of)


def forest_kfold_tuning(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, grid: list[dict] | None = None
) -> DataFrame:
    return md.forest_kfold_tuning(spark, _sources(spark, data_dir), as_of, grid)


def predict_high_rating(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return md.predict_high_rating(spark, _sources(spark, data_dir), as_of)


def forest_feature_importances(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return md.forest_feature_importances(spark, _sources(spark, data_dir), as_of)


def high_rating_classification(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, report_dir: str | None = None
) -> DataFrame:
    """Tuned five-star forest; writes the label check, tuning curve, test scores and ROC points.

    The parts go to ``report_dir`` (default: a new folder under the shared
    checkpoint folder); the returned row holds the test metrics.
    """
    report = md.high_rating_classification(spark, _sources(spark, data_dir), as_of)
    paths = md.write_report(report, report_dir or output_root(spark, "high_rating_classification"))
    return spark.read.parquet(paths["result"])


# ---------------------------------------------------------------- planning and reporting


def restated_monthly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ride counts and mean ratings as reported 1, 7 and 30 days after the month, and now."""
    (rides,) = _t(spark, data_dir, "rides")
    return rs.restated_monthly_figures(rides)


def rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars that a review, vehicle age, service level and time of day add, with standard errors."""
    rides, drivers, reviews = _t(spark, data_dir, "rides", "drivers", "ride_reviews")
    return ef.rating_effects(spark, rides, drivers, reviews)


def telling_review_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review words and two-word phrases with the ratings they go with, chance findings told apart."""
    rides, reviews = _t(spark, data_dir, "rides", "ride_reviews")
    return ph.telling_review_phrases(rides, reviews)


def hourly_demand_forecast(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEMAND_CUTOFF) -> DataFrame:
    """Expected rides per service and hour for the two weeks from ``cutoff``, beside those that came."""
    (rides,) = _t(spark, data_dir, "rides")
    return de.hourly_demand_forecast(rides, cutoff)


def cancelled_ride_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cancelled ride, the free drivers within 3 km who ended a ride in the half hour before."""
    (rides,) = _t(spark, data_dir, "rides")
    return ca.cancelled_ride_alternatives(rides)


# ---------------------------------------------------------------- sketches


def approx_distinct_riders_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return sk.approx_distinct_riders_per_driver(rides)


def approx_distance_quantiles_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    (rides,) = _t(spark, data_dir, "rides")
    return sk.approx_distance_quantiles_by_service(rides)


# ---------------------------------------------------------------- streams
#
# Each stream job consumes everything that has landed (``availableNow``),
# then returns the maintained table. Pass the same ``out_root`` again to
# resume from the checkpoint: only newly landed files are read.


def _stream_paths(spark: SparkSession, job: str, out_root: str | None) -> tuple[str, str]:
    root = out_root or output_root(spark, job)
    return f"{root}/table", f"{root}/checkpoint"


def stream_clean_rides(spark: SparkSession, data_dir: str, out_root: str | None = None, source: str | None = None) -> DataFrame:
    """Keep the clean rides store current from landed ride files; returns the clean table."""
    drivers, riders = _t(spark, data_dir, "drivers", "riders")
    table, ckpt = _stream_paths(spark, "stream_clean_rides", out_root)
    stream = st.rides_stream(spark, source or table_path(data_dir, "rides"))
    st.start_clean_rides(spark, stream, drivers, riders, table, ckpt).awaitTermination()
    return qa.read_clean_rides(spark, table)


def stream_rating_by_make(spark: SparkSession, data_dir: str, out_root: str | None = None, source: str | None = None) -> DataFrame:
    """Keep rides per (rating, make) current from landed ride files, corrections moving cells."""
    (drivers,) = _t(spark, data_dir, "drivers")
    table, ckpt = _stream_paths(spark, "stream_rating_by_make", out_root)
    stream = st.rides_stream(spark, source or table_path(data_dir, "rides"))
    st.start_rating_by_make(spark, stream, drivers, table, ckpt).awaitTermination()
    return st.read_table_snapshot(spark, table).select("star_rating", "vehicle_make", "rides")


def stream_hourly_ride_counts(spark: SparkSession, data_dir: str, out_root: str | None = None, source: str | None = None) -> DataFrame:
    """Keep rides and cancellations per local start hour current; late rows are never dropped."""
    table, ckpt = _stream_paths(spark, "stream_hourly_ride_counts", out_root)
    stream = st.rides_stream(spark, source or table_path(data_dir, "rides"))
    st.start_hourly_ride_counts(spark, stream, table, ckpt).awaitTermination()
    return st.read_hourly_ride_counts(spark, table)


def stream_driver_scorecard(spark: SparkSession, data_dir: str, out_root: str | None = None, source: str | None = None) -> DataFrame:
    """Keep per-driver ride and rating totals current, upserted by driver id."""
    table, ckpt = _stream_paths(spark, "stream_driver_scorecard", out_root)
    stream = st.rides_stream(spark, source or table_path(data_dir, "rides"))
    st.start_driver_scorecard(spark, stream, table, ckpt).awaitTermination()
    return st.read_driver_scorecard(spark, table)
