"""Structured Streaming jobs that keep ride tables current as records arrive."""

from ridelens.streaming.changes import history_deltas, version_history
from ridelens.streaming.maintained import (
    fold_deltas,
    read_driver_scorecard,
    read_hourly_ride_counts,
    read_table_snapshot,
    rides_stream,
    start_clean_rides,
    start_driver_scorecard,
    start_hourly_ride_counts,
    start_rating_by_make,
)

__all__ = [
    "fold_deltas",

    "read_driver_scorecard",
    "read_hourly_ride_counts",
    "read_table_snapshot",
    "rides_stream",
    "start_clean_rides",
    "start_driver_scorecard",
    "start_hourly_ride_counts",
    "start_rating_by_make",
    "history_deltas",
    "version_history",
]
