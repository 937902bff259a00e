"""Approximate aggregates: distinct counts and quantiles from mergeable sketches.

Both are single grouped aggregates whose partial states (a HyperLogLog
sketch, a quantile summary) are built map-side and merged after the
shuffle, so a group holding a third of all rows costs one bounded sketch per
partition, never a list of its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.ratings import is_completed
from ridelens.operators.versions import current_rides

# Binary logarithm of a sketch's registers: 4096 give a standard error under 2 percent.
DISTINCT_LOG_REGISTERS = 12
# Quantile accuracy: rank error at most 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_riders_per_driver(rides: DataFrame, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """Estimated number of distinct riders per driver id, over every rides row.

    The sketch of a driver with few riders holds only these, so many drivers stay cheap.
    """
    return rides.groupBy("driver_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("rider_id", log_registers)).alias("riders"))


def approx_distance_quantiles_by_service(rides: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate 50th/90th/99th percentile distance per service level.

    Completed current rides with a distance; the standard service (null) is a group.
    """
    kept = current_rides(rides).where(is_completed("cancelled") & F.col("distance").isNotNull())
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    out = kept.groupBy("service").agg(F.count(F.lit(1)).alias("rides"), q.alias("q"))
    return out.select("service", "rides", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
