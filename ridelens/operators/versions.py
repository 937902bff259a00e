"""Current versions of re-delivered records.

Ride records arrive more than once: exact re-deliveries (same ``ingested_at``)
and later corrections (a later ``ingested_at`` wins). Every ride-level
question is asked of the *current* rides: for each id, the row with the
latest ``ingested_at``.

Plan: one hash shuffle on ``id``. ``row_number() = 1`` lets Spark insert a
partial ``WindowGroupLimit`` before the exchange, so duplicates are dropped
map-side and only one row per id and input partition is shuffled. Ids are
ride ids, so no key is hot. Column pruning passes through the window: a
query that needs three columns shuffles three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str = "ingested_at") -> DataFrame:
    """For each key, the row with the greatest ``order_col`` (ties: any one of them)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    rn = "__version_rank"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def current_rides(rides: DataFrame) -> DataFrame:
    """One row per ride id: its latest delivered version, all columns kept."""
    return latest_per_key(rides, "id", "ingested_at")


def key_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that are not in ``right`` (SQL ``EXCEPT DISTINCT``).

    Positional and null-safe; Spark plans it as a null-aware anti join plus a
    distinct aggregate, both with map-side partial work.
    """
    return left.subtract(right)


# Current rides in SQL (DuckDB/Spark SQL), for SQL texts that check queries.
CURRENT_RIDES_SQL = """
current_rides AS (
  SELECT * FROM rides
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
)"""
