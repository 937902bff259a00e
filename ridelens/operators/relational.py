"""Relational operators: joins to dimensions, pivots, profiles, crosstabs.

Joins never force a broadcast of a table that grows with the data; Spark's
planner (with adaptive execution) broadcasts a side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise uses a
sort-merge join whose skewed partitions AQE splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: list[str | Column],
    how: str = "inner",
) -> DataFrame:
    """Join ``dim`` columns onto ``fact`` by ``fact_key = dim_key``.

    Only ``dim_key`` and ``columns`` of the dimension are read, so the scan of
    the dimension is pruned to them.
    """
    key_alias = "__dim_key"
    right = dim.select(F.col(dim_key).alias(key_alias), *columns)
    return fact.join(right, fact[fact_key] == right[key_alias], how).drop(key_alias)


def pivot_count(df: DataFrame, row: str, col: str, values: list | None = None) -> DataFrame:
    """Count matrix with one row per ``row`` value and one column per ``col`` value.

    An empty cell is null. Passing ``values`` skips Spark's extra job that
    discovers the distinct column values.
    """
    grouped = df.groupBy(row)
    pivoted = grouped.pivot(col, values) if values is not None else grouped.pivot(col)
    return pivoted.count()


def cell_counts(df: DataFrame, *keys: str, name: str = "rides") -> DataFrame:
    """Long form of a count matrix: one row per key combination that occurs."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rating_profile(df: DataFrame, feature: str | Column, rating: Column | str, sort: bool = True) -> DataFrame:
    """Rating count, mean and sample standard deviation per feature value.

    ``rating`` should already be null where a row has no valid rating; those
    rows stay in their group but count in nothing. The standard deviation of
    fewer than two ratings is null, as is the mean of none.
    """
    r = F.col(rating) if isinstance(rating, str) else rating
    out = df.groupBy(feature).agg(
        F.count(r).alias("rating_count"),
        F.avg(r).alias("mean_rating"),
        F.stddev_samp(r).alias("stddev_rating"),
    )
    if sort:
        first = out.columns[0]
        out = out.orderBy(F.col(first).asc_nulls_first())
    return out


def crosstab_counts(df: DataFrame, row: str, col: str, col_values: dict[str, object]) -> DataFrame:
    """Contingency table with named columns for the given ``col`` values; missing cells are 0.

    ``col_values`` maps an output column name to the ``col`` value it counts.
    One aggregate pass, partial-aggregated map-side.
    """
    aggs = [F.count_if(F.col(col) == F.lit(v)).alias(name) for name, v in col_values.items()]
    return df.groupBy(row).agg(*aggs)


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` (which may name it) over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def first_rows(df: DataFrame, n: int, *order_by: str | Column) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n sort, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def reviewed_ride_ids(reviews: DataFrame) -> DataFrame:
    """Distinct ride ids named by at least one review (map-side deduplicated)."""
    return reviews.select(F.col("ride_id")).distinct()


def driver_home_income(drivers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Drivers with ``driver_median_income``: the median income of their home block group.

    Null when the block matches none or its income is unknown.
    """
    demo = demographics.select("block_group", F.col("median_income").alias("driver_median_income"))
    return drivers.join(demo, drivers["home_block"] == demo["block_group"], "left").drop("block_group")


#: Pieces of a hot key for each shuffle partition that its rows would fill.
PIECES = 4


def hot_keys(df: DataFrame, key: str, share: float | None = None) -> DataFrame:
    """Keys holding at least ``share`` of ``df``'s rows (column ``k``), and the ``salts`` to split each by.

    By default a key is hot if it would fill an average shuffle partition alone, and its
    salts grow with its rows, so the pieces fit the partitions at any size of table and
    cluster. A single-column count with map-side combining; at most ``1 / share`` keys
    (as many as there are shuffle partitions) can qualify, so the result has a proven
    size bound and may be broadcast.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = share or 1 / partitions
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    total = df.select(F.count(F.lit(1))).scalar()
    salts = F.ceil(F.col("n") * PIECES * partitions / total).cast("int")
    return counts.where(F.col("n") >= total * F.lit(share)).select("k", salts.alias("salts"))


def attach_salted(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: list[str | Column],
    hot: DataFrame,
    how: str = "inner",
    salt_by: str | Column = "id",
) -> DataFrame:
    """``attach`` with hot keys salted so that no key lands in one task.

    ``hot`` (from ``hot_keys``: a bounded number of keys) is broadcast to flag
    the fact rows of hot keys; those rows get a salt below the key's ``salts``
    from a hash of ``salt_by``, other rows salt 0. The dimension rows of hot
    keys (a unique key) are repeated once per salt. The join on (key, salt) then
    spreads each hot key over that many tasks in a single pass over the fact.
    """
    keys = F.broadcast(hot.select(F.col("k").alias("__hot"), F.col("salts").alias("__salts")))
    flagged = fact.join(keys, fact[fact_key] == keys["__hot"], "left").drop("__hot")
    salts = F.coalesce(F.col("__salts"), F.lit(1))
    salted = flagged.withColumn("__salt", F.pmod(F.xxhash64(salt_by), salts).cast("int")).drop("__salts")
    right = dim.select(F.col(dim_key).alias("__dim_key"), *columns)
    right = right.join(keys, right["__dim_key"] == keys["__hot"], "left").drop("__hot")
    right = right.withColumn("__salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("__salts")
    cond = (salted[fact_key] == right["__dim_key"]) & (salted["__salt"] == right["__salt"])
    return salted.join(right, cond, how).drop("__dim_key", "__salt")
