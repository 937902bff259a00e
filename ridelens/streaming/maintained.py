"""Streaming jobs over the ride stream: clean table, rating-by-make, hourly counts, scorecard.

Each job reads rides as a file stream (a folder where ingestion lands
Parquet files, or one file), keeps its progress in a checkpoint folder, and
writes its table through ``foreachBatch`` as committed snapshots numbered by
micro-batch id. Exactly-once: Spark replays an uncommitted micro-batch after
a restart with the same id and the same state, and a sink that finds that
batch's snapshot already committed does nothing.

Aggregate tables are updated from signed changes (see ``changes``): the
state store keeps each ride's few versions, and the new
snapshot is the previous one plus the batch's summed deltas, so a batch
costs the size of the aggregate table, not of all rides seen so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridelens.functions.ratings import normalized_make
from ridelens.plans.quality import compact_clean_rides, merge_clean_rides
from ridelens.operators.relational import attach
from ridelens.sources import snapshots as snap
from ridelens.sources.schemas import RIDES
from ridelens.streaming.changes import history_deltas, version_history


def rides_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Rides as a stream from a landing folder (or a single landed file), with the declared schema."""
    path = source.rstrip("/")
    if snap.is_file(spark, path):
        parent, name = path.rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(RIDES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _start(
    df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool, mode: str = "append"
) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --------------------------------------------------------------------------
# Clean rides


def start_clean_rides(
    spark: SparkSession,
    stream: DataFrame,
    drivers: DataFrame,
    riders: DataFrame,
    store: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = 100,
) -> StreamingQuery:
    """Upsert each micro-batch into the clean rides store by ride id (quarantine included).

    A replayed micro-batch brings versions that are stored already and changes nothing.
    After every ``compact_every`` batches the store is compacted.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_clean_rides(spark, batch, drivers, riders, store)
        if (batch_id + 1) % compact_every == 0:
            compact_clean_rides(spark, store)

    return _start(stream, sink, checkpoint, available_now)


# --------------------------------------------------------------------------
# Signed-delta aggregate tables


class SnapshotRetention:
    """Removes a sink's older snapshots, but only those this run wrote itself.

    The newest ``keep`` snapshots stay, so a reader that picked the previous
    one while a batch was committing still finds its files.
    """

    def __init__(self, spark: SparkSession, table_root: str, keep: int = 2):
        self.spark, self.root, self.keep, self.made = spark, table_root, keep, []

    def committed(self, number: int) -> None:
        self.made.append(number)
        while len(self.made) > self.keep:
            old = self.made.pop(0)
            snap.remove_tree(self.spark, snap.snapshot_path(self.root, old))


def fold_deltas(
    spark: SparkSession,
    deltas: DataFrame,
    batch_id: int,
    table_root: str,
    keys: list[str],
    measures: dict[str, Column],
    retention: SnapshotRetention | None = None,
) -> None:
    """Add one batch's signed measures, summed per key, to the table's previous snapshot.

    Groups whose ride count falls to zero leave the table. A batch whose
    snapshot is already committed (a replay after restart) is skipped.
    """
    if snap.is_committed(spark, table_root, batch_id):
        return
    summed = deltas.groupBy(*keys).agg(*[F.sum(expr).cast("bigint").alias(name) for name, expr in measures.items()])
    prev = snap.newest_snapshot(spark, table_root, before=batch_id)
    if prev:
        summed = spark.read.schema(summed.schema).parquet(prev).unionByName(summed)
    names = list(measures)
    table = summed.groupBy(*keys).agg(*[F.sum(n).cast("bigint").alias(n) for n in names]).where(F.col(names[0]) != 0)
    table.write.mode("overwrite").parquet(snap.snapshot_path(table_root, batch_id))
    snap.commit(spark, table_root, batch_id)
    if retention is not None:
        retention.committed(batch_id)


def read_table_snapshot(spark: SparkSession, table_root: str) -> DataFrame:
    path = snap.newest_snapshot(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {table_root}")
    return spark.read.parquet(path)


def start_rating_by_make(
    spark: SparkSession, stream: DataFrame, drivers: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep current rides per (stored rating, normalised make) up to date; corrections move cells."""
    columns = ["driver_id", "star_rating"]
    makes = drivers.select("id", normalized_make().alias("vehicle_make"))
    retention = SnapshotRetention(spark, table_root)
    run = snap.next_number(spark, table_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        matched = attach(history_deltas(batch, columns), makes, "driver_id", "id", ["vehicle_make"])
        keys = ["star_rating", "vehicle_make"]
        fold_deltas(spark, matched, batch_id, table_root, keys, {"rides": F.col("sign")}, retention)

    return _start(version_history(stream, columns, run), sink, checkpoint, available_now, "update")


def start_hourly_ride_counts(
    spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Rides and cancellations per hour of local start time; late rows are never dropped.

    No watermark is set on purpose: a ride may arrive days late or be
    corrected later, and every arrival must still land in its hour.
    """
    hours = stream.withColumn("hour_start", F.date_format(F.date_trunc("hour", "date_time"), "yyyy-MM-dd HH:mm:ss"))
    columns = ["hour_start", "cancelled"]
    retention = SnapshotRetention(spark, table_root)
    run = snap.next_number(spark, table_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        cancelled = F.coalesce(F.col("cancelled") == 1, F.lit(False)).cast("int")
        measures = {"rides": F.col("sign"), "cancelled": F.col("sign") * cancelled}
        fold_deltas(spark, history_deltas(batch, columns), batch_id, table_root, ["hour_start"], measures, retention)

    return _start(version_history(hours, columns, run), sink, checkpoint, available_now, "update")


def read_hourly_ride_counts(spark: SparkSession, table_root: str) -> DataFrame:
    t = read_table_snapshot(spark, table_root)
    return t.select(F.to_timestamp_ntz("hour_start").alias("window_start"), "rides", "cancelled")


def scorecard_measures() -> dict[str, Column]:
    """Signed per-ride contributions to the driver scorecard totals."""
    done = F.col("cancelled") == 0
    rated = done & F.col("star_rating").between(1, 5)
    return {
        "rides": F.col("sign"),
        "completed": F.col("sign") * F.coalesce(done, F.lit(False)).cast("int"),
        "cancelled": F.col("sign") * F.coalesce(F.col("cancelled") == 1, F.lit(False)).cast("int"),
        "rated": F.col("sign") * F.coalesce(rated, F.lit(False)).cast("int"),
        "rating_sum": F.col("sign") * F.when(rated, F.col("star_rating")).otherwise(0),
        "five_star": F.col("sign") * F.coalesce(done & (F.col("star_rating") == 5), F.lit(False)).cast("int"),
    }


def start_driver_scorecard(
    spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-driver ride and rating totals, upserted by driver id from each micro-batch's changes."""
    columns = ["driver_id", "cancelled", "star_rating"]
    retention = SnapshotRetention(spark, table_root)
    run = snap.next_number(spark, table_root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        deltas = history_deltas(batch, columns)
        fold_deltas(spark, deltas, batch_id, table_root, ["driver_id"], scorecard_measures(), retention)

    return _start(version_history(stream, columns, run), sink, checkpoint, available_now, "update")


def read_driver_scorecard(spark: SparkSession, table_root: str) -> DataFrame:
    t = read_table_snapshot(spark, table_root)
    rated = F.col("rated")
    return t.select(
        "driver_id",
        "rides",
        "completed",
        "cancelled",
        "rated",
        F.when(rated > 0, F.col("rating_sum") / rated).alias("mean_rating"),
        F.when(rated > 0, F.col("five_star") / rated).alias("five_star_share"),
    )


# SQL texts (DuckDB) for the tables the streams maintain once all rows are consumed.
_CURRENT = """WITH current_rides AS (
  SELECT * FROM rides QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1
)"""

HOURLY_RIDE_COUNTS_SQL = (
    _CURRENT
    + """
SELECT date_trunc('hour', date_time) AS window_start, CAST(count(*) AS BIGINT) AS rides,
       CAST(coalesce(count_if(cancelled = 1), 0) AS BIGINT) AS cancelled
FROM current_rides GROUP BY 1
"""
)

DRIVER_SCORECARD_SQL = (
    _CURRENT
    + """
SELECT driver_id, CAST(count(*) AS BIGINT) AS rides,
       CAST(coalesce(count_if(cancelled = 0), 0) AS BIGINT) AS completed,
       CAST(coalesce(count_if(cancelled = 1), 0) AS BIGINT) AS cancelled,
       CAST(coalesce(count_if(cancelled = 0 AND star_rating BETWEEN 1 AND 5), 0) AS BIGINT) AS rated,
       sum(CASE WHEN cancelled = 0 AND star_rating BETWEEN 1 AND 5 THEN star_rating END)
         / nullif(coalesce(count_if(cancelled = 0 AND star_rating BETWEEN 1 AND 5), 0), 0) AS mean_rating,
       coalesce(count_if(cancelled = 0 AND star_rating = 5), 0)
         / nullif(coalesce(count_if(cancelled = 0 AND star_rating BETWEEN 1 AND 5), 0), 0) AS five_star_share
FROM current_rides GROUP BY driver_id
"""
)
