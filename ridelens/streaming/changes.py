"""Current-version changes of a stream of re-delivered records.

Rides arrive as a stream in arrival order: copies, late rides and later
corrections. A downstream count must move a corrected ride from its old cell
to its new one, so each micro-batch needs, for every ride it touches, the
ride's current version before the batch and after it.

``version_history`` is a built-in streaming aggregation keyed by ride id
(state kept in Spark's checkpointed state store, all in the JVM). Its state
per ride is the small set of distinct (version, arrival, columns) tuples
seen so far. The arrival is the number of the query's run, then
``current_timestamp()``, which Spark fixes per micro-batch. The run number
grows with each restart, so a restart on a machine whose clock is behind keeps
the order. In update mode each batch emits the history of the rides it touched.
``history_deltas`` turns those histories into signed rows: the version
current before the batch (newest among earlier arrivals) is retracted
(sign -1) and the version current after it is inserted (sign +1), unless
they are the same version (a copy changes nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_history(stream: DataFrame, columns: list[str], run: int = 0, key: str = "id", order: str = "ingested_at") -> DataFrame:
    """Per key, the distinct versions seen so far with their arrival: ``run`` and batch time.

    ``run`` must be greater than in any earlier run that completed a batch.
    Write it with ``outputMode("update")``; the result feeds ``history_deltas``.
    """
    tagged = stream.select(
        F.col(key).alias("id"),
        F.unix_micros(F.col(order)).alias("version"),
        F.struct(F.lit(run).cast("long").alias("run"), F.current_timestamp().alias("at")).alias("arrived"),
        *[F.col(c) for c in columns],
    )
    entry = F.struct("version", "arrived", *columns)
    return tagged.groupBy("id").agg(F.collect_set(entry).alias("history"))


def history_deltas(batch: DataFrame, columns: list[str]) -> DataFrame:
    """Signed rows (``id``, ``sign``, ``columns``) for each touched key whose current version changed."""
    h = F.col("history")
    now = F.array_max(F.transform(h, lambda e: e["arrived"]))
    before = F.array_max(F.filter(h, lambda e: e["arrived"] < now))
    after = F.array_max(h)
    changed = before.isNull() | (before["version"] < after["version"])

    def signed(sign: int, e):
        return F.struct(F.lit(sign).alias("sign"), *[e[c].alias(c) for c in columns])

    emits = F.when(before.isNull(), F.array(signed(1, after))).otherwise(
        F.array(signed(-1, before), signed(1, after))
    )
    deltas = batch.where(changed).select("id", F.explode(emits).alias("d"))
    return deltas.select("id", "d.sign", *[F.col(f"d.{c}") for c in columns])
