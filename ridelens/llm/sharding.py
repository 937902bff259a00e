"""Shuffled shards of a large table in two passes, with DataFrame operations only.

The first pass scatters records evenly into buckets that fit into memory, by a seeded
hash. The second shuffles each bucket as a whole (Spark's ``shuffle`` is a Fisher-Yates
shuffle) and writes it. The buckets of a shard, one after the other, are its order.

A record's shard follows from its id and the number of shards alone: the shard whose
number hashes highest together with the id. One more shard can only win records for
itself, so all others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key among ``shards``; a null key has one as well."""
    draws = [F.struct(F.xxhash64(key, F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return F.greatest(*draws)["shard"] if shards > 1 else F.lit(0)


def shard_records(
    documents: DataFrame, folder: str, *, shards: int = 24, seed: int = 17, bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id", text_column: str = "text",
) -> StructType:
    """Write all records to ``folder`` in shuffled shards; ``read_shards`` returns them.

    Returns the schema of the files, which an empty folder doesn't tell.

    The files hold ``record`` (a struct of the input's columns, so no name can clash), ``size``
    (UTF-8 bytes of the text, 0 for null, plus 8) and ``grown_shard`` (the shard if there were
    one more), in a folder for each shard.

    Rows that repeat an id share its shard. Buckets are filled by row, not by content, so
    copies of one text spread out. A record larger than a bucket is one of its own weight.
    An empty table writes no row.
    """
    key = F.col(f"record.{id_column}")
    size = F.coalesce(F.octet_length(f"record.{text_column}"), F.lit(0)).cast("long") + 8
    records = documents.select(F.struct("*").alias("record"))
    records = records.select("record", size.alias("size"), shard_of(key, shards).alias("shard"), shard_of(key, shards + 1).alias("grown_shard"))

    totals = dict(records.groupBy("shard").agg(F.sum("size")).collect())  # one row for each shard
    counts = [-(-totals.get(s, 1) // bucket_bytes) for s in range(shards)]
    buckets = F.array(*map(F.lit, counts))
    row = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = records.withColumn("bucket", F.pmod(row, buckets[F.col("shard")]))

    scattered = scattered.repartition(sum(counts), "shard", "bucket")
    whole = scattered.groupBy("shard", "bucket").agg(F.collect_list(F.struct("record", "size", "grown_shard")).alias("rows"))
    shuffled = whole.select("shard", "bucket", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("place", "row"))
    shuffled = shuffled.select("bucket", "place", "row.*", "shard")
    shuffled.write.partitionBy("shard").parquet(folder)
    return shuffled.schema


def read_shards(spark: SparkSession, folder: str, schema: StructType, *columns: Column) -> DataFrame:
    """The given columns of all written records, with ``shard`` and ``slot`` (place there, gapless from 0).

    Only these columns are moved to find the slots, so name what is needed of ``record``.
    """
    written = spark.read.schema(schema).parquet(folder)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = written.groupBy("shard", "bucket").count().withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0)))
    values = written.select("shard", "bucket", "place", F.struct(*columns).alias("values")).join(first, ["shard", "bucket"])
    return values.select("values.*", "shard", (F.col("first") + F.col("place")).alias("slot"))
