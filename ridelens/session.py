"""Session settings and shared storage for jobs that write.

Jobs never create a session; they take one. ``recommended_conf`` lists the
settings the jobs are designed for (adaptive execution with skew-join
splitting and partition coalescing), and ``output_root`` finds the shared
folder the cluster names in ``spark.checkpoint.dir`` for tables a job writes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def recommended_conf() -> dict[str, str]:
    """Settings the jobs assume; apply them when building a session."""
    return dict(RECOMMENDED_CONF)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir`` (or set on the context)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return path.rstrip("/")


def output_root(spark: SparkSession, job: str) -> str:
    """A new folder under the shared checkpoint folder for one run of ``job``."""
    return f"{checkpoint_dir(spark)}/ridelens/{job}-{uuid.uuid4().hex}"


#: Rows that share a partition of a checkpointed table.
ROWS_PER_PARTITION = 10_000


def reliable_checkpoint(df: DataFrame, key: str = "id", rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before iterative work (model tuning) so that a lost executor costs a
    re-read of checkpoint files, not a re-run of the deduplicating shuffles.
    Rows are dealt by ``key`` to as many partitions as their number asks for and
    lie there in its order. Which rows lie together thus depends on the table alone,
    so a forest, which samples partition by partition, comes out the same on any cluster.
    While they are counted, the rows are only held by the executors; the folder gets them once.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir(df.sparkSession))
    rows = df.select("*").persist()
    partitions = 1 + rows.count() // rows_per_partition
    saved = rows.repartition(partitions, key).sortWithinPartitions(key).checkpoint(eager=True)
    rows.unpersist()
    return saved
