"""Connected components of a link table, and checkpoints between rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def _all_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one other node that itself hangs on none."""
    ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs")), F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs")))
    nodes = links.select(F.inline(ends)).groupBy("node").agg(F.sum("hangs").alias("above"), F.min("hangs").alias("least"))
    return not nodes.where("above > 1 or above = 1 and least = 0").agg(F.count("*")).first()[0]


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of each node in ``links`` (long columns a, b): node, label.

    Alternates two steps that hang every node on a smaller neighbour until each
    component is a star around its smallest node. The number of rounds grows with the
    logarithm of the component's size; links never exceed their first count by much.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(links):
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        near = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(near.unionAll(least.select("a", F.col("m").alias("b"))).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )
