"""K-means over whole-number vectors with a vector approximation file.

Each component of each vector is also kept as a cell of a few bits. Before a round, a table
says for every cell and centroid between which bounds the component's share of the distance
lies. Adding up the entries for a vector's cells gives an interval for each centroid. Where one
interval lies below all others, it names the nearest centroid; only vectors whose intervals
overlap are fetched in full and measured.

Intervals are for the distance less a part that all centroids share, which makes them much
narrower. Vectors that keep their centroid are not fetched either: a round adds up changes of
the clusters' sums, and all sums are whole numbers, so no rounding depends on their order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.vectors import matrix

#: Vectors whose cells are one row of the approximation table.
BLOCK = 1 << 14
#: About so many vectors give the cell bounds, however large the table is; the bounds affect only speed.
SAMPLE = 1 << 12
#: Full vectors up to so many places apart are fetched in one read.
NEAR = 16
#: Components beyond this count as it, so that distances fit into 64 bits.
LARGEST = 1 << 26


def whole_numbers(points: np.ndarray, scale: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.clip(np.floor(scale * points), -LARGEST, LARGEST).astype("<i4")


class Block:
    """Cells of some vectors, and those of their full vectors that were fetched."""

    def __init__(self, row: dict, bounds: np.ndarray):
        low, high = np.frombuffer(row["limits"], "<i4").reshape(2, -1).astype(np.int64)
        self.dimensions, self.first = len(low), row["first"]
        self.cells = np.frombuffer(row["cells"], np.uint8).reshape(-1, self.dimensions)
        # the least and greatest whole number of each cell in this block
        self.low = np.maximum(low, np.vstack([low, bounds]))
        self.high = np.maximum(np.minimum(high, np.vstack([bounds - 1, high])), self.low)
        system, name = fs.FileSystem.from_uri(row["path"])
        self.file = system.open_input_file(name)
        self.vectors = np.zeros(self.cells.shape, np.int64)
        self.here = np.zeros(len(self.cells), np.bool_)

    def fetch(self, rows: np.ndarray) -> np.ndarray:
        missing = rows[~self.here[rows]]
        width = 4 * self.dimensions
        for run in np.split(missing, np.flatnonzero(np.diff(missing) > NEAR) + 1) if len(missing) else []:
            a, b = int(run[0]), int(run[-1]) + 1
            data = self.file.read_at((b - a) * width, (self.first + a) * width)
            self.vectors[a:b] = np.frombuffer(data, "<i4").reshape(b - a, -1)
            self.here[a:b] = True
        return self.vectors[rows]

    def nearest(self, centroids: np.ndarray) -> np.ndarray:
        """Number of each vector's nearest centroid; of equals, the smaller one."""
        # |x - c|^2 = |x - m|^2 + |c - m|^2 - 2 (x - m)(c - m): the first part is the same for all centroids
        middle = centroids.sum(0) // len(centroids)
        away = centroids - middle
        ends = [away**2 - 2 * (edge - middle)[:, :, None].transpose(0, 2, 1) * away for edge in (self.low, self.high)]
        least, most = np.minimum(*ends), np.maximum(*ends)  # cell, centroid, dimension
        lower = np.zeros((len(self.cells), len(centroids)), np.int64)
        upper = lower.copy()
        for d in range(self.dimensions):
            lower += least[self.cells[:, d], :, d]
            upper += most[self.cells[:, d], :, d]
        found = upper.argmin(1)
        overlap = np.flatnonzero((lower <= upper.min(1)[:, None]).sum(1) > 1)
        found[overlap] = ((away**2).sum(1) - 2 * (self.fetch(overlap) - middle) @ away.T).argmin(1)
        return found


def _store(vectors: DataFrame, folder: str, bounds: np.ndarray, scale: int) -> DataFrame:
    """Write full vectors to files of fixed width, and cells to a table: a row for each block."""
    kind = vectors.schema["id"].dataType.simpleString()
    schema = f"path string, first long, ids array<{kind}>, limits binary, cells binary"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/vectors/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        out, first = None, 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                points = whole_numbers(matrix(part.column(1)), scale)
                if out is None:
                    system, name = fs.FileSystem.from_uri(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(name)
                out.write(points.tobytes())
                cells = np.column_stack([np.searchsorted(bounds[:, d], points[:, d], side="right") for d in range(points.shape[1])])
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0))
                limits = np.vstack([points.min(0), points.max(0)]).astype("<i4").tobytes()
                yield pa.record_batch({"path": [path], "first": [first], "ids": ids, "limits": [limits], "cells": [cells.astype(np.uint8).tobytes()]})
                first += part.num_rows
        if out:
            out.close()

    vectors.mapInArrow(write, schema).write.parquet(f"{folder}/cells")
    return vectors.sparkSession.read.schema(schema).parquet(f"{folder}/cells")


def _changes(cells: DataFrame, bounds: np.ndarray, before: np.ndarray | None, now: np.ndarray) -> np.ndarray:
    """What each cluster gains from one set of centroids to the next.

    A row for each cluster: the sums of all components, of all squares, and the number of vectors.
    """

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(now), now.shape[1] + 2), object)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, bounds)
                new = block.nearest(now)
                old = np.full(len(new), -1) if before is None else block.nearest(before)
                moved = np.flatnonzero(new != old)
                points = block.fetch(moved)
                points = np.column_stack([points, (points**2).sum(1), np.ones(len(points), np.int64)])
                for k in range(len(now)):
                    total[k] += points[new[moved] == k].sum(0).astype(object) - points[old[moved] == k].sum(0).astype(object)
        rows, places = np.nonzero(total)
        found = pa.array([str(x) for x in total[rows, places]], pa.string())
        yield pa.record_batch({"cluster": pa.array(rows, pa.int32()), "place": pa.array(places, pa.int32()), "change": found})

    moved = cells.select("path", "first", "limits", "cells").mapInArrow(move, "cluster int, place int, change string")
    total = np.zeros((len(now), now.shape[1] + 2), object)
    for cluster, place, change in moved.groupBy("cluster", "place").agg(F.sum(F.col("change").cast("decimal(38,0)"))).collect():
        total[cluster, place] = int(change)
    return total


def cluster_vectors(
    vectors: DataFrame, folder: str, *, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3,
    bits: int = 8, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Assign each vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    A component x counts as the whole number floor(scale * x). Centroids start as the vectors
    whose ids, with the seed, have the smallest hashes. A round assigns all vectors (squared
    Euclidean distance; of equals, the centroid with the smaller number) and then moves every
    centroid to the floored mean of its vectors; one without vectors stays.

    Returns a row per vector: the id column, ``cluster``, ``distance`` (squared, to its centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``. ``folder``, a new one that all executors share, gets the vector files.

    Vectors that are null, of another length than ``dimensions`` or hold null or non-finite
    components take no part. With fewer vectors than clusters, each is a centroid; an
    empty table gives an empty result. Rows that repeat an id count each; rows with a null id
    are never first centroids. Other columns are ignored. ``bits`` of a cell: fewer make the table of cells smaller and let more
    intervals overlap (in 64 dimensions, nearly all with 4, a fifth with 8).
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where((F.size("vector") == dimensions) & finite)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    kind = vectors.schema[id_column].dataType.simpleString()
    if not first:
        schema = f"id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    centroids = whole_numbers(np.array([r[0] for r in first]), scale).astype(np.int64)
    share = SAMPLE / rows.count()
    some = rows.where(F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 30)) < share * (1 << 30)).select("vector").limit(2 * SAMPLE).collect()
    sample = whole_numbers(np.array([r[0] for r in [*first, *some]]), scale)
    bounds = np.quantile(sample, np.arange(1, 1 << bits) / (1 << bits), axis=0).round().astype(np.int64)
    cells = _store(rows, folder.rstrip("/"), bounds, scale)

    total, before = 0, None
    for last in [False] * rounds + [True]:
        total = total + _changes(cells, bounds, before, centroids)
        before = centroids
        if not last:
            means = [[s // row[-1] for s in row[:-2]] if row[-1] else old for row, old in zip(total, centroids.tolist(), strict=True)]
            centroids = np.array(means, np.int64)
            if (centroids == before).all():
                break
    inertia = [int(r[-2] - 2 * sum(s * c for s, c in zip(r[:-2], own, strict=True)) + r[-1] * sum(c * c for c in own)) for r, own in zip(total, centroids.tolist(), strict=True)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.drop_columns(["ids"]).to_pylist()):
                block = Block(row, bounds)
                found = block.nearest(centroids)
                distance = ((block.fetch(np.arange(len(found))) - centroids[found]) ** 2).sum(1)
                yield pa.record_batch({"id": batch.column("ids")[i].values, "cluster": found.astype(np.int32), "distance": distance})

    told = F.array(*[F.struct(F.lit(x).cast("long").alias("inertia"), F.lit(c).alias("centroid")) for x, c in zip(inertia, centroids.tolist(), strict=True)])
    return cells.mapInArrow(assign, f"id {kind}, cluster int, distance long").select(
        F.col("id").alias(id_column), "cluster", "distance",
        told[F.col("cluster")]["inertia"].alias("cluster_inertia"), F.lit(sum(inertia)).cast("long").alias("inertia"),
        told[F.col("cluster")]["centroid"].cast("array<long>").alias("centroid"),
    )
