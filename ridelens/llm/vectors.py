"""Embedding columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, length: int | None = None) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that have a direction.

    Left out are null and zero vectors, those with null or non-finite components, and those
    that don't have ``length`` components (default: what most rows have; of equals, the greater number).
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    if length is not None:
        return rows.where(F.size("vector") == length)
    sizes = rows.groupBy(F.size("vector").alias("size")).count()
    usual = sizes.agg(F.max(F.struct("count", "size"))["size"]).first()[0]
    return rows.where(F.size("vector") == (usual or 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    flat = pc.list_flatten(column)
    flat = flat.combine_chunks() if isinstance(flat, pa.ChunkedArray) else flat
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def directions(points: np.ndarray) -> np.ndarray:
    """The vectors at length 1, also very long and very short ones."""
    points = points / np.abs(points).max(1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)
