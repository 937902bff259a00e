"""Near-duplicate vectors by cross-polytope hashing with several probes.

A vector is rotated at random (three rounds of random signs and a fast Hadamard transform);
its hash is the axis it then lies closest to. A table joins several such hashes into a
bucket, and a vector is put into its own bucket and those it misses by least. All pairs in
a bucket are verified by their exact cosine.

Equal vectors are compared once. Large buckets are cut into blocks, and pairs of blocks
are compared in different tasks. A pair that meets in several buckets counts in the first.
Tasks return link counts and a spanning forest of the links, not the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.graphs import components, saved
from ridelens.llm.text_blocks import mix
from ridelens.llm.vectors import directions, matrix, usable_vectors

#: Vectors of a bucket that are compared with each other at once, and in a task in all.
BLOCK, TASK = 1000, 40_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, whose length is a power of two."""
    n, size = x.shape
    half = 1
    while half < size:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(n, size)


def buckets(points: np.ndarray, tables: int, hashes: int, seed: int) -> np.ndarray:
    """Keys of each vector's buckets: per table its own, and one for the nearest miss of each hash."""
    n, size = points.shape
    wide = 1 << max(1, (size - 1).bit_length())
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, hashes, 3, wide))
    padded = np.zeros((n, wide))
    padded[:, :size] = points
    out = []
    for t in range(tables):
        best, second = [], []
        for h in range(hashes):
            x = padded
            for turn in signs[t, h]:
                x = hadamard(x * turn)
            top = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            value = np.take_along_axis(x, top, 1)
            order = np.argsort(-np.abs(value), axis=1)
            axis = np.take_along_axis(2 * top + (value < 0), order, 1)
            best.append(axis[:, 0]), second.append(axis[:, 1])
        for miss in range(-1, hashes):
            key = mix(np.full(n, t + 1, np.uint64))
            for h in range(hashes):
                key = mix(key + (second if h == miss else best)[h].astype(np.uint64))
            out.append(key.view(np.int64))
    return np.column_stack(out)


def _compare(ids, points, keys, copies, key, sides, least) -> tuple[np.ndarray, np.ndarray]:
    """Links of the vectors in one bucket or pair of blocks: copies each is linked with, and local components."""
    close = points @ points.T >= least
    np.fill_diagonal(close, False)
    close &= sides
    a, b = np.nonzero(np.triu(close))
    owned = np.zeros(len(ids), np.int64)
    if len(a):
        first = np.full(len(a), np.iinfo(np.int64).max)
        for column in range(keys.shape[1]):  # the least bucket in which both are
            own = keys[a, column]
            first = np.where((keys[b] == own[:, None]).any(1), np.minimum(first, own), first)
        mine = first == key
        np.add.at(owned, a[mine], copies[b[mine]])
        np.add.at(owned, b[mine], copies[a[mine]])
    label = np.arange(len(ids))
    while True:
        new = np.minimum(label, np.where(close, label, len(ids)).min(1))
        new = new[new]
        if (new == label).all():
            return owned, ids[label]
        label = new


def near_duplicate_links(
    vectors: DataFrame, *, cosine: float = 0.95, seed: int = 3, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Links between vectors with at least this cosine, in double precision.

    Returns a row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (the component has this id).

    The number of hashes grows with the logarithm of the number of vectors, so buckets keep
    their size, and the number of tables with it, so hardly a link is missed. Vectors that
    are null, zero, of odd length or not finite link with nothing. Repeated rows link with
    each other. A null id never names a component, unless no linked row has an id.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, id_column, vector_column).withColumn("node", F.xxhash64("vector"))
    classes = saved(usable.groupBy("node").agg(F.count("*").alias("copies"), F.first("vector").alias("vector")))
    count, size = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    hashes = max(1, math.ceil(math.log(max(count, 2)) / math.log(4 * (size or 1))))
    tables = 6 * hashes

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = buckets(directions(matrix(batch.column("vector"))), tables, hashes, seed)
                yield pa.record_batch({**{c: batch.column(c) for c in ("node", "copies", "vector")}, "keys": pa.array(list(keys), pa.list_(pa.int64()))})

    hashed = saved(classes.select("node", "copies", "vector").mapInArrow(hash_vectors, "node long, copies long, vector array<double>, keys array<long>"))
    entries = hashed.select("node", F.explode("keys").alias("key"))
    sizes = entries.groupBy("key").count().where("count > 1").withColumn("blocks", F.expr(f"cast((count + {BLOCK - 1}) div {BLOCK} as int)"))
    # A vector of block i goes to the pairs (i, j) and (j, i) of blocks, the smaller number first.
    placed = entries.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("key", "node", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    parts = 1 + placed.count() // TASK
    placed = placed.withColumn("part", F.pmod(F.xxhash64("key", "low", "high"), F.lit(parts)))

    def compare(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy()
        sort = np.lexsort((column("high"), column("low"), column("key")))
        key, low, high, block, node, copies = (column(c)[sort] for c in ("key", "low", "high", "block", "node", "copies"))
        points, keys = directions(matrix(table.column("vector")))[sort], matrix(table.column("keys"))[sort]
        new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])))
        found = []
        for a, b in zip(new, np.append(new[1:], len(key)), strict=True):
            if b - a > 1:
                s = slice(a, b)
                # blocks are compared within themselves only in their own pair
                sides = True if low[a] == high[a] else block[s, None] != block[None, s]
                links, label = _compare(node[s], points[s], keys[s], copies[s], key[a], sides, cosine)
                some = (links > 0) | (label != node[s])
                found.append((node[s][some], links[some], label[some]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("node", "links", "label"), columns, strict=True)))

    work = placed.join(hashed, "node").groupBy("part")
    found = saved(work.applyInArrow(compare, "node long, links long, label long"))
    labels = components(found.select(F.col("node").alias("a"), F.col("label").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = usable.select("id", "node").join(classes.select("node", "copies"), "node").join(links, "node", "left").join(labels, "node", "left")
    members = members.select("id", F.coalesce("label", "node").alias("label"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    least = members.groupBy("label").agg(F.min("id").alias("component_id"))
    linked = members.join(least, "label").select("id", "n_links", "component_id")

    # All rows that aren't usable stand alone.
    rest = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usual = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rest = rest.where(~F.coalesce(usual & (F.size("vector") == (size or 0)), F.lit(False)))
    rows = linked.unionByName(rest.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
    return rows.select(F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
