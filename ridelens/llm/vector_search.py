"""Approximate nearest neighbours with a navigable small-world graph for each shard.

Vectors are dealt into shards that fit into a task. A shard's graph has layers: all vectors
are on the lowest, and each higher one has a sixteenth of those below. On a layer, a vector
has links to near ones that lie in different directions, links back, and a few to any
others. The links of a layer are one flat array. A search goes down greedily from
the top and then keeps the nearest vectors it has met on the lowest layer as a beam.

Queries pass through the shards' indexes, which stay where they are; the shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.graphs import saved
from ridelens.llm.vectors import matrix, usable_vectors

SHARD, QUERIES = 8192, 512
LINKS, FAR_LINKS, BEAM, STEP = 16, 4, 192, 4


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances between all rows, good enough to rank by."""
    return (points**2).sum(1)[:, None] - 2 * points @ others.T + (others**2).sum(1)


def layer(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Links of each point, filled up with -1."""
    n = len(points)
    near = np.full((n, min(3 * LINKS, n - 1)), -1)
    for a in range(0, n, 1024):
        distance = _distances(points[a : a + 1024], points)
        distance[np.arange(len(distance)), np.arange(a, a + len(distance))] = np.inf
        some = np.argpartition(distance, near.shape[1] - 1, axis=1)[:, : near.shape[1]] if near.shape[1] else near[a : a + 1024]
        near[a : a + 1024] = np.take_along_axis(some, np.argsort(np.take_along_axis(distance, some, 1), axis=1), 1)
    # A near point is linked unless it is nearer to a linked one.
    chosen, count = np.full((n, LINKS), -1), np.zeros(n, np.int64)
    for candidate in near.T:
        own = ((points - points[candidate]) ** 2).sum(1)
        free = count < LINKS
        for k in range(LINKS):
            free &= (chosen[:, k] < 0) | (((points[chosen[:, k]] - points[candidate]) ** 2).sum(1) > own)
        at = np.flatnonzero(free)
        chosen[at, count[at]] = candidate[at]
        count[at] += 1
    back = np.full((n, LINKS), -1)
    source, slot = np.nonzero(chosen >= 0)
    target = chosen[source, slot]
    sort = np.lexsort((slot, target))
    source, target = source[sort], target[sort]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back[target[place < LINKS], place[place < LINKS]] = source[place < LINKS]
    return np.column_stack([chosen, back, rng.integers(0, n, (n, FAR_LINKS))]).astype(np.int32)


class Graph:
    """Layers of links over the distinct vectors of a shard; layer l has the first ``sizes[l]`` of them."""

    def __init__(self, points: np.ndarray, sizes: list[int], links: list[np.ndarray]):
        self.points, self.sizes, self.links = points, sizes, links

    @classmethod
    def build(cls, points: np.ndarray, seed: int = 0) -> Graph:
        """``points`` must be in random order."""
        rng, sizes = np.random.default_rng(seed), [len(points)]
        while sizes[-1] > LINKS:
            sizes.append(sizes[-1] // LINKS)
        return cls(points, sizes, [layer(points[:n], rng) for n in sizes])

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The nearest points met for each query, nearest first, and their squared distances (inf: none)."""
        count = len(queries)
        all_rows = np.arange(count)
        at = np.zeros(count, np.int64)
        for links in self.links[:0:-1]:
            best = ((queries - self.points[at]) ** 2).sum(1)
            moved = all_rows
            while len(moved):
                next_ = links[at[moved]]
                distance = np.where(next_ < 0, np.inf, ((self.points[next_] - queries[moved, None]) ** 2).sum(2))
                k = distance.argmin(1)
                near = distance[np.arange(len(moved)), k]
                better = near < best[moved]
                at[moved[better]] = next_[better, k[better]]
                best[moved[better]] = near[better]
                moved = moved[better]
        ids = np.full((count, beam), -1)
        distance, done = np.full((count, beam), np.inf), np.ones((count, beam), np.bool_)
        ids[:, 0], distance[:, 0], done[:, 0] = at, ((queries - self.points[at]) ** 2).sum(1), False
        seen = np.full((count, self.sizes[0]), -1, np.int32)
        seen[all_rows, at] = 0
        active = all_rows
        while len(active):
            open_ = np.where(done[active], np.inf, distance[active])
            pick = np.argsort(open_, axis=1)[:, :STEP]
            real = np.isfinite(np.take_along_axis(open_, pick, 1))
            done[active[:, None], pick] = True
            next_ = self.links[0][ids[active[:, None], pick]]
            next_ = np.where(real[:, :, None], next_, -1).reshape(len(active), -1)
            new = (next_ >= 0) & (seen[active[:, None], next_] < 0)
            row, column = np.nonzero(new)
            seen[active[row], next_[row, column]] = column
            once = seen[active[row], next_[row, column]] == column  # a point that several links reach
            row, column = row[once], column[once]
            found = np.full(next_.shape, np.inf)
            found[row, column] = ((self.points[next_[row, column]] - queries[active[row]]) ** 2).sum(1)
            both = np.column_stack([distance[active], found])
            best = np.argsort(both, axis=1, kind="stable")[:, :beam]
            distance[active] = np.take_along_axis(both, best, 1)
            ids[active] = np.take_along_axis(np.column_stack([ids[active], next_]), best, 1)
            done[active] = np.take_along_axis(np.column_stack([done[active], ~np.isfinite(found)]), best, 1)
            active = active[~done[active].all(1)]
        return ids, distance


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, *, count: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``count`` nearest vectors found for each query by Euclidean distance, its own id left out.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score`` (the distance of the original
    vectors in double precision), with ties to the smaller id. Both tables have the same columns.

    Null and zero vectors, those of odd length and those that aren't finite take no part. Null
    ids take none either. Rows that repeat a query's id count as its own.
    """
    rows = saved(usable_vectors(vectors, id_column, vector_column).where("id is not null"))
    length = (rows.select(F.size("vector")).first() or [0])[0]
    wanted = usable_vectors(queries, id_column, vector_column, length).where("id is not null").dropDuplicates(["id"])
    shards = 1 + rows.count() // SHARD

    def build(table: pa.Table) -> pa.Table:
        # One node for equal vectors. More than count + 1 of its ids can never be among the nearest.
        points, node = np.unique(matrix(table.column("vector")), axis=0, return_inverse=True)
        mixed = np.random.default_rng(len(points)).permutation(len(points))
        graph = Graph.build(points[mixed])
        ids = table.column("id").to_numpy()
        place = np.empty_like(mixed)
        place[mixed] = np.arange(len(mixed))
        node = place[node.ravel()]
        sort = np.lexsort((ids, node))
        first = np.searchsorted(node[sort], np.arange(len(points) + 1))
        return pa.table(
            {
                "shard": table.column("shard")[:1],
                "points": [graph.points.tobytes()],
                "sizes": pa.array([graph.sizes], pa.list_(pa.int64())),
                "links": pa.array([[x.tobytes() for x in graph.links]], pa.list_(pa.binary())),
                "ids": pa.array([ids[sort]], pa.list_(pa.int64())),
                "first": pa.array([first], pa.list_(pa.int64())),
            }
        )

    def opened(row: dict) -> tuple[Graph, np.ndarray, np.ndarray]:
        points = np.frombuffer(row["points"]).reshape(row["sizes"][0], -1)
        links = [np.frombuffer(x, np.int32).reshape(n, -1) for n, x in zip(row["sizes"], row["links"], strict=True)]
        return Graph(points, row["sizes"], links), np.array(row["ids"]), np.array(row["first"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each shard's index comes first, then the queries that pass through it."""
        shard, graph = None, None
        for batch in batches:
            own = batch.column("shard").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                if end > start and batch.column("graph")[start].is_valid:
                    shard, graph = own[start], opened(batch.column("graph")[start].as_py())
                    start += 1
                if graph and own[min(start, end - 1)] == shard:
                    for at in range(start, end, QUERIES):
                        yield answers(*graph, batch.slice(at, min(QUERIES, end - at)))

    def answers(graph: Graph, ids: np.ndarray, first: np.ndarray, block: pa.RecordBatch) -> pa.RecordBatch:
        asked, names = matrix(block.column("vector")), block.column("id").to_numpy()
        nodes, distance = graph.search(asked, max(BEAM, 4 * count))
        out = []
        for q in range(len(names)):
            met = nodes[q][np.isfinite(distance[q])]
            exact = np.sqrt(((graph.points[met] - asked[q]) ** 2).sum(1))
            found = [(s, i) for s, n in zip(exact, met, strict=True) for i in np.unique(ids[first[n] : first[n + 1]])[: count + 1] if i != names[q]]
            out += [(names[q], i, s) for s, i in sorted(found)[:count]]
        columns = zip(*out, strict=True) if out else [[]] * 3
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "id", "score"])

    dealt = rows.select(F.col("id").cast("long").alias("id"), "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    index = saved(dealt.groupBy("shard").applyInArrow(build, "shard int, points binary, sizes array<long>, links array<binary>, ids array<long>, first array<long>"))
    index = index.select("shard", F.struct("points", "sizes", "links", "ids", "first").alias("graph"))
    asked = wanted.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("id").cast("long").alias("id"), "vector")
    both = index.unionByName(asked, allowMissingColumns=True).repartition(shards, "shard")
    both = both.sortWithinPartitions("shard", F.col("graph").isNull())
    met = both.mapInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_column), "score")
