"""Clusters equal those of plain k-means that measures every distance."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ridelens.llm.centroid_clusters import cluster_vectors


def plain(rows: dict[int, list[float]], clusters: int, rounds: int) -> dict[int, tuple]:
    ids = sorted(rows, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    points = {i: np.floor(1024 * np.array(rows[i])).astype(int) for i in ids}
    centroids = [points[i] for i in ids[:clusters]]
    nearest = lambda x: min((int(((x - c) ** 2).sum()), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        found = {i: nearest(points[i])[1] for i in ids}
        centroids = [
            sum(own) // len(own) if (own := [points[i] for i in ids if found[i] == k]) else c for k, c in enumerate(centroids)
        ]
    last = {i: nearest(points[i]) for i in ids}
    inertia = [sum(d for d, k in last.values() if k == c) for c in range(len(centroids))]
    return {i: (k, d, inertia[k], sum(inertia), centroids[k].tolist()) for i, (d, k) in last.items()}


@pytest.mark.parametrize("bits", [2, 8])
def test_equals_plain_k_means(spark, scratch, bits):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 6))
    rows = {i: (centres[i % 4] + rng.normal(size=6) * (0.1 + i % 3)).tolist() for i in range(400)}
    rows |= {1000 + i: rows[1] for i in range(150)}  # copies
    odd = [(2000, None), (2001, [1.0] * 5), (2002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*rows.items(), *odd]], "vec_id long, embedding array<double>, cluster string")
    got = cluster_vectors(table.repartition(5), f"file://{scratch}/a", clusters=5, rounds=6, dimensions=6, bits=bits).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in got} == plain(rows, 5, 6)


def test_few_and_extreme_vectors(spark, scratch):
    schema = "vec_id long, embedding array<double>"
    assert cluster_vectors(spark.createDataFrame([], schema), f"file://{scratch}/a", dimensions=2).count() == 0
    rows = [(1, [0.0, 0.0]), (2, [1e300, -1e300]), (2, [1e300, -1e300]), (None, [0.0, 0.001])]
    got = cluster_vectors(spark.createDataFrame(rows, schema), f"file://{scratch}/b", clusters=8, rounds=2, dimensions=2).collect()
    assert len(got) == 4 and {r.distance for r in got if r.vec_id == 2} == {0}
