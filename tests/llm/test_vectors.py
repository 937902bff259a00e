"""Vector links and search against comparisons with all rows."""

from __future__ import annotations

import numpy as np
import pytest

from ridelens.llm import vector_dedup, vector_search
from ridelens.llm.vector_dedup import near_duplicate_links
from ridelens.llm.vector_search import nearest_neighbours

ODD = [None, [0.0] * 24, [1.0] * 3, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23, []]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string").repartition(3)


def points(seed=0, count=1500):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(count, 24))
    x[300:600] = x[:300] + 0.2 * rng.normal(size=(300, 24))  # cosines around 0.98
    x[600:900] = x[5] + 0.12 * rng.normal(size=(300, 24))  # one large group
    x[900:920] = x[7] * 3
    return x


@pytest.mark.parametrize("block", [1000, 50])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    x = points()
    rows = [(i + 10, v.tolist(), "clash") for i, v in enumerate(x)] + [(i, v, None) for i, v in enumerate(ODD)] + [(None, x[1400].tolist(), None)]
    got = {r.vec_id: r for r in near_duplicate_links(table(spark, rows)).collect()}
    assert len(got) == len(rows)
    all_rows = np.vstack([x, x[1400]])
    unit = all_rows / np.linalg.norm(all_rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = near.sum(1)
    links = np.array([got[i + 10].n_links for i in range(len(x))])
    assert (links <= want[:-1]).all() and links.sum() > 0.98 * want[:-1].sum()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(len(ODD)))
    assert {got[i + 10].component_id for i in range(600, 900)} == {15}
    assert got[None].component_id == 1410 and not got[None].kept and got[1410].n_links >= 1


@pytest.mark.parametrize("shard", [8192, 300])
def test_search_finds_the_nearest(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    x = points(1)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)] + [(5000 + 20 * i, v, None) for i, v in enumerate(ODD)] + [(None, x[0].tolist(), None)]
    vectors = table(spark, rows)
    got = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), count=10).collect()
    hits = 0
    for q in range(0, len(x), 20):
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        assert all(r.score == distance[r.vec_id] for r in own)
        hits += len({r.vec_id for r in own} & set(np.lexsort((np.arange(len(x)), distance))[:10].tolist()))
    assert len(got) == 10 * len(range(0, len(x), 20)) and hits >= 0.95 * len(got)


def test_queries_of_other_lengths_take_no_part(spark):
    vectors = table(spark, [(i, [float(i), 1.0], None) for i in range(5)])
    asked = table(spark, [(10, [1.0], None), (11, [1.0], None), (2, [2.0, 1.0], None)])
    got = nearest_neighbours(vectors, asked, count=2).collect()
    assert [(r.query_id, r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == [(2, 1), (2, 3)]


def test_few_rows(spark):
    vectors = table(spark, [(1, [1.0, 0.0], None), (2, [1.0, 0.0], None), (3, [0.0, 2.0], None), (3, [0.0, 2.0], None)])
    got = nearest_neighbours(vectors, vectors.where("vec_id = 1"), count=10).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 6)) for r in got] == [(2, 0.0), (3, 2.236068)]
    links = sorted(map(tuple, near_duplicate_links(vectors).collect()))
    assert links == [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (3, 1, 3, True)]
    empty = table(spark, [])
    assert nearest_neighbours(empty, empty).count() == near_duplicate_links(empty).count() == 0
