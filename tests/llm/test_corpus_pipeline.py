"""The stages of the corpus pipeline, one after the other, on small tables with odd rows."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, frame, prose


def test_stages_hand_on_what_they_keep(spark, scratch):
    rng = random.Random(4)
    base = [prose(rng, 120, 3000) for _ in range(60)]
    shared = prose(rng, 80, 3000)
    assert len(shared) > 200
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(100, base[0]), (101, base[1] + " one more"), (102, f"{base[2][:300]} {shared}"), (103, f"{shared} {prose(rng, 80, 3000)}")]
    rows += [(200 + i, "junk " * 50) for i in range(30)] + [(300 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(5, base[5]), (5, base[6] + " x"), (None, base[7])]
    frame(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in [*range(60), *range(200, 230)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    columns = docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        if i < 3:
            assert docs.columns == columns
            kept.append({r.doc_id: r.text for r in docs.collect()})
    good, single, cut = kept
    assert not set(range(200, 230)) & set(good) and set(range(60)) <= set(good)
    assert not {100, 101} & set(single) and set(range(60)) - {6} <= set(single)  # another row of document 5 has its text
    assert set(cut) == set(single) and shared[20:-20] in single[102] and shared[20:-20] not in cut[102] + cut[103]
    assert cut[9] == base[9]
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == set(cut)
    assert os.path.exists(f"{scratch}/3")
