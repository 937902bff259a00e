"""Shuffled shards: nothing lost, gapless order, and shards that stay put."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ridelens.llm.sharding import read_shards, shard_records
from tests.llm.rows import ODD_TEXTS, copies, frame


def test_shards_hold_every_row_once(spark, scratch):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS * 20)] + copies() + [(3, "again"), (None, "no id"), (None, None)]
    table = frame(spark, rows).withColumn("shard", F.lit("a clashing name")).withColumn("extra", F.create_map(F.lit("a"), F.lit(1)))
    schema = shard_records(table, f"{scratch}/shards", shards=5, bucket_bytes=9000)
    got = read_shards(spark, f"{scratch}/shards", schema, F.col("record"), F.col("size"), F.col("grown_shard")).collect()
    assert Counter((r.record.doc_id, r.record.text) for r in got) == Counter(rows)
    assert all(r.size == 8 + len((r.record.text or "").encode()) and r.record.shard == "a clashing name" for r in got)
    for shard in range(5):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert {r.grown_shard for r in got} == set(range(6))
    assert all(r.grown_shard in (r.shard, 5) for r in got)
    assert len({(r.record.doc_id, r.shard) for r in got}) == len({r.record.doc_id for r in got})
    order = [r.record.doc_id or 0 for r in sorted(got, key=lambda r: r.slot) if r.shard == 0]
    assert order != sorted(order)


def test_empty_table(spark, scratch):
    schema = shard_records(frame(spark, []), f"{scratch}/none")
    assert read_shards(spark, f"{scratch}/none", schema, F.col("record")).count() == 0
