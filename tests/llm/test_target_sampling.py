"""Weights, scores and draws equal those of a plain count of every word and pair."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from ridelens.llm.target_sampling import draw_like_target
from tests.llm.rows import ODD_TEXTS, copies, frame


def buckets(text: str | None, count: int) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(x.encode()) % count for x in [*words, *map(" ".join, zip(words, words[1:]))]]


def plain(rows, target, percent, least, count):
    own = [(i, *buckets(t, count)) for i, t in rows]
    s, t = Counter(b for _, _, f in own for b in f), Counter(b for x in target for b in buckets(x, count)[1])
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + count) / ((s[b] + 1) * (t.total() + count)))) for b in range(count)
    ]
    out, fit = {}, []
    for i, words, found in own:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if words >= least:
            fit.append((-score, i))
    for rank, (_, i) in enumerate(sorted(fit)[: percent * len(fit) // 100], 1):
        out[i][3] = rank
    return {i: tuple(x) for i, x in out.items()}


@pytest.mark.parametrize("percent", [25, 100])
def test_equals_plain_counts(spark, percent):
    rows = copies() + [(1000 + i, t) for i, t in enumerate([*ODD_TEXTS, "Ab1 Cd-ef\u0000gh", "w" * 33 + " " + "v" * 32])]
    target = ["w1 w2 w3 w1 w2", None, "", "Don't w7 é"]
    wanted = frame(spark, list(enumerate(target)))
    got = draw_like_target(frame(spark, rows).withColumn("score", wanted_column()), wanted, percent=percent, buckets=500).collect()
    assert {r.doc_id: (r.n_features, r.weight, r["score"], r["rank"]) for r in got} == plain(rows, target, percent, 20, 500)


def wanted_column():
    from pyspark.sql import functions as F

    return F.lit("a column of the input with a name of the result")


def test_empty_tables_and_repeated_rows(spark):
    none = frame(spark, [])
    assert draw_like_target(none, none).count() == 0
    rows = frame(spark, [(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, None)])
    got = draw_like_target(rows, none, percent=100, least_words=1).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3]
