"""The Jaccard join against a comparison of all pairs of small tables."""

from __future__ import annotations

import re

import pytest

from ridelens.llm.jaccard_join import jaccard_components
from tests.llm.rows import ODD_TEXTS, copies, frame


def shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def brute(rows, n, percent):
    sets = [shingles(t, n) for _, t in rows]
    least = [i for i, _ in rows]
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, least, strict=True))


@pytest.mark.parametrize(("words", "percent", "seed"), [(3, 90, 1), (5, 80, 2), (2, 60, 3)])
def test_matches_all_pairs(spark, words, percent, seed):
    rows = copies(seed, 40)
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS * 2)]
    got = jaccard_components(frame(spark, rows), words=words, percent=percent).collect()
    assert sorted(map(tuple, got)) == brute(rows, words, percent)


def test_repeated_and_null_ids(spark):
    got = jaccard_components(frame(spark, [(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (8, "q r s t"), (8, None), (None, "solo text here")]))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(7, 2, 7), (7, 2, 7), (None, 2, 7), (8, 2, 8), (8, 0, 8), (None, 1, None)], key=str
    )


def test_empty_table(spark):
    assert jaccard_components(frame(spark, [])).collect() == []
