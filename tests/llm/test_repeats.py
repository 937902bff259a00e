"""Removal of repeated passages and strings against a comparison of all windows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from ridelens.llm import repeats
from ridelens.llm.substring_dedup import remove_earlier_passages
from ridelens.llm.suffix_dedup import remove_repeated_strings
from tests.llm.rows import ODD_TEXTS, copies, frame


def table():
    rows = copies(7, 30) + [(500 + i, t) for i, t in enumerate(ODD_TEXTS * 2)]
    rows += [(900, "ab " * 300), (901, "ab " * 20 + "new " + "ab " * 9), (4, rows[0][1]), (4, rows[0][1]), (None, rows[5][1])]
    return rows


@pytest.fixture(params=[16 << 20, 5000])
def ranges(request, monkeypatch):
    """All names in one task, and spread over many."""
    monkeypatch.setattr(repeats, "TEXT_PER_RANGE", request.param)


@pytest.mark.parametrize(("window", "gram"), [(13, 5), (4, 2)])
def test_earlier_passages(spark, ranges, window, gram):
    rows, first, want = table(), {}, []
    words = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for _, t in rows]
    for (i, _), w in zip(rows, words, strict=True):
        for p in range(len(w) - window + 1):
            key = tuple(w[p : p + window])
            first[key] = min(first.get(key, 10**9), -1 if i is None else i)
    for (i, _), w in zip(rows, words, strict=True):
        gone = {p + k for p in range(len(w) - window + 1) if first[tuple(w[p : p + window])] < (-1 if i is None else i) for k in range(window)}
        want.append((i, b" ".join(x for p, x in enumerate(w) if p not in gone).decode(), len(w), len(gone)))
    got = remove_earlier_passages(frame(spark, rows), window=window, gram=gram).collect()
    assert sorted(((r.record.doc_id, r.kept, r.n_words, r.n_removed) for r in got), key=str) == sorted(want, key=str)


@pytest.mark.parametrize(("length", "gram"), [(200, 64), (30, 7)])
def test_repeated_strings(spark, ranges, length, gram):
    rows = table()
    texts = [(t or "").encode() for _, t in rows]
    count = Counter(t[p : p + length] for t in texts for p in range(len(t) - length + 1))
    want = []
    for (i, _), t in zip(rows, texts, strict=True):
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if count[t[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        want.append((i, bytes(b for b, g in zip(t, gone, strict=True) if not g), len(t), sum(gone), len(re.findall(b"\1+", gone))))
    got = remove_repeated_strings(frame(spark, rows), length=length, gram=gram).collect()
    assert sorted(((r.record.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got), key=str) == sorted(want, key=str)


def test_characters_stay_whole(spark):
    rows = [(1, "é" + "ab" * 20 + "ü"), (2, "è" + "ab" * 20 + "ý"), (3, "")]
    got = remove_repeated_strings(frame(spark, rows), length=41, gram=9, whole_characters=True).collect()
    assert sorted((r.record.doc_id, bytes(r.kept).decode()) for r in got) == [(1, "éü"), (2, "èý"), (3, "")]


def test_empty_tables(spark):
    assert remove_repeated_strings(frame(spark, [])).count() == remove_earlier_passages(frame(spark, [])).count() == 0
