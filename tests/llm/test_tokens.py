"""Encoding, token files and packing against the public tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ridelens.llm.byte_bpe import decode_ids, encode_texts
from ridelens.llm.packing import Packer, pack_documents
from ridelens.llm.token_files import EliasFano, TokenFile, read_token_files, write_token_files
from tests.llm.rows import ODD_TEXTS, copies, frame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LIBRARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def rows():
    rng = random.Random(3)
    parts = ["'", "s", "t", "re", "ve", "ll", "m", " ", "  ", "\n", "\t", "　", "a", "Zé", "7", "!", "''", "<|endoftext|>"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    return list(enumerate(texts)) + [(1000 + i, t) for i, t in copies(4, 4)] + [(5, "again"), (None, "no id")]


def library_ids(texts, end):
    tokenizer = Tokenizer.from_file(LIBRARY)
    tokenizer.encode_special_tokens = True
    return [[*x.ids, end] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoding_equals_tiktoken_and_decodes_to_the_text(spark):
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    table = rows()
    got = decode_ids(encode_texts(frame(spark, table), RANKS), RANKS).collect()
    want = [(i, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in table]
    assert sorted(((r[0], np.frombuffer(r[1], "<u4").tolist(), bytes(r[2])) for r in got), key=str) == sorted(want, key=str)


def test_packing_keeps_every_id_once(spark):
    table = rows()
    got = pack_documents(frame(spark, table), LIBRARY, end_id=1, capacity=128).collect()
    sequences, found = {}, {}
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        if r.doc_id not in (None, 5):
            found.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        fill = sum(n for _, n in pieces)
        assert fill <= 128 and fill & (fill - 1) == 0
    for (i, _), ids in zip(table, library_ids([t for _, t in table], 1), strict=True):
        if i in found:
            pieces = sorted(found[i])
            assert sum((p[1] for p in pieces), []) == ids
            assert {p[2] for p in pieces} == {len(ids)}


def test_placement_is_the_least_sum_of_squares():
    rng, packer = random.Random(1), Packer(16)
    for _ in range(500):
        size = rng.randrange(1, 16)

        def total(level, size=size):
            after = packer.open_at.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 16
            return (after**2).sum()

        allowed = [h for h in range(17 - size) if h == 0 or packer.open_at[h]]
        assert total(packer.best_level(size)) == min(map(total, allowed))
        list(packer.add(0, np.zeros(size, np.uint32)))


@pytest.mark.parametrize("values", [[], [0], [7, 7, 7], list(range(0, 9000, 3)), [0] * 600 + [10**12], sorted(random.Random(2).choices(range(10**6), k=3000))])
def test_elias_fano_returns_its_values(values):
    coded, rest = EliasFano.from_bytes(EliasFano.encode(np.array(values)).to_bytes() + b"rest")
    assert rest == b"rest" and coded.values().tolist() == values
    assert [coded[i] for i in range(0, len(values), 7)] == values[::7]
    if len(values) > 1000:
        assert len(coded.to_bytes()) < 8 * len(values) / 3


def test_token_files_return_all_documents_in_order(spark, scratch):
    table = rows()
    write_token_files(frame(spark, table), LIBRARY, f"{scratch}/files", end_id=2)
    got = sorted(read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    names = [r.doc_id for r in got]
    assert names == [None] + sorted(i for i, _ in table if i is not None)
    assert [r.start for r in got] == np.cumsum([0] + [len(r.ids) // 4 for r in got])[:-1].tolist()
    want = [(i, ids) for (i, _), ids in zip(table, library_ids([t for _, t in table], 2), strict=True)]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got), key=str) == sorted(want, key=str)
    first = TokenFile(spark.read.parquet(f"{scratch}/files/manifest").orderBy("part").first().path)
    assert [first.document(i) for i in range(len(first))] == names[: len(first)]
    assert first.ids(first.bounds[1], first.bounds[2]).tobytes() == got[1].ids


def test_empty_tables(spark, scratch):
    empty = frame(spark, [])
    assert encode_texts(empty, RANKS).count() == pack_documents(empty, LIBRARY).count() == 0
    write_token_files(empty, LIBRARY, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0
