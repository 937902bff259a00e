"""The jobs over a data folder: their digests against plain recomputations from the same small tables."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ridelens.llm import jobs
from tests.llm.rows import ODD_TEXTS, copies, frame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = dict(copies(9, 20) + [(1000 + i, t) for i, t in enumerate([*ODD_TEXTS, "a long text of many words " * 100_000])])
BYTES = {i: (t or "").encode() for i, t in TEXTS.items()}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents, one of them longer than a block of text, and labels that punctuation tells apart."""
    path = str(tmp_path_factory.mktemp("tables"))
    frame(spark, list(TEXTS.items())).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(len(b) > 400), 0) for i, b in BYTES.items()], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ids_of(text: str | None, end: int) -> bytes:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_quality_holds_out_a_third(spark, folder):
    rows = jobs.document_quality(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in TEXTS}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_packed_pieces_hold_every_id_once(spark, folder):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in TEXTS.items():
        ids, at = ids_of(text, 1), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) // 4 and r.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + r.length)])
            at += r.length
        assert at == len(ids) // 4
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1].tolist()] and ends[-1] <= 2048


def test_byte_pairs_equal_the_library(spark, folder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, text in TEXTS.items():
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        want[i] = (len(ids), sha256(ids.tobytes()).hexdigest(), sha256(BYTES[i]).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in jobs.bpe_round_trip(spark, folder).collect()} == want


def test_passages_and_strings(spark, folder):
    words = {i: re.findall(rb"[^\x20\x09-\x0D]+", b) for i, b in BYTES.items()}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][p : p + 13]), i)
    want = {}
    for i, own in words.items():
        gone = {p + k for p in range(len(own) - 12) if first[tuple(own[p : p + 13])] < i for k in range(13)}
        want[i] = (len(own), len(gone), sha256(b" ".join(w for p, w in enumerate(own) if p not in gone)).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in jobs.earlier_passages_removed(spark, folder).collect()} == want
    for r in jobs.repeated_strings_removed(spark, folder).collect():
        assert r.n_bytes == len(BYTES[r.doc_id]) and (r.n_removed > 0) == (r.n_spans > 0)
        if not r.n_removed:
            assert r.kept_sha256 == sha256(BYTES[r.doc_id]).hexdigest()


def test_shards_and_token_files(spark, folder):
    slots = defaultdict(list)
    for r in jobs.shuffled_shards(spark, folder).collect():
        assert (r.size, r.text_crc32, r.law) == (len(BYTES[r.doc_id]) + 8, zlib.crc32(BYTES[r.doc_id]), "key") and r.grown_shard in (r.shard, 24)
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == len(TEXTS) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    at = 0
    for r in sorted(jobs.token_file_index(spark, folder).collect(), key=lambda r: r.doc_id):
        ids = ids_of(TEXTS[r.doc_id], 2)
        assert tuple(r)[1:] == (at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4
