"""Byte-level BPE: encode and decode whole texts with a table of merge ranks.

A piece of text starts as single bytes. A segment tree over its byte positions holds
the rank of the pair that starts at each position; its root is the leftmost pair of
the lowest rank. Merging that pair changes three leaves (the pair's own, its right
part's and its live left neighbour's) and the nodes above them. The trees of many
pieces of similar length are kept in one array and merged in step.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.pieces import PieceEncoder
from ridelens.llm.text_blocks import segments, text_blocks

NO_PAIR = np.iinfo(np.int64).max
#: Positions of all trees that are built at once.
POSITIONS = 1 << 17


class RankTable:
    """Merge ranks (bytes to id) as arrays: which pairs merge, and each id's bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.pairs, self.merged = np.array(sorted(pairs) + [(NO_PAIR, NO_PAIR)], np.int64).T.copy()
        by_id = sorted(ranks, key=ranks.get)
        self.length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length[[ranks[t] for t in by_id]] = [len(t) for t in by_id]
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(by_id), np.uint8)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; a side below 0 is none, and so has no pair."""
        keys = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.merged[at], NO_PAIR)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.data[segments(self.start[ids], self.length[ids])].tobytes()

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and how many each has; a piece that is a token is that token."""
        whole = np.fromiter((self.ranks.get(p, -1) for p in pieces), np.int64, len(pieces))
        size = np.fromiter((1 << max(1, (len(p) - 1).bit_length()) for p in pieces), np.int64, len(pieces))
        size[whole >= 0] = 0
        order, counts, ids = [np.flatnonzero(whole >= 0)], [np.ones(int((whole >= 0).sum()), np.int64)], [whole[whole >= 0]]
        for width in np.unique(size[size > 0]):
            same = np.flatnonzero(size == width)
            for some in np.split(same, range(step := max(1, POSITIONS // int(width)), len(same), step)):
                own, count = self._merge([pieces[k] for k in some], int(width))
                order.append(some), counts.append(count), ids.append(own)
        order, counts = np.concatenate(order), np.concatenate(counts)
        first = np.empty(len(pieces), np.int64)
        length = np.empty(len(pieces), np.int64)
        first[order], length[order] = np.cumsum(counts) - counts, counts
        return np.concatenate(ids)[segments(first, length)], length

    def _merge(self, pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        count = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        # ids by position, with a column after the last; -1: no live token starts here
        ids = np.full((count, size + 1), -1, np.int64)
        ids[np.repeat(np.arange(count), lengths), segments(np.zeros(count, np.int64), lengths)] = self.byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        tree = np.full((count, 2 * size), NO_PAIR, np.int64)
        rank = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        tree[:, size:] = np.where(rank == NO_PAIR, NO_PAIR, rank * size + np.arange(size))
        level = size
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        after = np.broadcast_to(np.arange(1, size + 2), (count, size + 1)).copy()
        after[:, size] = size
        before = np.broadcast_to(np.arange(-1, size), (count, size + 1)).copy()

        rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], size)
            right = after[rows, at]
            beyond = np.minimum(after[rows, right], size)
            left = before[rows, at]
            ids[rows, at], ids[rows, right] = rank, -1
            after[rows, at], before[rows, beyond] = beyond, at
            own = self.pair_ranks(rank, ids[rows, beyond])
            tree[rows, size + at] = np.where(own == NO_PAIR, NO_PAIR, own * size + at)
            tree[rows, size + right] = NO_PAIR
            has = np.flatnonzero(left >= 0)
            other = self.pair_ranks(ids[rows[has], left[has]], rank[has])
            tree[rows[has], size + left[has]] = np.where(other == NO_PAIR, NO_PAIR, other * size + left[has])
            trees = np.concatenate([rows, rows, rows[has]])
            nodes = size + np.concatenate([at, right, left[has]])
            while nodes[0] > 1:
                nodes >>= 1
                tree[trees, nodes] = np.minimum(tree[trees, 2 * nodes], tree[trees, 2 * nodes + 1])
            rows = rows[tree[rows, 1] != NO_PAIR]
        live = ids[:, :-1] >= 0
        return ids[:, :-1][live], live.sum(1)


@lru_cache(maxsize=2)
def rank_table(text: bytes) -> tuple[RankTable, PieceEncoder]:
    """The table in a file of lines "base64 token, space, rank", and an encoder that keeps pieces."""
    table = RankTable({base64.b64decode(a): int(b) for a, b in map(bytes.split, text.splitlines()) if a})
    return table, PieceEncoder(table.encode)


def encode_texts(
    documents: DataFrame, ranks_path: str, *, decoded: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token ids of every whole text: the id column, and ``ids`` as little-endian unsigned 32-bit integers.

    With ``decoded``, the bytes that the ids stand for come along, made by the task that made the ids.

    One row per input row. Null and empty texts have no ids; any byte has a token, so
    no text fails. The rank file is read once by the caller and sent to the tasks (its
    size is that of a vocabulary).
    """
    with open(ranks_path, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, encoder = rank_table(ranks.value)
        for batch in batches:
            for start, end, block in text_blocks(batch, "text"):
                ids, first = encoder(block)
                data = ids.astype("<u4").tobytes()
                cut = [data[4 * a : 4 * b] for a, b in zip(first[:-1], first[1:], strict=True)]
                more = {"decoded": pa.array([table.decode(ids[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())} if decoded else {}
                yield pa.record_batch({"id": batch.column(0).slice(start, end - start), "ids": pa.array(cut, pa.binary()), **more})

    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {documents.schema['id'].dataType.simpleString()}, ids binary" + ", decoded binary" * decoded
    return documents.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, ranks_path: str, *, id_column: str = "doc_id") -> DataFrame:
    """Bytes of each row's ``ids``: the id column, ``ids`` and ``decoded``. Null ids decode to null."""
    with open(ranks_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, _ = rank_table(ranks.value)
        for batch in batches:
            texts = [None if x is None else table.decode(np.frombuffer(x, "<u4")) for x in batch.column(1).to_pylist()]
            yield pa.record_batch({"id": batch.column(0), "ids": batch.column(1), "decoded": pa.array(texts, pa.binary())})

    encoded = encoded.select(F.col(id_column).alias("id"), "ids")
    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.mapInArrow(decode, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_column)

