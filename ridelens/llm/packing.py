"""Token sequences of fixed capacity, packed online by the sum-of-squares rule.

A task fills windows as its documents arrive. ``open_at[f]`` counts the windows filled
with f ids. A document goes where the sum of the squares of these counts becomes least,
which keeps every fill level about equally rare, so that later documents find a window
they complete. Documents longer than a window fill whole windows first; only their rest
is placed by the rule.

At its end a task joins the pieces of its windows that are still open and cuts them anew
at the capacity. The last window is cut at powers of two, at which sequences need no
padding, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.pieces import library_encoder
from ridelens.llm.text_blocks import text_blocks

#: A piece: its document's id and length, where it starts there, and its ids.
Piece = tuple[object, int, int, np.ndarray]


class Packer:
    """Places pieces into windows and hands out the windows that are full."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open_at = np.zeros(capacity + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Fill level to put ``size`` ids on, 0 for a new window; of equals, the fullest."""
        levels = self.capacity - size + 1
        # what the move of a window from level f to f + size adds to the sum of squares
        change = 2 * (self.open_at[size:] - self.open_at[:levels]) + 2
        change[0] = 2 * self.open_at[size] + 1
        change[-1] = 1 - 2 * self.open_at[levels - 1] if levels > 1 else 0
        change[1:][self.open_at[1:levels] == 0] = np.iinfo(np.int64).max
        return levels - 1 - int(np.argmin(change[::-1]))

    def add(self, document: object, ids: np.ndarray) -> Iterator[list[Piece]]:
        whole = len(ids) // self.capacity * self.capacity
        for at in range(0, whole, self.capacity):
            yield [(document, len(ids), at, ids[at : at + self.capacity])]
        if rest := len(ids) - whole:
            level = self.best_level(rest)
            window = self.windows[level].pop() if level else []
            self.open_at[level] -= level > 0
            window.append((document, len(ids), whole, ids[whole:]))
            if level + rest == self.capacity:
                yield window
            else:
                self.windows[level + rest].append(window)
                self.open_at[level + rest] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """What is still open, cut at the capacity and in the end at powers of two."""
        left = [piece for level in reversed(self.windows) for window in level for piece in window]
        total = sum(len(piece[3]) for piece in left)
        sizes = [self.capacity] * (total // self.capacity)
        sizes += [1 << b for b in reversed(range(self.capacity.bit_length())) if total % self.capacity >> b & 1]
        left.reverse()
        for size in sizes:
            window = []
            while size:
                document, length, start, ids = left.pop()
                window.append((document, length, start, ids[:size]))
                if len(ids) > size:
                    left.append((document, length, start + size, ids[size:]))
                size -= len(window[-1][3])
            yield window


def pack_documents(
    documents: DataFrame, tokenizer_path: str, *, end_id: int = 1, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack every whole text, encoded and followed by ``end_id``, into sequences.

    Returns a row per piece: the id column, ``start`` and ``length`` (where its ids lie in the
    document), ``doc_tokens`` (the document's length), ``sequence_id``, ``offset`` (where it lies
    in the sequence) and ``ids`` (little-endian unsigned 32-bit integers). Every id of a
    document is in exactly one piece. A sequence is full or has a power of two of ids.

    Null and empty texts are documents of the end id alone. Repeated rows and ids are
    packed each on its own. Other columns are ignored. Tasks pack what they read, without a
    shuffle; memory holds the windows that are open.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text())
    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = documents.schema["id"].dataType.simpleString()
    names = ("id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = library_encoder(definition.value), Packer(capacity)
        sequence = TaskContext.get().partitionId() << 40
        id_type = pa.int64()

        def batch_of(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for window in windows:
                offset = 0
                for document, length, start, ids in window:
                    rows.append((document, start, len(ids), length, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1
            types = (id_type, *[pa.int64()] * 5, pa.binary())
            return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for begin, end, block in text_blocks(batch, "text"):
                ids, first = encoder(block)
                full = []
                for i, document in enumerate(batch.column(0).slice(begin, end - begin).to_pylist()):
                    own = np.append(ids[first[i] : first[i + 1]], np.uint32(end_id)).astype("<u4")
                    full.extend(packer.add(document, own))
                if full:
                    yield batch_of(full)
        if rest := list(packer.finish()):
            yield batch_of(rest)

    schema = f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return documents.mapInArrow(pack, schema).withColumnRenamed("id", id_column)
