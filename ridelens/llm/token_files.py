"""Token files: all ids of many documents in one array, with Elias-Fano coded boundaries.

A file holds the ids of a range of documents in ascending id order, one after the other,
then an index, then the index's length (8 bytes). The index codes two rising sequences,
document ids and document boundaries. Elias-Fano coding splits each number: the low bits
are packed as they are, the high bits are counts in unary. With u the largest and n the
number of values it takes about 2 + log2(u / n) bits for each, and a value is found from a
sampled position of the unary bits without decoding the others. All integers are
little-endian; ids take 2 bytes where the vocabulary allows.

The manifest, a Parquet table beside the files, names the files that count. A task that is
run again writes a file of another name, so a lost executor never damages a result.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelens.llm.pieces import library_encoder
from ridelens.llm.text_blocks import text_blocks

SAMPLE = 256
READ_IDS = 1 << 20


class EliasFano:
    """A rising sequence of integers from 0 on, in near-minimal space."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.samples = count, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        unary[ones] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little")
        return cls(n, low_bits, pack(bits), pack(unary), ones[::SAMPLE].astype("<u4"))

    def __getitem__(self, i: int) -> int:
        """The i-th value, from the nearest sample on."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at = int(self.samples[i // SAMPLE])
        rest = i % SAMPLE
        byte = at // 8
        rest += int(self.high[byte] & ((1 << at % 8) - 1)).bit_count()
        while (ones := int(self.high[byte]).bit_count()) <= rest:
            rest -= ones
            byte += 1
        high = 8 * byte + int(np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[rest]) - i
        first = i * self.low_bits
        span = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | span >> first % 8 & ((1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, bitorder="little", count=self.count * self.low_bits).reshape(self.count, self.low_bits)
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(1) if self.low_bits else 0
        return (ones - np.arange(self.count) << self.low_bits) + low

    def to_bytes(self) -> bytes:
        parts = [x.tobytes() for x in (self.low, self.high, self.samples)]
        return struct.pack("<5q", self.count, self.low_bits, *map(len, parts)) + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[EliasFano, bytes]:
        """The sequence at the start of ``data``, and what follows it."""
        count, low_bits, *sizes = struct.unpack_from("<5q", data)
        parts, at = [], 40
        for size, kind in zip(sizes, ("u1", "u1", "<u4"), strict=True):
            parts.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at))
            at += size
        return cls(count, low_bits, *parts), data[at:]


class TokenFile:
    """Reads one file; a document's ids are found without reading those of others."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        (length,) = struct.unpack("<q", self.file.read_at(8, size - 8))
        index = self.file.read_at(length, size - 8 - length)
        width, self.nulls, self.least = struct.unpack_from("<3q", index)
        self.type = np.dtype(f"<u{width}")
        self.documents, rest = EliasFano.from_bytes(index[24:])
        self.bounds, _ = EliasFano.from_bytes(rest)

    def __len__(self) -> int:
        return self.bounds.count - 1

    def document(self, i: int) -> int | None:
        return None if i < self.nulls else self.documents[i - self.nulls] + self.least

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids from position ``first`` to before ``last`` of the whole array."""
        width = self.type.itemsize
        return np.frombuffer(self.file.read_at((last - first) * width, first * width), self.type).astype("<u4")


def write_token_files(
    documents: DataFrame, tokenizer_path: str, folder: str, *, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every whole text, end it with ``end_id`` and write all ids to ``folder``.

    The folder must be one that all executors share. Files hold ranges of ids in ascending
    order. Null and empty texts are the end id alone. Null ids come first. Rows that
    repeat an id stay side by side. An empty table gives an empty manifest. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    text = Path(tokenizer_path).read_text()
    largest = max(Tokenizer.from_str(text).get_vocab_size() - 1, end_id)
    width = 2 if largest < 1 << 16 else 4
    definition = spark.sparkContext.broadcast(text)
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(definition.value)
        part = TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/part-{part:05d}-{uuid.uuid4().hex}.tokens"
        names, lengths, out = [], [], None
        for batch in batches:
            for begin, end, block in text_blocks(batch, "text"):
                if out is None:
                    system, name = fs.FileSystem.from_uri(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(name)
                ids, first = encoder(block)
                out.write(np.insert(ids, first[1:], end_id).astype(f"<u{width}").tobytes())
                lengths.append(np.diff(first) + 1)
                names.extend(batch.column(0).slice(begin, end - begin).to_pylist())
        if out is None:
            return
        bounds = np.append(0, np.cumsum(np.concatenate(lengths)))
        known = [x for x in names if x is not None]
        least = known[0] if known else 0
        index = struct.pack("<3q", width, len(names) - len(known), least)
        index += EliasFano.encode(np.array(known, np.int64) - least).to_bytes() + EliasFano.encode(bounds).to_bytes()
        out.write(index + struct.pack("<q", len(index)))
        out.close()
        yield pa.record_batch({"part": [part], "path": [path], "documents": [len(names)], "ids": [int(bounds[-1])]})

    ranges = documents.repartitionByRange("id").sortWithinPartitions("id")
    ranges.mapInArrow(write, "part long, path string, documents long, ids long").write.parquet(f"{folder.rstrip('/')}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in the files: ``doc_id``, ``start`` (ids of all documents before it), ``ids``."""
    manifest = spark.read.schema("part long, path string, documents long, ids long").parquet(f"{folder.rstrip('/')}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = manifest.withColumn("before", F.coalesce(F.sum("ids").over(before), F.lit(0))).select("path", "before")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                file = TokenFile(path)
                bounds, documents = file.bounds.values(), [None] * file.nulls + (file.documents.values() + file.least).tolist()
                at = 0
                while at < len(file):
                    to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + READ_IDS)) - 1)
                    data = file.ids(bounds[at], bounds[to]).tobytes()
                    cut = (bounds[at : to + 1] - bounds[at]) * 4
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(documents[at:to], pa.int64()),
                            "start": bounds[at:to] + before,
                            "ids": pa.array([data[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary()),
                        }
                    )
                    at = to

    return files.repartition(max(1, min(manifest.count(), 100_000)), "path").mapInArrow(read, "doc_id long, start long, ids binary")
