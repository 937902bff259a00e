"""Vectorised access to the texts of Arrow batches inside Spark tasks.

Operators on whole texts cut each Arrow batch into blocks of half a megabyte and
work on a block with array operations: words, words' hashes and hashes of any byte
range come from one pass over the block, so cost is per byte, not per Python object.

Hashes are 64-bit polynomial sums over random byte values, finished with a mixing
step. Two different strings share one with a probability of about 2**-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Just under a power of two, which tables of powers are rounded up to.
BLOCK_BYTES = (1 << 19) - 64
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``size`` of them."""
    return _powers(base, 1 << max(10, (size - 1).bit_length()))


def segments(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of all segments, one after the other."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


class Units:
    """The parts of several texts in a row, each given as a number; hashes of any range of them."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.offsets, self.size = offsets, len(values)
        self._sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(values * powers(_BASE, self.size + 1)[: self.size], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal ranges have equal hashes, wherever they start."""
        back = powers(pow(_BASE, -1, 1 << 64), self.size + 1)
        return mix((self._sums[ends] - self._sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


class TextBlock:
    """Some texts as one byte array; ``offsets`` has their starts and the end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def lower(self) -> TextBlock:
        """A-Z in lower case; all other bytes stay."""
        upper = (self.data >= 65) & (self.data <= 90)
        return TextBlock(self.data + upper.astype(np.uint8) * np.uint8(32), self.offsets)

    @cached_property
    def bytes(self) -> Units:
        return Units(BYTE_VALUES[self.data], self.offsets)

    @cached_property
    def words(self) -> Words:
        """Maximal runs of bytes other than space and tab to carriage return; none crosses texts."""
        inside = np.ones(len(self.data) + 2, np.bool_)
        inside[0] = inside[-1] = False
        inside[1:-1] = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        cut = edges[inside[edges] & inside[edges + 1]]
        starts[cut] = ends[cut] = True
        return Words(self, np.flatnonzero(starts[:-1]), np.flatnonzero(ends))


class Words:
    """Words of a block; ``first`` has the index of each text's first word, and the count."""

    def __init__(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.ends = starts, ends
        self.first = np.searchsorted(starts, block.offsets)
        self.hashes = block.bytes.hashes(starts, ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``length`` words that lie in one text."""
        n = len(self.starts) - length + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for j, factor in enumerate(powers(_BASE, length)[:length]):
            total += self.hashes[j : j + n] * factor
        at = segments(self.first[:-1], np.maximum(self.counts() - length + 1, 0))
        return at, mix(total[at])


def return_memory() -> None:
    """Give freed memory back to the machine.

    Spark keeps Python workers for later tasks, and the allocators of both Arrow and C keep what was freed. Several
    such workers beside an executor's heap can hold more than a task needs.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def text_blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, TextBlock]]:
    """Blocks of whole texts of about ``size`` bytes, each with the range of rows it covers.

    A null text is an empty one here. A text longer than ``size`` is a block of its own.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        to = min(to, len(texts))
        yield at, to, TextBlock(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to
    return_memory()
