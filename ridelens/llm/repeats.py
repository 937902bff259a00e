"""Find every window of a fixed length that also starts elsewhere in a table of texts.

Comparing all windows of a corpus would move several times its size. Here a window is
first named by its rarest gram (the one of the least hash among the shorter grams in it):
equal windows have equal such grams. Neighbouring windows that share one form a run, and
most runs are settled as a whole:

1. Each block of texts sends a run's gram and the hash of the whole run to the task that
   keeps this gram. There the names are sorted. A gram that occurs once settles its run
   as unique; a run that occurs again as a whole is repeated with all its windows.
2. Only where runs with one gram differ, their windows are sent and judged one by one.

Blocks pack what they send into arrays and drop their own copies first, so a string that
a third of all texts hold costs one entry for each block.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.graphs import saved
from ridelens.llm.text_blocks import TextBlock, Units, return_memory, segments, text_blocks
from ridelens.session import output_root

#: Text bytes of a stored block, just under a power of two. Larger ones send fewer rows and take more memory.
STORED_BYTES = (2 << 20) - 64
#: Text bytes for each task that keeps names.
TEXT_PER_RANGE = 16 << 20
#: Grams whose hashes are made at once.
SLICE = 1 << 16
REPEATED, ASKED = 1, 2


class Runs:
    """The windows of a block: ``at`` has their first units, ``run`` the run of each."""

    def __init__(self, units: Units, window: int, gram: int):
        counts = np.diff(units.offsets)
        self.at = segments(units.offsets[:-1], np.maximum(counts - window + 1, 0))
        if not len(self.at):
            self.run, self.gram, self.whole, self.first = self.at, self.at.astype(np.uint64), self.at.astype(np.uint64), self.at
            return
        # least of the next grams, by the high half of the hash; the low half has its place
        least = np.empty(units.size - gram + 1, np.uint64)
        for a in range(0, len(least), SLICE):
            starts = np.arange(a, min(a + SLICE, len(least)))
            least[a : a + SLICE] = units.hashes(starts, starts + gram) & np.uint64(0xFFFFFFFF00000000) | starts.astype(np.uint64)
        span, rest = 1, window - gram + 1
        while 2 * span <= rest:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if rest > span:
            least = np.minimum(least[: span - rest], least[rest - span :])
        place = least.astype(np.uint32)[self.at]
        del least
        new = np.append(True, place[1:] != place[:-1])
        self.run = np.cumsum(new, dtype=np.int32) - 1
        self.first = np.flatnonzero(new)
        last = np.append(self.first[1:], len(self.at)) - 1
        place = place[self.first].astype(np.int64)
        self.gram = units.hashes(place, place + gram)
        self.whole = units.hashes(self.at[self.first], self.at[last] + window)


class Entries:
    """Distinct keys of a block with what decides between copies, in the order they are sent.

    ``order``: of each item, its text's place among all texts (the least of a key counts);
    without it, items count (2 stands for any higher number).
    """

    def __init__(self, keys: np.ndarray, route: np.ndarray, weight: np.ndarray, by_order: bool, ranges: int):
        _, self.example, entry = np.unique(keys, return_index=True, return_inverse=True)
        if by_order:
            self.value = np.full(len(self.example), np.iinfo(np.int64).max)
            np.minimum.at(self.value, entry, weight)
        else:
            self.value = np.minimum(np.bincount(entry, weight, len(self.example)), 2).astype(np.int64)
        target = (route[self.example] % np.uint64(ranges)).astype(np.int64)
        sort = np.argsort(target, kind="stable")
        self.example, self.value, self.target = self.example[sort], self.value[sort], target[sort]
        place = np.empty_like(sort)
        place[sort] = np.arange(len(sort))
        self.entry = place[entry]

    def parcels(self, block: int, gram: np.ndarray, whole: np.ndarray | None, by_order: bool) -> Iterator[tuple]:
        edges = np.flatnonzero(np.diff(self.target, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            some = self.example[a:b]
            value = self.value[a:b].astype("<i8" if by_order else "u1")
            yield block, int(self.target[a]), gram[some].tobytes(), b"" if whole is None else whole[some].tobytes(), value.tobytes()


PARCEL = "block long, range int, gram binary, whole binary, value binary"


def _parcel_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.record_batch([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=["block", "range", "gram", "whole", "value"])


def _judge(parcels: DataFrame, by_order: bool) -> DataFrame:
    """For each entry of each parcel: is it repeated, and are its windows asked for?"""

    def judge(table: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        gram, value = joined("gram", np.uint64), joined("value", "<i8" if by_order else "u1").astype(np.int64)
        whole = joined("whole", np.uint64)
        second = whole if len(whole) else np.zeros(len(gram), np.uint64)
        sort = np.lexsort((second, gram))
        gram, second, value = gram[sort], second[sort], value[sort]
        new_gram = np.append(True, gram[1:] != gram[:-1])
        new = new_gram | np.append(True, second[1:] != second[:-1])
        first, kind = np.flatnonzero(new), np.cumsum(new) - 1
        if by_order:
            repeated = np.minimum.reduceat(value, first)[kind] < value
            chosen = ~repeated
        else:
            repeated = np.add.reduceat(value, first)[kind] > 1
            chosen = new
        group = np.cumsum(new_gram) - 1
        mixed = np.bincount(group[first])[group] > 1
        answer = np.empty(len(sort), np.uint8)
        answer[sort] = repeated * REPEATED + (chosen & mixed) * ASKED
        ends = np.cumsum([len(x) // 8 for x in table.column("gram").to_pylist()])
        answers = [x.tobytes() for x in np.split(answer, ends[:-1])]
        return pa.table({"block": table.column("block"), "range": table.column("range"), "answer": pa.array(answers, pa.binary())})

    judged = parcels.groupBy("range").applyInArrow(judge, "block long, range int, answer binary")
    return judged.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "answer"))).alias("answers"))


def _answers(column: list[dict] | None) -> np.ndarray:
    return np.frombuffer(b"".join(x["answer"] for x in column or []), np.uint8)


def map_repeated_windows(
    documents: DataFrame,
    *,
    text_column: str,
    order_column: str | None,
    units: Callable[[TextBlock], Units],
    window: int,
    gram: int,
    finish: Callable[[TextBlock, np.ndarray], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    """Mark all repeated windows of ``window`` units and map each block of texts with them.

    A window is repeated if it also starts in a row with a smaller ``order_column`` (null:
    smaller than any), or without that column if it also starts anywhere else. ``finish``
    takes a block and the first units of its repeated windows, and returns columns of
    ``schema`` with a row for each text. The result has them beside ``record``, a struct of
    the input's columns other than the text.
    """
    spark = documents.sparkSession
    by_order = order_column is not None
    others = [F.col(f"`{c}`") for c in documents.columns if c != text_column]
    order = F.coalesce(F.col(order_column).cast("long"), F.lit(-(1 << 63))) if by_order else F.lit(0).cast("long")
    rows = documents.select(F.col(text_column).alias("text"), order.alias("order"), F.struct(*others).alias("record"))
    record = rows.schema["record"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in text_blocks(batch, "text", STORED_BYTES):
                part = batch.slice(start, end - start)
                one = pa.array([0, end - start], pa.int32())
                data = pa.compress(block.data.tobytes(), codec="zstd", asbytes=True)
                yield pa.record_batch(
                    {
                        "data": pa.array([data], pa.binary()),
                        "bytes": pa.array([len(block.data)], pa.int64()),
                        "offsets": pa.array([block.offsets.tobytes()], pa.binary()),
                        "order": pa.array([part.column("order").to_numpy(zero_copy_only=False).tobytes()], pa.binary()),
                        "records": pa.ListArray.from_arrays(one, part.column("record")),
                    }
                )

    blocks = rows.mapInArrow(cut, f"data binary, bytes long, offsets binary, order binary, records array<{record}>")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _kept_in_buckets(blocks.withColumn("block", F.monotonically_increasing_id()), "block", partitions)
    ranges = 1 + (blocks.agg(F.sum("bytes")).first()[0] or 0) // TEXT_PER_RANGE

    def opened(batch: pa.RecordBatch, i: int) -> tuple[dict, TextBlock, Runs, np.ndarray, Entries]:
        """A block again, with its windows, their runs' places in the order, and the runs' entries."""
        row = {name: batch.column(name)[i] for name in batch.schema.names}
        data = pa.decompress(row["data"].as_py(), row["bytes"].as_py(), codec="zstd") if row["bytes"].as_py() else b""
        block = TextBlock(np.frombuffer(data, np.uint8), np.frombuffer(row["offsets"].as_py(), np.int64))
        parts = units(block)
        runs = Runs(parts, window, gram)
        if by_order:
            text = np.searchsorted(parts.offsets, runs.at[runs.first], side="right") - 1
            weight = np.frombuffer(row["order"].as_py(), np.int64)[text]
        else:
            weight = np.ones(len(runs.first), np.int64)
        return row, block, runs, weight, Entries(runs.whole, runs.gram, weight, by_order, ranges)

    def each_block(work: Callable[..., pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """``work`` on one block after the other; nothing of a block is held while the next is opened."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield work(*opened(batch, i))
                    return_memory()

        return run

    def send_runs(row: dict, block: TextBlock, runs: Runs, weight: np.ndarray, entries: Entries) -> pa.RecordBatch:
        return _parcel_batch(list(entries.parcels(row["block"].as_py(), runs.gram, runs.whole, by_order)))

    def asked(row: dict, block: TextBlock, runs: Runs, weight: np.ndarray, entries: Entries) -> tuple[np.ndarray, np.ndarray, Entries, np.ndarray]:
        """Which runs are repeated; which windows go out, as entries with their hashes."""
        answer = _answers(row["answers"].as_py())[entries.entry]
        repeated = answer & REPEATED > 0
        out = answer & ASKED > 0
        if by_order:
            repeated |= weight > entries.value[entries.entry]
            out &= ~repeated
        else:
            chosen = np.zeros(len(out), np.bool_)
            chosen[entries.example] = True
            out &= chosen
        windows = np.flatnonzero(out[runs.run])
        at = runs.at[windows]
        hashes = units(block).hashes(at, at + window)
        worth = weight if by_order else 1 + repeated
        return repeated, windows, Entries(hashes, hashes, worth[runs.run[windows]], by_order, ranges), hashes

    def send_windows(row: dict, *found) -> pa.RecordBatch:
        _, _, entries, hashes = asked(row, *found)
        return _parcel_batch(list(entries.parcels(row["block"].as_py(), hashes, None, by_order)))

    def end(row: dict, block: TextBlock, runs: Runs, weight: np.ndarray, entries: Entries) -> pa.RecordBatch:
        repeated, windows, sent, _ = asked(row, block, runs, weight, entries)
        marks = repeated[runs.run]
        single = _answers(row["more"].as_py())[sent.entry] & REPEATED > 0
        if by_order:
            single |= weight[runs.run[windows]] > sent.value[sent.entry]
        marks[windows] |= single
        return pa.record_batch({"record": row["records"].values, **finish(block, runs.at[marks])})

    answers = _judge(blocks.select("block", "data", "bytes", "offsets", "order").mapInArrow(each_block(send_runs), PARCEL), by_order)
    blocks = blocks.join(saved(answers), "block", "left")
    asked_for = blocks.select("block", "data", "bytes", "offsets", "order", "answers")
    more = _judge(asked_for.mapInArrow(each_block(send_windows), PARCEL), by_order).withColumnRenamed("answers", "more")
    return blocks.join(more, "block", "left").mapInArrow(each_block(end), f"record {record}, {schema}")


def _kept_in_buckets(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """``rows`` written to the shared folder, dealt by ``key`` in a way that Spark knows.

    Joins on the key then move the other side only. The files are found by the returned table
    alone; its name leaves the catalog at once.
    """
    spark = rows.sparkSession
    name = f"ridelens_{uuid.uuid4().hex}"
    dealt = rows.repartition(buckets, key).write.bucketBy(buckets, key).option("path", output_root(spark, "blocks"))
    dealt.saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def covered(size: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``size`` units lie in a window that starts at one of ``starts``."""
    change = np.zeros(size + 1, np.int32)
    change[starts] += 1
    change[starts + window] -= 1
    return np.cumsum(change[:-1]) > 0


def per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many units of each text are marked."""
    return np.diff(np.append(0, np.cumsum(marks))[offsets])
