"""Draw documents whose words resemble a target collection, by importance resampling.

Words and pairs of neighbouring words fall into a fixed number of buckets by their checksum.
A bucket's gain tells how much more often it occurs in the target than in the corpus. A
document's weight is its mean gain; with random noise of the Gumbel kind on top, taking the
highest scores draws without replacement in proportion to the weights.

A batch is handled as one text: its documents are joined with separators, one pass of a
regular expression finds all words, and a search in the documents' offsets tells which
neighbouring words belong to different documents and make no pair.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.graphs import saved
from ridelens.llm.text_blocks import TextBlock, text_blocks

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEPARATOR = 0
#: Words longer than this get their checksum one by one.
LONG = 32
#: Registers of CRC-32 after each byte, by its polynomial in reversed bit order.
STEPS = np.arange(256, dtype=np.uint32)
for _ in range(8):
    STEPS = np.where(STEPS & 1, STEPS >> 1 ^ np.uint32(0xEDB88320), STEPS >> 1)


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each range of bytes, continued from the checksums of what comes before it."""
    out = before ^ np.uint32(0xFFFFFFFF)
    length = ends - starts
    order = np.argsort(length, kind="stable")
    order = order[: np.searchsorted(length[order], LONG, side="right")]
    for i in range(int(length[order[-1]]) if len(order) else 0):
        order = order[np.searchsorted(length[order], i, side="right") :]
        own = out[order]
        out[order] = STEPS[(own ^ data[starts[order] + i]) & np.uint32(255)] ^ (own >> np.uint32(8))
    out ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(length > LONG):
        out[i] = zlib.crc32(data[starts[i] : ends[i]], int(before[i]))
    return out


def features(block: TextBlock, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text, and the text and bucket of each word and pair of words."""
    joined = np.insert(block.lower().data, block.offsets[1:], SEPARATOR)
    offsets = block.offsets + np.arange(len(block.offsets))
    spans = np.fromiter(chain.from_iterable(map(re.Match.span, WORD.finditer(joined))), np.int64).reshape(-1, 2)
    starts, ends = spans[:, 0].copy(), spans[:, 1].copy()
    text = np.searchsorted(offsets, starts, side="right") - 1
    single = checksums(joined, starts, ends, np.zeros(len(starts), np.uint32))
    pairs = np.flatnonzero(text[1:] == text[:-1])
    spaced = single[pairs] ^ np.uint32(0xFFFFFFFF)
    spaced = STEPS[(spaced ^ np.uint32(32)) & np.uint32(255)] ^ (spaced >> np.uint32(8)) ^ np.uint32(0xFFFFFFFF)
    double = checksums(joined, starts[pairs + 1], ends[pairs + 1], spaced)
    words = np.bincount(text, minlength=len(block))
    return words, np.concatenate([text, text[pairs]]), (np.concatenate([single, double]) % np.uint32(buckets)).astype(np.int64)


def bucket_counts(texts: DataFrame, buckets: int, text_column: str = "text") -> np.ndarray:
    """How many words and pairs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, block in text_blocks(batch, "text"):
                total += np.bincount(features(block, buckets)[2], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch({"bucket": some, "count": total[some]})

    counted = texts.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, count long")
    out = np.zeros(buckets, np.int64)
    for bucket, found in counted.groupBy("bucket").agg(F.sum("count")).collect():  # at most one row for each bucket
        out[bucket] = found
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, floored."""
    size = len(corpus)
    more, less = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1) * more / ((s + 1) * less))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def target_weights(documents: DataFrame, gains: np.ndarray, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``n_words``, ``n_features`` and ``weight`` (floored mean gain; 0 without words) of each row."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in text_blocks(batch, "text"):
                words, text, bucket = features(block, len(shared.value))
                order = np.argsort(text, kind="stable")
                n = np.bincount(text, minlength=len(block))
                total = np.diff(np.append(0, np.cumsum(shared.value[bucket[order]]))[np.append(0, np.cumsum(n))])
                yield pa.record_batch(
                    {"id": batch.column("id").slice(start, end - start), "n_words": words, "n_features": n, "weight": total // np.maximum(n, 1)}
                )

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    return rows.mapInArrow(weigh, schema).withColumnRenamed("id", id_column)


def draw_like_target(
    documents: DataFrame, target: DataFrame, *, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents, those most like ``target`` being likeliest.

    Returns a row per document: the id column, ``n_features``, ``weight``, ``score`` and ``rank``
    (1 for the highest score; null if not drawn). Scores are repeatable: the noise comes from
    the seed and the id. Of equal scores, the smaller id is first.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case. Only
    documents of ``least_words`` words can be drawn; the share counts these. Null and empty texts
    have no features and weight 0. An empty target makes frequent words of the corpus count
    against a document. Repeated rows are drawn each on their own; rows without an id share one
    draw of noise. An empty table gives an empty result. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, buckets, text_column), bucket_counts(target, buckets, text_column))
    key = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    weighed = target_weights(documents, gains, id_column=id_column, text_column=text_column)
    scored = saved(weighed.withColumn("score", F.col("weight") + noise))

    # Scores are whole numbers within some ten thousands, however many documents there are.
    fit = F.col("n_words") >= least_words
    above = F.coalesce(F.sum("count").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = scored.where(fit).groupBy("score").count()
    wanted = (levels.agg(F.sum("count")).first()[0] or 0) * percent // 100
    levels = levels.withColumn("above", above).where(F.col("above") < wanted).drop("count")
    lowest = levels.agg(F.min("score")).first()[0]
    high = fit & (F.col("score") >= lowest) if lowest is not None else F.lit(False)
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(id_column))
    ranked = scored.where(high).join(levels, "score").withColumn("rank", F.when(place <= wanted, place))
    columns = [id_column, "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionAll(scored.where(~high).withColumn("rank", F.lit(None).cast("long")).select(columns))
