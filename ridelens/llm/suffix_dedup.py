"""Remove strings of bytes that occur more than once in a corpus.

Which suffixes share a long prefix is found as in prefix doubling: positions are ranked by
a short prefix, then by growing ones, and a position leaves as soon as its rank is unique
or the prefix reaches the threshold. Ranks are sorted in Spark tasks that each keep a range
of names. Instead of all positions, the first rounds rank one position for each run of
windows (the place of its rarest gram), since a run is unique or repeated as a whole in
most cases; the last round ranks single positions where it isn't.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelens.llm.repeats import covered, map_repeated_windows, per_text
from ridelens.llm.text_blocks import TextBlock


def remove_repeated_strings(
    documents: DataFrame, *, length: int = 200, gram: int = 64, whole_characters: bool = False, text_column: str = "text"
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; strings never cross texts, may overlap and are judged on the input.
    Returns a row per document: ``record`` (the other columns), ``kept`` (binary, the bytes left),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs). With ``whole_characters`` a
    character that is only partly covered stays whole, so ``kept`` is UTF-8 again.

    All copies lose the string, also within one document or among repeated rows. Null and
    empty texts and those shorter than ``length`` lose nothing (null becomes empty).
    """

    def finish(block: TextBlock, starts: np.ndarray) -> dict[str, pa.Array]:
        gone = covered(len(block.data), starts, length)
        if whole_characters:
            first = (block.data & 0xC0) != 0x80
            character = np.cumsum(first) - 1
            gone = (np.bincount(character[~gone], minlength=int(first.sum())) == 0)[character]
        before = np.append(False, gone[:-1])
        before[block.offsets[:-1][block.offsets[:-1] < len(gone)]] = False
        removed, size = per_text(gone, block.offsets), np.diff(block.offsets)
        ends = np.append(0, np.cumsum(size - removed))
        data = block.data[~gone].tobytes()
        kept = [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        spans = per_text(gone & ~before, block.offsets)
        return {"kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(size), "n_removed": pa.array(removed), "n_spans": pa.array(spans)}

    return map_repeated_windows(
        documents, text_column=text_column, order_column=None, units=lambda block: block.bytes, window=length, gram=gram,
        finish=finish, schema="kept binary, n_bytes long, n_removed long, n_spans long",
    )
