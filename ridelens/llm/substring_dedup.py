"""Remove passages that an earlier document already has, word by word.

A document is parsed into factors, each looked up in the index of the reference block
that keeps its rarest words. A factor that an earlier document has as a whole is a
duplicate span; at its boundaries, where factors differ, single windows decide. Factors
end where the text's content says so and not where the longest match ends, so all
documents can be parsed at once and equal passages are cut alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelens.llm.repeats import covered, map_repeated_windows, per_text
from ridelens.llm.text_blocks import TextBlock, Units, segments


def remove_earlier_passages(
    documents: DataFrame, *, window: int = 13, gram: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove each word covered by ``window`` words in a row that also start in a document with a smaller id.

    Words are runs of bytes other than ASCII white space. Windows are judged on the input, not
    on what is left. Returns a row per document: ``record`` (the other columns), ``kept`` (the
    words left, joined by one space), ``n_words`` and ``n_removed``.

    Texts with fewer words, empty and null ones lose nothing (null becomes empty). Rows with one
    id count as one document and never remove from each other. A null id is smaller than any.
    """

    def words(block: TextBlock) -> Units:
        return Units(block.words.hashes, block.words.first)

    def finish(block: TextBlock, starts: np.ndarray) -> dict[str, pa.Array]:
        found = block.words
        gone = covered(len(found.starts), starts, window)
        first, length = found.starts[~gone], (found.ends - found.starts)[~gone] + 1
        data = np.append(block.data, np.uint8(32))[segments(first, length)]
        data[np.cumsum(length) - 1] = 32
        removed, counts = per_text(gone, found.first), found.counts()
        ends = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(counts - removed))]
        text = data.tobytes()
        kept = [text[a : max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return {"kept": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(counts), "n_removed": pa.array(removed)}

    return map_repeated_windows(
        documents, text_column=text_column, order_column=id_column, units=words, window=window, gram=gram,
        finish=finish, schema="kept string, n_words long, n_removed long",
    )
