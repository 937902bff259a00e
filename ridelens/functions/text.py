"""Review text expressions: tokens and stop-word filtering.

Tokens are the review lower-cased and cut at every character outside ASCII
letters, digits and underscore (Java's ASCII ``\\W``), empty pieces dropped:
``café`` gives ``caf`` and ``don't`` gives ``don``, ``t``. Both helpers are
built-in JVM expressions, so tokenising stays inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.functions.stopwords import ENGLISH_STOP_WORDS

# One token: a maximal run of ASCII word characters.
TOKEN_PATTERN = r"[A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Lower-case word tokens of a text, in order with repeats; null text gives none."""
    tokens = F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def remove_stop_words(tokens: Column | str, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from a token array, keeping order and repeats.

    (``array_except`` would also deduplicate, which changes term counts.)
    """
    words = list(stop_words)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def char_length(text: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(text))
