"""Expressions over ratings, flags and vehicle attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_rating(rating: Column | str = "star_rating") -> Column:
    """The star rating when it is 1-5, else null (out-of-range values are not ratings)."""
    r = _col(rating)
    return F.when(r.between(1, 5), r)


def is_completed(cancelled: Column | str = "cancelled") -> Column:
    """True for ``cancelled = 0``; a null flag is neither completed nor cancelled.

    The flag is compared as an integer, so boolean-typed input works too.
    """
    c = _col(cancelled).cast("int")
    return F.coalesce(c == 0, F.lit(False))


def is_cancelled(cancelled: Column | str = "cancelled") -> Column:
    """True for ``cancelled = 1``; null flags are false."""
    c = _col(cancelled).cast("int")
    return F.coalesce(c == 1, F.lit(False))


def normalized_make(make: Column | str = "vehicle_make") -> Column:
    """Vehicle make with surrounding white space removed, in lower case."""
    return F.lower(F.regexp_replace(_col(make), r"^\s+|\s+$", ""))


def presence_flag(value: Column | str) -> Column:
    """True when a value is present; an empty string still counts as present."""
    return _col(value).isNotNull()


def high_rating_label(rating: Column | str = "star_rating", threshold: float = 4.0) -> Column:
    """1.0 when the rating is strictly above ``threshold``, else 0.0 (null gives 0.0).

    With the default threshold 4, only five stars is a high rating.
    """
    r = _col(rating).cast("double")
    return F.when(r > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))
