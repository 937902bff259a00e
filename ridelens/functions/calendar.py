"""Calendar expressions over a ride's local wall-clock start time.

``date_time`` is stored as ``timestamp_ntz`` (local time, no zone), so
``hour``/``month``/``dayofweek`` read it as stored whatever the session time
zone is. All helpers return Columns and stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def daypart(ts: ColumnOrName) -> Column:
    """Part of the day of a timestamp.

    Hours 6-12 are ``morning``, 13-18 ``afternoon``, 19-23 ``evening`` and
    0-5 ``midnight``; a null time also counts as ``midnight``.
    """
    h = F.hour(_col(ts))
    return (
        F.when((h >= 6) & (h <= 12), F.lit("morning"))
        .when((h >= 13) & (h <= 18), F.lit("afternoon"))
        .when((h >= 19) & (h <= 23), F.lit("evening"))
        .otherwise(F.lit("midnight"))
    )


def calendar_parts(ts: ColumnOrName) -> list[Column]:
    """Weekday (1 = Sunday .. 7 = Saturday), month 1-12 and hour 0-23, as named columns."""
    t = _col(ts)
    return [
        F.dayofweek(t).alias("dayofweek"),
        F.month(t).alias("month"),
        F.hour(t).alias("hour"),
    ]


def start_micros(local: ColumnOrName = "date_time", utc_offset: ColumnOrName = "utc_offset") -> Column:
    """The instant a ride starts, in microseconds since 1970 (UTC), whatever the session's zone."""
    t = _col(local)
    minutes = F.unix_date(t.cast("date")).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t) - _col(utc_offset)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def as_of_date(as_of: str | _dt.date | None) -> Column:
    """A date literal for ``as_of``; ``None`` means the day the query runs."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)))


def age_years(birth: ColumnOrName, as_of: str | _dt.date | None = None) -> Column:
    """Whole years from ``birth`` to ``as_of``: floor of elapsed months over 12.

    Months elapsed count a part month as the day difference over 31, except
    that two month-end days make a whole month, so someone born 2000-02-29 is
    23 on 2023-02-28 and still 23 on 2024-02-28.
    """
    months = F.months_between(as_of_date(as_of), _col(birth), roundOff=False)
    return F.floor(months / F.lit(12)).cast("int")
