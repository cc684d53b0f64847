"""Calendar helpers that do not depend on the session time zone.

Event times are instants.  Their calendar date and month are taken in UTC from the
epoch microseconds, so the result is the same whatever ``spark.sql.session.timeZone``
a caller runs with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(day: dt.date | str) -> Column:
    """A timestamp literal for midnight UTC of ``day``; usable as a pushed-down filter."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_index(month: str | Column) -> Column:
    """t = year * 12 + month number: consecutive calendar months differ by one."""
    m = _col(month)
    return F.year(m) * 12 + F.month(m)


def month_of_index(t: str | Column) -> Column:
    """Inverse of :func:`month_index`: the first day of month ``t``."""
    t = _col(t)
    return F.make_date(F.floor((t - 1) / 12).cast("int"), ((t - 1) % 12 + 1).cast("int"), F.lit(1))
