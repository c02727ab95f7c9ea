"""Calendar functions on UTC timestamps and time-prefix filters."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = re.compile(r"(\d{4})")
_MONTH = re.compile(r"(\d{4})-(\d{2})")
_DAY = re.compile(r"(\d{4})-(\d{2})-(\d{2})")


def year_of(c: Column | str) -> Column:
    """Calendar year of a timestamp in the session zone (UTC for all jobs here)."""
    return F.year(F.col(c) if isinstance(c, str) else c)


def month_of(c: Column | str) -> Column:
    return F.month(F.col(c) if isinstance(c, str) else c)


def prefix_range(prefix: str) -> tuple[dt.datetime, dt.datetime] | None:
    """The half-open range of instants whose text starts with a year, month or day prefix.

    Returns None when the prefix is not a whole valid year, month or day. Years below
    1 or above 9998 are left to the text comparison as well.
    """
    try:
        if m := _YEAR.fullmatch(prefix):
            y = int(m.group(1))
            return dt.datetime(y, 1, 1), dt.datetime(y + 1, 1, 1)
        if m := _MONTH.fullmatch(prefix):
            y, mo = int(m.group(1)), int(m.group(2))
            start = dt.datetime(y, mo, 1)
            end = dt.datetime(y + (mo == 12), mo % 12 + 1, 1)
            return start, end
        if m := _DAY.fullmatch(prefix):
            start = dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)))
            return start, start + dt.timedelta(days=1)
    except (ValueError, OverflowError):
        return None
    return None


def time_text_starts_with(c: Column | str, prefix: str) -> Column:
    """Rows whose time, written as 'YYYY-MM-DD HH:MM:SS' in UTC, starts with ``prefix``.

    A whole year, month or day becomes a half-open timestamp range, which the scan can
    push down to the file reader; any other prefix compares the text form.
    """
    c = F.col(c) if isinstance(c, str) else c
    bounds = prefix_range(prefix)
    if bounds is None:
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss").startswith(prefix)
    start, end = (F.lit(b.isoformat(sep=" ")).cast("timestamp") for b in bounds)
    return (c >= start) & (c < end)
