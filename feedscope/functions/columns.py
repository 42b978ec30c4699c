"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and the time filters are plain comparisons on the stored
``ts`` column, so Parquet row-group pruning can use them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MINUTES = 15


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def in_time_range(ts: str | Column, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= ntz(start)) & (c < ntz(end))


def on_dates(ts: str | Column, first: dt.date | str, last: dt.date | str) -> Column:
    """``ts`` falls on a date from ``first`` to ``last``, both included.

    Written as a half-open timestamp range so it is pushed to the Parquet scan.
    """
    first, last = as_date(first), as_date(last)
    return in_time_range(ts, as_datetime(first), as_datetime(last + dt.timedelta(days=1)))


def on_any_range(ts: str | Column, ranges: Iterable[tuple[dt.datetime, dt.datetime]]) -> Column:
    """``ts`` falls in one of the half-open ``[start, end)`` ranges."""
    conds = [in_time_range(ts, a, b) for a, b in ranges]
    return reduce(lambda x, y: x | y, conds) if conds else F.lit(False)


def event_date(ts: str = "ts") -> Column:
    return F.to_date(F.col(ts))


def is_view(action: str = "action") -> Column:
    """Exactly ``'view'``: case, spaces and invisible characters count."""
    return F.col(action) == F.lit("view")


def is_like(action: str = "action") -> Column:
    """Exactly ``'like'``."""
    return F.col(action) == F.lit("like")


def count_views(action: str = "action") -> Column:
    return F.count_if(is_view(action)).cast("long")


def count_likes(action: str = "action") -> Column:
    return F.count_if(is_like(action)).cast("long")


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def ctr(likes: str | Column = "likes", views: str | Column = "views") -> Column:
    """Click-through rate, likes over views; NULL without views."""
    return ratio(likes, views)


def slot_start(ts: str = "ts", minutes: int = SLOT_MINUTES) -> Column:
    """``ts`` floored to its 15-minute slot, keeping ``timestamp_ntz``."""
    return F.window(F.col(ts), f"{minutes} minutes")["start"]


def dimension_text(col: str) -> Column:
    """A slice value as text: numbers in decimal, NULL stays NULL."""
    return F.col(col).cast("string")


def last_complete_slot(now: dt.datetime | str, minutes: int = SLOT_MINUTES) -> dt.datetime:
    """The start of the last complete slot at ``now``: floor(now - 15 min)."""
    t = as_datetime(now) - dt.timedelta(minutes=minutes)
    return t.replace(minute=(t.minute // minutes) * minutes, second=0, microsecond=0)


def date_list(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    first, last = as_date(first), as_date(last)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
