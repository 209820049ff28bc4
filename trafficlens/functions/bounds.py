"""Time bounds and the three filter styles the reports use.

A bound may be given as text (``'2012-06-14'`` or ``'2012-06-14 12:00:00'``),
a ``datetime.date`` or a ``datetime.datetime``.  A date bound means
midnight at the start of that day.  Bounds become ``timestamp_ntz``
literals so that comparisons with ``created_at`` stay free of time zones
and are pushed down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Bound = str | dt.date | dt.datetime


def as_timestamp(value: Bound) -> Column:
    """A bound as a ``timestamp_ntz`` literal; a date means its midnight."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = str(value).strip()
    return F.lit(text).cast("timestamp_ntz")


def as_date(value: Bound) -> Column:
    """A bound as a ``date`` literal."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast("date")
    return F.lit(str(value).strip()).cast("date")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def before(ts: Column | str, hi: Bound) -> Column:
    """Strict upper bound: ``ts < hi``."""
    return _col(ts) < as_timestamp(hi)


def before_date(ts: Column | str, day: Bound) -> Column:
    """The calendar date of ``ts`` is before ``day``.

    Written as ``ts < midnight of day``, which is the same set of rows and
    can be pushed to the scan, unlike ``to_date(ts) < day``.
    """
    return _col(ts) < as_timestamp(as_date_text(day))


def as_date_text(value: Bound) -> str:
    if isinstance(value, dt.datetime):
        return value.date().isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value).strip()[:10]


def open_range(ts: Column | str, lo: Bound, hi: Bound) -> Column:
    """Both bounds excluded: ``lo < ts < hi``."""
    c = _col(ts)
    return (c > as_timestamp(lo)) & (c < as_timestamp(hi))


def between(ts: Column | str, lo: Bound, hi: Bound) -> Column:
    """Both bounds included: ``lo <= ts <= hi``.

    With date bounds the upper bound is the first instant of its day only.
    """
    c = _col(ts)
    return (c >= as_timestamp(lo)) & (c <= as_timestamp(hi))


def half_open(ts: Column | str, lo: Bound, hi: Bound) -> Column:
    """``lo <= ts < hi``."""
    c = _col(ts)
    return (c >= as_timestamp(lo)) & (c < as_timestamp(hi))


def in_bounds(ts: Column | str, lo: Bound | None, hi: Bound, style: str) -> Column:
    """Filter in one of the styles ``before``, ``open`` or ``between``."""
    if style == "before":
        return before(ts, hi)
    if lo is None:
        raise ValueError(f"style {style!r} needs a lower bound")
    if style == "open":
        return open_range(ts, lo, hi)
    if style == "between":
        return between(ts, lo, hi)
    raise ValueError(f"unknown bound style {style!r}; use before, open or between")


DATE_PARTITION = "created_date"


def restrict_time(
    df: DataFrame, style: str, lo: Bound | None = None, hi: Bound | None = None, column: str = "created_at"
) -> DataFrame:
    """Keep the rows of ``df`` whose ``column`` lies within the bounds.

    ``style`` is ``before`` (``< hi``), ``open`` (``lo < t < hi``),
    ``between`` (``lo <= t <= hi``) or ``half_open`` (``lo <= t < hi``).
    When ``df`` also carries the calendar-date column ``created_date`` --
    a table laid out in ``created_date=...`` folders -- the implied
    date range is added, so Spark lists and reads only the folders of
    those days.  The date range is a superset of the time range, so the
    rows kept are the same.
    """
    if style == "half_open":
        cond = half_open(column, lo, hi)
    else:
        cond = in_bounds(column, lo, hi, style)
    if column == "created_at" and DATE_PARTITION in df.columns:
        day = F.col(DATE_PARTITION)
        cond = cond & (day <= as_date(as_date_text(hi)))
        if style != "before":
            cond = cond & (day >= as_date(as_date_text(lo)))
    return df.where(cond)
