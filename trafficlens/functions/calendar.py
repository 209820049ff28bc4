"""Calendar keys computed on the JVM side, with no time-zone shift.

All inputs are ``timestamp_ntz`` (or ``date``) columns in the shop's local
time, so nothing here consults the session time zone.

Two week conventions are used by the reports, both starting on Sunday:

* ``sunday_week``: 0-53 within the calendar year.  Days before the year's
  first Sunday fall in week 0.
* ``year_week``: ``YYYYWW`` where a week that starts in December and runs
  into January belongs to the year of its Sunday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def year_of(ts: Column | str) -> Column:
    """Calendar year of a timestamp or date, as ``int``."""
    return F.year(_col(ts)).cast("int")


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a timestamp, as ``int``."""
    return F.hour(_col(ts)).cast("int")


def local_seconds(ts: Column | str) -> Column:
    """Whole seconds from the start of 1970 in local time, as ``long``.

    Built from the date and the time of day, so no time-zone rule can move it.
    """
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def time_of_day(ts: Column | str) -> Column:
    """Time of day as ``HH:mm:ss`` text, fractions of a second dropped.

    Taken from the canonical text form of the timestamp rather than through
    ``date_format`` so that no time-zone rule (such as a daylight-saving
    gap) can move the value.
    """
    return F.substring(_col(ts).cast("string"), 12, 8)


def sunday_week(ts: Column | str) -> Column:
    """Week number 0-53 of the year, weeks starting on Sunday.

    ``floor((day_of_year + 7 - weekday) / 7)`` with weekday Sunday=1 ..
    Saturday=7, so the days before the first Sunday of the year are week 0.
    """
    d = F.to_date(_col(ts))
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def week_sunday(ts: Column | str) -> Column:
    """The Sunday on or before the date of ``ts``."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, F.dayofweek(d) - 1)


def year_week(ts: Column | str) -> Column:
    """``YYYYWW`` key of the Sunday-started week holding ``ts``.

    Take ``s``, the Sunday on or before the date; the key is
    ``100 * year(s) + floor((day_of_year(s) + 6) / 7)``.  A week running
    over New Year keeps the year of its Sunday, so it is never split.
    """
    s = week_sunday(ts)
    return (F.year(s) * 100 + F.floor((F.dayofyear(s) + 6) / 7)).cast("int")
