"""Calendar buckets of timestamps without zone.

The timestamp is cast to a date first, so no session time zone can shift a row into the
neighbouring day or month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(c: str | Column, grain: str = "month") -> Column:
    """First day of the calendar period holding the timestamp, as a date.

    Weeks are ISO weeks and start on Monday.
    """
    day = _col(c).cast("date")
    if grain == "day":
        return day
    if grain == "week":
        return F.date_sub(F.next_day(day, "Mon"), 7)
    if grain in ("month", "quarter", "year"):
        return F.trunc(day, grain)
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def month_of(c: str | Column) -> Column:
    return period_start(c, "month")


def months_between_periods(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from one month start to another, as an int."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")
