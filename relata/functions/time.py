"""Time helpers for ``timestamp_ntz`` columns.

All helpers work on wall-clock timestamps without a time zone, so results do
not depend on the session time zone. Literals are built as ``timestamp_ntz``
so that comparisons against stored columns need no cast on the column side
and can be pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal, e.g. ``ntz('2026-01-01 00:00:00')``."""
    return F.lit(text).cast("timestamp_ntz")


def year_start(year: int) -> Column:
    return ntz(f"{year:04d}-01-01 00:00:00")


def in_years(col: Column, first: int, last: int) -> Column:
    """``col`` falls in calendar years ``first`` to ``last`` inclusive (a prunable range)."""
    return (col >= year_start(first)) & (col < year_start(last + 1))


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND * SECONDS_PER_HOUR))


def days_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND * SECONDS_PER_DAY))


def month_start(col: Column) -> Column:
    """First day of the calendar month of ``col``, as a date."""
    return F.trunc(F.to_date(col), "month")
