"""Calendar months, as ``yyyy-MM`` arguments and as columns.

Times are wall-clock values without a zone, and nothing here depends on the session's time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

YEAR_MONTH = re.compile(r"([0-9]{4})-(0[1-9]|1[0-2])")


def month_number(year_month: str) -> int:
    """Months since the start of year 0, so that month arithmetic is integer arithmetic."""
    parsed = YEAR_MONTH.fullmatch(year_month)
    if not parsed:
        raise ValueError(f"Expected a month written yyyy-MM, got {year_month!r}")
    return int(parsed[1]) * 12 + int(parsed[2]) - 1


def shift_month(year_month: str, months: int) -> str:
    """The month ``months`` later, or earlier if negative."""
    year, month = divmod(month_number(year_month) + months, 12)
    return f"{year:04d}-{month + 1:02d}"


def month_range(first: str, last: str) -> list[str]:
    """Every month from ``first`` through ``last``."""
    return [
        shift_month(first, step)
        for step in range(month_number(last) - month_number(first) + 1)
    ]


def month_start(year_month: str, shift: int = 0) -> Column:
    """Midnight on the month's first day, as a literal that a scan can filter on."""
    return F.lit(f"{shift_month(year_month, shift)}-01 00:00:00").cast("timestamp_ntz")


def in_month(time: str, year_month: str) -> Column:
    """Whether ``time`` lies in the month. It compares the raw column, so the filter reaches the scan."""
    return (F.col(time) >= month_start(year_month)) & (
        F.col(time) < month_start(year_month, 1)
    )


def month_of(time: Column | str) -> Column:
    """The first day of the month that holds ``time``."""
    return F.trunc(F.to_date(time), "month")


def month_key(time: Column | str) -> Column:
    """The month as ``yyyy-MM`` text. Formatting is slow, so group by :func:`month_of` and format afterwards."""
    return F.date_format(F.to_date(time), "yyyy-MM")


def month_index(time: Column | str) -> Column:
    """The column form of :func:`month_number`."""
    return F.year(time) * 12 + F.month(time) - 1


def month_at(index: Column | str) -> Column:
    """The first day of the month with this :func:`month_index`."""
    return F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), index)


def month_diff(later: Column | str, earlier: Column | str) -> Column:
    """Calendar months between two times; days are ignored."""
    return month_index(later) - month_index(earlier)


def day_of_next_month(time: Column | str, day: int) -> Column:
    """Midnight on the given day of the month after ``time``'s."""
    return F.date_add(F.last_day(F.to_date(time)), day).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Complete 24-hour periods from ``start`` to ``end``: from 10:00 to the next midnight is 0."""
    return F.extract(F.lit("DAY"), end - start).cast("long")
