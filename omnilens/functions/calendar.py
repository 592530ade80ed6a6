"""Retail fiscal calendar as Spark column expressions.

Fiscal year N runs from 1 February N-1 to 31 January N.  Fiscal month 1 is
February and 12 is January; fiscal quarter q covers fiscal months 3q-2 .. 3q;
the fiscal week is the number of whole weeks since 1 February of the fiscal
year, plus one (1-53).

All functions return JVM-side expressions (no Python UDF), so they stay inside
whole-stage code generation.  Helpers that produce Python ``date`` literals
(``fiscal_year_bounds``, ``rolling_bounds``) exist so date filters reach the
Parquet reader as ``PushedFilters``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(d: ColumnOrName) -> Column:
    """Fiscal year of a date: calendar year, plus one from February on."""
    d = _col(d)
    return (F.year(d) + F.when(F.month(d) >= 2, 1).otherwise(0)).cast("int")


def fiscal_month(d: ColumnOrName) -> Column:
    """Fiscal month 1-12 (February = 1, January = 12)."""
    return ((F.month(_col(d)) + 10) % 12 + 1).cast("int")


def fiscal_quarter(d: ColumnOrName) -> Column:
    """Fiscal quarter 1-4 of a date."""
    return (F.floor((fiscal_month(d) - 1) / 3) + 1).cast("int")


def fiscal_year_start(d: ColumnOrName) -> Column:
    """1 February that opens the fiscal year of the date."""
    return F.make_date(fiscal_year(d) - 1, F.lit(2), F.lit(1))


def fiscal_week(d: ColumnOrName) -> Column:
    """Fiscal week 1-53: whole weeks since 1 February of the fiscal year, plus one."""
    d = _col(d)
    return (F.floor(F.datediff(d, fiscal_year_start(d)) / 7) + 1).cast("int")


def quarter_number(d: ColumnOrName, fy: int) -> Column:
    """Quarter index counted from the start of fiscal year ``fy``.

    Quarter 1 is February-April of calendar year fy-1; earlier dates give 0 or
    negative numbers, later ones numbers above 4.  This counts fiscal quarter
    boundaries, which is what a repeat-rate-by-quarter report needs.
    """
    d = _col(d)
    months = (F.year(d) - F.lit(fy - 1)) * 12 + F.month(d) - 2
    return (F.floor(months / 3) + 1).cast("int")


def month_start(d: ColumnOrName) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")


def fiscal_year_bounds(fy: int) -> tuple[dt.date, dt.date]:
    """First and last day of fiscal year ``fy`` (both inclusive)."""
    return dt.date(fy - 1, 2, 1), dt.date(fy, 1, 31)


def as_date(value: dt.date | str) -> dt.date:
    """Accept an ISO string or a date."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def rolling_bounds(as_of: dt.date | str, days: int) -> tuple[dt.date, dt.date]:
    """``(as_of - days, as_of)``: the closed range of a "last n days" report."""
    end = as_date(as_of)
    return end - dt.timedelta(days=days), end


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic on a Python date, clamping to month end."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


def in_range(d: ColumnOrName, start: dt.date, end: dt.date) -> Column:
    """``start <= d <= end`` with literal bounds, so Parquet can skip row groups."""
    return _col(d).between(F.lit(start), F.lit(end))


def days_before(d: ColumnOrName, as_of: dt.date | str) -> Column:
    """Days from the date to ``as_of`` (positive for earlier dates)."""
    return F.datediff(F.lit(as_date(as_of)), _col(d))
