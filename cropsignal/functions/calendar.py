"""Calendar keys used to match days and months across years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_day(date: Column) -> Column:
    """'MM-dd' of a date; '02-29' exists in leap years."""
    return F.date_format(date, "MM-dd")


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def days_in_month(date: Column) -> Column:
    return F.dayofmonth(F.last_day(date))


def month_label(date: Column) -> Column:
    """English month abbreviation, a line feed and the year: 'Oct\\n2026'."""
    return F.concat(F.date_format(date, "MMM"), F.lit("\n"), F.date_format(date, "yyyy"))


def shift_years(date: Column, years: int) -> Column:
    """Move a date by whole calendar years; 29 Feb becomes 28 Feb."""
    return F.add_months(date, 12 * years)


def add_calendar_keys(df: DataFrame, date_col: str = "date") -> DataFrame:
    d = F.col(date_col)
    return df.select(
        "*",
        month_day(d).alias("month_day"),
        F.year(d).alias("year"),
        month_start(d).alias("month_start"),
        days_in_month(d).alias("days_in_month"),
        month_label(d).alias("month_label"),
    )


def month_list(last_month: dt.date, months: int) -> list[dt.date]:
    """First days of the ``months`` calendar months ending with ``last_month``."""
    if months < 1:
        raise ValueError("months must be at least 1")
    y, m = last_month.year, last_month.month
    out = []
    for _ in range(months):
        out.append(dt.date(y, m, 1))
        m -= 1
        if m == 0:
            y, m = y - 1, 12
    return out[::-1]


def month_days_between(start: dt.date, end: dt.date) -> list[str]:
    """The distinct 'MM-dd' keys of the days from ``start`` to ``end``."""
    keys, day = set(), start
    while day <= end:
        keys.add(day.strftime("%m-%d"))
        day += dt.timedelta(days=1)
    return sorted(keys)
