"""Calendar expressions.

Every function maps a date column to one attribute of the calendar dimension.
They are plain Spark SQL expressions, so they stay inside whole-stage code
generation and never depend on the session time zone (inputs are dates or
zone-less timestamps).  Weeks follow ISO 8601: Monday is day 1 and week 1 is
the week holding the year's first Thursday.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The calendar covers these days, both ends included.
CALENDAR_START = _dt.date(1970, 1, 1)
CALENDAR_END = _dt.date(2049, 12, 31)

# Quarter names, first to fourth.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(d: Column | str) -> Column:
    """yyyymmdd as an int, e.g. 20240229."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_day_of_week(d: Column | str) -> Column:
    """Monday 1 .. Sunday 7."""
    return (F.weekday(_c(d)) + 1).cast("int")


def iso_week(d: Column | str) -> Column:
    """ISO week number, 1 .. 53."""
    return F.weekofyear(_c(d)).cast("int")


def iso_year(d: Column | str) -> Column:
    """Year that owns the ISO week of the date: the year of that week's Thursday."""
    d = _c(d)
    return F.year(F.date_add(d, 3 - F.weekday(d))).cast("int")


def iso_week_date(d: Column | str) -> Column:
    """ISO week date label, e.g. 2024-W09-4 (year of the week, week, weekday)."""
    d = _c(d)
    return F.format_string("%d-W%02d-%d", iso_year(d), iso_week(d), iso_day_of_week(d))


def iso_year_week(d: Column | str) -> Column:
    """ISO year-week label, e.g. 2024-W01."""
    d = _c(d)
    return F.format_string("%d-W%02d", iso_year(d), iso_week(d))


def day_suffix(d: Column | str) -> Column:
    """Day of month as an English ordinal: 1st, 2nd, 3rd, 4th, 11th, 21st."""
    day = F.dayofmonth(_c(d))
    suffix = (
        F.when(day.isin(1, 21, 31), "st")
        .when(day.isin(2, 22), "nd")
        .when(day.isin(3, 23), "rd")
        .otherwise("th")
    )
    return F.concat(day.cast("string"), suffix)


def quarter_name(d: Column | str) -> Column:
    names = F.array(*[F.lit(n) for n in QUARTER_NAMES])
    return F.element_at(names, F.quarter(_c(d)))


def in_calendar(d: Column | str) -> Column:
    """True when the date lies inside the calendar range."""
    d = _c(d)
    return (d >= F.lit(CALENDAR_START)) & (d <= F.lit(CALENDAR_END))


def calendar_columns(d: Column | str) -> list[Column]:
    """The 29 calendar attributes of a date, in dimension order."""
    d = _c(d)
    first_of_quarter = F.trunc(d, "quarter")
    return [
        date_key(d).alias("date_id"),
        d.alias("date_actual"),
        (F.unix_date(d).cast("bigint") * 86400).alias("epoch"),
        day_suffix(d).alias("day_suffix"),
        F.date_format(d, "EEEE").alias("day_name"),
        iso_day_of_week(d).alias("day_of_week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        (F.datediff(d, first_of_quarter) + 1).cast("int").alias("day_of_quarter"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int").alias("week_of_month"),
        iso_week(d).alias("week_of_year"),
        iso_week_date(d).alias("week_of_year_iso"),
        F.month(d).cast("int").alias("month_actual"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_abbreviated"),
        F.quarter(d).cast("int").alias("quarter_actual"),
        quarter_name(d).alias("quarter_name"),
        F.year(d).cast("int").alias("year_actual"),
        F.date_sub(d, F.weekday(d)).alias("first_day_of_week"),
        F.date_add(d, 6 - F.weekday(d)).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        first_of_quarter.alias("first_day_of_quarter"),
        F.last_day(F.add_months(first_of_quarter, 2)).alias("last_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.date_format(d, "MMyyyy").alias("mmyyyy"),
        F.rpad(F.date_format(d, "MMddyyyy"), 10, " ").alias("mmddyyyy"),
        (F.weekday(d) >= 5).alias("weekend_indr"),
    ]
