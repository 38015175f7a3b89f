"""The calendar matches Python's datetime on every day and column."""

import datetime as dt

from martlet.functions.dates import CALENDAR_END, CALENDAR_START
from martlet.plans.calendar import calendar_dimension, insert_missing_days

ORDINAL = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
QUARTERS = ["First", "Second", "Third", "Fourth"]


def expected(d: dt.date) -> tuple:
    iso_year, iso_week, iso_day = d.isocalendar()
    q = (d.month - 1) // 3 + 1
    first_q = dt.date(d.year, 3 * q - 2, 1)
    next_q = dt.date(d.year + (q == 4), 1 if q == 4 else 3 * q + 1, 1)
    next_m = dt.date(d.year + (d.month == 12), 1 if d.month == 12 else d.month + 1, 1)
    return (
        d.year * 10000 + d.month * 100 + d.day,
        d,
        (d - dt.date(1970, 1, 1)).days * 86400,
        f"{d.day}{ORDINAL.get(d.day, 'th')}",
        d.strftime("%A"),
        iso_day,
        d.day,
        (d - first_q).days + 1,
        d.timetuple().tm_yday,
        (d.day - 1) // 7 + 1,
        iso_week,
        f"{iso_year}-W{iso_week:02d}-{iso_day}",
        d.month,
        d.strftime("%B"),
        d.strftime("%b"),
        q,
        QUARTERS[q - 1],
        d.year,
        d - dt.timedelta(days=iso_day - 1),
        d + dt.timedelta(days=7 - iso_day),
        d.replace(day=1),
        next_m - dt.timedelta(days=1),
        first_q,
        next_q - dt.timedelta(days=1),
        dt.date(d.year, 1, 1),
        dt.date(d.year, 12, 31),
        d.strftime("%m%Y"),
        d.strftime("%m%d%Y") + "  ",
        iso_day >= 6,
    )


def test_every_day_and_column(spark):
    got = {r[1]: tuple(r) for r in calendar_dimension(spark).collect()}
    days = (CALENDAR_END - CALENDAR_START).days + 1
    assert len(got) == days == 29220
    for i in range(days):
        d = CALENDAR_START + dt.timedelta(days=i)
        assert got[d] == expected(d), d


def test_edge_days(spark):
    cal = calendar_dimension(spark, dt.date(2020, 12, 28), dt.date(2025, 1, 6))
    rows = {r["date_id"]: r for r in cal.collect()}
    assert rows[20210103]["week_of_year_iso"] == "2020-W53-7"
    assert rows[20240229]["week_of_year_iso"] == "2024-W09-4"
    assert rows[20241230]["week_of_year_iso"] == "2025-W01-1"
    assert rows[20241230]["year_actual"] == 2024
    assert rows[20240229]["day_of_quarter"] == 60


def test_regenerating_inserts_nothing(spark):
    cal = calendar_dimension(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    assert insert_missing_days(cal, cal).count() == 0
    wider = calendar_dimension(spark, dt.date(2023, 12, 25), dt.date(2024, 12, 31))
    assert insert_missing_days(cal, wider).count() == 7
