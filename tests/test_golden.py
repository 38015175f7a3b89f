"""A two-batch load with hand-derived results.

The order rows below are made up for the test.  Batch 1 uses the legacy layout
(no status); ``u02`` repeats and customer 20 orders from two cities.  Batch 2
refunds ``u04``, renames a customer and an item, refunds ``u06`` at zero and
dates ``u07`` in week 1 of the next ISO year.
"""

from decimal import Decimal

import pytest

from martlet import jobs
from scenario import csv_lines, day, ts, write_tables

BATCH_1 = """
1,u01,2024-01-01 09:00:00,1,Alton,10,Ada,Reed,100,Tea,1,10.00
2,u02,2024-01-01 10:00:00,1,Alton,20,Bo,Lane,100,Tea,2,20.00
3,u02,2024-01-01 10:00:00,1,Alton,20,Bo,Lane,100,Tea,9,99.00
4,u03,2024-01-02 23:59:59,2,Brill,20,Bo,Lane,200,Mug,1,5.50
5,u04,2024-01-02 12:00:00,2,Brill,30,Cy,Moss,200,Mug,1,5.50
"""
BATCH_2 = """
1,u04,2024-01-02 12:00:00,2,Brill,30,Cy,Moss,200,Mug,1,5.50,refunded
2,u05,2024-01-08 08:00:00,3,Corby,10,Ada,Stone,100,Green tea,3,30.00,shipped
3,u06,2024-01-08 09:00:00,3,Corby,40,Di,Park,100,Green tea,1,0.00,refunded
4,u07,2024-12-30 00:00:00,1,Alton,10,Ada,Stone,200,Mug,1,7.25,shipped
"""

D = Decimal
DEFAULT_REPORT = {
    ("2024-W01-1", 1, 100, 0, 2, 0, D("0.00"), D("30.00"), D("0.00")),
    ("2024-W01-2", 1, 200, 1, 1, 1, D("-5.50"), D("5.50"), D("-5.50")),
    ("2025-W01-1", 1, 200, 0, 1, 0, D("0.00"), D("7.25"), D("0.00")),
    ("2024-W02-1", 2, 100, 2, 0, 0, D("30.00"), D("0.00"), D("0.00")),
}
APPEND_REPORT = {
    ("2024-W01-1", 1, 100, 0, 2, 0, D("0.00"), D("60.00"), D("0.00")),
    ("2024-W01-2", 1, 200, 0, 2, 1, D("0.00"), D("11.00"), D("-5.50")),
    ("2025-W01-1", 1, 200, 0, 1, 0, D("0.00"), D("7.25"), D("0.00")),
    ("2024-W02-1", 2, 100, 2, 0, 0, D("30.00"), D("0.00"), D("0.00")),
}
WEEKLY_REPORT = {
    ("2024-W01", 1, 100, 1, 1, 0, D("10.00"), D("20.00"), D("0.00")),
    ("2024-W01", 1, 200, 1, 1, 1, D("-5.50"), D("5.50"), D("-5.50")),
    ("2025-W01", 1, 200, 1, 0, 0, D("7.25"), D("0.00"), D("0.00")),
    ("2024-W02", 2, 100, 2, 0, 0, D("30.00"), D("0.00"), D("0.00")),
}


@pytest.fixture(scope="module")
def golden(spark):
    return write_tables(
        spark,
        legacy=csv_lines("2024-01-03", "b1.csv", BATCH_1, with_status=False),
        current=csv_lines("2025-01-01", "b2.csv", BATCH_2, with_status=True),
        manifest=[
            ("b1.csv", day("2024-01-03"), "v1", ts("2024-01-04 01:00:00"), "i1"),
            ("b2.csv", day("2025-01-01"), "v2", ts("2025-01-02 01:00:00"), "i2"),
        ],
    )


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_staging(spark, golden):
    staged = {r["uniq_id"]: r for r in jobs.stage_increments(spark, golden).collect()}
    assert len(staged) == 7
    assert staged["u02"]["payment_amount"] == D("20.00")
    assert staged["u02"]["quantity"] == 2
    assert {k for k, r in staged.items() if r["status"] == "refunded"} == {"u04", "u06"}
    assert {k for k, r in staged.items() if r["status"] == "shipped"} == {"u01", "u02", "u03", "u05", "u07"}


def test_facts(spark, golden):
    facts = jobs.sales_facts(spark, golden).collect()
    assert len(facts) == 7
    assert sum(r["payment_amount"] for r in facts) == D("67.25")
    ids = [r["id"] for r in facts]
    assert len(set(ids)) == 7 and min(ids) > 0


def test_reports(spark, golden):
    assert rows(jobs.customer_retention(spark, golden)) == DEFAULT_REPORT
    assert rows(jobs.retention_append_mode(spark, golden)) == APPEND_REPORT
    assert rows(jobs.customer_retention_iso_week(spark, golden)) == WEEKLY_REPORT


def test_append_replay(spark, golden):
    by_day = {r["batch_date"]: (r["fact_rows"], r["fact_total"]) for r in jobs.fact_append_replay(spark, golden).collect()}
    assert by_day == {day("2024-01-03"): (4, D("41.00")), day("2025-01-01"): (11, D("108.25"))}


def test_daily_customers(spark, golden):
    got = {tuple(r)[1:] for r in jobs.d_customer_daily(spark, golden).collect()}
    assert got == {
        (10, "Ada", "Reed", 1, day("2024-01-03")),
        (20, "Bo", "Lane", 2, day("2024-01-03")),
        (30, "Cy", "Moss", 2, day("2024-01-03")),
        (40, "Di", "Park", 3, day("2025-01-01")),
    }


def test_replaying_the_old_batch_changes_nothing(spark, golden):
    final = rows(jobs.stage_increments(spark, golden))
    assert rows(jobs.replay_past_batch(spark, golden, day("2024-01-03"))) == final


def test_incremental_refresh_equals_full(spark, golden):
    full = rows(jobs.customer_retention(spark, golden))
    assert rows(jobs.retention_incremental_refresh(spark, golden, day("2024-01-03"))) == full
