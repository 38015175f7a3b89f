"""Staging rules on small hand-made files.

All order rows here are made up for the test; some are deliberately broken
(missing keys, bad numbers, over-long values) to exercise the rejection rules.
"""

from decimal import Decimal

import pytest

from martlet import jobs
from scenario import csv_lines, day, ts, write_tables

GOOD = "1,k1,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,3.0,1.005,shipped"


def manifest(*names_days):
    return [(n, day(d), "v2", ts(f"{d} 23:00:00"), n) for n, d in names_days]


def staged(spark, files, snapshot=()):
    current = []
    for name, batch, text in files:
        current += csv_lines(batch, name, text, with_status=True)
    folder = write_tables(
        spark, current=current, manifest=manifest(*[(n, b) for n, b, _ in files]), snapshot=snapshot
    )
    return {r["uniq_id"]: r for r in jobs.stage_increments(spark, folder).collect()}, folder


def test_rounding_and_cleaning(spark):
    rows, _ = staged(
        spark,
        [
            (
                "a.csv",
                "2024-05-02",
                "\n".join(
                    [
                        GOOD,
                        "2,k2,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,2.5,-1.005,",
                        "3,k3,2024-05-01 10:00:00,1,,10,Ada,Reed,100,Tea,-2.5,7,Refunded",
                        "4,k4,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,,, shipped ",
                    ]
                ),
            )
        ],
    )
    assert rows["k1"]["quantity"] == 3 and rows["k1"]["payment_amount"] == Decimal("1.01")
    assert rows["k2"]["quantity"] == 3 and rows["k2"]["payment_amount"] == Decimal("-1.01")
    assert rows["k2"]["status"] is None
    assert rows["k3"]["quantity"] == -3 and rows["k3"]["city_name"] is None
    assert rows["k3"]["status"] == "Refunded"
    assert rows["k4"]["quantity"] is None and rows["k4"]["payment_amount"] is None
    assert rows["k4"]["status"] == " shipped "


@pytest.mark.parametrize(
    "bad_line",
    [
        "9,,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,1.00,shipped",
        "9,k9,,1,Alton,10,Ada,Reed,100,Tea,1,1.00,shipped",
        "9,k9,2024-05-01 10:00:00,,Alton,10,Ada,Reed,100,Tea,1,1.00,shipped",
        "9,k9,2024-05-01 10:00:00,1,Alton,,Ada,Reed,100,Tea,1,1.00,shipped",
        "9,k9,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,,Tea,1,1.00,shipped",
        "9," + "x" * 33 + ",2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,1.00,shipped",
        "9,k9,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100," + "T" * 101 + ",1,1.00,shipped",
        "9,k9,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,two,1.00,shipped",
        "9,k9,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,12;50,shipped",
        "9,k9,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,100000000.00,shipped",
        "9,k9,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,-99999999.995,shipped",
        "9,k9,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,1.00,cancelled-by-user",
    ],
)
def test_one_bad_row_rejects_its_file(spark, bad_line):
    rows, folder = staged(
        spark,
        [("good.csv", "2024-05-02", GOOD), ("bad.csv", "2024-05-03", GOOD.replace("k1", "k2") + "\n" + bad_line)],
    )
    assert set(rows) == {"k1"}
    assert jobs.increment_rule_violations(spark, folder).count() == 1


def test_limits_are_inclusive(spark):
    line = "9,{k},2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,{name},1,99999999.99,{status}"
    rows, _ = staged(
        spark, [("a.csv", "2024-05-02", line.format(k="y" * 32, name="T" * 100, status="s" * 10))]
    )
    assert rows["y" * 32]["payment_amount"] == Decimal("99999999.99")


def test_later_file_wins_and_first_line_wins(spark):
    first = "1,k1,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,5.00,shipped\n2,k1,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,6.00,shipped"
    later = "1,k1,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,7.00,refunded"
    rows, _ = staged(spark, [("b.csv", "2024-05-05", later), ("a.csv", "2024-05-02", first)])
    assert rows["k1"]["payment_amount"] == Decimal("7.00") and rows["k1"]["status"] == "refunded"
    assert rows["k1"]["batch_date"] == day("2024-05-05")
    rows, _ = staged(spark, [("a.csv", "2024-05-02", first)])
    assert rows["k1"]["payment_amount"] == Decimal("5.00")


def test_file_without_rows_and_unlisted_file(spark):
    current = csv_lines("2024-05-02", "unlisted.csv", GOOD, with_status=True)
    folder = write_tables(spark, current=current, manifest=manifest(("empty.csv", "2024-05-02")))
    assert jobs.stage_increments(spark, folder).count() == 0
    audit = jobs.staging_merge_audit(spark, folder).collect()
    assert audit == []


def test_snapshot_rows_stay_until_overwritten(spark):
    snapshot = [("k0", ts("2023-12-01 10:00:00"), 1, "Alton", 10, "Ada", "Reed", 100, "Tea", 1, Decimal("2.00"), "shipped")]
    rows, _ = staged(spark, [("a.csv", "2024-05-02", GOOD)], snapshot=snapshot)
    assert rows["k0"]["batch_date"] is None and rows["k0"]["payment_amount"] == Decimal("2.00")
    assert rows["k1"]["batch_date"] == day("2024-05-02")


def test_refund_sign_is_exact_match(spark):
    text = "\n".join(
        [
            "1,k1,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,5.00,refunded",
            "2,k2,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,5.00,Refunded",
            "3,k3,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,5.00,",
            "4,k4,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,2,,refunded",
        ]
    )
    _, folder = staged(spark, [("a.csv", "2024-05-02", text)])
    facts = {r["uniq_id"]: r for r in jobs.sales_facts(spark, folder).collect()}
    assert facts["k1"]["payment_amount"] == Decimal("-5.00")
    assert facts["k2"]["payment_amount"] == Decimal("5.00")
    assert facts["k3"]["payment_amount"] == Decimal("5.00")
    assert facts["k4"]["payment_amount"] is None and facts["k4"]["quantity"] == 2
    assert facts["k1"]["date_id"] == 20240501


def test_event_outside_calendar_fails_facts(spark):
    line = "1,k1,2050-01-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,5.00,shipped"
    _, folder = staged(spark, [("a.csv", "2024-05-02", line)])
    assert jobs.out_of_calendar_events(spark, folder).count() == 1
    with pytest.raises(Exception, match="outside the calendar"):
        jobs.sales_facts(spark, folder).collect()


def test_numbers_beyond_every_type_reject_the_file(spark):
    """Made-up values: an amount of 1e21 is out of range, a quantity beyond bigint is no quantity."""
    lines = csv_lines(
        "2024-05-02",
        "big.csv",
        "1,b1,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,1000000000000000000000,shipped\n"
        "2,b2,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,10000000000000000000,1.00,shipped",
        True,
    )
    tables = write_tables(spark, current=lines)
    broken = {(r["line_no"], r["rule"]) for r in jobs.increment_rule_violations(spark, tables).collect()}
    assert broken == {(1, "amount_out_of_range"), (2, "bad_quantity")}
