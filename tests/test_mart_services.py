"""First load, withdrawal, wide table and refund matching.  Order rows are made up for the tests."""

import random

import pytest

from martlet import jobs
from scenario import csv_lines, day, ts, write_tables

FILES = {
    "2024-05-02": """
1,a1,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,10.00,shipped
2,a2,2024-05-01 11:00:00,1,Alton,20,Bo,Lane,100,Tea,1,5.00,shipped
""",
    "2024-05-10": """
1,a1,2024-05-01 10:00:00,1,Alton,10,Ada,Marsh,100,Tea,1,99.00,refunded
2,a3,2024-05-09 10:00:00,2,Brill,10,Ada,Marsh,200,Mug,2,7.00,shipped
3,a4,2024-05-09 10:00:00,2,Brill,20,Bo,Lane,200,Mug,1,8.00,shipped
""",
    "2024-05-11": """
1,a4,2024-05-09 10:00:00,2,Brill,20,Bo,Lane,200,Mug,1,6.00,shipped
""",
}


def folder_of(spark, days, **extra):
    lines = [x for d in days for x in csv_lines(d, f"{d}.csv", FILES[d], True)]
    manifest = [(f"{d}.csv", day(d), "v2", ts(f"{d} 23:00:00"), d) for d in days]
    return write_tables(spark, current=lines, manifest=manifest, **extra)


def rows(df, *without):
    return sorted(map(tuple, df.drop(*without).collect()), key=str)


def test_first_load_declares_tables_then_fills_them(spark):
    folder = folder_of(spark, FILES, d_city=[(7, 1, "Alton")])
    got = {(r["step"], r["table_name"]): (r["created"], r["rows"], r["total"] and float(r["total"])) for r in jobs.set_up_mart(spark, folder).collect()}
    tables = ["staging", "d_calendar", "d_city", "d_customer", "d_item", "sales_facts", "customer_retention"]
    empty = {t: (True, 29_220 if t == "d_calendar" else 0, None) for t in tables}
    loaded = {
        "staging": (False, 4, 117.0), "d_calendar": (False, 29_220, None), "d_city": (False, 2, None),
        "d_customer": (False, 2, None), "d_item": (False, 2, None), "sales_facts": (False, 4, -81.0), "customer_retention": (False, 0, None),
    }
    refreshed = loaded | {"customer_retention": (False, 2, -81.0)}
    assert got == {(n, t): v for n, step in enumerate([empty, loaded, loaded, refreshed], 1) for t, v in step.items()}
    assert spark.table("mart_f_sales").count() == 4 and spark.table("mart_d_calendar").count() == 29_220


def test_first_load_ends_at_a_failing_dimension(spark):
    clash = csv_lines("2024-05-02", "x.csv", FILES["2024-05-02"].replace("20,Bo,Lane", "10,Ada,Read"), True)
    folder = write_tables(spark, current=clash, manifest=[("x.csv", day("2024-05-02"), "v2", ts("2024-05-02 23:00:00"), "x")])
    assert {r["step"] for r in jobs.set_up_mart(spark, folder).collect()} == {1}


def test_wide_table_shows_the_name_of_the_day(spark):
    folder = folder_of(spark, FILES)
    wide = {r["uniq_id"]: r.asDict() for r in jobs.sales_wide_table(spark, folder).collect()}
    assert set(wide) == {"a1", "a2", "a3", "a4"}
    assert [wide[k]["last_name"] for k in ("a1", "a2", "a3")] == ["Reed", "Lane", "Reed"]
    a1 = wide["a1"]
    assert (a1["sale_date"], a1["week_of_year_iso"], a1["day_name"], a1["weekend_indr"]) == (day("2024-05-01"), "2024-W18-3", "Wednesday", False)
    assert (a1["city_name"], a1["item_name"], a1["customer_group"], a1["refund_flag"]) == ("Alton", "Tea", "new", "refunded")
    assert float(sum(r["payment_amount"] for r in wide.values())) == -81.0


@pytest.mark.parametrize("seed", [1, 2])
def test_refunds_take_the_latest_free_sale(spark, seed):
    rng = random.Random(seed)
    orders = [
        (f"k{i:02d}", f"2024-05-{rng.randint(1, 9):02d} 10:00:00", rng.choice([10, 20]), rng.choice(["1.00", "2.00", ""]), rng.choice(["shipped", "refunded", ""]))
        for i in range(60)
    ]
    text = "\n".join(f"1,{k},{at},1,Alton,{c},Ada,Reed,100,Tea,1,{amount},{status}" for k, at, c, amount, status in orders)
    # This order was a sale before it was refunded, so it is neither a sale nor a refund of its own.
    first = "1,own,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,1.00,shipped"
    lines = csv_lines("2024-05-10", "a.csv", first, True) + csv_lines("2024-05-11", "b.csv", text + "\n" + first.replace("shipped", "refunded"), True)
    files = [(n, day(d), "v2", ts(f"{d} 23:00:00"), n) for n, d in (("a.csv", "2024-05-10"), ("b.csv", "2024-05-11"))]
    got = {r["uniq_id"]: r["sale_uniq_id"] for r in jobs.match_refunds_to_sales(spark, write_tables(spark, current=lines, manifest=files)).collect()}
    free, want = {o for o in orders if o[4] != "refunded" and o[3]}, {}
    for refund in sorted((o for o in orders if o[4] == "refunded"), key=lambda o: (o[1], o[0])):
        fits = [s for s in free if s[2:4] == refund[2:4] and s[1] <= refund[1]]
        sale = max(fits, key=lambda s: (s[1], s[0]), default=None)
        free.discard(sale)
        want[refund[0]] = sale and sale[0]
    assert got == want
