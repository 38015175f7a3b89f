"""Nightly runs over whatever has landed.  Order rows are made up for the test."""

import os
from decimal import Decimal

from martlet import jobs
from martlet.plans.catch_up import run_catch_up
from martlet.session import work_dir
from martlet.sources.store import TableStore
from martlet.sources.tables import MartInputs, read_table
from scenario import csv_lines, day, ts, write_tables

LINE = "1,{key},2024-05-0{day} 10:00:00,1,Alton,{customer},Ada,{name},100,Tea,1,{amount},{status}"


def line(key, at, amount, status="shipped", customer=10, name="Reed"):
    return LINE.format(key=key, day=at, amount=amount, status=status, customer=customer, name=name)


# File, business day, landing date, lines.  The second night brings an old copy of a1
# (older than the stored one, so without effect), a late order and a rejected file.
FILES = [
    ("new.csv", "2024-05-03", "2024-05-04", [line("a1", 1, "10.00", "refunded"), line("a2", 3, "5.00")]),
    ("old.csv", "2024-05-02", "2024-05-05", [line("a1", 1, "99.00"), line("a3", 2, "7.00")]),
    ("bad.csv", "2024-05-04", "2024-05-05", [line("a4", 4, "much")]),
    ("empty.csv", "2024-05-04", "2024-05-06", []),
    ("clash.csv", "2024-05-06", "2024-05-07", [line("a5", 6, "1.00", customer=20), line("a6", 6, "1.00", customer=20, name="Read")]),
    ("after.csv", "2024-05-07", "2024-05-08", [line("a7", 7, "1.00")]),
]
RUNS = [
    (day("2024-05-04"), 1, 0, 0, 2, Decimal("-5.00")),
    (day("2024-05-05"), 1, 1, 1, 3, Decimal("2.00")),
    (day("2024-05-06"), 1, 0, 0, 3, Decimal("2.00")),
]


def load(spark, files, root):
    lines = [x for name, batch, _, text in files for x in csv_lines(batch, name, "\n".join(text), True)]
    manifest = [(n, day(b), "v2", ts(f"{landed} 01:00:00"), n) for n, b, landed, _ in files]
    folder = write_tables(spark, current=lines, manifest=manifest)
    dims = {n: read_table(spark, folder, n) for n in ("d_city", "d_customer", "d_item")}
    return [tuple(r) for r in run_catch_up(spark, MartInputs.read(spark, folder), dims, root).orderBy("run_date").collect()]


def test_late_files_count_and_a_failing_run_ends_the_process(spark):
    root = work_dir(spark, "catch-up-test")
    assert load(spark, FILES, root) == RUNS
    store = TableStore(spark, root)
    assert {r["uniq_id"]: float(r["payment_amount"]) for r in store.read("f_sales").collect()} == {"a1": -10, "a2": 5, "a3": 7}
    assert {r["file_name"] for r in store.read("quarantine").collect()} == {"bad.csv"}
    assert store.read("loaded_files").count() == 4
    assert load(spark, FILES, root) == RUNS and store.version("f_sales") == 1


def test_two_calls_leave_what_one_leaves(spark):
    root = work_dir(spark, "catch-up-steps")
    assert load(spark, FILES[:1], root) == RUNS[:1]
    assert load(spark, FILES, root) == RUNS


def test_no_files_no_runs(spark):
    assert load(spark, [], work_dir(spark, "catch-up-empty")) == []


def test_last_run_ends_with_the_staging_of_the_batch_load(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    root = work_dir(spark, "catch-up-law")
    dims = {n: read_table(spark, tables, n) for n in ("d_city", "d_customer", "d_item")}
    runs = run_catch_up(spark, MartInputs.read(spark, tables), dims, root).orderBy("run_date").collect()
    expected = jobs.stage_increments(spark, tables)
    staged = TableStore(spark, root).read("staging").select(*expected.columns)
    assert {tuple(r) for r in staged.collect()} == {tuple(r) for r in expected.collect()}
    assert runs[-1]["staging_rows"] == expected.count()
    assert sum(r["files_loaded"] + r["files_rejected"] for r in runs) == read_table(spark, tables, "increment_files").count()
