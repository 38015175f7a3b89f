"""Physical plans: no Python in the hot path, no cartesian products, pruned scans."""

import datetime as dt
import os

import pytest

from martlet import jobs
from martlet.operators import merge
from martlet.plans import staging
from martlet.sources.store import BatchStore, TableStore

JOBS = [
    "stage_increments",
    "sales_facts",
    "customer_retention",
    "classify_sales",
    "load_d_customer",
    "staging_merge_audit",
    "fact_append_replay",
    "d_customer_daily",
    "top_items_by_month",
    "weekly_active_customers",
    "approx_retention_counts",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(autouse=True)
def stored_plans(monkeypatch):
    """The plans of all tables that a job stores, in order."""
    plans, prepare = [], TableStore.prepare

    def noted(self, name, df, **options):
        plans.append(plan_text(df))
        return prepare(self, name, df, **options)

    monkeypatch.setattr(TableStore, "prepare", noted)
    return plans


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian(spark, tables, name, stored_plans):
    text = "\n".join([plan_text(getattr(jobs, name)(spark, tables)), *stored_plans])
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_landed_id_column_is_never_read(spark, tables):
    text = plan_text(jobs.classify_sales(spark, tables))
    scans = [line for line in text.splitlines() if "order_log_inc" in line and "FileScan" in line]
    assert scans
    assert all(",id:" not in line and "<id:" not in line for line in scans)


def test_as_of_filter_reaches_the_manifest_scan(spark, tables):
    df = jobs.staging_as_of_date(spark, tables)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(batch_date), LessThanOrEqual(batch_date" in text


def test_staging_merge_is_one_shuffle_on_the_key(spark, tables, stored_plans):
    jobs.stage_increments(spark, tables)
    assert stored_plans[-1].count("Exchange hashpartitioning(uniq_id") == 1


def moves_by_key(text: str) -> int:
    """How often a row is dealt out by its order key on its way through a plan."""
    above, most = [], 0
    for line in text.split("== Initial Plan ==")[-1].splitlines():
        depth = len(line) - len(line.lstrip(" :+-*"))
        above = [d for d in above if d < depth]
        if "Exchange hashpartitioning(uniq_id" in line:
            above.append(depth)
            most = max(most, len(above))
    return most


@pytest.mark.parametrize("name", ["replay_past_batch", "staging_history"])
def test_rows_are_dealt_out_by_key_once(spark, tables, name):
    assert moves_by_key(plan_text(getattr(jobs, name)(spark, tables))) == 1


def test_landed_rows_do_not_move_to_meet_their_files(spark, tables):
    """Also not when Spark takes the list of files for a large table."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.staging_as_of_date(spark, tables))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in text
    assert text.count("Exchange hashpartitioning(uniq_id") == 1


def test_dimension_loads_merge_only_the_columns_they_use(spark, tables, monkeypatch):
    seen, load = [], jobs.load_dimension
    monkeypatch.setattr(jobs, "load_dimension", lambda spec, dim, staged: seen.append(staged.columns) or load(spec, dim, staged))
    jobs.load_d_city(spark, tables)
    jobs.sales_wide_table(spark, tables)
    assert seen[0] == ["uniq_id", "city_id", "city_name"]
    assert all("first_name" not in columns for columns in seen)


def test_streamed_sums_merge_only_their_own_columns(spark, tables, monkeypatch):
    plans, write = {}, BatchStore.write

    def noted(self, name, version, df):
        plans[name] = df.schema.simpleString()
        return write(self, name, version, df)

    monkeypatch.setattr(BatchStore, "write", noted)
    jobs.stream_customer_week_orders(spark, tables)
    assert "customer_id" in plans["derived_changes"] and "name" not in plans["derived_changes"]
