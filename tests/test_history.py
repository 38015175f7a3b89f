"""Day-level history: staging as of any day equals the history filtered to that day."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martlet import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("day", ["2024-01-01", "2024-02-15", "2024-03-31", "2024-07-04", "2024-12-31"])
def test_history_round_trip(spark, tables, day):
    d = dt.date.fromisoformat(day)
    history = jobs.staging_history(spark, tables)
    valid = (F.col("valid_from") <= F.lit(d)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(d)))
    from_history = {tuple(r) for r in history.where(valid).drop("valid_from", "valid_to").collect()}
    direct = {tuple(r) for r in jobs.staging_as_of_date(spark, tables, d).collect()}
    assert from_history == direct


def test_history_intervals_do_not_overlap(spark, tables):
    history = jobs.staging_history(spark, tables)
    per_key = history.groupBy("uniq_id").agg(F.count(F.lit(1)).alias("n"), F.count("valid_to").alias("closed"))
    assert per_key.where(F.col("n") - F.col("closed") != 1).count() == 0


def test_daily_dimensions_keep_stored_rows(spark, tables):
    for job, stored, key in ((jobs.d_item_daily, "d_item", "item_id"), (jobs.d_city_daily, "d_city", "city_id")):
        grown = job(spark, tables)
        base = spark.read.parquet(os.path.join(tables, f"{stored}.parquet"))
        kept = grown.where(F.col("loaded_on").isNull()).drop("loaded_on")
        assert {tuple(r) for r in kept.collect()} == {tuple(r) for r in base.collect()}
        ids = [r["id"] for r in grown.collect()]
        assert len(ids) == len(set(ids)) and min(ids) > 0
        assert grown.groupBy(key).count().where("count > 1").count() == 0
