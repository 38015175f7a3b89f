"""Approximate queries stay within their error bounds of the exact answers."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlet import jobs
from martlet.functions.dates import iso_week, iso_year


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def facts(spark, tables):
    return jobs._signed_facts(spark, tables).cache()


def test_distinct_customers_by_item_day(spark, tables, facts):
    exact = {
        (r[0], r[1]): r[2]
        for r in facts.groupBy("item_id", "fact_date").agg(F.countDistinct("customer_id")).collect()
    }
    est = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_customers_by_item_day(spark, tables).collect()}
    assert est.keys() == exact.keys()
    close = sum(abs(est[k] - v) <= max(1, 0.05 * v) for k, v in exact.items())
    assert close >= 0.99 * len(exact)
    assert all(abs(est[k] - v) <= 0.15 * v + 2 for k, v in exact.items())


def test_weekly_active_customers(spark, tables, facts):
    weeks = facts.groupBy(iso_year("fact_date"), iso_week("fact_date")).agg(F.countDistinct("customer_id"))
    exact = {(r[0], r[1]): r[2] for r in weeks.collect()}
    est = {(r[0], r[1]): r[2] for r in jobs.approx_weekly_active_customers(spark, tables).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - v) <= max(2, 0.02 * v) for k, v in exact.items())


def test_amount_quantiles(spark, tables, facts):
    amounts = {}
    for r in facts.where(F.col("payment_amount").isNotNull()).select("city_id", "payment_amount").collect():
        amounts.setdefault(r[0], []).append(float(r[1]))
    for r in jobs.approx_amount_quantiles_by_city(spark, tables).collect():
        values = amounts[r["city_id"]]
        assert r["n"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            at_most = sum(x <= v for x in values) / len(values)
            below = sum(x < v for x in values) / len(values)
            assert abs(at_most - q) <= 0.01 or (below <= q + 0.01 and at_most >= q - 0.01)
            assert below <= q + 0.01


def test_top_items_by_quantity(spark, tables, facts):
    per_item = Counter()
    for r in facts.where(F.col("quantity").isNotNull()).select("item_id", "quantity").collect():
        per_item[r[0]] += r[1]
    total = sum(per_item.values())
    got = {r[0]: r[1] for r in jobs.approx_top_items_by_quantity(spark, tables).collect()}
    for item, q in per_item.items():
        share = q / total
        if share >= 0.01:
            assert item in got
        if share < 0.005:
            assert item not in got
        if item in got:
            assert abs(got[item] - share) <= 0.001


def test_retention_counts(spark, tables):
    exact = {(r[0], r[2]): tuple(r) for r in jobs.customer_retention(spark, tables).collect()}
    est = {(r[0], r[2]): tuple(r) for r in jobs.approx_retention_counts(spark, tables).collect()}
    assert est.keys() == exact.keys()
    for k, e in exact.items():
        a = est[k]
        assert a[1] == e[1] and a[6:] == e[6:]
        for i in (3, 4, 5):
            assert abs(a[i] - e[i]) <= max(1, 0.05 * e[i])
