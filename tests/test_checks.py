"""Constraint checks on small made-up rows."""

from martlet.operators.checks import (
    check_foreign_key,
    check_precision,
    check_required,
    check_unique,
    check_widths,
    null_counts,
)


def test_checks(spark):
    df = spark.createDataFrame(
        [(1, "a", "x"), (1, "b", None), (None, "c", "yyyy"), (2, None, "z")], "k int, name string, tag string"
    )
    assert {tuple(r["missing_columns"]) for r in check_required(df, ["k", "name"]).collect()} == {("k",), ("name",)}
    assert tuple(null_counts(df, ["k", "tag"]).first()) == (1, 1)
    assert {(r["k"], r["rows"]) for r in check_unique(df, ["k"]).collect()} == {(1, 2), (None, 1)}
    assert {(r["k"], r["rows"]) for r in check_unique(df, ["k"], nulls_allowed=True).collect()} == {(1, 2)}
    parent = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted(r["k"] or 0 for r in check_foreign_key(df, "k", parent).collect()) == [0, 2]
    assert [r["tag"] for r in check_widths(df, {"tag": 3}).collect()] == ["yyyy"]
    amounts = spark.createDataFrame([("99999999.99",), ("100000000.00",), (None,)], "a string")
    assert [r["a"] for r in check_precision(amounts.selectExpr("cast(a as decimal(12,2)) as a"), "a", 10, 2).collect()] == [100000000]
