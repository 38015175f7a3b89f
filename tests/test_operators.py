"""Properties of the reusable operators against brute force."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from martlet.operators.merge import latest_of_each, latest_per_key, repeated_and_single
from martlet.operators.topk import top_k

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d", None]),
        st.integers(0, 3),
        st.integers(-5, 5),
        st.one_of(st.none(), st.text(max_size=3)),
    ),
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(1, 6))
def test_latest_per_key_matches_brute_force(spark, rows, parts):
    unique = {}
    for k, o1, o2, v in rows:
        unique[(k, o1, o2)] = v
    data = [(k, o1, o2, v) for (k, o1, o2), v in unique.items()]
    df = spark.createDataFrame(data, "k string, o1 int, o2 int, v string").repartition(parts)
    got = {tuple(r) for r in latest_per_key(df, ["k"], ["o1", "o2"], ["o1", "o2", "v"]).collect()}
    best = {}
    for k, o1, o2, v in data:
        if k not in best or (o1, o2) > best[k][:2]:
            best[k] = (o1, o2, v)
    assert got == {(k, *t) for k, t in best.items()}


def test_rows_of_single_keys_stay_where_they_are(spark):
    rows = [(f"k{n}", 1, n) for n in range(200)] + [("k7", 2, -7), (None, 1, 0), (None, 2, 1)]
    df = spark.createDataFrame(rows, "k string, o int, v int").repartition(5)
    repeated, single = ([tuple(r) for r in part.collect()] for part in repeated_and_single(df, ["k"]))
    assert {r[0] for r in repeated} == {"k7", None} and len(repeated) == 4
    assert sorted(repeated + single, key=str) == sorted(rows, key=str)
    assert "hashpartitioning(k" not in repeated_and_single(df, ["k"])[1]._jdf.queryExecution().executedPlan().toString()
    merges = (merge(df, ["k"], ["o"], ["o", "v"]) for merge in (latest_of_each, latest_per_key))
    first, second = ({tuple(r) for r in merged.collect()} for merged in merges)
    assert first == second and len(first) == 201


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 200), st.integers(-50, 50)), max_size=80, unique_by=lambda t: (t[0], t[1])), st.integers(1, 5))
def test_top_k_matches_sorting(spark, rows, k):
    df = spark.createDataFrame(rows, "g int, item int, revenue int")
    got = {(r["g"], r["rank"], r["item"]) for r in top_k(df, ["g"], [F.col("revenue").desc(), F.col("item")], k, spread_by=["item"], buckets=3).collect()}
    expected = set()
    for g in {r[0] for r in rows}:
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:k]
        expected |= {(g, i + 1, r[1]) for i, r in enumerate(ranked)}
    assert got == expected


def test_global_top_k(spark):
    random.seed(7)
    rows = [(i, random.randint(0, 1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "item int, revenue int")
    got = [(r["rank"], r["item"]) for r in top_k(df, [], [F.col("revenue").desc(), F.col("item")], 20, spread_by=["item"]).orderBy("rank").collect()]
    expected = [(i + 1, r[0]) for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0]))[:20])]
    assert got == expected
