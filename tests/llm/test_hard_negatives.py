"""Hard negatives against a comparison of all rows with all anchors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlet.llm import hard_negatives as hard
from martlet.llm.hard_negatives import Tree, hard_negatives, tiles

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def by_comparison(rows, n=5, low=80, high=100):
    usable = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None]
    usable = [r for r in usable if all(x is not None and np.isfinite(x) for x in r[2])]
    width = max((len(r[2]) for r in usable), default=0)
    points = {(i, label, *v): [int(np.floor(np.float32(x) * 256.0)) for x in v] + [0] * (width - len(v)) for i, label, v, _ in usable}
    out = []
    for anchor in sorted({r[0] for r in usable if r[0] % 10 == 0}):
        mine = min((r[1], points[r[0], r[1], *r[2]]) for r in usable if r[0] == anchor)
        scored = sorted((-int(np.dot(mine[1], points[r[0], r[1], *r[2]])), r[0], r[1]) for r in usable if r[0] != anchor)
        for score, positive, _ in [s for s in scored if s[2] == mine[0]][:n]:
            near = [s for s in scored if s[2] != mine[0] and low * -score <= 100 * -s[0] <= high * -score][:n]
            out += [(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(near, 1)]
    return out


def random_rows(seed, n=400, width=6):
    rng = np.random.default_rng(seed)
    # Few distinct values, so that many scores tie.
    values = rng.integers(-3, 4, (n, width)) / 4
    return [(i, int(rng.integers(0, 3)), [float(x) for x in v], "x") for i, v in enumerate(values)]


def found(spark, rows):
    result = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    return sorted(map(tuple, result.collect()))


@pytest.mark.parametrize("seed, anchors_per_pass", [(1, 50_000), (2, 15)])
def test_equals_a_full_comparison(spark, monkeypatch, seed, anchors_per_pass):
    monkeypatch.setattr(hard, "ANCHORS_PER_PASS", anchors_per_pass)
    rows = random_rows(seed)
    assert found(spark, rows) == sorted(by_comparison(rows))


def test_odd_rows(spark):
    odd = [
        (None, 1, [1.0] * 6, "x"),
        (500, None, [1.0] * 6, "x"),
        (510, 1, None, "x"),
        (520, 1, [1.0, None], "x"),
        (530, 1, [float("nan")] * 6, "x"),
        (540, 1, [float("inf")] * 6, "x"),
        (550, 1, [], "x"),
        (560, 2, [0.75, 0.5], "x"),
    ]
    rows = random_rows(3, 60) + odd
    assert found(spark, rows) == sorted(by_comparison(rows))


def test_repeated_rows_are_found_each_time_but_are_one_anchor(spark):
    rows = [(0, 1, [1.0], "x"), (0, 1, [1.0], "x"), (1, 1, [1.0], "x"), (2, 2, [1.0], "x"), (2, 2, [1.0], "x")]
    score = 256 * 256
    assert found(spark, rows) == [(0, 1, 1, 2, score, score), (0, 1, 2, 2, score, score)]


def test_empty_table_gives_no_rows(spark):
    assert found(spark, []) == []


def test_large_components_stay_exact(spark):
    big = 2.0**22 + 1
    rows = [(0, 1, [big, 1.0], "x"), (1, 1, [big, 1.0], "x"), (2, 2, [big, 0.0], "x")]
    exact = (int(big) * 256) ** 2
    assert found(spark, rows) == [(0, 1, 1, 2, exact + 65_536, exact)]


def test_boxes_hold_their_rows_and_tiles_are_an_order():
    rng = np.random.default_rng(4)
    points, labels = rng.normal(size=(3_000, 5)), rng.integers(0, 4, 3_000)
    assert sorted(tiles(points, [2, 0, 1], 32)) == list(range(3_000))
    tree = Tree(np.arange(3_000), labels, points, 32)
    assert sorted(tree.ids) == list(range(3_000)) and len(tree.levels[-1][0]) == 1
    for leaf, (low, high) in enumerate(zip(*tree.levels[0])):
        rows = np.column_stack([tree.labels, tree.points])[leaf * 32 : (leaf + 1) * 32]
        assert (rows >= low).all() and (rows <= high).all()
