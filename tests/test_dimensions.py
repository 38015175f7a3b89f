"""Insert-only dimension loads on small made-up rows."""

import pytest

from martlet.operators.dimension import CITY, CUSTOMER, DimensionLoadError, load_dimension

STAGING = "uniq_id string, city_id bigint, city_name string, customer_id bigint, first_name string, last_name string, item_id bigint, item_name string"


def staging(spark, rows):
    return spark.createDataFrame(rows, STAGING)


def test_new_keys_get_fresh_ids(spark):
    dim = spark.createDataFrame([(7, 1, "Alton"), (3, 2, "Brill")], "id bigint, city_id bigint, city_name string")
    st = staging(
        spark,
        [
            ("a", 1, "ALTON", 10, "A", "B", 100, "T"),
            ("b", 3, "Corby", 10, "A", "B", 100, "T"),
            ("c", 3, "Corby", 11, "C", "D", 100, "T"),
            ("d", 4, None, 11, "C", "D", 100, "T"),
        ],
    )
    out = {r["city_id"]: r for r in load_dimension(CITY, dim, st).collect()}
    assert out[1]["id"] == 7 and out[1]["city_name"] == "Alton"
    assert out[2]["id"] == 3
    assert out[4]["city_name"] is None
    new_ids = {out[3]["id"], out[4]["id"]}
    assert new_ids == {8, 9}
    again = load_dimension(CITY, load_dimension(CITY, dim, st), st).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in out.values())


def test_customer_city_is_the_highest(spark):
    dim = spark.createDataFrame([], "id bigint, customer_id bigint, first_name string, last_name string, city_id bigint")
    st = staging(spark, [("a", 5, "X", 10, "Ada", "Reed", 1, "T"), ("b", 2, "Y", 10, "Ada", "Reed", 1, "T")])
    (row,) = load_dimension(CUSTOMER, dim, st).collect()
    assert tuple(row) == (1, 10, "Ada", "Reed", 5)


@pytest.mark.parametrize(
    "rows",
    [
        [("a", 1, "Alton", 10, "Ada", "Reed", 1, "T"), ("b", 1, "Alton", 10, "Ada", "Stone", 1, "T")],
        [("a", 1, "Alton", 10, "Ada", None, 1, "T"), ("b", 1, "Alton", 10, "Ada", "Reed", 1, "T")],
        [("a", 1, "Alton", 10, "Adalberta-Maria!", "Reed", 1, "T")],
    ],
)
def test_conflicting_new_customer_fails(spark, rows):
    dim = spark.createDataFrame([], "id bigint, customer_id bigint, first_name string, last_name string, city_id bigint")
    with pytest.raises(DimensionLoadError) as err:
        load_dimension(CUSTOMER, dim, staging(spark, rows))
    assert err.value.keys == [10]


def test_known_key_variation_is_ignored(spark):
    dim = spark.createDataFrame([(1, 10, "Ada", "Reed", 1)], "id bigint, customer_id bigint, first_name string, last_name string, city_id bigint")
    st = staging(spark, [("a", 1, "Alton", 10, "ADA", "Reed-Stone-Longer-Name", 1, "T")])
    assert [tuple(r) for r in load_dimension(CUSTOMER, dim, st).collect()] == [(1, 10, "Ada", "Reed", 1)]
