"""Insert-only dimensions.

Keys seen in staging but absent from the stored dimension are added with new
surrogate ids; stored rows never change.  A new key must arrive with a single
spelling (the exact tuple of its attributes, NULL being a value) and within
the dimension's column widths, otherwise the load fails and writes nothing.

The work is an anti join of staging against the dimension's keys (a shuffle
join that adaptive execution turns into a broadcast when the dimension is
small), one grouped aggregate per (key, spelling) and one per key.  All failing
keys are stored; the error names that table and shows the first of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators.keys import assign_ids, max_id
from martlet.session import reuse, work_dir

# Failing keys that an error message shows; all are stored.
SHOWN_KEYS = 20


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is loaded from staging."""

    name: str
    key: str
    attributes: Sequence[str]
    widths: dict[str, int]
    # Extra columns computed per new key, e.g. the customer's highest city id.
    derived: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return ["id", self.key, *self.attributes, *self.derived]

    def derived_aggregates(self) -> list[Column]:
        funcs = {"max": F.max, "min": F.min}
        return [funcs[how](col).alias(col) for col, how in self.derived.items()]

    def too_long(self) -> Column:
        cond = F.lit(False)
        for col, width in self.widths.items():
            cond = cond | F.coalesce(F.char_length(col) > width, F.lit(False))
        return cond


# Cities: names up to 50 characters.
CITY = DimensionSpec("d_city", "city_id", ["city_name"], {"city_name": 50})
# Customers: names up to 15 characters, with the highest city id of their rows.
CUSTOMER = DimensionSpec(
    "d_customer",
    "customer_id",
    ["first_name", "last_name"],
    {"first_name": 15, "last_name": 15},
    {"city_id": "max"},
)
# Items: names up to 50 characters.
ITEM = DimensionSpec("d_item", "item_id", ["item_name"], {"item_name": 50})

DIMENSIONS = [CITY, CUSTOMER, ITEM]


class DimensionLoadError(RuntimeError):
    """A dimension load met keys it may not insert; nothing was written.

    ``failing`` holds all of them (``dimension, key_value, spellings, too_long``);
    ``keys`` shows the first ones.
    """

    def __init__(self, what: str, failing: DataFrame, path: str):
        self.failing, self.path, self.count = failing, path, failing.count()
        self.keys = [r["key_value"] for r in failing.orderBy("dimension", "key_value").limit(SHOWN_KEYS).collect()]
        super().__init__(
            f"{what}: {self.count} new keys with several spellings or over-wide names, stored in {path}; first: {self.keys}"
        )


def fail_on(what: str, failing: DataFrame) -> None:
    """Store the failing keys and raise if there are any."""
    if failing.isEmpty():
        return
    path = work_dir(failing.sparkSession, "failing-keys")
    failing.write.parquet(path)
    raise DimensionLoadError(what, failing.sparkSession.read.parquet(path), path)


def unseen_spellings(spec: DimensionSpec, dim: DataFrame, staging: DataFrame) -> DataFrame:
    """One row per (new key, spelling) with its derived columns and width flag."""
    known = dim.where(F.col(spec.key).isNotNull()).select(spec.key)
    rows = staging.where(F.col(spec.key).isNotNull()).join(known, spec.key, "left_anti")
    return (
        rows.groupBy(spec.key, *spec.attributes)
        .agg(*spec.derived_aggregates(), F.count(F.lit(1)).alias("staging_rows"))
        .withColumn("too_long", spec.too_long())
    )


def conflicting_keys(spec: DimensionSpec, spellings: DataFrame) -> DataFrame:
    """New keys that would fail the load: dimension, key_value, spellings, too_long."""
    return (
        spellings.groupBy(spec.key)
        .agg(F.count(F.lit(1)).alias("spellings"), F.max("too_long").alias("too_long"))
        .where((F.col("spellings") > 1) | F.col("too_long"))
        .select(
            F.lit(spec.name).alias("dimension"),
            F.col(spec.key).alias("key_value"),
            "spellings",
            "too_long",
        )
    )


def load_dimension(spec: DimensionSpec, dim: DataFrame, staging: DataFrame) -> DataFrame:
    """The dimension after inserting unseen keys; raises on conflicting keys."""
    spellings = reuse(unseen_spellings(spec, dim, staging))
    fail_on(spec.name, conflicting_keys(spec, spellings))
    new = assign_ids(spellings, [spec.key], max_id(dim))
    return dim.select(*spec.columns).unionByName(new.select(*spec.columns))
