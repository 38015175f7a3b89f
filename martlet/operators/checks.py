"""Table constraints as queries that return the violating rows.

Parquet enforces no keys or NOT NULL, so each constraint is checked by a query
before a write: an empty result means the rows are sound.  All checks are one
scan plus, for keys, one grouped aggregate (partial on the map side) or one
anti join; only the violations leave the executors, and only when the caller
collects them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any required column, with the list of those columns."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return df.where(any_null).withColumn("missing_columns", missing)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-pass summary: how many rows miss each required column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def check_unique(df: DataFrame, key: Sequence[str], *, nulls_allowed: bool = False) -> DataFrame:
    """Key values held by more than one row (and, for a primary key, NULL keys).

    With ``nulls_allowed`` (a unique constraint) rows with a NULL key part are
    exempt, as in SQL.
    """
    keyed = df
    if nulls_allowed:
        for c in key:
            keyed = keyed.where(F.col(c).isNotNull())
    dupes = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    if nulls_allowed:
        return dupes
    null_key = F.lit(False)
    for c in key:
        null_key = null_key | F.col(c).isNull()
    nulls = df.where(null_key).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    return dupes.unionByName(nulls)


def check_foreign_key(rows: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` has no match in ``parent`` (NULL parent keys match nothing)."""
    pk = parent_key or key
    known = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias(key))
    return rows.join(known, key, "left_anti")


def check_widths(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Rows with a text column longer than its width, in characters."""
    too_long = F.lit(False)
    for c, w in widths.items():
        too_long = too_long | F.coalesce(F.char_length(c) > w, F.lit(False))
    return df.where(too_long)


def check_precision(df: DataFrame, column: str, precision: int, scale: int) -> DataFrame:
    """Rows whose value does not fit ``decimal(precision, scale)``."""
    fits = F.col(column).try_cast(f"decimal({precision},{scale})").isNotNull()
    return df.where(F.col(column).isNotNull() & ~fits)
