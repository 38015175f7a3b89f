"""Keyed merges: keep the latest version of every key.

A keyed upsert is expressed as "union the stored rows with the incoming rows,
then keep, per key, the row with the greatest ordering tuple".  One grouped
``max`` over a struct does that in a single shuffle on the key; Spark computes
it partially on the map side, so a key that repeats on many rows (a hot key,
or a file delivered many times) costs one row per map task in the shuffle, not
all of its rows.  No window over the raw rows is needed.

Most keys of a mart occur once, and their rows need no merge.  ``repeated_and_single``
tells them apart by hashes alone, so only rows that may have to meet are moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "__winner"
_HASH, _WORD, _BITS = "__hash", "__word", "__bits"

# Bits that mark the hashes of repeated keys.  They are broadcast, at most 64 in a row, so
# their size has a bound.  With very many repeated keys, more single rows count as repeated.
MARKS = 1 << 27


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest.

    ``order`` columns are compared left to right (nulls sort first); ``values``
    are carried along, those that ``order`` names only once.  Rows tying on ``order`` must be identical in ``values``
    for the result to be deterministic, which holds for copies of one line.
    """
    named = [c for c in order if isinstance(c, str)]
    packed = F.struct(
        *[F.col(c) if isinstance(c, str) else c.alias(f"__o{i}") for i, c in enumerate(order)],
        *[F.col(v) for v in values if v not in named],
    )
    return df.groupBy(*keys).agg(F.max(packed).alias(_WINNER)).select(
        *keys, *[F.col(f"{_WINNER}.{v}").alias(v) for v in values]
    )


def _mark(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(MARKS))


def _marks(hashes: DataFrame) -> DataFrame:
    """The marks of the given hashes, 64 in a row."""
    bit = F.expr(f"shiftleft(1L, cast(pmod({_HASH}, 64) as int))")
    return hashes.select(F.shiftright(_mark(F.col(_HASH)), 6).alias(_WORD), bit.alias("bit")).groupBy(_WORD).agg(F.bit_or("bit").alias(_BITS))


def _with_marks(df: DataFrame, keys: Sequence[str], marks: DataFrame) -> tuple[DataFrame, Column]:
    """The rows beside the marks near theirs, and whether their own mark is set."""
    hashed = df.withColumn(_HASH, F.xxhash64(*keys)).withColumn(_WORD, F.shiftright(_mark(F.col(_HASH)), 6))
    is_set = F.coalesce(F.getbit(F.col(_BITS), F.pmod(F.col(_HASH), F.lit(64)).cast("int")) == 1, F.lit(False))
    return hashed.join(F.broadcast(marks), _WORD, "left"), is_set


def repeated_and_single(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may occur again, and rows whose key certainly does not.

    All rows of a repeated key are in the first part, with a few others whose hash has
    the same mark.  A merge of the first part and the second part as it is are therefore
    the merge of all rows.  Only one hash per row moves to find this out.
    """
    repeated = df.select(F.xxhash64(*keys).alias(_HASH)).groupBy(_HASH).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marked, again = _with_marks(df, keys, _marks(repeated))
    return tuple(marked.where(chosen).select(*df.columns) for chosen in (again, ~again))


def rows_of_keys(df: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows of ``df`` whose key ``others`` have, and a few more with the same marks; none of them moves."""
    marked, known = _with_marks(df, keys, _marks(others.select(F.xxhash64(*keys).alias(_HASH))))
    return marked.where(known).select(*df.columns)


def latest_of_each(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str]) -> DataFrame:
    """``latest_per_key`` for tables in which most keys occur once: their rows stay where they are."""
    repeated, single = repeated_and_single(df, keys)
    return latest_per_key(repeated, keys, order, values).unionByName(single.select(*keys, *values))


def rows_differ(columns: Sequence[str], left_prefix: str, right_prefix: str) -> Column:
    """True when any column differs between two prefixed copies; NULL equals NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{left_prefix}{c}").eqNullSafe(F.col(f"{right_prefix}{c}"))
    return cond
