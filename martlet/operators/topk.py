"""Exact top-k per group without pulling a whole group into one task.

Rows are first ranked inside (group, hash bucket) slices, keeping at most k
per slice; the survivors (at most ``k * buckets`` per group) are ranked again
per group.  The ordering must be total (add a unique tie-breaker) so both
phases agree and the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    *,
    spread_by: Sequence[str],
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must not occur).

    ``spread_by`` names columns that identify a row within its group (e.g. the
    item id); they pick the bucket in the first phase.
    """
    bucket = F.pmod(F.xxhash64(*spread_by), F.lit(buckets))
    first = (
        df.withColumn("__topk_bucket", bucket)
        .withColumn(
            "__topk_rank",
            F.row_number().over(Window.partitionBy(*groups, "__topk_bucket").orderBy(*order)),
        )
        .where(F.col("__topk_rank") <= k)
        .drop("__topk_bucket", "__topk_rank")
    )
    window = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    return first.withColumn(rank_col, F.row_number().over(window).cast("int")).where(
        F.col(rank_col) <= k
    )
