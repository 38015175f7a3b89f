"""Approximate aggregates for dashboards over the whole history.

Distinct customers are counted with HLL sketches (Apache DataSketches, built
into Spark SQL).  A sketch of a small group is a short exact list and grows
only up to a fixed size (2^lg_k nibbles), so per-group memory stays bounded
however hot a group is, and sketches merge: per-day sketches union into
weekly ones without rescanning facts.  Quantiles use Spark's
``percentile_approx`` (Greenwald-Khanna summaries, merged map side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.dates import iso_week, iso_year
from martlet.session import reuse


def approx_distinct_customers_by_item_day(facts: DataFrame, lg_k: int = 12) -> DataFrame:
    return facts.groupBy("item_id", "fact_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customers_est")
    )


def daily_customer_sketches(facts: DataFrame, lg_k: int = 16) -> DataFrame:
    """One mergeable customer sketch per fact date."""
    return facts.groupBy("fact_date").agg(F.hll_sketch_agg("customer_id", lg_k).alias("customers"))


def approx_weekly_active_customers(facts: DataFrame, lg_k: int = 16) -> DataFrame:
    """Distinct customers per ISO year-week, from unioned daily sketches.

    ``lg_k`` = 16 keeps the relative error near 0.4%, well inside 2%.
    """
    daily = daily_customer_sketches(facts, lg_k)
    return daily.groupBy(
        iso_year("fact_date").alias("iso_year"), iso_week("fact_date").alias("iso_week")
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_est"))


def approx_amount_quantiles_by_city(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of signed amounts per city (rank error 1/accuracy)."""
    amounts = facts.where(F.col("payment_amount").isNotNull()).select(
        "city_id", F.col("payment_amount").cast("double").alias("amount")
    )
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return amounts.groupBy("city_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "city_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def top_items_by_quantity_share(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items carrying at least ``min_share`` of all sold quantity, with their share.

    Per-item sums aggregate map side to one row per item, so the shares are
    exact at no extra cost; only the grand total (one number) reaches the
    driver to set the threshold.
    """
    per_item = reuse(facts.groupBy("item_id").agg(F.sum("quantity").alias("quantity")))
    total = per_item.agg(F.sum("quantity")).first()[0]
    if not total:
        return per_item.limit(0).select("item_id", F.lit(0.0).alias("share_est"))
    share = F.col("quantity").cast("double") / F.lit(float(total))
    return per_item.where(share >= F.lit(min_share)).select("item_id", share.alias("share_est"))
