"""Revenue and customer analytics over signed facts.

All inputs are signed facts (see ``martlet.plans.facts.signed_facts``): one row
per order-event key with ``fact_date``, ``customer_id``, ``item_id``,
``city_id``, ``quantity`` and a ``payment_amount`` that is negative for
refunds.  Sums skip NULL amounts and are NULL only when every amount is NULL.

Per-customer measures first aggregate facts per (customer, day/week/month),
so any window over a customer's history sees at most one row per period, never
the customer's raw rows: a reseller with a third of all facts costs no more
than any other customer there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.dates import iso_day_of_week, iso_week, iso_year
from martlet.operators.topk import top_k

MONEY = "decimal(38,2)"


def _revenue() -> Column:
    return F.sum("payment_amount").cast(MONEY)


def _is_refund() -> Column:
    return F.col("payment_amount") < 0


def _refunds() -> Column:
    return F.coalesce(F.sum(F.when(_is_refund(), F.col("payment_amount"))), F.lit(0)).cast(MONEY)


def _refund_facts() -> Column:
    return F.count(F.when(_is_refund(), 1))


def _month() -> Column:
    return F.trunc("fact_date", "month")


def net_revenue(facts: DataFrame, by: list[str | Column]) -> DataFrame:
    """Signed revenue, fact count and refund count over any slice of the facts.

    ``by`` lists fact columns or expressions (e.g. ``F.trunc("fact_date",
    "month")``); join dimensions first to slice by their attributes.
    """
    return facts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("facts"),
        _revenue().alias("revenue"),
        _refund_facts().alias("refund_facts"),
    )


def net_revenue_by_city_month(facts: DataFrame) -> DataFrame:
    return net_revenue(facts, ["city_id", _month().alias("month")])


def net_revenue_by_city_name(facts: DataFrame, cities: DataFrame) -> DataFrame:
    per_city = facts.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("facts"), _revenue().alias("revenue")
    )
    names = cities.where(F.col("city_id").isNotNull()).select("city_id", "city_name")
    return per_city.join(names, "city_id", "left").select("city_id", "city_name", "facts", "revenue")


def net_revenue_by_item_week(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        "item_id",
        iso_year("fact_date").alias("iso_year"),
        iso_week("fact_date").alias("iso_week"),
    ).agg(
        F.count(F.lit(1)).alias("facts"),
        _revenue().alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def revenue_rollup_calendar(facts: DataFrame) -> DataFrame:
    """Grand total, years, quarters and months; rolled up from monthly sums."""
    monthly = facts.groupBy(
        F.year("fact_date").cast("int").alias("year"),
        F.quarter("fact_date").cast("int").alias("quarter"),
        F.month("fact_date").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("facts"), F.sum("payment_amount").alias("revenue"))
    rolled = monthly.rollup("year", "quarter", "month").agg(
        F.sum("facts").cast("bigint").alias("facts"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.grouping_id().alias("g"),
    )
    level = (
        F.when(F.col("g") == 0, "month")
        .when(F.col("g") == 1, "quarter")
        .when(F.col("g") == 3, "year")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "year", "quarter", "month", "facts", "revenue")


def weekday_revenue(facts: DataFrame) -> DataFrame:
    daily = facts.groupBy("fact_date").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("payment_amount").alias("revenue")
    )
    per_weekday = daily.groupBy(iso_day_of_week("fact_date").alias("day_of_week")).agg(
        F.first(F.date_format("fact_date", "EEEE")).alias("day_name"),
        F.sum("facts").cast("bigint").alias("facts"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("days"),
    )
    return per_weekday.select(
        "day_of_week",
        "day_name",
        (F.col("day_of_week") >= 6).alias("weekend"),
        "facts",
        "revenue",
        "days",
        (F.col("revenue").cast("double") / F.col("days")).alias("revenue_per_day"),
    )


def daily_sales_summary(facts: DataFrame) -> DataFrame:
    return facts.groupBy("fact_date").agg(
        F.count(F.lit(1)).alias("facts"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("item_id").alias("items"),
        _revenue().alias("revenue"),
        _refunds().alias("refunded"),
        _refund_facts().alias("refund_facts"),
    )


def top_items_by_month(facts: DataFrame, k: int = 10) -> DataFrame:
    per_item = (
        facts.groupBy(_month().alias("month"), "item_id")
        .agg(_revenue().alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    ranked = top_k(
        per_item,
        ["month"],
        [F.col("revenue").desc(), F.col("item_id").asc()],
        k,
        spread_by=["item_id"],
    )
    return ranked.select("month", "rank", "item_id", "revenue")


def top_customers_by_revenue(facts: DataFrame, k: int = 100) -> DataFrame:
    per_customer = (
        facts.groupBy("customer_id")
        .agg(_revenue().alias("revenue"), F.count(F.lit(1)).alias("facts"))
        .where(F.col("revenue").isNotNull())
    )
    ranked = top_k(
        per_customer,
        [],
        [F.col("revenue").desc(), F.col("customer_id").asc()],
        k,
        spread_by=["customer_id"],
    )
    return ranked.select("rank", "customer_id", "revenue", "facts")


def refund_summary_by_item(facts: DataFrame) -> DataFrame:
    return facts.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("facts"),
        _refund_facts().alias("refund_facts"),
        _refunds().alias("refunded"),
        (_refund_facts() / F.count(F.lit(1))).cast("double").alias("refund_rate"),
    )


def refund_rate_by_city_month(facts: DataFrame) -> DataFrame:
    return facts.groupBy("city_id", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("facts"),
        _refund_facts().alias("refund_facts"),
        (_refund_facts() / F.count(F.lit(1))).cast("double").alias("refund_rate"),
    )


def _customer_weeks(facts: DataFrame) -> DataFrame:
    return facts.groupBy(
        "customer_id",
        iso_year("fact_date").alias("iso_year"),
        iso_week("fact_date").alias("iso_week"),
    ).agg(F.min("fact_date").alias("first_in_week"))


def weekly_active_customers(facts: DataFrame) -> DataFrame:
    """Active, first-time and returning customers per ISO year-week."""
    weeks = _customer_weeks(facts)
    first_week = F.min(F.struct("iso_year", "iso_week")).over(Window.partitionBy("customer_id"))
    flagged = weeks.withColumn(
        "first", F.struct("iso_year", "iso_week") == first_week
    )
    return flagged.groupBy("iso_year", "iso_week").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("first"), 1)).alias("first_timers"),
    ).withColumn("returning", F.col("active") - F.col("first_timers"))


def first_purchase_cohorts(facts: DataFrame) -> DataFrame:
    monthly = facts.groupBy("customer_id", _month().alias("month")).agg(
        F.sum("payment_amount").alias("revenue")
    )
    with_cohort = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    sizes = with_cohort.where(F.col("month") == F.col("cohort_month")).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    activity = with_cohort.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").cast(MONEY).alias("revenue"))
    return activity.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active", "revenue"
    )


def repeat_purchase_rate_by_month(facts: DataFrame) -> DataFrame:
    monthly = facts.groupBy(_month().alias("month"), "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return monthly.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_customers"),
    ).withColumn("repeat_rate", (F.col("repeat_customers") / F.col("customers")).cast("double"))


def customer_lifetime_summary(facts: DataFrame) -> DataFrame:
    weekly = facts.groupBy(
        "customer_id", iso_year("fact_date").alias("y"), iso_week("fact_date").alias("w")
    ).agg(
        F.min("fact_date").alias("first_date"),
        F.max("fact_date").alias("last_date"),
        F.count(F.lit(1)).alias("facts"),
        F.sum("payment_amount").alias("net"),
        F.sum(F.when(_is_refund(), F.col("payment_amount"))).alias("refunded"),
    )
    return weekly.groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("facts").cast("bigint").alias("facts"),
        F.sum("net").cast(MONEY).alias("net_revenue"),
        F.coalesce(F.sum("refunded"), F.lit(0)).cast(MONEY).alias("refunded"),
        F.count(F.lit(1)).alias("active_weeks"),
    )


def customer_order_gaps(facts: DataFrame) -> DataFrame:
    days = (
        facts.where(F.col("payment_amount") >= 0)
        .select("customer_id", "fact_date")
        .distinct()
    )
    gaps = days.withColumn(
        "gap",
        F.datediff(
            "fact_date",
            F.lag("fact_date").over(Window.partitionBy("customer_id").orderBy("fact_date")),
        ),
    )
    return (
        gaps.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.min("fact_date").alias("first"),
            F.max("fact_date").alias("last"),
            F.max("gap").cast("int").alias("max_gap_days"),
        )
        .where(F.col("purchase_days") >= 2)
        .select(
            "customer_id",
            "purchase_days",
            (F.datediff("last", "first") / (F.col("purchase_days") - 1)).cast("double").alias("mean_gap_days"),
            "max_gap_days",
        )
    )


def customer_city_moves(staging: DataFrame) -> DataFrame:
    per_city = staging.groupBy("customer_id", "city_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_city.groupBy("customer_id")
        .agg(
            F.count("city_id").alias("cities"),
            F.max("city_id").alias("max_city_id"),
            F.max(F.when(F.col("city_id").isNotNull(), F.struct(F.col("n"), (-F.col("city_id")).alias("c")))).alias("top"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.col("cities") >= 2)
        .select("customer_id", "cities", "max_city_id", (-F.col("top.c")).alias("top_city_id"), "rows")
    )
