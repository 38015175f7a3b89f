"""One wide table of sales for charts, and refunds matched to their sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.dates import calendar_columns
from martlet.operators.dimension import CITY, ITEM, DimensionSpec
from martlet.plans.retention import classify_sales

CALENDAR_ATTRIBUTES = [
    "year_actual",
    "quarter_actual",
    "month_actual",
    "week_of_year_iso",
    "day_name",
    "weekend_indr",
]


def names_of(spec: DimensionSpec, dim: DataFrame) -> DataFrame:
    """One name per key: that of the lowest id."""
    (name,) = spec.attributes
    return dim.where(F.col(spec.key).isNotNull()).groupBy(spec.key).agg(F.min(F.struct("id", name))[name].alias(name))


def name_in_force(versions: str, day: str) -> Column:
    """The last of a customer's name versions that began by that day, or else the first one."""
    begun = F.filter(versions, lambda v: v["valid_from"].isNull() | (v["valid_from"] <= F.col(day)))
    return F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at(versions, F.lit(1)))


def sales_wide_table(facts: DataFrame, cities: DataFrame, items: DataFrame, names: DataFrame) -> DataFrame:
    """Every fact with its calendar, city, item and customer attributes; none is lost or doubled.

    ``cities`` and ``items`` are the loaded dimensions, ``names`` the customers' name
    history: a sale shows the name in force on its day.  Calendar attributes follow
    from the date, so no calendar is joined.  All versions of a customer's name are
    one row, and there are at most as many as business days.
    """
    sales = classify_sales(facts, keep=("fact_date", "city_id", "quantity"))
    history = names.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("version", "valid_from", "first_name", "last_name"))).alias("names")
    )
    joined = (
        sales.join(names_of(CITY, cities), "city_id", "left")
        .join(names_of(ITEM, items), "item_id", "left")
        .join(history, "customer_id", "left")
        .select("*", name_in_force("names", "fact_date").alias("name"), *calendar_columns("fact_date"))
    )
    return joined.select(
        "uniq_id",
        F.col("fact_date").alias("sale_date"),
        *CALENDAR_ATTRIBUTES,
        "city_id",
        "city_name",
        "item_id",
        "item_name",
        "customer_id",
        "name.first_name",
        "name.last_name",
        "customer_group",
        "refund_flag",
        "quantity",
        "payment_amount",
    )


def match_refunds(staging: DataFrame, refund_keys: DataFrame) -> DataFrame:
    """The sale behind each refund that came under an order key of its own.

    ``refund_keys`` name those orders.  Sale and refund agree in customer, item and
    amount, and the sale is not later.  In order of time each refund takes the latest
    sale still free, as brackets close: within one customer, item and amount, a sale
    opens a level, and the next refund at that level closes it.  Returns ``uniq_id,
    sale_uniq_id, customer_id, item_id, payment_amount, days_to_refund``.
    """
    group = ["customer_id", "item_id", "payment_amount"]
    own_key = refund_keys.select("uniq_id", F.lit(True).alias("is_refund"))
    rows = staging.select("uniq_id", "date_time", *group, "status").join(own_key, "uniq_id", "left")
    # A refund that replaced its own sale is neither.
    rows = rows.where("is_refund OR NOT status <=> 'refunded'").withColumn("step", F.when(F.col("is_refund"), -1).otherwise(1))
    priced = rows.where("payment_amount IS NOT NULL")

    # Sales come before refunds of the same time, which may take them.
    order = Window.partitionBy(*group).orderBy("date_time", F.desc("step"), "uniq_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    height = priced.withColumn("height", F.sum("step").over(so_far))
    # Refunds without a free sale push the floor down; levels are counted from there.
    floor = F.least(F.lit(0), F.min("height").over(so_far))
    level = F.col("height") - F.col("floor") + F.when(F.col("is_refund"), 1).otherwise(0)
    lone = F.col("is_refund") & (F.col("floor") < F.coalesce(F.lag("floor").over(order), F.lit(0)))
    levels = height.withColumn("floor", floor).select("*", level.alias("level"), F.coalesce(lone, F.lit(False)).alias("lone"))
    pair = Window.partitionBy(*group, "lone", "level").orderBy("date_time", F.desc("step"), "uniq_id")
    sale = F.when(~F.col("lone"), F.lag(F.struct("uniq_id", "date_time")).over(pair))
    matched = levels.withColumn("sale", sale).where("is_refund")
    unpriced = rows.where("payment_amount IS NULL AND is_refund").withColumn("sale", F.lit(None).cast(matched.schema["sale"].dataType))
    columns = ["uniq_id", "date_time", "sale", *group]
    return matched.select(*columns).unionByName(unpriced.select(*columns)).select(
        "uniq_id",
        F.col("sale.uniq_id").alias("sale_uniq_id"),
        *group,
        F.datediff(F.to_date("date_time"), F.to_date("sale.date_time")).alias("days_to_refund"),
    )
