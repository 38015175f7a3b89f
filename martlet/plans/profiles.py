"""Profiles of the landed increments and of how keys change over time.

Landed-row profiles count each (file_name, line_no) once, since a file
delivered twice repeats its lines.  Key-history profiles work on *versions*:
the snapshot row of a key, then its winning row in each accepted file, in the
order files apply (see ``martlet.plans.staging.file_versions``).  A key has at
most one version per file, so windows over a key's versions are bounded by
the number of files, however often the key itself repeats in the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.merge import rows_differ
from martlet.plans.staging import LANDED_COLUMNS, STAGING_COLUMNS

RAW_CONTENT = [c for c in LANDED_COLUMNS if c not in ("line_no", "id")]


def _both_layouts(order_log_inc: DataFrame, order_log_inc_v1: DataFrame, columns: list[str]) -> DataFrame:
    v2 = order_log_inc.select(*columns, F.col("status"))
    v1 = order_log_inc_v1.select(*columns, F.lit(None).cast("string").alias("status"))
    return v2.unionByName(v1)


def duplicate_deliveries(order_log_inc: DataFrame, order_log_inc_v1: DataFrame) -> DataFrame:
    rows = _both_layouts(order_log_inc, order_log_inc_v1, ["file_name", "line_no"])
    per_line = rows.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_line.groupBy("file_name")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("n") >= 2, 1)).alias("repeated_lines"),
        )
        .where(F.col("repeated_lines") > 0)
    )


def in_file_key_repeats(order_log_inc: DataFrame, order_log_inc_v1: DataFrame) -> DataFrame:
    rows = _both_layouts(order_log_inc, order_log_inc_v1, [*RAW_CONTENT, "line_no"])
    lines = rows.where(F.col("uniq_id").isNotNull()).dropDuplicates(["file_name", "line_no"])
    content = F.struct(*[F.col(c) for c in [*RAW_CONTENT, "status"] if c != "file_name"])
    return (
        lines.groupBy("file_name", "uniq_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct(content).alias("variants"),
            F.min("line_no").alias("kept_line"),
        )
        .where(F.col("lines") >= 2)
    )


def status_value_counts(order_log_inc: DataFrame) -> DataFrame:
    lines = order_log_inc.select("file_name", "line_no", "status").dropDuplicates(["file_name", "line_no"])
    return lines.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "is_refund", F.coalesce(F.col("status") == "refunded", F.lit(False))
    )


def late_arrival_profile(order_log_inc: DataFrame, order_log_inc_v1: DataFrame) -> DataFrame:
    rows = _both_layouts(order_log_inc, order_log_inc_v1, ["file_name", "line_no", "batch_date", "date_time"])
    lines = rows.where(F.col("date_time").isNotNull()).dropDuplicates(["file_name", "line_no"])
    event = F.to_date("date_time")
    return lines.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(event < F.date_sub("batch_date", 1), 1)).alias("late_rows"),
        F.count(F.when(event >= F.col("batch_date"), 1)).alias("future_rows"),
        F.max(F.datediff("batch_date", event)).cast("int").alias("max_lag_days"),
    )


def name_spelling_variants(staging: DataFrame) -> DataFrame:
    pairs = [("city_name", "city_id"), ("first_name", "customer_id"), ("last_name", "customer_id"), ("item_name", "item_id")]
    long = None
    for column, key in pairs:
        part = staging.select(
            F.lit(column).alias("column"), F.col(key).alias("key_value"), F.col(column).alias("value")
        )
        long = part if long is None else long.unionByName(part)
    folded = F.lower(F.regexp_replace("value", r"(?U)^\s+|\s+$", ""))
    per_value = long.groupBy("column", "key_value", "value").agg(
        F.count(F.lit(1)).alias("n"), F.first(folded).alias("folded")
    )
    return (
        per_value.groupBy("column", "key_value")
        .agg(
            F.count("value").alias("spellings"),
            F.countDistinct("folded").alias("folded"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        )
        .where(F.col("spellings") > 1)
    )


def _ordered(versions: DataFrame) -> Window:
    return Window.partitionBy("uniq_id").orderBy("version_order")


def resent_key_changes(versions: DataFrame) -> DataFrame:
    """Keys with two or more versions, and what changed from the first to the last."""
    first = F.min(F.struct("version_order", *STAGING_COLUMNS[1:]))
    last = F.max(F.struct("version_order", *STAGING_COLUMNS[1:]))
    agg = versions.groupBy("uniq_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        first.alias("f"),
        last.alias("l"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "uniq_id",
        "versions",
        "first_batch",
        "last_batch",
        (~F.col("f.payment_amount").eqNullSafe(F.col("l.payment_amount"))).alias("amount_changed"),
        (~F.col("f.status").eqNullSafe(F.col("l.status"))).alias("status_changed"),
        (~F.col("f.quantity").eqNullSafe(F.col("l.quantity"))).alias("quantity_changed"),
    )


def status_transitions(versions: DataFrame) -> DataFrame:
    agg = versions.groupBy("uniq_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("version_order", "status")).alias("f"),
        F.max(F.struct("version_order", "status")).alias("l"),
    )
    return (
        agg.where(F.col("versions") >= 2)
        .groupBy(F.col("f.status").alias("first_status"), F.col("l.status").alias("final_status"))
        .agg(F.count(F.lit(1)).alias("keys"))
    )


def refund_lag_days(versions: DataFrame) -> DataFrame:
    """For keys refunded by a later send: days between the sale's and the refund's batch."""
    is_refund = F.coalesce(F.col("status") == "refunded", F.lit(False))
    marked = versions.select("uniq_id", "version_order", "batch_date", is_refund.alias("is_refund"))
    per_key = marked.groupBy("uniq_id").agg(
        F.max(F.struct("version_order", "is_refund")).alias("last"),
        F.max(F.when(~F.col("is_refund"), F.struct("version_order", "batch_date"))).alias("sale"),
    )
    candidates = per_key.where(F.col("last.is_refund") & F.col("sale").isNotNull())
    first_refund = (
        marked.where(F.col("is_refund"))
        .join(candidates.select("uniq_id", F.col("sale.version_order").alias("sale_order")), "uniq_id")
        .where(F.col("version_order") > F.col("sale_order"))
        .groupBy("uniq_id")
        .agg(F.min(F.struct("version_order", "batch_date")).alias("r"))
    )
    return candidates.join(first_refund, "uniq_id").select(
        "uniq_id",
        F.col("sale.batch_date").alias("sale_batch"),
        F.col("r.batch_date").alias("refund_batch"),
        F.datediff(F.col("r.batch_date"), F.col("sale.batch_date")).cast("int").alias("lag_days"),
    )


def staging_merge_audit(versions: DataFrame) -> DataFrame:
    """Per accepted file: keys inserted, updated and left unchanged by its upsert."""
    w = _ordered(versions)
    prev = [F.lag(c).over(w).alias(f"p_{c}") for c in STAGING_COLUMNS[1:]]
    seen = F.lag(F.lit(1)).over(w).isNotNull()
    with_prev = versions.select(
        "uniq_id", "file_name", "batch_date", *[F.col(c).alias(f"c_{c}") for c in STAGING_COLUMNS[1:]], *prev, seen.alias("seen")
    )
    changed = rows_differ(STAGING_COLUMNS[1:], "c_", "p_")
    return (
        with_prev.where(F.col("file_name").isNotNull())
        .groupBy("file_name", "batch_date")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.count(F.when(~F.col("seen"), 1)).alias("inserted"),
            F.count(F.when(F.col("seen") & changed, 1)).alias("updated"),
            F.count(F.when(F.col("seen") & ~changed, 1)).alias("unchanged"),
        )
    )


def new_entities_per_day(accepted: DataFrame, days: DataFrame, user_order_log: DataFrame) -> DataFrame:
    """Keys first seen on each business day, relative to the snapshot.

    ``accepted`` are the rows of accepted files dated by the manifest and
    ``days`` the business days that have an accepted file.
    """
    parts = {}
    for key in ("city_id", "customer_id", "item_id"):
        known = user_order_log.where(F.col(key).isNotNull()).select(key).distinct()
        first = (
            accepted.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min("batch_date").alias("batch_date"))
            .join(known, key, "left_anti")
        )
        parts[key] = first.groupBy("batch_date").agg(F.count(F.lit(1)).alias(key))
    out = days
    for key, counts in parts.items():
        out = out.join(counts, "batch_date", "left")
    return out.select(
        "batch_date",
        F.coalesce(F.col("city_id"), F.lit(0)).alias("new_cities"),
        F.coalesce(F.col("customer_id"), F.lit(0)).alias("new_customers"),
        F.coalesce(F.col("item_id"), F.lit(0)).alias("new_items"),
    )
