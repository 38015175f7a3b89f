"""Data-quality checks that return the offending rows.

Parquet tables enforce no keys, so each constraint of the mart is a query
whose empty result means the data is sound: rule violations of landed rows,
repeated dimension keys, new keys a dimension load would reject, names too
wide for a dimension, fact keys missing from the dimensions, events outside
the calendar, and the manifest against the landed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.dimension import DIMENSIONS, conflicting_keys, unseen_spellings
from martlet.plans.staging import cleaned_rows, landed_rows


def increment_rule_violations(order_log_inc: DataFrame, order_log_inc_v1: DataFrame) -> DataFrame:
    """One row per (file_name, line_no, rule) broken by a landed row."""
    cleaned = cleaned_rows(landed_rows(order_log_inc, order_log_inc_v1))
    return (
        cleaned.where(F.col("bad"))
        .select("file_name", "batch_date", "line_no", F.explode("rules").alias("rule"))
        .dropDuplicates(["file_name", "line_no", "rule"])
    )


def quarantine_report(manifest: DataFrame, order_log_inc: DataFrame, order_log_inc_v1: DataFrame) -> DataFrame:
    """Files of the manifest that the staging load rejects, per broken rule.

    One row per (file_name, rule): the manifest's batch_date and how many
    distinct lines of the file break the rule.
    """
    violations = increment_rule_violations(order_log_inc, order_log_inc_v1)
    per_rule = violations.groupBy("file_name", "rule").agg(F.count(F.lit(1)).alias("bad_lines"))
    return per_rule.join(manifest.select("file_name", "batch_date"), "file_name").select(
        "file_name", "batch_date", "rule", "bad_lines"
    )


def dimension_key_duplicates(dims: dict[str, DataFrame]) -> DataFrame:
    """Values of a dimension's id or natural key held by more than one row."""
    parts = []
    for spec in DIMENSIONS:
        dim = dims[spec.name]
        for column in ("id", spec.key):
            parts.append(
                dim.where(F.col(column).isNotNull())
                .groupBy(column)
                .agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1)
                .select(
                    F.lit(spec.name).alias("dimension"),
                    F.lit(column).alias("key_column"),
                    F.col(column).cast("bigint").alias("value"),
                    "rows",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_conflicts(dims: dict[str, DataFrame], staging: DataFrame) -> DataFrame:
    """New staging keys that would make a dimension load fail."""
    parts = [
        conflicting_keys(spec, unseen_spellings(spec, dims[spec.name], staging))
        for spec in DIMENSIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_width_violations(staging: DataFrame) -> DataFrame:
    """Staged names longer than the dimension column that will hold them."""
    parts = []
    for spec in DIMENSIONS:
        for column, width in spec.widths.items():
            parts.append(
                staging.where(F.char_length(column) > width)
                .groupBy(spec.key, column)
                .agg(F.count(F.lit(1)).alias("staging_rows"))
                .select(
                    F.lit(column).alias("column"),
                    F.col(spec.key).alias("key_value"),
                    F.col(column).alias("value"),
                    F.char_length(column).cast("int").alias("length"),
                    "staging_rows",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_orphans(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts whose item, customer or city key is missing from its dimension."""
    parts = []
    for spec in DIMENSIONS:
        known = dims[spec.name].where(F.col(spec.key).isNotNull()).select(spec.key)
        parts.append(
            facts.select("uniq_id", spec.key)
            .join(known, spec.key, "left_anti")
            .select(
                "uniq_id",
                F.lit(spec.name).alias("dimension"),
                F.col(spec.key).alias("key_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def manifest_reconciliation(
    manifest: DataFrame, order_log_inc: DataFrame, order_log_inc_v1: DataFrame
) -> DataFrame:
    """Each file of the manifest or of the landed rows, with how they agree."""
    rows = order_log_inc.select("file_name", "line_no", "batch_date", F.lit("v2").alias("t")).unionByName(
        order_log_inc_v1.select("file_name", "line_no", "batch_date", F.lit("v1").alias("t"))
    )
    lines = rows.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("t") == "v2").alias("in_v2"),
        F.max(F.col("t") == "v1").alias("in_v1"),
        F.min("batch_date").alias("lo"),
        F.max("batch_date").alias("hi"),
    )
    landed = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("n").alias("delivered_rows"),
        F.max("in_v2").alias("in_v2"),
        F.max("in_v1").alias("in_v1"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    listed = manifest.select("file_name", "layout", F.col("batch_date").alias("listed_date"))
    joined = listed.withColumn("in_manifest", F.lit(True)).join(landed, "file_name", "full_outer")
    has_rows = F.col("delivered_rows").isNotNull()
    landed_in = (
        F.when(F.col("in_v2") & F.col("in_v1"), "both")
        .when(F.col("in_v2"), "v2")
        .when(F.col("in_v1"), "v1")
    )
    dates_match = F.when(
        F.col("in_manifest").isNotNull() & has_rows,
        (F.col("lo") == F.col("listed_date")) & (F.col("hi") == F.col("listed_date")),
    )
    return joined.select(
        "file_name",
        F.coalesce(F.col("in_manifest"), F.lit(False)).alias("in_manifest"),
        "layout",
        landed_in.alias("landed_in"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("bigint").alias("delivered_rows"),
        dates_match.alias("dates_match"),
    )
