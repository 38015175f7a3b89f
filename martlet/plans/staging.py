"""Staging: apply landed increment files to the keyed staging table.

Every landed file is read by column name (the legacy layout has no ``status``
and defaults it to ``shipped``), cleaned (empty text is NULL, numbers are
rounded half away from zero), and validated as a whole: a single bad row
rejects its file.  Accepted files then upsert staging in file order
(``batch_date``, ``landed_at``, ``file_name``); inside a file the lowest
``line_no`` of a key wins, and a later file replaces a key's whole row.

All files are applied in one set-based pass rather than one job per file: the
winning row of a key is the greatest ``(from a file, batch_date, landed_at,
file_name, -line_no)`` over the snapshot row and every accepted row of that key.
That is exactly the row a file-by-file replay would leave, computed with one
shuffle on ``uniq_id`` of the rows whose key occurs more than once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.values import (
    AMOUNT_LIMIT,
    NAME_COLUMNS,
    NAME_WIDTH,
    STATUS_WIDTH,
    UNIQ_ID_WIDTH,
    empty_as_null,
    parsed_number,
)
from martlet.operators.merge import latest_of_each, latest_per_key, repeated_and_single
from martlet.sources.tables import STAGING_COLUMNS, MartInputs

# Columns kept with every stored staging row so a later upsert can tell whether
# an incoming row is newer than the stored one.
PROVENANCE = ["batch_date", "landed_at", "file_name", "line_no"]
STATE_COLUMNS = STAGING_COLUMNS + PROVENANCE
# The staging table as users see it.
OUTPUT_COLUMNS = STAGING_COLUMNS + ["batch_date"]

# Landed columns shared by both layouts (``status`` only exists in the current one).
LANDED_COLUMNS = [
    "file_name",
    "batch_date",
    "line_no",
    "id",
    "uniq_id",
    "date_time",
    "city_id",
    "city_name",
    "customer_id",
    "first_name",
    "last_name",
    "item_id",
    "item_name",
    "quantity",
    "payment_amount",
]

# Staging rules a landed row can break, in report order.
RULES = [
    "missing_uniq_id",
    "missing_date_time",
    "missing_city_id",
    "missing_customer_id",
    "missing_item_id",
    "uniq_id_too_long",
    "name_too_long",
    "status_too_long",
    "bad_quantity",
    "bad_amount",
    "amount_out_of_range",
]


def _layout(df: DataFrame, layout: str) -> DataFrame:
    has_status = "status" in df.columns
    status = F.col("status") if has_status else F.lit(None).cast("string")
    return df.select(
        *LANDED_COLUMNS,
        status.alias("status"),
        F.lit(has_status).alias("has_status"),
        F.lit(layout).alias("layout"),
    )


def landed_rows(order_log_inc: DataFrame, order_log_inc_v1: DataFrame) -> DataFrame:
    """Rows of both layouts in one frame, bound by column name."""
    return _layout(order_log_inc, "v2").unionByName(_layout(order_log_inc_v1, "v1"))


def rule_checks(names: list[str]) -> list[tuple[Column, str]]:
    """(condition, rule name) for each staging rule, over the columns prepared by
    ``cleaned_rows``: emptied text, and the number texts with their parsed values."""
    too_long_name = F.lit(False)
    for n in names:
        too_long_name = too_long_name | F.coalesce(F.char_length(n) > NAME_WIDTH, F.lit(False))
    return [
        (F.col("uniq_id").isNull(), "missing_uniq_id"),
        (F.col("date_time").isNull(), "missing_date_time"),
        (F.col("city_id").isNull(), "missing_city_id"),
        (F.col("customer_id").isNull(), "missing_customer_id"),
        (F.col("item_id").isNull(), "missing_item_id"),
        (F.coalesce(F.char_length("uniq_id") > UNIQ_ID_WIDTH, F.lit(False)), "uniq_id_too_long"),
        (too_long_name, "name_too_long"),
        (F.coalesce(F.char_length("status") > STATUS_WIDTH, F.lit(False)), "status_too_long"),
        (F.col("quantity_text").isNotNull() & F.col("quantity_number").try_cast("bigint").isNull(), "bad_quantity"),
        (F.col("amount_text").isNotNull() & F.col("amount_cents").isNull(), "bad_amount"),
        (F.coalesce(F.abs("amount_cents") >= F.lit(AMOUNT_LIMIT), F.lit(False)), "amount_out_of_range"),
    ]


def broken_rules(checks: list[tuple[Column, str]]) -> tuple[Column, Column]:
    """A ``bad`` flag and, for bad rows only, the array of rules broken.

    The flag is a plain disjunction (code-generated); the rule array needs an
    interpreted array filter, so it is built only for the rare bad rows.
    """
    bad = F.lit(False)
    for cond, _ in checks:
        bad = bad | cond
    names = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in checks]))
    return bad, F.when(bad, names)


def cleaned_rows(landed: DataFrame) -> DataFrame:
    """Landed rows typed as staging, with the rules each row breaks.

    Output: file_name, batch_date (as landed), line_no, layout, the staging
    columns, ``bad`` and ``rules`` (names of the rules broken, NULL for clean
    rows).  Texts are emptied and
    numbers parsed once each, in their own projection, so no value is parsed
    twice per row.
    """
    texts = landed.select(
        "file_name",
        "batch_date",
        "line_no",
        "layout",
        empty_as_null(F.col("uniq_id")).alias("uniq_id"),
        "date_time",
        "city_id",
        empty_as_null(F.col("city_name")).alias("city_name"),
        "customer_id",
        empty_as_null(F.col("first_name")).alias("first_name"),
        empty_as_null(F.col("last_name")).alias("last_name"),
        "item_id",
        empty_as_null(F.col("item_name")).alias("item_name"),
        empty_as_null(F.col("quantity")).alias("quantity_text"),
        empty_as_null(F.col("payment_amount")).alias("amount_text"),
        F.when(F.col("has_status"), empty_as_null(F.col("status"))).otherwise(F.lit("shipped")).alias("status"),
    )
    parsed = texts.select(
        "*",
        F.round(parsed_number(F.col("quantity_text")), 0).alias("quantity_number"),
        F.round(parsed_number(F.col("amount_text")), 2).alias("amount_cents"),
    )
    bad, rules = broken_rules(rule_checks(NAME_COLUMNS))
    return parsed.select(
        "file_name",
        "batch_date",
        "line_no",
        "layout",
        "uniq_id",
        "date_time",
        "city_id",
        "city_name",
        "customer_id",
        "first_name",
        "last_name",
        "item_id",
        "item_name",
        F.col("quantity_number").try_cast("bigint").alias("quantity"),
        F.when(F.abs("amount_cents") < F.lit(AMOUNT_LIMIT), F.col("amount_cents")).cast("decimal(10,2)").alias("payment_amount"),
        "status",
        bad.alias("bad"),
        rules.alias("rules"),
    )


def file_order(manifest: DataFrame, through: _dt.date | None = None) -> DataFrame:
    """Files that take part, with the manifest's batch_date and landed_at."""
    files = manifest.select("file_name", "batch_date", "landed_at")
    if through is not None:
        files = files.where(F.col("batch_date") <= F.lit(through))
    return files


def rejected_files(cleaned: DataFrame) -> DataFrame:
    """file_name and the distinct rules broken by any of its rows.

    The per-file rule set is at most ``len(RULES)`` long, so collecting it per
    file stays bounded however large the file is; the aggregation is partial on
    the map side.
    """
    return (
        cleaned.where(F.col("bad"))
        .select("file_name", F.explode("rules").alias("rule"))
        .groupBy("file_name")
        .agg(F.array_sort(F.collect_set("rule")).alias("rules"))
    )


def accepted_files(cleaned: DataFrame, files: DataFrame) -> DataFrame:
    """Files of the manifest that no bad row rejects (including files without rows)."""
    bad = cleaned.where(F.col("bad")).select("file_name").distinct()
    return files.join(bad, "file_name", "left_anti")


def accepted_rows(cleaned: DataFrame, files: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Rows of accepted files, dated and ordered by the manifest.

    ``rejected`` names the files to leave out, if they are known already.  Both lists
    have one row per file, so they are broadcast and the landed rows stay where they are.
    """
    bad = cleaned.where(F.col("bad")).select("file_name").distinct() if rejected is None else rejected.select("file_name")
    return (
        cleaned.drop("batch_date", "bad", "rules")
        .join(F.broadcast(files), "file_name")
        .join(F.broadcast(bad), "file_name", "left_anti")
    )


def snapshot_state(user_order_log: DataFrame) -> DataFrame:
    """The stored snapshot as staging state: no file has written these rows."""
    return user_order_log.select(
        *STAGING_COLUMNS,
        F.lit(None).cast("date").alias("batch_date"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
    )


def state_order() -> list[str | Column]:
    """Ordering of competing versions of a key: newer file, then lower line."""
    return [F.col("file_name").isNotNull(), "batch_date", "landed_at", "file_name", -F.col("line_no")]


def state_age() -> Column:
    """The same ordering as one value that can be compared."""
    columns = (F.col(o) if isinstance(o, str) else o for o in state_order())
    return F.struct(*(c.alias(f"o{i}") for i, c in enumerate(columns)))


def apply_rows(
    state: DataFrame, rows: DataFrame, columns: list[str] = STATE_COLUMNS, by_key: bool = False
) -> DataFrame:
    """Upsert accepted rows into staging state, with only the given columns of it.

    A row replaces the stored row of its key only when its file is not older
    than the file that wrote the stored row, so replaying an old file, or
    receiving files out of order, leaves the newest values in place.  Applying
    the same rows twice gives the same state.  With ``by_key`` all rows are dealt out by
    key, for a step that needs them so; otherwise only those of repeated keys are.
    """
    needed = list(dict.fromkeys(["uniq_id", *columns, *PROVENANCE]))
    both = state.select(*needed).unionByName(rows.select(*needed))
    merge = latest_per_key if by_key else latest_of_each
    return merge(both, ["uniq_id"], state_order(), [c for c in columns if c != "uniq_id"])


def apply_again(state: DataFrame, rows: DataFrame) -> DataFrame:
    """``apply_rows`` for a state that an upsert has just made ``by_key``.

    Its rows lie with their keys already, one for each, so only the new rows move.
    """
    order, values = state_order(), [c for c in STATE_COLUMNS if c != "uniq_id"]
    sent = latest_per_key(rows, ["uniq_id"], order, values)
    stored, newest = (df.select("uniq_id", state_age().alias("age"), F.struct(*values).alias("row")) for df in (state, sent))
    both = stored.alias("a").join(newest.alias("b"), "uniq_id", "full_outer")
    row = F.when(F.col("b.age").isNull() | (F.col("a.age") >= F.col("b.age")), F.col("a.row")).otherwise(F.col("b.row"))
    return both.select("uniq_id", row.alias("row")).select("uniq_id", "row.*")


def before_and_after(rows: DataFrame, later: Column, columns: list[str]) -> DataFrame:
    """Each key's staged row without and with the ``later`` rows, from one merge.

    Output: ``uniq_id``; ``touched``, whether any later row has the key; ``after``, the
    other given columns with all rows; and, for touched keys that are not new, ``before``.
    """
    repeated, single = repeated_and_single(rows.withColumn("later", later), ["uniq_id"])
    row = F.struct(*(c for c in columns if c != "uniq_id"))
    version = F.struct(state_age().alias("age"), row.alias("row"))
    dealt = repeated.select("uniq_id", "later", version.alias("version")).repartition("uniq_id")
    newest = dealt.groupBy("uniq_id").agg(
        F.max(F.when(~F.col("later"), F.col("version"))).alias("before"), F.max("version").alias("after"), F.max("later").alias("touched")
    )
    before = F.when(F.col("touched"), F.col("before.row"))
    merged = newest.select("uniq_id", "touched", before.alias("before"), F.col("after.row").alias("after"))
    none = F.when(F.lit(False), row)
    return merged.unionByName(single.select("uniq_id", F.col("later").alias("touched"), none.alias("before"), row.alias("after")))


def staging_state(
    inputs: MartInputs, through: _dt.date | None = None, columns: list[str] = STATE_COLUMNS, by_key: bool = True
) -> DataFrame:
    """Staging after every accepted file up to ``through`` (all files if None).

    Name only the columns that are used: the merge carries all it is given, and
    Spark cannot leave any of them out later.
    """
    cleaned = cleaned_rows(landed_rows(inputs.order_log_inc, inputs.order_log_inc_v1))
    rows = accepted_rows(cleaned, file_order(inputs.increment_files, through))
    return apply_rows(snapshot_state(inputs.user_order_log), rows, columns, by_key)


def stage_increments(inputs: MartInputs, through: _dt.date | None = None) -> DataFrame:
    """The staging table: one row per uniq_id with the batch_date that last wrote it."""
    return staging_state(inputs, through, OUTPUT_COLUMNS)


def file_versions(inputs: MartInputs, columns: list[str] = STATE_COLUMNS) -> DataFrame:
    """Every version of every key: the snapshot row, then each accepted file's winner.

    Output: ``uniq_id``, the given columns and those that say where a row is from, plus ``version_order`` (a struct that sorts
    versions in the order they were applied).  A key has at most one version
    per file, so the versions of any key are bounded by the number of files.
    """
    cleaned = cleaned_rows(landed_rows(inputs.order_log_inc, inputs.order_log_inc_v1))
    rows = accepted_rows(cleaned, file_order(inputs.increment_files))
    kept = list(dict.fromkeys(["uniq_id", *columns, *PROVENANCE]))
    per_file = latest_of_each(
        rows, ["file_name", "uniq_id"], [-F.col("line_no")], [c for c in kept if c not in ("uniq_id", "file_name")]
    )
    versions = snapshot_state(inputs.user_order_log).select(*kept).unionByName(per_file.select(*kept))
    return versions.withColumn("version_order", state_age())


def increment_of_day(inputs: MartInputs, day: _dt.date | None = None) -> DataFrame:
    """The rows that one business day's accepted files bring: per file and key, its lowest line.

    ``day`` defaults to the latest listed one.  Nothing is merged between files.
    """
    day = day or inputs.increment_files.agg(F.max("batch_date")).first()[0]
    files = file_order(inputs.increment_files).where(F.col("batch_date") == F.lit(day))
    cleaned = cleaned_rows(landed_rows(inputs.order_log_inc, inputs.order_log_inc_v1))
    rows = accepted_rows(cleaned, files)
    values = ["line_no", *(c for c in OUTPUT_COLUMNS if c != "uniq_id")]
    kept = latest_of_each(rows, ["file_name", "uniq_id"], [-F.col("line_no")], values)
    return kept.select("file_name", "line_no", *OUTPUT_COLUMNS)
