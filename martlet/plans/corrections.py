"""How far each landed file's corrections reach into the stored report.

The report is not rebuilt for every file.  Each version of an order adds its fact
when its file lands and takes it back when another file replaces it.  Running
totals of these signed changes give every report row before a file, after its
corrections alone and after the whole file.

Whether a customer is ``new`` in a week depends on the number of facts there.  When
one fact is left, the totals name it: a sum over one fact is that fact's amount, and
the exclusive or over all items and days ever added or taken back is that fact's
item and day.  So no list of a customer's facts is kept, and a key has at most one
row for each file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.dates import iso_week
from martlet.plans.facts import signed_facts
from martlet.plans.history import versions_in_force
from martlet.plans.retention import MONEY, PARTS, report_measures
from martlet.plans.staging import (
    STATE_COLUMNS,
    accepted_rows,
    cleaned_rows,
    file_order,
    landed_rows,
    snapshot_state,
)
from martlet.sources.tables import STAGING_COLUMNS, MartInputs

# A file's corrections alone, and the whole file.
SCOPES = ("corrected", "changed")


def running_totals(changes: DataFrame, keys: list[str], sums: dict[str, Column], marks: dict[str, Column]) -> DataFrame:
    """Totals per key around each file: ``<name>_before``, ``<name>_corrected`` and ``<name>_changed``.

    ``changes`` have ``file``, and ``new`` where they belong to an order that was not
    in staging.  ``marks`` are joined by exclusive or instead of being added up.
    """
    totals = {name: (F.sum, lambda a, b: a + b, value) for name, value in sums.items()}
    totals |= {name: (F.bit_xor, lambda a, b: a.bitwiseXOR(b), value) for name, value in marks.items()}
    in_scope = {"corrected": ~F.col("new"), "changed": F.lit(True)}
    per_file = changes.groupBy(*keys, "file").agg(
        *(
            F.coalesce(combine(F.when(in_scope[scope], value)), F.lit(0)).alias(f"{name}_{scope}")
            for name, (combine, _, value) in totals.items()
            for scope in SCOPES
        )
    )
    earlier = Window.partitionBy(*keys).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = per_file.select(
        "*", *(F.coalesce(combine(f"{n}_changed").over(earlier), F.lit(0)).alias(f"{n}_before") for n, (combine, _, _) in totals.items())
    )
    after = (add(F.col(f"{n}_before"), F.col(f"{n}_{s}")).alias(f"{n}_{s}") for n, (_, add, _) in totals.items() for s in SCOPES)
    return before.select(*keys, "file", *(f"{n}_before" for n in totals), *after)


def row_changes(parts: dict[str, dict[str, Column]]) -> list[Column]:
    """What changes in each of a report row's parts, 0 where nothing is given."""
    return [parts[scope].get(part, F.lit(0)).cast(MONEY).alias(f"{part}_{scope}") for part in PARTS for scope in SCOPES]


def customer_changes(changes: DataFrame) -> DataFrame:
    """Changes in a report row's customers, refunds and revenue as a whole."""
    amount, sign = F.col("payment_amount"), F.col("sign")
    sums = {
        "facts": sign,
        "known": F.when(amount.isNotNull(), sign),
        "returned": F.when(amount < 0, sign),
        "amount": amount * sign,
        "refunds": F.when(amount < 0, amount * sign),
    }
    totals = running_totals(changes, ["day", "item_id", "customer_id"], sums, {})
    held = {"customers": "facts", "refunded": "returned", "known": "known"}

    def part(scope: str) -> dict[str, Column]:
        counts = {p: (F.col(f"{n}_{scope}") > 0).cast("int") - (F.col(f"{n}_before") > 0).cast("int") for p, n in held.items()}
        return counts | {n: F.col(f"{n}_{scope}") - F.col(f"{n}_before") for n in ("amount", "refunds")}

    return totals.select("day", "item_id", "file", *row_changes({scope: part(scope) for scope in SCOPES}))


def class_changes(changes: DataFrame) -> DataFrame:
    """Changes in a report row's ``new`` part: facts that become, or stop being, the only one of a customer-week."""
    amount, sign = F.col("payment_amount"), F.col("sign")
    sums = {"facts": sign, "known": F.when(amount.isNotNull(), sign), "amount": amount * sign}
    totals = running_totals(changes, ["customer_id", "period_id"], sums, {"day": F.col("day"), "item": F.col("item_id")})

    def only_fact(moment: str) -> Column:
        fact = F.struct(*(F.col(f"{n}_{moment}").alias(n) for n in ("day", "item", "known", "amount")))
        return F.when(F.col(f"facts_{moment}") == 1, fact)

    moments = {"before": (-1, -1), "corrected": (1, 0), "changed": (0, 1)}
    facts = F.array(
        *(
            F.struct(only_fact(moment).alias("fact"), *(F.lit(w).alias(s) for w, s in zip(weights, SCOPES)))
            for moment, weights in moments.items()
        )
    )
    moved = totals.select("file", F.inline(facts)).where("fact IS NOT NULL")
    part = {
        scope: {"new": F.col(scope), "new_known": F.col("fact.known") * F.col(scope), "new_amount": F.col("fact.amount") * F.col(scope)}
        for scope in SCOPES
    }
    return moved.select(F.col("fact.day").alias("day"), F.col("fact.item").alias("item_id"), "file", *row_changes(part))


def changed_report_rows(changes: DataFrame) -> DataFrame:
    """Stored report rows that a file changes: ``file, day``, and whether the corrections alone and the whole file do."""
    both = customer_changes(changes).unionByName(class_changes(changes))
    columns = [f"{part}_{scope}" for part in PARTS for scope in SCOPES]
    per_file = both.groupBy("day", "item_id", "file").agg(*(F.sum(c).alias(c) for c in columns))
    earlier = Window.partitionBy("day", "item_id").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    rows = per_file.select("*", *(F.coalesce(F.sum(f"{p}_changed").over(earlier), F.lit(0)).alias(p) for p in PARTS))
    stored = {p: F.col(p) for p in PARTS}
    before = report_measures(stored)

    def differs(scope: str) -> Column:
        parts = {p: F.col(p) + F.col(f"{p}_{scope}") for p in PARTS}
        same = [before[name].eqNullSafe(measure) for name, measure in report_measures(parts).items()]
        return (parts["customers"] == 0) | ~reduce(Column.__and__, same)

    return rows.where("customers > 0").select("file", "day", *(differs(scope).alias(scope) for scope in SCOPES))


def late_correction_impact(inputs: MartInputs) -> DataFrame:
    """Per listed file, in order of landing: the orders it corrects, and the stored report rows that change.

    ``corrections`` counts orders already in staging in which any column but the
    business day changes.  ``corrected_rows`` are the report rows that differ or
    vanish when only these are applied, ``changed_rows`` those of the whole file, in
    ``changed_weeks`` week numbers.  Rejected and empty files have zeros.
    """
    # One row per file, so one task can number them.
    landing = Window.orderBy("landed_at", "batch_date", "file_name")
    files = file_order(inputs.increment_files).withColumn("file", F.row_number().over(landing))
    cleaned = cleaned_rows(landed_rows(inputs.order_log_inc, inputs.order_log_inc_v1))
    landed = accepted_rows(cleaned, files).select(*STATE_COLUMNS, "file")
    rows = snapshot_state(inputs.user_order_log).withColumn("file", F.lit(0)).unionByName(landed)

    content = F.struct(*(c for c in STAGING_COLUMNS if c != "uniq_id"))
    before = F.col("replaced")
    versions = versions_in_force(rows, "file", "replaced_by", content).select(
        "*", before.isNull().alias("new"), (~content.eqNullSafe(before)).alias("differs")
    )
    corrections = versions.where("differs AND NOT new").groupBy("file").agg(F.count(F.lit(1)).alias("corrections"))

    steps = F.array(
        F.struct("file", F.lit(1).alias("sign"), "new"),
        F.struct(F.col("replaced_by").alias("file"), F.lit(-1).alias("sign"), F.lit(False).alias("new")),
    )
    facts = signed_facts(versions, keep=("file", "replaced_by", "new"))
    changes = facts.select(
        "customer_id",
        "item_id",
        "payment_amount",
        F.unix_date("fact_date").alias("day"),
        iso_week("fact_date").alias("period_id"),
        F.inline(steps),
    ).where("file IS NOT NULL")
    week = iso_week(F.date_from_unix_date("day"))
    reach = changed_report_rows(changes).groupBy("file").agg(
        F.count_if("corrected").alias("corrected_rows"),
        F.count_if("changed").alias("changed_rows"),
        F.count_distinct(F.when(F.col("changed"), week)).alias("changed_weeks"),
    )
    measures = ["corrections", "corrected_rows", "changed_rows", "changed_weeks"]
    return files.join(corrections, "file", "left").join(reach, "file", "left").select(
        "file_name", "batch_date", "landed_at", *(F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures)
    )
