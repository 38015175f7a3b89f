"""Sales facts: one signed fact per staging row.

``payment_amount`` is negated when the staged status is exactly ``refunded``;
``quantity`` is never negated.  ``date_id`` is the yyyymmdd key of the event's
calendar day.  The calendar is a contiguous range of days, so resolving the
date key needs no join: a date outside the range fails the load (with
``raise_error`` inside a filter, so the failure happens in the tasks
that produce the fact rows and nothing is committed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.dates import CALENDAR_END, CALENDAR_START, date_key, in_calendar
from martlet.functions.values import signed_amount

FACT_COLUMNS = [
    "id",
    "uniq_id",
    "date_id",
    "item_id",
    "customer_id",
    "city_id",
    "quantity",
    "payment_amount",
]

# Staging columns that facts are made from.
FACT_SOURCES = ["uniq_id", "date_time", "item_id", "customer_id", "city_id", "quantity", "payment_amount", "status"]

OUT_OF_CALENDAR = (
    f"fact load rejected: an event date lies outside the calendar "
    f"({CALENDAR_START.isoformat()} to {CALENDAR_END.isoformat()})"
)


def signed_facts(staging: DataFrame, keep: tuple[str, ...] = (), strict: bool = True) -> DataFrame:
    """Facts without surrogate ids, plus ``fact_date`` for date slicing.

    Unless ``strict`` is off, a date outside the calendar fails the query.

    Output: uniq_id, fact_date, date_id, item_id, customer_id, city_id,
    quantity, payment_amount and the ``keep`` columns of ``staging``.
    """
    d = F.to_date(F.col("date_time"))
    # A filter, since an unread column would take the check with it.
    # It has to stay above the staging merge, since rows of rejected files may have any date.
    # Spark moves no condition below a join that depends on where a row is.
    placed = F.spark_partition_id() >= 0
    checked = F.when(in_calendar(d) & placed, F.lit(True)).otherwise(F.raise_error(F.lit(OUT_OF_CALENDAR)).cast("boolean"))
    return (staging.where(checked) if strict else staging).select(
        "uniq_id",
        d.alias("fact_date"),
        "item_id",
        "customer_id",
        "city_id",
        "quantity",
        signed_amount(F.col("payment_amount"), F.col("status")).alias("payment_amount"),
        *keep,
    ).withColumn("date_id", date_key("fact_date"))


def sales_facts(staging: DataFrame, id_start: int = 0, strict: bool = True) -> DataFrame:
    """The fact table: signed facts with unique surrogate ids after ``id_start``.

    Facts are rebuilt whole on every load, so their ids need only be unique
    and positive; they are numbered where the rows are, without a shuffle.
    """
    fact_id = F.monotonically_increasing_id() + F.lit(id_start + 1)
    return signed_facts(staging, strict=strict).withColumn("id", fact_id).select(*FACT_COLUMNS)


def with_fact_dates(facts: DataFrame) -> DataFrame:
    """Stored facts with ``fact_date`` recovered from ``date_id``."""
    return facts.withColumn("fact_date", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"))


def out_of_calendar(staging: DataFrame) -> DataFrame:
    """Staging rows whose event date lies outside the calendar."""
    d = F.to_date(F.col("date_time"))
    return staging.where(~in_calendar(d)).select("uniq_id", "date_time", "batch_date")
