"""The calendar dimension: one row per day with 29 attributes.

Generated from ``spark.range`` (one row per day, 29,220 rows for the default
range), so its size is fixed by the date range, not by the data; it is safe to
broadcast wherever it is joined.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.dates import CALENDAR_END, CALENDAR_START, calendar_columns
from martlet.sources.store import TableStore


def calendar_dimension(
    spark: SparkSession, start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END
) -> DataFrame:
    """Every day from ``start`` to ``end`` (both included) with its calendar attributes."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(0, days).select(*calendar_columns(d))


def extended_calendar(store: TableStore) -> DataFrame:
    """The stored calendar with every day of the mart's range; ``added`` marks days that an extension brought.

    Only missing days are written, and nothing if there are none.
    """
    stored, missing = store.read("d_calendar"), calendar_dimension(store.spark)
    if stored is not None:
        missing = insert_missing_days(stored, missing)
    if not missing.isEmpty():
        store.publish({"d_calendar": store.prepare("d_calendar", missing.withColumn("added", F.lit(True)), append=True)})
    calendar = store.read("d_calendar")
    added = F.coalesce("added", F.lit(False)) if "added" in calendar.columns else F.lit(False)
    return calendar.withColumn("added", added)


def insert_missing_days(existing: DataFrame, generated: DataFrame) -> DataFrame:
    """Calendar rows whose date_id the stored calendar lacks (insert if absent)."""
    return generated.join(existing.select("date_id"), "date_id", "left_anti")
