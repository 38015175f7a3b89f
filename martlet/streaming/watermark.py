"""Event-day counts on the landed-file stream, closed by an event-time watermark.

Streamed rows are counted per event day.  Once the watermark (the latest event
time seen, less the allowed lateness) passes the end of a day, that day's count
is final and emitted; rows arriving later for a closed day are dropped, which
bounds the state the stream keeps to the open days.

Files are read in the order of their business days, a few in each micro-batch.  So
the watermark moves with the deliveries, and a row is late only if its event is
older than the days delivered before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.sources.landing import CSV_OPTIONS, csv_schema


def event_instant(text: Column) -> Column:
    """A zone-less ``yyyy-MM-dd HH:mm:ss`` text as the same wall-clock instant in UTC."""
    ntz = F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    seconds = (
        F.unix_date(F.to_date(ntz)).cast("bigint") * 86400
        + F.hour(ntz) * 3600
        + F.minute(ntz) * 60
        + F.second(ntz)
    )
    return F.timestamp_seconds(seconds)


def event_day_counts(rows: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Streaming rows per event day, emitted when the watermark closes the day."""
    timed = rows.where(F.col("date_time").isNotNull()).select(event_instant(F.col("date_time")).alias("event_time"))
    counted = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    return counted.select(day.alias("event_day"), "rows")


def event_times(spark: SparkSession, landing_root: str, files_per_batch: int) -> DataFrame:
    """Event times of both layouts' landed CSVs as one stream, oldest files first.

    The legacy layout lacks only the last column, so one schema reads both.
    """
    reader = spark.readStream.options(**CSV_OPTIONS).option("multiLine", "true").schema(csv_schema("v2"))
    files = reader.option("maxFilesPerTrigger", str(files_per_batch)).csv(f"{landing_root}/*/batch_date=*/file_name=*")
    return files.select("date_time")


def with_dropped_rows(counts: DataFrame, landed: DataFrame) -> DataFrame:
    """Add to each closed day how many of its landed rows came too late to be counted."""
    day = F.to_date(F.to_timestamp_ntz("date_time", F.lit("yyyy-MM-dd HH:mm:ss")))
    per_day = landed.groupBy(day.alias("event_day")).agg(F.count(F.lit(1)).alias("landed"))
    return counts.join(per_day, "event_day").select("event_day", "rows", (F.col("landed") - F.col("rows")).alias("dropped"))
