"""Build small mart input tables for tests and write them as Parquet."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

LANDED = (
    "batch_date date, file_name string, line_no bigint, id bigint, uniq_id string, "
    "date_time timestamp_ntz, city_id bigint, city_name string, customer_id bigint, "
    "first_name string, last_name string, item_id bigint, item_name string, "
    "quantity string, payment_amount string"
)
LANDED_V2 = LANDED + ", status string"
SNAPSHOT = (
    "uniq_id string, date_time timestamp_ntz, city_id bigint, city_name string, "
    "customer_id bigint, first_name string, last_name string, item_id bigint, "
    "item_name string, quantity bigint, payment_amount decimal(10,2), status string"
)
MANIFEST = "file_name string, batch_date date, layout string, landed_at timestamp_ntz, increment_id string"
D_CITY = "id bigint, city_id bigint, city_name string"
D_CUSTOMER = "id bigint, customer_id bigint, first_name string, last_name string, city_id bigint"
D_ITEM = "id bigint, item_id bigint, item_name string"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def csv_lines(batch: str, file_name: str, text: str, with_status: bool) -> list[tuple]:
    """Landed rows from CSV-like lines: id,uniq_id,date_time,city_id,... (status last if present)."""
    rows = []
    for n, line in enumerate(text.strip("\n").splitlines(), start=1):
        f = line.split(",")
        row = (
            day(batch), file_name, n, int(f[0]), f[1] or None, ts(f[2]) if f[2] else None,
            int(f[3]) if f[3] else None, f[4], int(f[5]) if f[5] else None, f[6], f[7],
            int(f[8]) if f[8] else None, f[9], f[10], f[11],
        )
        if with_status:
            row = row + (f[12],)
        rows.append(row)
    return rows


def write_tables(
    spark: SparkSession,
    *,
    current=(),
    legacy=(),
    manifest=(),
    snapshot=(),
    d_city=(),
    d_customer=(),
    d_item=(),
) -> str:
    """Write the mart's input tables into a new folder and return it."""
    folder = tempfile.mkdtemp(prefix="martlet-scenario-")
    tables = {
        "order_log_inc": (list(current), LANDED_V2),
        "order_log_inc_v1": (list(legacy), LANDED),
        "increment_files": (list(manifest), MANIFEST),
        "user_order_log": (list(snapshot), SNAPSHOT),
        "d_city": (list(d_city), D_CITY),
        "d_customer": (list(d_customer), D_CUSTOMER),
        "d_item": (list(d_item), D_ITEM),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
