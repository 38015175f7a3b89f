"""Readers for the mart's input tables.

A folder holds one Parquet table per name.  Readers select only the columns a
job needs so that Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Landed increment rows in the current layout (with a status column).
ORDER_LOG_INC = "order_log_inc"
# Landed increment rows in the legacy layout (no status column).
ORDER_LOG_INC_V1 = "order_log_inc_v1"
# Staging snapshot from before the first increment.
USER_ORDER_LOG = "user_order_log"
# Manifest of landed files.
INCREMENT_FILES = "increment_files"
D_CITY = "d_city"
D_CUSTOMER = "d_customer"
D_ITEM = "d_item"

# Staging columns, in table order.
STAGING_COLUMNS = [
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
    "status",
]


# Declared schemas of the input tables.  Reading with them skips Parquet
# footer inference on every job; a file whose types differ fails loudly.
SCHEMAS = {
    ORDER_LOG_INC: (
        "batch_date date, file_name string, line_no bigint, id bigint, uniq_id string, "
        "date_time timestamp_ntz, city_id bigint, city_name string, customer_id bigint, "
        "first_name string, last_name string, item_id bigint, item_name string, "
        "quantity string, payment_amount string, status string"
    ),
    ORDER_LOG_INC_V1: (
        "batch_date date, file_name string, line_no bigint, id bigint, uniq_id string, "
        "date_time timestamp_ntz, city_id bigint, city_name string, customer_id bigint, "
        "first_name string, last_name string, item_id bigint, item_name string, "
        "quantity string, payment_amount string"
    ),
    USER_ORDER_LOG: (
        "uniq_id string, date_time timestamp_ntz, city_id bigint, city_name string, "
        "customer_id bigint, first_name string, last_name string, item_id bigint, "
        "item_name string, quantity bigint, payment_amount decimal(10,2), status string"
    ),
    INCREMENT_FILES: (
        "file_name string, batch_date date, layout string, landed_at timestamp_ntz, increment_id string"
    ),
    D_CITY: "id bigint, city_id bigint, city_name string",
    D_CUSTOMER: "id bigint, customer_id bigint, first_name string, last_name string, city_id bigint",
    D_ITEM: "id bigint, item_id bigint, item_name string",
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


@dataclass(frozen=True)
class MartInputs:
    """The landed tables and stored snapshot that the daily load starts from."""

    order_log_inc: DataFrame
    order_log_inc_v1: DataFrame
    user_order_log: DataFrame
    increment_files: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "MartInputs":
        return cls(
            order_log_inc=read_table(spark, folder, ORDER_LOG_INC),
            order_log_inc_v1=read_table(spark, folder, ORDER_LOG_INC_V1),
            user_order_log=read_table(spark, folder, USER_ORDER_LOG),
            increment_files=read_table(spark, folder, INCREMENT_FILES),
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, read with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """A table of the given columns without rows."""
    return spark.createDataFrame([], schema)
