"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "order_log_inc",
    "order_log_inc_v1",
    "user_order_log",
    "increment_files",
    "d_city",
    "d_customer",
    "d_item",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r) for r in df.select(*columns).collect()]


def assert_same(df, sql: str, tables_dir: str, columns: list[str] | None = None) -> None:
    cols, expected = duckdb_rows(sql, tables_dir)
    columns = columns or cols
    idx = [cols.index(c) for c in columns]
    expected = [tuple(r[i] for i in idx) for r in expected]
    got = spark_rows(df, columns)
    e, g = normalize(expected), normalize(got)
    if e != g:
        se, sg = set(e), set(g)
        missing = [r for r in e if r not in sg][:5]
        extra = [r for r in g if r not in se][:5]
        raise AssertionError(
            f"rows differ: expected {len(e)} got {len(g)}\nmissing {missing}\nextra {extra}"
        )
