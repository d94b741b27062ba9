"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

RAW_VIEWS = (
    "raw_orders",
    "raw_customers",
    "raw_products",
    "raw_order_items",
    "customer_extracts",
    "api_batches",
    "check_runs",
)


def normalise(value):
    """A hashable, comparable form of one result value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_result, duck_result, ordered: bool = False):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, (s_cols, d_cols)
    s_norm = [normalise(r) for r in s_rows]
    d_norm = [normalise(r) for r in d_rows]
    if ordered:
        assert s_norm == d_norm
    else:
        s_count, d_count = Counter(s_norm), Counter(d_norm)
        only_spark = list((s_count - d_count).elements())[:5]
        only_duck = list((d_count - s_count).elements())[:5]
        assert not only_spark and not only_duck, f"spark only: {only_spark}\nduckdb only: {only_duck}"
