"""Slow, obviously correct models of the stateful jobs, run one step at a time in DuckDB."""

from __future__ import annotations

import duckdb

FACT_AT = """
WITH co AS (
    SELECT * FROM o WHERE {visible}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1),
so AS (
    SELECT order_id, customer_id, order_date, lower(trim(status, ' ')) AS status,
           trim(region, ' ') AS region, upper(trim(currency, ' ')) AS currency
    FROM co WHERE lower(trim(status, ' ')) NOT IN ('test', 'sample')),
ci AS (
    SELECT * FROM i WHERE {visible}
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingested_at DESC) = 1),
tot AS (
    SELECT order_id,
           CAST(sum(CAST(CAST(quantity AS BIGINT) * unit_price_cents AS DECIMAL(18, 0)) * 0.01) AS DECIMAL(18, 2))
               AS total_amount,
           sum(quantity) AS item_count, count(*) AS line_item_count
    FROM ci WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT so.*, coalesce(total_amount, 0) AS total_amount, coalesce(item_count, 0) AS item_count,
       coalesce(line_item_count, 0) AS line_item_count
FROM so LEFT JOIN tot USING (order_id)
"""


def _connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE TABLE o AS SELECT *, CAST(ingested_at AS DATE) AS day FROM read_parquet('{data_dir}/raw_orders.parquet')")
    con.execute(
        f"CREATE TABLE i AS SELECT *, CAST(ingested_at AS DATE) AS day FROM read_parquet('{data_dir}/raw_order_items.parquet')"
    )
    return con


def _incremental_run(con, visible: str, start_date: str = "2024-01-01") -> None:
    m = con.execute("SELECT max(order_date) FROM target").fetchone()[0]
    threshold = m if m is not None else start_date
    con.execute(
        "CREATE OR REPLACE TABLE upd AS SELECT * FROM ("
        + FACT_AT.format(visible=visible)
        + f") WHERE order_date >= DATE '{threshold}'"
    )
    con.execute(
        "CREATE OR REPLACE TABLE target AS SELECT * FROM target WHERE order_id NOT IN (SELECT order_id FROM upd) "
        "UNION ALL SELECT * FROM upd"
    )


def daily_replay(data_dir: str) -> list[tuple]:
    """Fact rows after running the incremental load once per load day."""
    con = _connect(data_dir)
    days = [
        r[0]
        for r in con.execute("SELECT DISTINCT day FROM (SELECT day FROM o UNION SELECT day FROM i) ORDER BY 1").fetchall()
    ]
    con.execute("CREATE TABLE target AS " + FACT_AT.format(visible=f"day <= DATE '{days[0]}'"))
    for day in days[1:]:
        _incremental_run(con, f"day <= DATE '{day}'")
    return con.execute("SELECT * FROM target").fetchall()


def two_run_fact(data_dir: str, cutoff: str = "2026-01-01 00:00:00+00") -> list[tuple]:
    """Fact rows after a full run on rows before ``cutoff`` and an incremental run on all rows."""
    con = _connect(data_dir)
    con.execute("CREATE TABLE target AS " + FACT_AT.format(visible=f"ingested_at < TIMESTAMPTZ '{cutoff}'"))
    _incremental_run(con, "true")
    return con.execute("SELECT * FROM target").fetchall()


def full_fact(data_dir: str) -> list[tuple]:
    con = _connect(data_dir)
    return con.execute(FACT_AT.format(visible="true")).fetchall()
