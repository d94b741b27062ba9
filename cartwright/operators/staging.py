"""Staging: one cleaned view per raw feed, no joins.

Feeds are append-only logs: an order or line can be delivered again with a
later ``ingested_at``. ``latest_by_key`` reduces a feed to its current rows
with one aggregate (reduced on the map side first, one shuffle on the key).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright import AS_OF
from cartwright.functions import (
    cents_to_euros,
    clean_lower,
    clean_text,
    clean_upper,
    days_between,
    line_total,
    price_tier,
)

EXCLUDED_STATUSES = ("test", "sample")
"""Cleaned order statuses that never reach the warehouse."""


def latest_by_key(df: DataFrame, key: str, order_col: str = "ingested_at") -> DataFrame:
    """Per ``key`` the row with the greatest ``order_col``; the other columns keep their order.

    Rows tied on key and ``order_col`` must be identical, so the tie is
    harmless and every column can be picked on its own. Columns that a query
    has no use for are then never read.
    """
    latest = {c: F.max(c) if c == order_col else F.max_by(c, order_col) for c in df.columns if c != key}
    return df.groupBy(key).agg(*[value.alias(c) for c, value in latest.items()]).select(*df.columns)


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """The latest delivered version of every order."""
    return latest_by_key(raw_orders, "order_id")


def current_order_items(raw_order_items: DataFrame) -> DataFrame:
    """The latest delivered version of every order line."""
    return latest_by_key(raw_order_items, "order_item_id")


def is_real_order() -> Column:
    """Whether a raw order belongs in the warehouse: not a test or sample order, and its status is known."""
    return F.coalesce(~clean_lower("status").isin(*EXCLUDED_STATUSES), F.lit(False))


def clean_orders(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise status, region and currency, drop test, sample and null-status orders.

    ``keep`` names extra columns carried through unchanged after the cleaned ones.
    """
    return clean_order_columns(orders.where(is_real_order()), keep)


def clean_order_columns(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns of ``clean_orders``, for every order given."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        clean_lower("status").alias("status"),
        clean_text("region").alias("region"),
        clean_upper("currency").alias("currency"),
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        *keep,
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Cleaned current order headers; ``NOT IN`` also drops a null status."""
    return clean_orders(current_orders(raw_orders))


def clean_customers(customers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim and case-normalise the customer text fields (no age column); ``keep`` names extra columns to carry through."""
    return customers.select(
        "customer_id",
        clean_text("customer_name").alias("customer_name"),
        clean_lower("email").alias("email"),
        clean_upper("country").alias("country"),
        "signup_date",
        clean_lower("preferred_language").alias("preferred_language"),
        *keep,
    )


def stg_customers(raw_customers: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Cleaned customers, one per distinct raw row, with account age in days at ``as_of``."""
    distinct_raw = raw_customers.select(
        "customer_id", "customer_name", "email", "country", "signup_date", "preferred_language"
    ).distinct()
    return clean_customers(distinct_raw).withColumn(
        "account_age_days", days_between(F.col("signup_date"), as_of)
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Cleaned catalogue, one per distinct raw row, with euro price and price tier."""
    distinct_raw = raw_products.select(
        "product_id", "product_name", "category", "subcategory", "unit_price_cents"
    ).distinct()
    return distinct_raw.select(
        "product_id",
        clean_text("product_name").alias("product_name"),
        clean_text("category").alias("category"),
        clean_text("subcategory").alias("subcategory"),
        "unit_price_cents",
        cents_to_euros("unit_price_cents").alias("unit_price"),
        price_tier("unit_price_cents").alias("price_tier"),
    )


def price_order_items(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the euro unit price and the exact line total from the price paid; ``keep`` names extra columns to carry through."""
    return items.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price_cents",
        cents_to_euros("unit_price_cents").alias("unit_price"),
        line_total("quantity", "unit_price_cents").alias("line_total"),
        *keep,
    )


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Current order lines, nothing filtered."""
    return price_order_items(current_order_items(raw_order_items))
