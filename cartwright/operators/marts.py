"""Intermediate tables, facts and dimensions of the star schema.

Aggregations run before joins (order totals, customer summaries, product
activity), so no join fans lines out over orders. Joins are plain equi-joins:
adaptive execution broadcasts a side only when its measured size is under
the broadcast threshold, and splits skewed keys (the best-selling product,
the guest customer account) otherwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright import AS_OF
from cartwright.functions import cents_to_euros, customer_segment, days_between, lifetime_value_tier, line_total
from cartwright.schemas import MONEY

FAILED_STATUSES = ("cancelled", "refunded")
COMPLETED = "completed"
NO_HISTORY_DAYS = 9999
"""Recency given to customers without orders."""

FCT_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "order_year",
    "order_month",
    "region",
    "status",
    "currency",
    "total_amount",
    "item_count",
    "line_item_count",
    "is_completed",
]


def order_totals(stg_order_items: DataFrame) -> DataFrame:
    """Per order: revenue, units and line count of its current lines, whatever the product."""
    return (
        stg_order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("line_total").cast(MONEY).alias("total_amount"),
            F.sum("quantity").alias("item_count"),
            F.count(F.lit(1)).alias("line_item_count"),
        )
    )


def order_items_enriched(stg_order_items: DataFrame, stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Lines joined to their cleaned order and catalogue row; orphans drop out.

    A line's euro amounts follow from its price and quantity, so they are
    worked out after the joins instead of moving with every line.
    """
    orders = stg_orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_year",
        "order_month",
        F.col("status").alias("order_status"),
        "region",
        "currency",
    )
    products = stg_products.select(
        "product_id",
        "product_name",
        F.col("category").alias("product_category"),
        F.col("subcategory").alias("product_subcategory"),
        F.col("price_tier").alias("product_price_tier"),
        F.col("unit_price").alias("current_catalog_price"),
    )
    lines = stg_order_items.drop("unit_price", "line_total")
    joined = lines.join(orders, "order_id").join(products, "product_id")
    return joined.select(
        "order_item_id",
        "order_id",
        "quantity",
        "unit_price_cents",
        cents_to_euros("unit_price_cents").alias("unit_price"),
        line_total("quantity", "unit_price_cents").alias("line_total"),
        "customer_id",
        "order_date",
        "order_year",
        "order_month",
        "order_status",
        "region",
        "currency",
        "product_id",
        "product_name",
        "product_category",
        "product_subcategory",
        "product_price_tier",
        "current_catalog_price",
    )


def fct_orders(stg_orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Every cleaned order with its totals (0 without lines) and a completion flag."""
    return order_fact_columns(orders_with_totals(stg_orders, totals))


def orders_with_totals(stg_orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Every cleaned order with its totals, null without lines."""
    return stg_orders.join(totals, "order_id", "left")


def order_fact_columns(joined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact columns of cleaned orders left-joined to their totals; ``keep`` adds extra columns."""
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_year",
        "order_month",
        "region",
        "status",
        "currency",
        F.coalesce("total_amount", F.lit(0).cast(MONEY)).alias("total_amount"),
        F.coalesce("item_count", F.lit(0).cast("long")).alias("item_count"),
        F.coalesce("line_item_count", F.lit(0).cast("long")).alias("line_item_count"),
        F.col("status").eqNullSafe(COMPLETED).alias("is_completed"),
        *keep,
    )


def fct_order_items(enriched: DataFrame) -> DataFrame:
    """Enriched lines without the catalogue price, flagged when revenue is recognised."""
    return enriched.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "product_name",
        "product_category",
        "product_subcategory",
        "product_price_tier",
        "quantity",
        "unit_price_cents",
        "unit_price",
        "line_total",
        "order_date",
        "order_year",
        "order_month",
        "order_status",
        "region",
        "currency",
        F.col("order_status").eqNullSafe(COMPLETED).alias("is_revenue_recognized"),
    )


def customer_orders_summary(stg_orders: DataFrame, totals: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Per customer: order counts, revenue over all statuses, mean order value, dates, recency."""
    return customer_history(orders_with_totals(stg_orders, totals), as_of)


def customer_history(orders: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """``customer_orders_summary`` of orders that already carry their totals.

    Orders are unique after staging, so plain conditional counts give the
    distinct order counts without an Expand of the input.
    """
    summary = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
        F.try_divide(F.sum("total_amount").cast("double"), F.count("total_amount")).alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.when(F.col("status") == COMPLETED, F.col("order_id"))).alias("completed_orders"),
        F.count(F.when(F.col("status").isin(*FAILED_STATUSES), F.col("order_id"))).alias("failed_orders"),
    )
    return summary.select(
        "customer_id",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "first_order_date",
        "last_order_date",
        days_between(F.col("last_order_date"), as_of).alias("days_since_last_order"),
        "completed_orders",
        "failed_orders",
    )


def product_activity(dated_lines: DataFrame) -> DataFrame:
    """Per product sold in any cleaned order: line count, units sold, last order date. Lines carry their order's date."""
    return dated_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("times_ordered"),
        F.sum("quantity").alias("total_units_sold"),
        F.max("order_date").alias("last_order_date"),
    )


def dim_customers(stg_customers: DataFrame, summary: DataFrame) -> DataFrame:
    """Cleaned customers with order history defaults, recency segment and value tier."""
    matched = summary.withColumn("_has_orders", F.lit(True))
    joined = stg_customers.join(matched, "customer_id", "left")
    has_orders = F.coalesce(F.col("_has_orders"), F.lit(False))
    return joined.select(
        "customer_id",
        "customer_name",
        "email",
        "country",
        "signup_date",
        "preferred_language",
        "account_age_days",
        F.coalesce("total_orders", F.lit(0).cast("long")).alias("total_orders"),
        F.coalesce("total_revenue", F.lit(0).cast("decimal(28,2)")).alias("total_revenue"),
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.coalesce("days_since_last_order", F.lit(NO_HISTORY_DAYS)).alias("days_since_last_order"),
        F.coalesce("completed_orders", F.lit(0).cast("long")).alias("completed_orders"),
        F.coalesce("failed_orders", F.lit(0).cast("long")).alias("failed_orders"),
        customer_segment(has_orders, F.col("days_since_last_order")).alias("customer_segment"),
        lifetime_value_tier(F.col("total_revenue")).alias("lifetime_value_tier"),
    )


def customer_segments(customer_ids: DataFrame, summary: DataFrame) -> DataFrame:
    """The recency segment of each distinct customer id of the master."""
    matched = summary.select("customer_id", "days_since_last_order").withColumn("_has_orders", F.lit(True))
    ids = customer_ids.select("customer_id").distinct()
    joined = ids.join(matched, "customer_id", "left")
    has_orders = F.coalesce(F.col("_has_orders"), F.lit(False))
    return joined.select(
        "customer_id", customer_segment(has_orders, F.col("days_since_last_order")).alias("customer_segment")
    )


def dim_products(stg_products: DataFrame, activity: DataFrame) -> DataFrame:
    """Cleaned catalogue rows with sales activity and an active flag."""
    matched = activity.withColumn("_sold", F.lit(True))
    joined = stg_products.join(matched, "product_id", "left")
    return joined.select(
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "price_tier",
        "unit_price_cents",
        "unit_price",
        F.coalesce("times_ordered", F.lit(0).cast("long")).alias("times_ordered"),
        F.coalesce("total_units_sold", F.lit(0).cast("long")).alias("total_units_sold"),
        "last_order_date",
        F.coalesce(F.col("_sold"), F.lit(False)).alias("is_active"),
    )
