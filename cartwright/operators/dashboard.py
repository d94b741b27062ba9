"""Dashboard figures over the one-row-per-order reporting table.

Every figure is an aggregate computed by Spark; only its small result
(a handful of regions, months or segments) ever leaves the cluster.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.schemas import MONEY_SUM

TOP_CATEGORIES = 10


def main_category(fct_order_items: DataFrame) -> DataFrame:
    """Per order, the product category with the largest line revenue.

    A null revenue ranks below any number; ties go to the smallest category
    text, a null category last. Lines are first summed per order and
    category, then one hash aggregate picks the winner, with no sort.
    """
    per_category = fct_order_items.groupBy("order_id", "product_category").agg(
        F.sum("line_total").alias("_revenue")
    )
    rank_key = F.struct(
        F.col("_revenue").isNull(),
        -F.col("_revenue"),
        F.col("product_category").isNull(),
        F.col("product_category"),
    )
    return per_category.groupBy("order_id").agg(F.min_by("product_category", rank_key).alias("category"))


def orders_enriched(fct_orders: DataFrame, fct_order_items: DataFrame, segments: DataFrame) -> DataFrame:
    """One reporting row per order: date, region, status, main category, customer, total, segment."""
    return (
        fct_orders.select("order_id", "order_date", "region", "status", "customer_id", "total_amount")
        .join(main_category(fct_order_items), "order_id", "left")
        .join(segments, "customer_id", "left")
        .select(
            "order_id",
            "order_date",
            "region",
            "status",
            "category",
            "customer_id",
            "total_amount",
            "customer_segment",
        )
    )


def filter_orders(
    enriched: DataFrame,
    start: date | None,
    end: date | None,
    regions: list[str] | tuple[str, ...],
) -> DataFrame:
    """Orders within an inclusive date range and a region list.

    An incomplete range drops the date condition; an empty region list
    selects nothing. Regions compare exactly.
    """
    if not regions:
        return enriched.where(F.lit(False))
    cond = F.col("region").isin(*regions)
    if start is not None and end is not None:
        cond = cond & F.col("order_date").between(F.lit(start), F.lit(end))
    return enriched.where(cond)


def kpis(orders: DataFrame) -> DataFrame:
    """Revenue, order count, average order value and distinct customers; zeros when empty."""
    figures = orders.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return figures.select(
        "total_revenue",
        "total_orders",
        F.coalesce(F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders")), F.lit(0.0)).alias(
            "avg_order_value"
        ),
        "unique_customers",
    )


def revenue_over_time(orders: DataFrame) -> DataFrame:
    """Revenue per calendar month ('YYYY-MM'), ascending; months without orders are absent."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
        .orderBy("month")
    )


def orders_by_region(orders: DataFrame) -> DataFrame:
    """Order count per region, largest first."""
    return (
        orders.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("orders").desc(), F.col("region").asc())
    )


def _share(orders: DataFrame, col: str) -> DataFrame:
    counts = orders.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    return counts.select(col, "count", (F.col("count") / total * 100).cast("double").alias("pct"))


def segment_breakdown(orders: DataFrame) -> DataFrame:
    """Order rows per customer segment with each segment's share in percent."""
    if "customer_segment" not in orders.columns:
        return orders.sparkSession.createDataFrame([], "customer_segment string, count bigint, pct double")
    return _share(orders, "customer_segment")


def status_distribution(orders: DataFrame) -> DataFrame:
    """Order rows per status with each status's share in percent."""
    return _share(orders, "status")


def filter_domain(orders: DataFrame) -> DataFrame:
    """Earliest and latest order date and the sorted distinct regions."""
    # Each partial aggregate holds at most the set of distinct regions.
    return orders.agg(
        F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"),
        F.array_sort(F.collect_set("region")).alias("regions"),
    )


def top_categories(orders: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The k categories with most revenue, shown in ascending revenue for a bar chart."""
    if "category" not in orders.columns:
        return orders.sparkSession.createDataFrame([], "category string, revenue decimal(28,2)")
    per_category = (
        orders.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))
    )
    top = per_category.orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc()).limit(k)
    return top.orderBy(F.col("revenue").asc_nulls_first(), F.col("category").desc())
