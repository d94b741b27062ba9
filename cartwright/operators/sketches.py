"""Approximate reach, percentiles and heavy hitters for large dashboards.

Distinct counts use HyperLogLog++ and percentiles a quantile sketch; both are
declarative aggregates whose partial buffers merge map-side, so one hot
region or day never funnels its raw rows into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REACH_RELATIVE_SD = 0.015
"""HyperLogLog++ target error; 8 192 registers (about 6 KB) per group."""

PERCENTILES = (0.5, 0.9, 0.99)
PERCENTILE_ACCURACY = 10_000
"""Rank error of the quantile sketch is at most n / accuracy."""

HEAVY_HITTER_SHARE = 0.01


def approx_daily_unique_customers(fct_order_items: DataFrame, rsd: float = REACH_RELATIVE_SD) -> DataFrame:
    """Estimated distinct customers per order date and region."""
    return fct_order_items.groupBy("order_date", "region").agg(
        F.approx_count_distinct("customer_id", rsd).alias("est_customers")
    )


def approx_order_value_percentiles(
    fct_orders: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order totals per region."""
    completed = fct_orders.where(F.col("is_completed"))
    sketch = completed.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("total_amount").cast("double"), list(PERCENTILES), accuracy).alias("_p"),
    )
    return sketch.select(
        "region",
        "n",
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"),
    )


def top_products_by_units(fct_order_items: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all units sold, with their unit counts.

    Partial aggregation already reduces each partition to one row per
    product, so exact per-product totals cost no more than a sketch; the
    total is a scalar subquery over the same reduced rows.
    """
    sold = fct_order_items.where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    per_product = sold.groupBy("product_id").agg(F.sum("quantity").alias("est_units"))
    total = per_product.select(F.sum("est_units")).scalar()
    return per_product.where(F.col("est_units") >= total * F.lit(share))
