"""Revenue reports: daily revenue, and the regional monthly analysis.

Reports aggregate the line fact. Several distinct counts in one aggregate make
Catalyst expand every input row once per distinct column, so the reports first
reduce lines to one row per order within each group and count from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions import round_ratio_pct

DAILY_KEYS = ["order_date", "region", "product_category", "order_year", "order_month"]
MONTHLY_KEYS = ["region", "order_year", "order_month"]
CUSTOMER_SHARES = 16
"""Parts into which the customers of a daily group are dealt."""


def daily_revenue(fct_order_items: DataFrame) -> DataFrame:
    """Per order date, region and category: orders, units, completed revenue, average, reach.

    The lines are dealt once, by group and share of customers: all lines of a
    customer in a group then lie together, so the distinct orders and
    customers of a share are counted in place and only one row per group and
    share moves again. The shares keep a very large group from landing in one task.
    """
    lines = fct_order_items.select(*DAILY_KEYS, "order_id", "customer_id", "quantity", "line_total", "is_revenue_recognized")
    share = F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_SHARES)).alias("_share")
    dealt = lines.select("*", share).repartition(*DAILY_KEYS, "_share")
    per_order = dealt.groupBy(*DAILY_KEYS, "_share", "customer_id", "order_id").agg(
        F.sum("quantity").alias("_units"),
        F.sum(F.when(F.col("is_revenue_recognized"), F.col("line_total")).otherwise(F.lit(0))).alias(
            "_recognized"
        ),
        F.sum("line_total").alias("_all"),
    )
    sums = [F.sum(c).alias(c) for c in ("_units", "_recognized", "_all")]
    per_customer = per_order.groupBy(*DAILY_KEYS, "_share", "customer_id").agg(F.count(F.lit(1)).alias("_orders"), *sums)
    groups = per_customer.groupBy(*DAILY_KEYS).agg(
        F.sum("_orders").alias("total_orders"),
        F.sum("_units").alias("total_items_sold"),
        *sums[1:],
        F.count("customer_id").alias("unique_customers"),
    )
    return groups.select(
        F.col("order_date").alias("report_date"),
        "region",
        "product_category",
        "order_year",
        "order_month",
        "total_orders",
        "total_items_sold",
        F.coalesce("_recognized", F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
        F.try_divide(F.col("_all").cast("double"), F.col("total_orders")).alias("avg_order_value"),
        "unique_customers",
    )


def daily_revenue_report(fct_order_items: DataFrame) -> DataFrame:
    """The daily report, newest dates first, then region and category."""
    return daily_revenue_report_order(daily_revenue(fct_order_items))


def daily_revenue_report_order(report: DataFrame) -> DataFrame:
    """Report order: date descending, then region and category ascending."""
    return report.orderBy(
        F.col("report_date").desc_nulls_last(),
        F.col("region").asc_nulls_last(),
        F.col("product_category").asc_nulls_last(),
    )


def monthly_region_revenue(fct_order_items: DataFrame) -> DataFrame:
    """Completed revenue per region and month, with order, unit and customer counts."""
    completed = fct_order_items.where(F.col("order_status") == "completed")
    per_order = completed.groupBy(*MONTHLY_KEYS, "order_id", "customer_id").agg(
        F.sum("line_total").alias("_revenue"),
        F.count("line_total").alias("_priced"),
        F.sum("quantity").alias("_units"),
    )
    return per_order.groupBy(*MONTHLY_KEYS).agg(
        F.sum("_revenue").cast("decimal(28,2)").alias("monthly_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_units").alias("total_items"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def mom_growth(monthly: DataFrame) -> DataFrame:
    """Add the region's previous observed month's revenue and the exact growth percentage.

    The window holds one row per region and month, so it stays small however
    large the line fact grows.
    """
    # An undated month is earlier or later than nothing: it gets its own partition.
    by_region = Window.partitionBy("region", F.col("order_year").isNull()).orderBy("order_year", "order_month")
    with_prev = monthly.withColumn("prev_month_revenue", F.lag("monthly_revenue").over(by_region))
    return with_prev.withColumn(
        "mom_growth_pct", round_ratio_pct(F.col("monthly_revenue"), F.col("prev_month_revenue"))
    )


def region_rank(monthly: DataFrame) -> DataFrame:
    """Dense rank of regions by revenue within each month; a null revenue ranks first."""
    by_month = Window.partitionBy("order_year", "order_month").orderBy(F.col("monthly_revenue").desc_nulls_first())
    return monthly.withColumn("region_revenue_rank", F.dense_rank().over(by_month))


def region_mom_growth(monthly: DataFrame) -> DataFrame:
    return mom_growth(monthly).select(
        *MONTHLY_KEYS, "monthly_revenue", "prev_month_revenue", "mom_growth_pct"
    )


def region_monthly_rank(monthly: DataFrame) -> DataFrame:
    return region_rank(monthly).select(*MONTHLY_KEYS, "monthly_revenue", "region_revenue_rank")


def revenue_by_region(monthly: DataFrame) -> DataFrame:
    """The regional analysis: revenue, growth and rank, newest months first."""
    report = region_rank(mom_growth(monthly))
    return report.select(
        "region",
        "order_year",
        "order_month",
        "monthly_revenue",
        "prev_month_revenue",
        "mom_growth_pct",
        "region_revenue_rank",
        "total_orders",
        "total_items",
        "unique_customers",
    ).orderBy(
        F.col("order_year").desc_nulls_last(),
        F.col("order_month").desc_nulls_last(),
        F.col("region_revenue_rank").asc(),
    )


def cohort_retention(fct_orders: DataFrame) -> DataFrame:
    """Monthly customer cohorts by first completed order, and how many return each later month.

    Completed orders are first reduced to one row per customer and month
    (map-side, so a customer with a huge share of orders costs one row per
    month); each customer's first month then labels their cohort.
    """
    months = (
        fct_orders.where(F.col("is_completed") & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", (F.col("order_year") * 12 + F.col("order_month") - 1).alias("month_index"))
        .groupBy("customer_id", "month_index")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    first = months.groupBy("customer_id").agg(F.min("month_index").alias("cohort_index"))
    active = (
        months.join(first, "customer_id")
        .groupBy("cohort_index", (F.col("month_index") - F.col("cohort_index")).alias("months_since_first"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_index")
    )
    cohort_month = F.format_string(
        "%04d-%02d", (F.col("cohort_index") / 12).cast("int"), (F.col("cohort_index") % 12 + 1).cast("int")
    )
    return active.select(
        cohort_month.alias("cohort_month"),
        F.col("months_since_first").cast("int").alias("months_since_first"),
        "active_customers",
        size.alias("cohort_customers"),
        (F.col("active_customers") * 100.0 / size).alias("retention_pct"),
    )
