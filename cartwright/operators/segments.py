"""How customers move between recency segments from month to month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIVE_DAYS = 90
RETURNING_DAYS = 365


def _segment(last_order: Column, on: Column) -> Column:
    days = F.datediff(on, last_order)
    return F.when(last_order.isNull(), "new").when(days <= ACTIVE_DAYS, "active").when(days <= RETURNING_DAYS, "returning").otherwise("churned")


def segment_migration(stg_orders: DataFrame, raw_customers: DataFrame, first: date, last: date) -> DataFrame:
    """Customers per pair of segments on successive first days of months from ``first`` to ``last``.

    A customer's orders are reduced to the last one of each month before the
    customers are joined, so an account with very many orders is as small as any.
    """
    before_first = F.lit(first) - F.expr("interval 1 day")
    ordered = stg_orders.where(F.col("order_date") < F.lit(last)).where("customer_id is not null")
    months = ordered.groupBy("customer_id", F.greatest(F.trunc("order_date", "month"), F.trunc(before_first, "month")).alias("month")).agg(F.max("order_date").alias("last"))
    history = months.groupBy("customer_id").agg(F.collect_list("last").alias("dates"))
    customers = raw_customers.select("customer_id").where("customer_id is not null").distinct().join(history, "customer_id", "left")

    dates = F.coalesce("dates", F.array().cast("array<date>"))
    on_dates = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    segments = F.transform(on_dates, lambda on: F.struct(on.alias("on"), _segment(F.array_max(F.filter(dates, lambda d: d < on)), on).alias("segment")))
    moves = customers.select(segments.alias("s")).select(
        F.explode(F.zip_with(F.slice("s", 1, F.size("s") - 1), F.slice("s", 2, F.size("s")), lambda a, b: F.struct(
            b["on"].alias("report_date"), a["segment"].alias("from_segment"), b["segment"].alias("to_segment")
        ))).alias("m")
    )
    return moves.groupBy("m.report_date", "m.from_segment", "m.to_segment").agg(F.count("*").alias("customers"))
