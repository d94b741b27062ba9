"""What late and re-delivered order lines change on days that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions import utc_date
from cartwright.operators import staging

REPORTED_AFTER_DAYS = 1
"""Dates more than this many days before a load day are reported already."""


def late_line_impact(raw_order_items: DataFrame, stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Per UTC load day: the revenue added to reported dates, how many dates changed, and the age of the oldest.

    A line counts with its last delivery of a day. Its revenue moves from where
    the delivery before put it to where the new one does, so repeats change
    nothing and a corrected line counts with its difference. Revenue is that
    of completed orders with a known product.
    """
    loaded = raw_order_items.withColumn("load_date", utc_date("ingested_at"))
    days = loaded.select("load_date").distinct()
    columns = [c for c in raw_order_items.columns if c != "order_item_id"]
    latest = loaded.groupBy("order_item_id", "load_date").agg(*[F.max_by(c, "ingested_at").alias(c) for c in columns])
    priced = staging.price_order_items(latest, keep=("load_date",))

    dated = stg_orders.where("status = 'completed' and order_date is not null").select("order_id", "order_date")
    listed = stg_products.groupBy("product_id").agg(F.count("*").alias("listed"))
    placed = priced.join(dated, "order_id", "left").join(listed, "product_id", "left")
    revenue = F.when(F.col("order_date").isNotNull(), F.coalesce(F.col("line_total") * F.col("listed"), F.lit(0)))
    placed = placed.select("order_item_id", "load_date", "order_date", F.coalesce(revenue, F.lit(0)).cast("decimal(28,2)").alias("revenue"))

    line = Window.partitionBy("order_item_id").orderBy("load_date")
    moved = placed.withColumns({"old_date": F.lag("order_date").over(line), "old_revenue": F.lag("revenue").over(line)})
    steps = F.array(F.struct(F.col("order_date").alias("on"), F.col("revenue").alias("change")), F.struct(F.col("old_date").alias("on"), (-F.col("old_revenue")).alias("change")))
    changes = moved.select("load_date", F.explode(steps).alias("step")).select("load_date", "step.*")
    age = F.datediff("load_date", "on")
    reported = changes.where(age > REPORTED_AFTER_DAYS).groupBy("load_date", "on").agg(F.sum("change").alias("change")).where("change <> 0")
    per_day = reported.groupBy("load_date").agg(F.sum("change").alias("added"), F.count("*").alias("dates"), F.max(age).alias("max_age_days"))
    return days.join(per_day, "load_date", "left").select(
        "load_date",
        F.coalesce("added", F.lit(0)).cast("decimal(28,2)").alias("added_revenue"),
        F.coalesce("dates", F.lit(0)).cast("long").alias("restated_days"),
        "max_age_days",
    )
