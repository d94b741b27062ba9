"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPANIONS = 10
"""Companions listed for each product."""


def bought_together(fct_order_items: DataFrame, most: int = COMPANIONS) -> DataFrame:
    """The ``most`` products that share the most orders with each product, ties by smaller id.

    ``confidence`` is the share of the product's orders that hold the
    companion too, ``lift`` how much larger that is than the companion's share
    of all orders. Pairs are formed inside each order's own set of products
    and counted before anything is shuffled by product.
    """
    baskets = fct_order_items.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    single = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("orders"))

    products = F.col("products")
    later = F.transform(products, lambda a, i: F.transform(F.slice(products, i + 2, F.size(products)), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = baskets.where(F.size("products") > 1).select(F.explode(F.flatten(later)).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count("*").alias("orders_together"))
    both_ways = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "orders_together")
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id"))
    ranked = both_ways.select(F.col("p.a").alias("product_id"), F.col("p.b").alias("companion_id"), "orders_together")
    top = ranked.withColumn("companion_rank", rank).where(F.col("companion_rank") <= most)

    companion = single.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("companion_orders"))
    total = baskets.agg(F.count("*").alias("all_orders"))
    return top.join(single, "product_id").join(companion, "companion_id").join(F.broadcast(total)).select(
        "product_id",
        "companion_id",
        "companion_rank",
        "orders_together",
        (F.col("orders_together") / F.col("orders")).alias("confidence"),
        (F.col("orders_together") * F.col("all_orders").cast("double") / (F.col("orders") * F.col("companion_orders").cast("double"))).alias("lift"),
    )
