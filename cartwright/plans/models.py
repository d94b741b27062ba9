"""The warehouse model graph over one set of raw feeds.

``WarehouseModels`` composes staging, intermediate, fact, dimension and
report DataFrames lazily, in the dependency order of the star schema. Nothing
runs until a caller writes or collects a model, so Catalyst sees each job
whole: unused columns are pruned down to the Parquet scan and shared
subplans are planned once per job.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright import AS_OF
from cartwright.operators import dashboard, marts, reports, staging
from cartwright.workspace import stored_copy


class WarehouseModels:
    """All models derived from the four raw feeds."""

    def __init__(
        self,
        raw_orders: DataFrame,
        raw_order_items: DataFrame,
        raw_products: DataFrame | None = None,
        raw_customers: DataFrame | None = None,
        as_of: date = AS_OF,
        store_staging: bool = False,
    ):
        self.raw_orders = raw_orders
        self.raw_order_items = raw_order_items
        self.raw_products = raw_products
        self.raw_customers = raw_customers
        self.as_of = as_of
        self.store_staging = store_staging

    @classmethod
    def from_raw(cls, raw, as_of: date = AS_OF, store_staging: bool = False) -> "WarehouseModels":
        """Models over a ``RawTables`` handle.

        ``store_staging`` writes the staged lines, and the staged orders with
        their totals, once, as columnar tables in the shared folder: a job
        that reads them for several models then reduces each feed to its
        current rows and adds up the lines (full shuffles) once instead of
        once per model, each model reads only its own columns, and a lost
        executor never sends the job back to the raw feeds.
        """
        return cls(raw.raw_orders, raw.raw_order_items, raw.raw_products, raw.raw_customers, as_of, store_staging)

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        return stored_copy(df, name) if self.store_staging else df

    @cached_property
    def stg_orders(self) -> DataFrame:
        orders = staging.stg_orders(self.raw_orders)
        return self.orders_with_totals.select(*orders.columns) if self.store_staging else orders

    @cached_property
    def orders_with_totals(self) -> DataFrame:
        """The staged orders with their totals, null without lines."""
        return self._staged(marts.orders_with_totals(staging.stg_orders(self.raw_orders), self.order_totals), "stg_orders")

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._staged(staging.stg_order_items(self.raw_order_items), "stg_order_items")

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw_products)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw_customers, self.as_of)

    @cached_property
    def order_totals(self) -> DataFrame:
        return marts.order_totals(self.stg_order_items)

    @cached_property
    def order_items_enriched(self) -> DataFrame:
        return marts.order_items_enriched(self.stg_order_items, self.stg_orders, self.stg_products)

    @cached_property
    def customer_orders_summary(self) -> DataFrame:
        return marts.customer_history(self.orders_with_totals, self.as_of)

    @cached_property
    def product_activity(self) -> DataFrame:
        """Summed per product before the catalogue is looked up, so a best-seller's lines never meet in one task.

        A line counts once for each catalogue row of its product.
        """
        lines = self.stg_order_items.join(self.stg_orders.select("order_id", "order_date"), "order_id")
        listed = self.stg_products.groupBy("product_id").agg(F.count("*").alias("listed"))
        return marts.product_activity(lines).join(listed, "product_id").select(
            "product_id",
            (F.col("times_ordered") * F.col("listed")).alias("times_ordered"),
            (F.col("total_units_sold") * F.col("listed")).alias("total_units_sold"),
            "last_order_date",
        )

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.order_fact_columns(self.orders_with_totals)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return marts.fct_order_items(self.order_items_enriched)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers(self.stg_customers, self.customer_orders_summary)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products, self.product_activity)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return reports.daily_revenue(self.fct_order_items)

    @cached_property
    def monthly_region_revenue(self) -> DataFrame:
        return reports.monthly_region_revenue(self.fct_order_items)

    @cached_property
    def orders_enriched(self) -> DataFrame:
        """The dashboard's reporting table: one row per order with its main category and its customer's segment."""
        segments = marts.customer_segments(self.raw_customers, self.customer_orders_summary)
        return dashboard.orders_enriched(self.fct_orders, self.fct_order_items, segments)
