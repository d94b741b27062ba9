"""Releasing a warehouse build: comparing it with the one before, and holding back orders that fail checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.operators import quality
from cartwright.plans.models import WarehouseModels
from cartwright.sources.store import write_table

COMPARED = {
    "fct_orders": ("fct_orders", ["order_id"]),
    "customer_orders_summary": ("customer_orders_summary", ["customer_id"]),
    "product_activity": ("product_activity", ["product_id"]),
    "daily_revenue_report": ("daily_revenue", ["report_date", "region", "product_category"]),
}
"""Compared tables: the model that builds each, and its key."""

CLOSE = 1e-9
"""Doubles count as equal up to this share of the larger one."""

ACCEPTED_STATUSES = ("completed", "pending", "cancelled", "refunded")


def _differs(kind: str, new: Column, old: Column) -> Column:
    if kind != "double":
        return ~new.eqNullSafe(old)
    close = F.abs(new - old) <= CLOSE * F.greatest(F.abs(new), F.abs(old))
    return ~F.coalesce(close, new.isNull() & old.isNull())


def table_diff(name: str, new: DataFrame, old: DataFrame, key: list[str]) -> DataFrame:
    """Rows added, removed and changed, one row per column outside ``key``. Null keys match each other."""
    columns = [c for c in new.columns if c not in key]
    a = new.select(F.struct(*key).alias("new_key"), *[F.col(c).alias(f"new_{i}") for i, c in enumerate(columns)])
    b = old.select(F.struct(*key).alias("old_key"), *[F.col(c).alias(f"old_{i}") for i, c in enumerate(columns)])
    same = [F.col(f"new_key.{k}").eqNullSafe(F.col(f"old_key.{k}")) for k in key]
    added, removed = F.col("old_key").isNull(), F.col("new_key").isNull()
    changed = [F.count_if(~added & ~removed & _differs(new.schema[c].dataType.simpleString(), F.col(f"new_{i}"), F.col(f"old_{i}"))) for i, c in enumerate(columns)]
    counts = a.join(b, same, "full").agg(F.count_if(added).alias("added_rows"), F.count_if(removed).alias("removed_rows"), F.array(*changed).alias("changed"))
    per_column = F.posexplode(F.array(*map(F.lit, columns))).alias("i", "column_name")
    return counts.select("*", per_column).select(F.lit(name).alias("table_name"), "column_name", "added_rows", "removed_rows", F.col("changed")[F.col("i")].alias("changed_rows"))


def build_diff(new: WarehouseModels, old: WarehouseModels) -> DataFrame:
    """The difference of two builds in every compared table."""
    diffs = [table_diff(name, getattr(new, model), getattr(old, model), key) for name, (model, key) in COMPARED.items()]
    return reduce(DataFrame.union, diffs)


def order_failures(fct_orders: DataFrame, fct_order_items: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """(``order_id, failed_checks``) of orders that violate a check, its names sorted."""
    known = raw_customers.select(F.col("customer_id").alias("known")).distinct()
    orders = fct_orders.join(known, F.col("customer_id") == F.col("known"), "left")
    rules = {
        **{f"not_null_{c}": F.col(c).isNull() for c in ("customer_id", "order_date", "region", "currency")},
        "relationships_customer_id": F.col("customer_id").isNotNull() & F.col("known").isNull(),
        "accepted_values_status": ~F.col("status").isin(*ACCEPTED_STATUSES),
    }
    own = orders.select("order_id", F.explode(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])).alias("check"))
    reported = {
        "amount_range": quality.amount_range_violations(fct_orders),
        "order_dates_valid": quality.order_dates_valid(fct_orders),
        "positive_quantities": quality.positive_quantities(fct_order_items),
        "revenue_consistency": quality.revenue_consistency(fct_orders, fct_order_items),
    }
    found = [own.where(F.col("check").isNotNull()), *(rows.select("order_id", F.lit(name).alias("check")) for name, rows in reported.items())]
    return reduce(DataFrame.union, found).groupBy("order_id").agg(F.array_sort(F.collect_set("check")).alias("failed_checks"))


def publish_checked(orders: DataFrame, items: DataFrame, raw_customers: DataFrame, root: str) -> DataFrame:
    """Publish orders without failures and their lines below ``root``; store the others with their reasons and return those."""
    failures = write_table(order_failures(orders, items, raw_customers), f"{root}/failures")
    for name, rows in (("fct_orders", orders), ("fct_order_items", items)):
        write_table(rows.join(failures, "order_id", "left_anti").select(*rows.columns), f"{root}/published/{name}")
        write_table(rows.join(failures, "order_id").select(*rows.columns, "failed_checks"), f"{root}/quarantine/{name}")
    return failures
