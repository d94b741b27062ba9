"""The full model run and the declared test suite.

``build_warehouse`` writes the intermediate, fact, dimension and report
tables in dependency order, each built from the written copies of the tables
before it, so no model is computed twice and every later step starts from a
committed table. ``run_test_suite`` evaluates the declared checks over those
tables: all row-level checks of a table share one aggregate and all its lists
of accepted values one grouping of the rejected values, uniqueness is a grouped
count per column and relationships are anti-joins of per-key counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright import AS_OF
from cartwright.operators import marts, quality, reports
from cartwright.plans.models import WarehouseModels
from cartwright.sources.store import write_table

FACT_PARTITIONS = ["order_year", "order_month"]
"""The facts are stored by order month, so date-bounded reads prune folders."""

BUILD_ORDER = [
    "int_order_items_enriched",
    "int_customer_orders",
    "fct_orders",
    "fct_order_items",
    "dim_customers",
    "dim_products",
    "rpt_daily_revenue",
]


def build_warehouse(m: WarehouseModels, root: str) -> dict[str, DataFrame]:
    """Write every built table below ``root``; return scans of the written tables."""
    out: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        out[name] = write_table(df, f"{root.rstrip('/')}/{name}", partition_by)
        return out[name]

    enriched = put("int_order_items_enriched", m.order_items_enriched)
    summary = put("int_customer_orders", m.customer_orders_summary)
    put("fct_orders", m.fct_orders, FACT_PARTITIONS)
    line_fact = put("fct_order_items", marts.fct_order_items(enriched), FACT_PARTITIONS)
    put("dim_customers", marts.dim_customers(m.stg_customers, summary))
    put("dim_products", marts.dim_products(m.stg_products, marts.product_activity(enriched)))
    # The report holds one row per day, region and category: small enough that month folders would only add files.
    put("rpt_daily_revenue", reports.daily_revenue(line_fact))
    return out


def build_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, columns) of each written table, in build order."""
    frames = [
        tables[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(tables[name].columns)).alias("columns")
        )
        for name in BUILD_ORDER
        if name in tables
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


# Declared suite ------------------------------------------------------------------------

STATUSES = ["completed", "pending", "cancelled", "refunded"]
COUNTRIES = ["ES", "FR", "DE", "PT", "IT"]
LANGUAGES = ["es", "en", "fr"]
CATEGORIES = ["Electronics", "Clothing", "Home", "Sports", "Books"]
PRICE_TIERS = ["budget", "standard", "premium"]
SEGMENTS = ["new", "active", "returning", "churned"]
VALUE_TIERS = ["no_orders", "bronze", "silver", "gold", "platinum"]
MONTHS = list(range(1, 13))

U, NN = "unique", "not_null"


def accepted(values: list) -> tuple:
    return ("accepted_values", values)


def refers_to(table: str, column: str) -> tuple:
    return ("relationships", table, column)


def at_least(minimum) -> tuple:
    return ("between", minimum)


FUTURE = "no_future_dates"

# The declared column checks, table by table, in declaration order.
DECLARED_CHECKS: dict[str, list[tuple[str, list]]] = {
    "raw_orders": [
        ("order_id", [U, NN]),
        ("customer_id", [NN]),
        ("order_date", [NN]),
        ("status", [NN, accepted(STATUSES)]),
        ("region", [NN]),
        ("currency", [NN]),
    ],
    "raw_customers": [
        ("customer_id", [U, NN]),
        ("customer_name", [NN]),
        ("email", [NN, U]),
        ("country", [NN, accepted(COUNTRIES)]),
        ("signup_date", [NN]),
        ("preferred_language", [NN, accepted(LANGUAGES)]),
    ],
    "raw_products": [
        ("product_id", [U, NN]),
        ("product_name", [NN]),
        ("category", [NN, accepted(CATEGORIES)]),
        ("subcategory", [NN]),
        ("unit_price_cents", [NN]),
    ],
    "raw_order_items": [
        ("order_item_id", [U, NN]),
        ("order_id", [NN]),
        ("product_id", [NN]),
        ("quantity", [NN]),
        ("unit_price_cents", [NN]),
    ],
    "int_order_items_enriched": [
        ("order_item_id", [U, NN]),
        ("order_id", [NN]),
        ("customer_id", [NN]),
        ("product_id", [NN]),
        ("line_total", [NN]),
    ],
    "int_customer_orders": [
        ("customer_id", [U, NN]),
        ("total_orders", [NN]),
        ("total_revenue", [NN]),
    ],
    "fct_orders": [
        ("order_id", [U, NN]),
        ("customer_id", [NN, refers_to("dim_customers", "customer_id")]),
        ("order_date", [NN, FUTURE]),
        ("order_year", [NN]),
        ("order_month", [NN, accepted(MONTHS)]),
        ("region", [NN]),
        ("status", [NN, accepted(STATUSES)]),
        ("currency", [NN]),
        ("total_amount", [NN, at_least(0)]),
        ("item_count", [NN]),
        ("line_item_count", [NN]),
        ("is_completed", [NN]),
    ],
    "fct_order_items": [
        ("order_item_id", [U, NN]),
        ("order_id", [NN, refers_to("fct_orders", "order_id")]),
        ("customer_id", [NN, refers_to("dim_customers", "customer_id")]),
        ("product_id", [NN, refers_to("dim_products", "product_id")]),
        ("product_name", [NN]),
        ("product_category", [NN, accepted(CATEGORIES)]),
        ("product_subcategory", [NN]),
        ("product_price_tier", [NN, accepted(PRICE_TIERS)]),
        ("quantity", [NN]),
        ("unit_price_cents", [NN]),
        ("unit_price", [NN]),
        ("line_total", [NN]),
        ("order_date", [NN]),
        ("order_year", [NN]),
        ("order_month", [NN]),
        ("order_status", [NN]),
        ("region", [NN]),
        ("is_revenue_recognized", [NN]),
    ],
    "dim_customers": [
        ("customer_id", [U, NN]),
        ("customer_name", [NN]),
        ("email", [U, NN]),
        ("country", [NN, accepted(COUNTRIES)]),
        ("signup_date", [NN]),
        ("preferred_language", [NN]),
        ("account_age_days", [NN]),
        ("total_orders", [NN]),
        ("total_revenue", [NN]),
        ("customer_segment", [NN, accepted(SEGMENTS)]),
        ("lifetime_value_tier", [NN, accepted(VALUE_TIERS)]),
    ],
    "dim_products": [
        ("product_id", [U, NN]),
        ("product_name", [NN]),
        ("category", [NN, accepted(CATEGORIES)]),
        ("subcategory", [NN]),
        ("price_tier", [NN, accepted(PRICE_TIERS)]),
        ("unit_price_cents", [NN]),
        ("unit_price", [NN]),
        ("times_ordered", [NN]),
        ("total_units_sold", [NN]),
        ("is_active", [NN]),
    ],
    "rpt_daily_revenue": [
        ("report_date", [NN]),
        ("region", [NN]),
        ("product_category", [NN]),
        ("order_year", [NN]),
        ("order_month", [NN]),
        ("total_orders", [NN]),
        ("total_items_sold", [NN]),
        ("total_revenue", [NN]),
        ("avg_order_value", [NN]),
        ("unique_customers", [NN]),
    ],
}

SINGULAR_CHECKS = ["assert_order_dates_valid", "assert_positive_quantities", "assert_revenue_consistency"]


@dataclass
class Check:
    unique_id: str
    table: str
    column: str | None
    kind: str
    args: tuple = field(default_factory=tuple)


def declared_suite() -> list[Check]:
    """Every declared check: column checks in declaration order, then the singular checks."""
    checks = []
    for table, columns in DECLARED_CHECKS.items():
        for column, tests in columns:
            for test in tests:
                kind, args = (test, ()) if isinstance(test, str) else (test[0], tuple(test[1:]))
                suffix = f"_{args[0]}" if kind == "relationships" else ""
                checks.append(Check(f"{kind}_{table}_{column}{suffix}", table, column, kind, args))
    checks += [Check(name, "", None, name) for name in SINGULAR_CHECKS]
    return checks


def _row_violation(check: Check, as_of: date) -> Column | None:
    c = F.col(check.column) if check.column else None
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "between":
        return c < F.lit(check.args[0])
    if check.kind == FUTURE:
        return c > F.lit(as_of)
    return None


def _rejected_value_counts(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Per accepted-values check, how many different values it rejects.

    One pass keeps the rejected values alone, mostly few, and groups them for
    all checks together. A check that rejects nothing counts 0.
    """
    rejected = [
        F.when(~F.col(ch.column).isin(*ch.args[0]), F.struct(F.lit(ch.unique_id).alias("unique_id"), F.col(ch.column).cast("string").alias("value")))
        for ch in checks
    ]
    found = df.select(F.explode(F.filter(F.array(*rejected), lambda r: r.isNotNull())).alias("r")).select("r.*").distinct()
    declared = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(ch.unique_id) for ch in checks])).alias("unique_id"))
    every = found.unionByName(declared.withColumn("value", F.lit(None).cast("string")))
    return every.groupBy("unique_id").agg(F.count("value").alias("failures"))


def _failure_counts(name: str, df: DataFrame, checks: list[Check], as_of: date) -> list[DataFrame]:
    frames = []
    row_level = [(ch, _row_violation(ch, as_of)) for ch in checks]
    aggs = [F.count_if(v).alias(ch.unique_id) for ch, v in row_level if v is not None]
    if aggs:
        counted = df.agg(*aggs)
        frames.append(counted.unpivot([], counted.columns, "unique_id", "failures"))
    accepted_values = [ch for ch in checks if ch.kind == "accepted_values"]
    if accepted_values:
        frames.append(_rejected_value_counts(df, accepted_values))
    for ch in checks:
        if ch.kind == "unique":
            dup = quality.duplicated_values(df, ch.column)
            frames.append(dup.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(ch.unique_id).alias("unique_id"), "failures"))
    return frames


def run_test_suite(tables: dict[str, DataFrame], as_of: date = AS_OF) -> DataFrame:
    """(unique_id, status, failures, message) for every declared check; severity is error."""
    suite = declared_suite()
    frames: list[DataFrame] = []
    for name in DECLARED_CHECKS:
        checks = [ch for ch in suite if ch.table == name]
        frames += _failure_counts(name, tables[name], checks, as_of)
        for ch in checks:
            if ch.kind == "relationships":
                parent_table, parent_col = ch.args
                orphans = quality.orphan_keys(tables[name], ch.column, tables[parent_table], parent_col)
                frames.append(
                    orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures")).select(
                        F.lit(ch.unique_id).alias("unique_id"), "failures"
                    )
                )
    singular = {
        "assert_order_dates_valid": quality.order_dates_valid(tables["fct_orders"], as_of),
        "assert_positive_quantities": quality.positive_quantities(tables["fct_order_items"]),
        "assert_revenue_consistency": quality.revenue_consistency(tables["fct_orders"], tables["fct_order_items"]),
    }
    for uid, violations in singular.items():
        frames.append(violations.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(uid).alias("unique_id"), "failures"))
    counts = reduce(lambda a, b: a.unionByName(b), [f.select("unique_id", F.col("failures").cast("long")) for f in frames])
    return counts.select(
        "unique_id",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
        "failures",
        F.when(
            F.col("failures") > 0,
            F.format_string("Got %d results, configured to fail if != 0", F.col("failures")),
        ).alias("message"),
    )


def as_check_run(results: DataFrame, invocation_id: str, generated_at) -> DataFrame:
    """A stored test-run row: the results as one array (the suite's size, not the data's)."""
    ordered = results.select(
        F.struct("unique_id", "status", "failures", "message", F.lit(None).cast("double").alias("execution_time")).alias("r")
    )
    return ordered.agg(F.array_sort(F.collect_list("r")).alias("results")).select(
        F.lit(invocation_id).alias("invocation_id"),
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
        "results",
    )
