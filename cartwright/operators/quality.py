"""Data-quality checks.

Row checks return the violating rows: an empty result is a pass. Each check
is one aggregate or anti-join, so a suite of checks over a table costs a few
scans rather than one per check.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright import AS_OF
from cartwright.functions import midnight_utc

ORDER_DATE_FLOOR = date(2020, 1, 1)
REVENUE_TOLERANCE = "0.01"
FRESHNESS_WARN_HOURS = 24
FRESHNESS_ERROR_HOURS = 48


def as_text(c: Column) -> Column:
    """A key value as text; integers in plain decimal."""
    return c.cast("string")


def duplicated_values(df: DataFrame, col: str) -> DataFrame:
    """(value, n) for every non-null value held by more than one row."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(as_text(F.col(col)).alias("value"), "n")
    )


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, failures): rows whose value is null, for every listed column, in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "failures")


def rejected_values(df: DataFrame, col: str, accepted: list[str]) -> DataFrame:
    """(value, n) for every distinct non-null value outside the accepted list, compared exactly."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*accepted))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(as_text(F.col(col)).alias("value"), "n")
    )


def orphan_keys(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """(key_value, n) for non-null child keys with no equal parent key.

    Children are counted per key before the anti-join, so the join shuffles
    one row per distinct key rather than every child row.
    """
    keys = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    parents = parent.select(F.col(field).alias("key_value"))
    return keys.join(parents, "key_value", "left_anti")


def rows_below(df: DataFrame, col: str, minimum) -> DataFrame:
    """Rows whose value is below an inclusive lower bound; null passes."""
    return df.where(F.col(col) < F.lit(minimum))


def future_dates(df: DataFrame, col: str, as_of: date = AS_OF) -> DataFrame:
    """Rows dated strictly after ``as_of``; null passes."""
    return df.where(F.col(col) > F.lit(as_of))


def amount_range_violations(fct_orders: DataFrame) -> DataFrame:
    """Order fact rows whose total amount is negative."""
    return rows_below(fct_orders, "total_amount", 0).select("order_id", "total_amount")


def no_future_dates(fct_orders: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Orders dated after the run date, with the offending date."""
    return future_dates(fct_orders, "order_date", as_of).select(
        "order_id", F.col("order_date").alias("invalid_date")
    )


def order_dates_valid(fct_orders: DataFrame, as_of: date = AS_OF, floor: date = ORDER_DATE_FLOOR) -> DataFrame:
    """Orders dated after ``as_of`` or before ``floor``; both bounds are valid."""
    d = F.col("order_date")
    return fct_orders.where((d > F.lit(as_of)) | (d < F.lit(floor))).select("order_id", "order_date")


def positive_quantities(fct_order_items: DataFrame) -> DataFrame:
    """Line fact rows whose quantity is zero or negative."""
    return fct_order_items.where(F.col("quantity") <= 0).select(
        "order_item_id", "order_id", "product_id", "quantity"
    )


def revenue_consistency(
    fct_orders: DataFrame, fct_order_items: DataFrame, tolerance: str = REVENUE_TOLERANCE
) -> DataFrame:
    """Orders whose reported total differs from the sum of their line facts by more than ``tolerance``.

    Only orders with at least one line fact row are compared; a null
    computed total is never reported.
    """
    computed = fct_order_items.groupBy("order_id").agg(F.sum("line_total").alias("computed_total"))
    joined = fct_orders.select("order_id", F.col("total_amount").alias("reported_total")).join(
        computed, "order_id"
    )
    diff = F.abs(F.col("reported_total") - F.col("computed_total"))
    return joined.where(diff > F.lit(tolerance).cast("decimal(3,2)")).select(
        "order_id", "reported_total", "computed_total", diff.alias("difference")
    )


def source_freshness(
    df: DataFrame,
    col: str = "order_date",
    as_of: datetime | date = AS_OF,
    warn_after_hours: int = FRESHNESS_WARN_HOURS,
    error_after_hours: int = FRESHNESS_ERROR_HOURS,
) -> DataFrame:
    """Age in hours of the newest date against warn and error limits; one row."""
    if not isinstance(as_of, datetime):
        as_of = datetime(as_of.year, as_of.month, as_of.day, tzinfo=timezone.utc)
    as_of_seconds = int(as_of.timestamp())
    newest = df.agg(F.max(col).alias("_newest")).select(midnight_utc("_newest").alias("newest"))
    age = (F.lit(as_of_seconds) - F.unix_seconds("newest")) / F.lit(3600.0)
    return newest.select(
        "newest",
        age.alias("age_hours"),
    ).withColumn(
        "status",
        F.when(F.col("age_hours").isNull() | (F.col("age_hours") > error_after_hours), F.lit("error"))
        .when(F.col("age_hours") > warn_after_hours, F.lit("warn"))
        .otherwise(F.lit("pass")),
    )


def orphan_row_count(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """One row, ``orphaned``: child rows whose key equals no parent key; a null key is an orphan."""
    per_key = child.groupBy(F.col(col).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_key.join(parent.select(F.col(field).alias("_key")), "_key", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphaned"))


def null_rates(df: DataFrame) -> DataFrame:
    """(column_name, null_rate_pct) for columns with any null, descending, rounded to 2 places."""
    cols = df.columns
    rates = df.agg(
        *[(F.count_if(F.col(c).isNull()) * 100.0 / F.count(F.lit(1))).cast("double").alias(c) for c in cols]
    )
    long = rates.unpivot([], cols, "column_name", "_rate")
    return long.where(F.col("_rate") > 0).select(
        "column_name", F.round("_rate", 2).alias("null_rate_pct")
    )
