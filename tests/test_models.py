"""Cleaning, tiers, segments and model rules on small made-up rows."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from cartwright import schemas
from cartwright.functions import customer_segment, lifetime_value_tier, price_tier
from cartwright.operators import marts, reports, staging

T0 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _raw_orders(spark, rows):
    # Made-up raw order headers.
    return spark.createDataFrame(
        rows,
        "order_id long, customer_id long, order_date date, status string, region string, currency string, ingested_at timestamp",
    )


def test_status_cleaning_and_exclusions(spark):
    rows = [
        (1, 1, date(2025, 1, 1), " Completed ", " Norte ", " eur", T0),
        (2, 1, date(2025, 1, 1), " TEST", "N", "EUR", T0),
        (3, 1, date(2025, 1, 1), "sample", "N", "EUR", T0),
        (4, 1, date(2025, 1, 1), None, "N", "EUR", T0),
        (5, None, None, "completed\t", " Sur", None, T0),
    ]
    got = {r.order_id: r for r in staging.stg_orders(_raw_orders(spark, rows)).collect()}
    assert set(got) == {1, 5}
    assert (got[1].status, got[1].region, got[1].currency, got[1].order_year, got[1].order_month) == ("completed", "Norte", "EUR", 2025, 1)
    assert (got[5].status, got[5].region, got[5].order_year) == ("completed\t", " Sur", None)


def test_latest_delivery_wins(spark):
    later = datetime(2025, 2, 1, tzinfo=timezone.utc)
    rows = [(1, 1, date(2025, 1, 1), "pending", "N", "EUR", T0), (1, 1, date(2025, 1, 1), "completed", "N", "EUR", later)]
    assert [r.status for r in staging.stg_orders(_raw_orders(spark, rows)).collect()] == ["completed"]


def test_price_value_and_segment_rules(spark):
    prices = spark.createDataFrame([(1499,), (1500,), (14999,), (15000,), (0,), (None,)], "c long")
    assert [r.t for r in prices.select(price_tier("c").alias("t")).collect()] == ["budget", "standard", "standard", "premium", "budget", "premium"]
    revenue = spark.createDataFrame(
        [(None,), ("0",), ("-5",), ("99.99",), ("100",), ("500",), ("2000",)], "r string"
    ).select(F.col("r").cast("decimal(28,2)").alias("r"))
    assert [r.t for r in revenue.select(lifetime_value_tier(F.col("r")).alias("t")).collect()] == [
        "no_orders", "no_orders", "bronze", "bronze", "silver", "gold", "platinum",
    ]
    days = spark.createDataFrame([(False, None), (True, 90), (True, 91), (True, 365), (True, 366), (True, None), (True, -3)], "h boolean, d int")
    assert [r.s for r in days.select(customer_segment(F.col("h"), F.col("d")).alias("s")).collect()] == [
        "new", "active", "returning", "returning", "churned", "unknown", "active",
    ]


def test_order_without_lines_counts_but_is_not_averaged(spark):
    orders = spark.createDataFrame(
        [(1, 7, date(2025, 1, 1), "completed"), (2, 7, date(2025, 2, 1), "pending")],
        "order_id long, customer_id long, order_date date, status string",
    ).withColumn("region", F.lit("N")).withColumn("currency", F.lit("EUR")).withColumn("order_year", F.lit(2025)).withColumn("order_month", F.lit(1))
    lines = staging.price_order_items(
        spark.createDataFrame([(100, 1, 5, 2, 2500)], "order_item_id long, order_id long, product_id long, quantity int, unit_price_cents long")
    )
    totals = marts.order_totals(lines)
    fct = {r.order_id: (r.total_amount, r.item_count, r.line_item_count, r.is_completed) for r in marts.fct_orders(orders, totals).collect()}
    assert fct == {1: (Decimal("50.00"), 2, 1, True), 2: (Decimal("0.00"), 0, 0, False)}
    s = marts.customer_orders_summary(orders, totals, date(2025, 3, 1)).collect()[0]
    assert (s.total_orders, s.total_revenue, s.avg_order_value, s.days_since_last_order, s.completed_orders) == (
        2, Decimal("50.00"), 50.0, 28, 1,
    )


def test_daily_report_revenue_counts_completed_lines_only(spark):
    lines = spark.createDataFrame(
        [
            (1, 7, "completed", Decimal("30.00"), 1),
            (2, 8, "cancelled", Decimal("10.00"), 2),
        ],
        "order_id long, customer_id long, order_status string, line_total decimal(18,2), quantity int",
    ).select(
        F.lit(date(2025, 1, 1)).alias("order_date"), F.lit("N").alias("region"), F.lit("Books").alias("product_category"),
        F.lit(2025).alias("order_year"), F.lit(1).alias("order_month"), "*",
        (F.col("order_status") == "completed").alias("is_revenue_recognized"),
    )
    r = reports.daily_revenue(lines).collect()[0]
    assert (r.total_orders, r.total_items_sold, r.total_revenue, r.avg_order_value, r.unique_customers) == (2, 3, Decimal("30.00"), 20.0, 2)


def test_growth_skips_missing_months_and_ranks_ties(spark):
    monthly = spark.createDataFrame(
        [("N", 2025, 1, "100"), ("N", 2025, 3, "150"), ("N", 2025, 4, "0"), ("N", 2025, 5, "10"), ("N", None, None, "7")],
        "region string, order_year int, order_month int, r string",
    ).select("region", "order_year", "order_month", F.col("r").cast("decimal(28,2)").alias("monthly_revenue"))
    got = {(r.order_year, r.order_month): r.mom_growth_pct for r in reports.mom_growth(monthly).collect()}
    assert got == {(2025, 1): None, (2025, 3): Decimal("50.00"), (2025, 4): Decimal("-100.00"), (2025, 5): None, (None, None): None}
    ties = spark.createDataFrame(
        [("A", "200"), ("B", "200"), ("C", "100"), ("D", None)], "region string, r string"
    ).select("region", F.lit(2025).alias("order_year"), F.lit(1).alias("order_month"), F.col("r").cast("decimal(28,2)").alias("monthly_revenue"))
    assert {r.region: r.region_revenue_rank for r in reports.region_rank(ties).collect()} == {"D": 1, "A": 2, "B": 2, "C": 3}


def test_growth_rounds_half_away_from_zero(spark):
    # 0.01 on 200.00 is exactly 0.005%: a tie at two places, rounded away from zero.
    monthly = spark.createDataFrame(
        [("N", 2025, 1, "200.00"), ("N", 2025, 2, "200.01"), ("S", 2025, 1, "200.00"), ("S", 2025, 2, "199.99")],
        "region string, order_year int, order_month int, r string",
    ).select("region", "order_year", "order_month", F.col("r").cast("decimal(28,2)").alias("monthly_revenue"))
    got = {r.region: r.mom_growth_pct for r in reports.mom_growth(monthly).where("order_month = 2").collect()}
    assert got == {"N": Decimal("0.01"), "S": Decimal("-0.01")}


def test_daily_report_counts_orders_and_customers_over_all_shares(spark):
    rows = [(date(2025, 1, 1), "N", "Books", 2025, 1, i % 200, i % 50 if i % 200 >= 2 else None, 1, Decimal("1.00"), True) for i in range(400)]
    lines = spark.createDataFrame(
        rows,
        "order_date date, region string, product_category string, order_year int, order_month int, order_id long, customer_id long, "
        "quantity int, line_total decimal(18,2), is_revenue_recognized boolean",
    )
    report = reports.daily_revenue(lines)
    r = report.collect()[0]
    assert (r.total_orders, r.total_items_sold, r.total_revenue, r.avg_order_value, r.unique_customers) == (200, 400, Decimal("400.00"), 2.0, 50)
    # The lines themselves move once, and then one row per group and share.
    assert report._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 2


def test_enriched_lines_get_their_amounts_after_the_joins(spark):
    # Made-up rows: a line of an order, and one whose order is missing. They bring no euro amounts.
    lines = spark.createDataFrame([(1, 10, 5, 3, 199), (2, 11, 5, 1, 199)], "order_item_id long, order_id long, product_id long, quantity int, unit_price_cents long")
    orders = staging.clean_order_columns(
        spark.createDataFrame([(10, 7, date(2024, 5, 1), "completed", "Norte", "EUR")], "order_id long, customer_id long, order_date date, status string, region string, currency string")
    )
    products = staging.stg_products(spark.createDataFrame([(5, "Lamp", "Home", "Lighting", 250)], schemas.RAW_PRODUCTS))
    got = [(r.order_item_id, r.unit_price, r.line_total) for r in marts.order_items_enriched(lines, orders, products).collect()]
    assert got == [(1, Decimal("1.99"), Decimal("5.97"))]
