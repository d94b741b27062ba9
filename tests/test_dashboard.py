"""Dashboard figures: filters, empty input, ties and shares."""

from datetime import date
from decimal import Decimal

import pytest

from cartwright import jobs
from cartwright.operators import dashboard
from cartwright.schemas import ORDERS_ENRICHED


def _orders(spark, rows):
    # Made-up reporting rows for the test.
    return spark.createDataFrame(rows, ORDERS_ENRICHED)


ROWS = [
    (1, date(2025, 1, 1), "Norte", "completed", "Books", 1, Decimal("10.00"), "active"),
    (2, date(2025, 6, 1), "Sur", "pending", "Home", 2, Decimal("30.00"), None),
    (3, None, "Norte", "completed", None, None, Decimal("5.00"), "new"),
    (4, date(2025, 12, 31), None, None, "Books", 1, Decimal("1.00"), "active"),
]


def test_empty_region_list_gives_zero_figures(spark):
    empty = dashboard.filter_orders(_orders(spark, ROWS), date(2025, 1, 1), date(2025, 12, 31), [])
    r = dashboard.kpis(empty).collect()[0]
    assert (r.total_revenue, r.total_orders, r.avg_order_value, r.unique_customers) == (Decimal("0.00"), 0, 0.0, 0)


def test_incomplete_range_keeps_undated_rows(spark):
    df = _orders(spark, ROWS)
    assert dashboard.filter_orders(df, None, date(2025, 12, 31), ["Norte"]).count() == 2
    assert dashboard.filter_orders(df, date(2025, 1, 1), date(2025, 12, 31), ["Norte"]).count() == 1


def test_shares_and_domain(spark):
    df = _orders(spark, ROWS)
    seg = {r.customer_segment: (r["count"], r.pct) for r in dashboard.segment_breakdown(df).collect()}
    assert seg == {"active": (2, pytest.approx(200 / 3)), "new": (1, pytest.approx(100 / 3))}
    d = dashboard.filter_domain(df).collect()[0]
    assert (d.min_date, d.max_date, d.regions) == (date(2025, 1, 1), date(2025, 12, 31), ["Norte", "Sur"])


def test_top_categories_order_and_ties(spark):
    rows = [(i, date(2025, 1, 1), "R", "completed", f"c{i % 12}", 1, Decimal(10 + (i % 12) // 2), "new") for i in range(24)]
    got = [r.category for r in dashboard.top_categories(_orders(spark, rows)).collect()]
    assert len(got) == 10
    assert got[-1] == "c10" and got[-2] == "c11"
    assert "c0" not in got and "c1" not in got


def test_main_category_prefers_largest_revenue_then_name(spark):
    lines = spark.createDataFrame(
        [(1, "Home", Decimal("5")), (1, "Books", Decimal("5")), (2, None, Decimal("9")), (2, "Toys", Decimal("9")), (3, "A", None), (3, "B", Decimal("-1"))],
        "order_id long, product_category string, line_total decimal(18,2)",
    )
    got = {r.order_id: r.category for r in dashboard.main_category(lines).collect()}
    assert got == {1: "Books", 2: "Toys", 3: "B"}


def test_dashboard_refresh_stores_every_figure(spark, small_dir):
    from cartwright import jobs

    figures = {r.figure: r.rows for r in jobs.dashboard_refresh(spark, small_dir).collect()}
    filtered = jobs.filtered_orders(spark, small_dir)
    assert figures["kpis"] == 1 and figures["filter_domain"] == 1
    assert figures["orders_by_region"] == filtered.where("region IS NOT NULL").select("region").distinct().count()
    assert figures["revenue_over_time"] == dashboard.revenue_over_time(filtered).count()
    assert figures["check_summary"] == jobs.check_results_summary(spark, small_dir).count()
    assert figures["referential_integrity"] == 3 and figures["dataset_volume"] == 4


def test_order_figures_scan_only_the_order_feed(spark, small_dir):
    for job in (jobs.orders_by_region, jobs.status_distribution, jobs.filter_domain):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "unit_price_cents" not in plan, job.__name__
