"""Properties over generated inputs."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwright.functions import round_ratio_pct

cents = st.integers(min_value=-10**13, max_value=10**13)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(cents, cents.filter(lambda c: c != 0)), min_size=1, max_size=300))
def test_growth_pct_is_exact_and_rounds_half_away_from_zero(spark, pairs):
    rows = [(Decimal(c) / 100, Decimal(p) / 100) for c, p in pairs]
    df = spark.createDataFrame(rows, "cur decimal(28,2), prev decimal(28,2)")
    got = [r.pct for r in df.select(round_ratio_pct(F.col("cur"), F.col("prev")).alias("pct")).collect()]
    for (cur, prev), pct in zip(rows, got):
        if prev <= 0:
            assert pct is None
            continue
        exact = (cur - prev) * 100 / prev
        expected = exact.copy_abs().quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(exact)
        # Decimal division keeps 28 significant digits; the tie cases are exact well within that.
        assert pct == expected, (cur, prev)


def test_cli_lists_every_registered_job():
    from cartwright.__main__ import job_names

    names = job_names()
    assert "revenue_by_region_report" in names and "warehouse_test_suite" in names
    assert "models" not in names and "orders_enriched_frame" not in names


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=0, max_value=40),
            st.sampled_from(["completed", " Pending", "cancelled", None, "TEST"]),
            st.integers(min_value=0, max_value=3),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_daily_loads_equal_a_full_rebuild_when_orders_arrive_in_date_order(spark, orders):
    from datetime import date, datetime, timedelta, timezone

    from cartwright import schemas
    from cartwright.operators import incremental
    from cartwright.plans.models import WarehouseModels

    # Made-up feeds: every order and its lines are loaded on the order date,
    # re-deliveries the same day; orders arrive in date order.
    start = date(2024, 3, 1)
    order_rows, line_rows = [], []
    for oid, (offset, status, n_lines) in enumerate(orders, start=1):
        day = start + timedelta(days=offset)
        loaded = datetime(day.year, day.month, day.day, 12, tzinfo=timezone.utc)
        order_rows.append((oid, oid % 5, day, status, "Norte", "EUR", loaded))
        order_rows.append((oid, oid % 5, day, status, "Norte", "EUR", loaded + timedelta(minutes=5)))
        for k in range(n_lines):
            line_rows.append((oid * 100 + k, oid, 8, k + 1, 250, loaded))
    raw_orders = spark.createDataFrame(order_rows, schemas.RAW_ORDERS)
    raw_items = spark.createDataFrame(line_rows, schemas.RAW_ORDER_ITEMS)
    full = WarehouseModels(raw_orders, raw_items).fct_orders
    replayed = incremental.replay_result(incremental.replay_log(raw_orders, raw_items))
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, full.collect()))
