"""Approximate figures stay within their stated bounds of the exact answers."""

from pyspark.sql import functions as F

from cartwright import jobs


def test_reach_estimate_bound(spark, small_dir):
    fct = jobs.models(spark, small_dir).fct_order_items
    exact = fct.groupBy("order_date", "region").agg(F.count_distinct("customer_id").alias("exact"))
    est = jobs.approx_daily_unique_customers(spark, small_dir)
    cond = exact["order_date"].eqNullSafe(est["order_date"]) & exact["region"].eqNullSafe(est["region"])
    joined = exact.join(est, cond).select("exact", "est_customers").collect()
    assert len(joined) == exact.count() == est.count()
    assert all(abs(r.est_customers - r.exact) <= 0.05 * r.exact + 2 for r in joined)


def test_percentile_rank_bound(spark, small_dir):
    fct = jobs.models(spark, small_dir).fct_orders.where("is_completed")
    totals = {}
    for r in fct.select("region", F.col("total_amount").cast("double").alias("t")).collect():
        totals.setdefault(r.region, []).append(r.t)
    for r in jobs.approx_order_value_percentiles(spark, small_dir).collect():
        values = sorted(totals[r.region])
        n = len(values)
        assert r.n == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_hitters(spark, small_dir):
    fct = jobs.models(spark, small_dir).fct_order_items.where("product_id IS NOT NULL AND quantity > 0")
    exact = {r.product_id: r.u for r in fct.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(exact.values())
    got = {r.product_id: r.est_units for r in jobs.approx_top_products(spark, small_dir).collect()}
    assert {p for p, u in exact.items() if u >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.005 * total and abs(u - exact[p]) <= 0.001 * total for p, u in got.items())
