"""Data-quality checks on planted defects."""

from datetime import date, datetime, timezone
from decimal import Decimal

from cartwright.operators import check_runs, quality
from cartwright.plans import warehouse


def test_unique_and_accepted_values_ignore_null(spark):
    # Made-up values: three a, two nulls.
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "v string")
    assert [tuple(r) for r in quality.duplicated_values(df, "v").collect()] == [("a", 3)]
    assert [tuple(r) for r in quality.rejected_values(df, "v", ["b"]).collect()] == [("a", 3)]


def test_relationships_pass_null_children(spark):
    child = spark.createDataFrame([(None,), (1,), (2,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert [tuple(r) for r in quality.orphan_keys(child, "k", parent, "k").collect()] == [(2, 1)]
    assert quality.orphan_row_count(child, "k", parent, "k").collect()[0].orphaned == 2


def test_revenue_consistency_tolerance(spark):
    orders = spark.createDataFrame(
        [(1, Decimal("15.00")), (2, Decimal("10.01")), (3, Decimal("10.02")), (4, Decimal("5.00"))],
        "order_id long, total_amount decimal(18,2)",
    )
    lines = spark.createDataFrame(
        [(1, Decimal("10.00")), (2, Decimal("10.00")), (3, Decimal("10.00")), (4, None)],
        "order_id long, line_total decimal(18,2)",
    )
    got = [(r.order_id, r.difference) for r in quality.revenue_consistency(orders, lines).orderBy("order_id").collect()]
    assert got == [(1, Decimal("5.00")), (3, Decimal("0.02"))]


def test_freshness_limits(spark):
    as_of = datetime(2026, 7, 1, tzinfo=timezone.utc)
    for newest, status in [(date(2026, 6, 30), "pass"), (date(2026, 6, 29), "warn"), (date(2026, 6, 28), "error"), (date(2026, 7, 5), "pass"), (None, "error")]:
        df = spark.createDataFrame([(newest,)], "order_date date")
        r = quality.source_freshness(df, as_of=as_of).collect()[0]
        assert r.status == status
    ages = {24: "pass", 25: "warn", 48: "warn", 49: "error"}
    for hours, status in ages.items():
        shifted = datetime(2026, 7, 1, tzinfo=timezone.utc).timestamp() + (hours - 24) * 3600
        df = spark.createDataFrame([(date(2026, 6, 30),)], "order_date date")
        r = quality.source_freshness(df, as_of=datetime.fromtimestamp(shifted, timezone.utc)).collect()[0]
        assert (r.age_hours, r.status) == (float(hours), status)


def test_check_summary_counts_only_pass_and_fail(spark):
    # A made-up stored test run.
    runs = spark.createDataFrame(
        [
            ("r1", datetime(2026, 1, 1), [("a", "pass", 0, None, 0.1), ("b", "fail", 2, "m", 0.1), ("c", "error", None, "e", 0.1), ("d", "warn", 1, "w", 0.1)]),
            ("r0", datetime(2026, 1, 1), []),
        ],
        "invocation_id string, generated_at timestamp, results array<struct<unique_id:string,status:string,failures:int,message:string,execution_time:double>>",
    )
    got = {r.invocation_id: (r.total, r.passed, r.failed, r.pass_pct) for r in check_runs.check_summary(runs).collect()}
    assert got == {"r1": (4, 1, 1, 25.0), "r0": (0, 0, 0, 0.0)}
    # Equal generated_at: the greater invocation id is the latest run.
    assert [tuple(r) for r in check_runs.failed_checks(runs).collect()] == [("b", "fail", "m")]


def test_declared_suite_has_125_checks():
    suite = warehouse.declared_suite()
    assert len(suite) == 125
    assert len({c.unique_id for c in suite}) == 125


def test_suite_reports_every_check(spark, small_dir):
    from cartwright import jobs

    result = jobs.warehouse_test_suite(spark, small_dir)
    assert dict(result.dtypes)["failures"] == "bigint"
    rows = result.collect()
    assert len(rows) == 125
    by_id = {r.unique_id: r for r in rows}
    assert by_id["unique_raw_orders_order_id"].status == "fail"
    assert by_id["not_null_fct_orders_order_id"].status == "pass"
    assert all((r.failures == 0) == (r.status == "pass") for r in rows)


def test_stored_suite_run_reads_back_as_a_test_run(spark, small_dir):
    import glob

    from cartwright import jobs, schemas
    from cartwright.operators import check_runs as runs

    results = jobs.warehouse_test_suite(spark, small_dir)
    root = results.inputFiles()[0].split("/test_results/")[0].replace("file:", "")
    stored = spark.read.schema(schemas.CHECK_RUNS).json(glob.glob(f"{root}/test_runs/*")[0])
    summary = runs.check_summary(stored).collect()[0]
    assert summary.total == 125
    assert summary.passed == results.where("status = 'pass'").count()


def test_warehouse_build_writes_every_model(spark, small_dir):
    from cartwright import jobs

    m = jobs.models(spark, small_dir)
    expected = {
        "int_order_items_enriched": m.order_items_enriched.count(),
        "int_customer_orders": m.customer_orders_summary.count(),
        "fct_orders": m.fct_orders.count(),
        "fct_order_items": m.fct_order_items.count(),
        "dim_customers": m.dim_customers.count(),
        "dim_products": m.dim_products.count(),
        "rpt_daily_revenue": m.daily_revenue.count(),
    }
    got = {r.table_name: r.rows for r in jobs.warehouse_build(spark, small_dir).collect()}
    assert got == expected


def test_suite_counts_different_rejected_values_without_multiplying_rows(spark):
    from cartwright.plans.warehouse import Check, _failure_counts

    # Made-up rows: two statuses outside the list, one of them twice, and a null that passes.
    rows = spark.createDataFrame([("a", 1), ("x", 1), ("x", 2), ("y", 1), (None, 1)], "status string, month int")
    checks = [Check("statuses", "t", "status", "accepted_values", (["a"],)), Check("months", "t", "month", "accepted_values", ([1, 2],))]
    (counts,) = _failure_counts("t", rows, checks, date(2026, 7, 1))
    assert {r.unique_id: r.failures for r in counts.collect()} == {"statuses": 2, "months": 0}
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()
