"""Comparing warehouse builds and holding back orders that fail checks."""

from cartwright import jobs
from cartwright.plans.release import table_diff


def test_table_diff_counts_null_keys_and_close_doubles(spark):
    old = spark.createDataFrame([("a", None, 1.0, "x"), ("b", 1, 2.0, None), ("c", 1, 3.0, "y"), (None, None, None, "z")], "k string, l int, d double, t string")
    new = spark.createDataFrame([("a", None, 1.0 + 1e-12, "X"), ("b", 1, 2.1, None), ("e", 1, 3.0, "y"), ("f", 1, 0.0, "y"), (None, None, 1.0, "z")], old.schema)
    assert sorted(map(tuple, table_diff("t", new, old, ["k", "l"]).collect())) == [("t", "d", 2, 1, 2), ("t", "t", 2, 1, 1)]
    assert sorted(map(tuple, table_diff("t", old, new, ["k", "l"]).collect())) == [("t", "d", 1, 2, 2), ("t", "t", 1, 2, 1)]


def test_build_diff_names_every_column(spark, small_dir):
    rows = jobs.warehouse_build_diff(spark, small_dir).collect()
    assert len(rows) == len({(r.table_name, r.column_name) for r in rows}) == 29
    orders = {r.added_rows for r in rows if r.table_name == "fct_orders"}
    assert len(orders) == 1 and orders.pop() > 0


def test_published_and_held_back_rows_are_the_whole_facts(spark, small_dir, scratch):
    from cartwright.plans.release import publish_checked

    m = jobs.models(spark, small_dir)
    failures = publish_checked(m.fct_orders, m.fct_order_items, m.raw_customers, scratch)
    for name, whole in (("fct_orders", m.fct_orders), ("fct_order_items", m.fct_order_items)):
        published, held = (spark.read.parquet(f"{scratch}/{part}/{name}") for part in ("published", "quarantine"))
        assert held.join(failures, "order_id", "left_anti").isEmpty()
        assert published.join(failures, "order_id").isEmpty()
        both = published.union(held.select(published.columns))
        assert both.exceptAll(whole).isEmpty() and whole.exceptAll(both).isEmpty()
