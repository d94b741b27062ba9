"""API batch reshaping: ids, counters, defaults, packing and landing."""

from datetime import date

from pyspark.sql import functions as F

from cartwright import jobs, schemas
from cartwright.operators import ingest
from cartwright.sources import landing


def _batches(spark, rows):
    # Made-up shop-API batches for the test.
    return spark.createDataFrame(rows, schemas.API_BATCHES)


def _product(pid, title="t", category="c", price=1.0, qty=None):
    return (pid, title, category, price, qty)


def test_order_and_line_ids_follow_cart_positions(spark):
    ts = "2024-03-05T10:11:12"
    carts = [
        (1, 10, 0.0, [_product(1), _product(2)]),
        (2, 11, 0.0, []),
        (3, None, 0.0, [_product(3)]),
    ]
    b = _batches(spark, [(ts, [], carts)])
    base = 1709633472 * 1000
    orders = ingest.carts_to_orders(b).orderBy("order_id").collect()
    assert [(r.order_id, r.customer_id, r.order_date) for r in orders] == [
        (base, 10, date(2024, 3, 5)),
        (base + 1, 11, date(2024, 3, 5)),
        (base + 2, None, date(2024, 3, 5)),
    ]
    items = ingest.carts_to_order_items(b).orderBy("order_item_id").collect()
    assert [(r.order_item_id, r.order_id, r.quantity) for r in items] == [
        (100 * base, base, 1),
        (100 * base + 1, base, 1),
        (100 * (base + 2) + 2, base + 2, 1),
    ]


def test_first_product_occurrence_wins_and_prices_round_half_even(spark):
    carts = [
        (1, 1, 0.0, [_product(7, None, None, 0.125, 2)]),
        (2, 1, 0.0, [_product(7, "later", "toys", 9.99, 1), _product(None, None, None, None, None)]),
    ]
    b = _batches(spark, [("2024-01-01T00:00:00", [], carts)])
    rows = {r.product_id: r for r in ingest.carts_to_products(b).collect()}
    assert (rows[7].product_name, rows[7].category, rows[7].subcategory, rows[7].unit_price_cents) == (
        "Product 7", "Other", "General", 12,
    )
    assert rows[None].product_name is None and rows[None].unit_price_cents == 0
    lines = ingest.carts_to_order_items(b).orderBy("order_item_id").collect()
    assert [r.unit_price_cents for r in lines] == [12, 999, 0]
    summary = ingest.batch_summary(b).collect()[0]
    assert (summary.orders, summary.line_items, summary.customers, summary.products) == (2, 3, 0, 2)


def test_user_names_and_birth_dates(spark):
    users = [
        (1, "Ana", "Ruiz", "a@x", "1996-5-30"),
        (2, None, "Solo", None, None),
        (3, None, None, "c@x", "unknown"),
        (4, " Bea", None, None, "2001-02-30"),
    ]
    b = _batches(spark, [("2024-01-01T00:00:00", users, [])])
    got = [(r.customer_name, r.signup_date, r.country, r.preferred_language) for r in ingest.users_to_customers(b).orderBy("customer_id").collect()]
    assert got == [
        ("Ana Ruiz", date(1996, 5, 30), "ES", "es"),
        ("Solo", date(2023, 1, 1), "ES", "es"),
        (None, None, "ES", "es"),
        (" Bea", None, "ES", "es"),
    ]


def test_packed_documents_hold_the_relational_rows(spark, small_dir):
    packed = jobs.pack_batches(spark, small_dir)
    for array, rows in [
        ("orders", jobs.carts_to_orders(spark, small_dir)),
        ("customers", jobs.users_to_customers(spark, small_dir)),
        ("products", jobs.carts_to_products(spark, small_dir)),
        ("order_items", jobs.carts_to_order_items(spark, small_dir)),
    ]:
        flat = packed.select("batch_timestamp", F.explode(array).alias("e")).select("batch_timestamp", "e.*")
        assert flat.exceptAll(rows).count() == 0 and rows.exceptAll(flat).count() == 0
    ordered = packed.select(
        F.transform("orders", lambda o: o["order_id"]).alias("ids"), F.size("orders").alias("n"), "order_count"
    ).collect()
    for r in ordered:
        assert r.ids == sorted(r.ids) and r.n == r.order_count


def test_landing_reads_back_equal_and_relanding_adds_nothing(spark, small_dir, scratch):
    packed = jobs.pack_batches(spark, small_dir)
    path = f"{scratch}/landing"
    landing.write_batches(packed, path)
    landing.write_batches(packed.limit(2), path)
    back = landing.read_batches(spark, path, schemas.LANDED_BATCH)
    assert back.exceptAll(packed).count() == 0 and packed.exceptAll(back).count() == 0
    import os

    names = [n for _, dirs, files in os.walk(path) for n in dirs + files]
    assert names and not any(":" in n for n in names)


def test_latest_batch_wins_in_master_merges(spark, small_dir):
    merged = jobs.load_batches_customers(spark, small_dir)
    assert merged.groupBy("customer_id").count().where("count > 1").join(
        jobs.users_to_customers(spark, small_dir).select("customer_id").distinct(), "customer_id"
    ).count() == 0
    products = jobs.load_batches_products(spark, small_dir)
    twice = ingest.upsert_rows(products, ingest.latest_by_batch(jobs.carts_to_products(spark, small_dir), "product_id"), "product_id")
    assert twice.exceptAll(products).count() == 0 and products.exceptAll(twice).count() == 0
