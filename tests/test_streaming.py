"""Streams over feeds landed as several files, with a stop and restart halfway."""

import pyarrow.parquet as pq
import pytest

from cartwright import jobs
from cartwright.sources.tables import RawTables
from cartwright.streaming import feeds
from cartwright.streaming import ingest as stream_ingest
from cartwright.streaming import report as report_stream

PARTS = 4


def _land(src_dir, landing, table, parts, which):
    """Split a feed into ``parts`` files in stored row order and land the selected ones."""
    data = pq.read_table(f"{src_dir}/{table}.parquet")
    step = -(-data.num_rows // parts)
    for k in which:
        pq.write_table(data.slice(k * step, step), f"{landing}/{table}-{k:04d}.parquet")


def _same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(cols)).count() == 0 and b.select(cols).exceptAll(a).count() == 0


def _two_halves(src, landing, tables):
    for t in tables:
        _land(src, landing, t, PARTS, range(PARTS // 2))
    yield
    for t in tables:
        _land(src, landing, t, PARTS, range(PARTS // 2, PARTS))
    yield


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_dedup_stream_restart_equals_latest_rows(spark, request, which, scratch):
    src = request.getfixturevalue(which)
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    import os

    os.makedirs(landing)
    for _ in _two_halves(src, landing, ["raw_orders"]):
        result = feeds.dedup_order_stream(spark, landing, root, files_per_trigger=1)
    expected = RawTables(spark, src).raw_orders
    from cartwright.operators.staging import current_orders

    assert _same(current_orders(expected), result)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fact_stream_restart_equals_batch_fact(spark, request, which, scratch):
    src = request.getfixturevalue(which)
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    import os

    os.makedirs(landing)
    for _ in _two_halves(src, landing, ["raw_orders", "raw_order_items"]):
        result = feeds.order_fact_stream(spark, landing, root, files_per_trigger=1)
    assert _same(jobs.models(spark, src).fct_orders, result)
    # A restart with nothing new changes nothing.
    again = feeds.order_fact_stream(spark, landing, root, files_per_trigger=1)
    assert _same(result, again)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_stream_restart_equals_batch_report(spark, request, which, scratch):
    src = request.getfixturevalue(which)
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    import os

    os.makedirs(landing)
    products = RawTables(spark, src).raw_products
    for _ in _two_halves(src, landing, ["raw_orders", "raw_order_items"]):
        result = report_stream.daily_revenue_stream(spark, landing, root, products, files_per_trigger=1)
    assert _same(jobs.models(spark, src).daily_revenue, result)


def test_ingest_stream_with_relanded_batches(spark, small_dir, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    import os

    os.makedirs(landing)
    for _ in _two_halves(small_dir, landing, ["api_batches"]):
        result = stream_ingest.ingest_stream(spark, landing, root, files_per_trigger=1)
    # The same batches landed again, later, add nothing.
    pq.write_table(pq.read_table(f"{small_dir}/api_batches.parquet"), f"{landing}/api_batches-relanded.parquet")
    result = stream_ingest.ingest_stream(spark, landing, root)
    expected = jobs.carts_to_orders(spark, small_dir)
    assert _same(expected, result.select(expected.columns))
    assert result.count() == result.select("order_id").distinct().count()
    tables = stream_ingest.IngestTables(spark, root)
    items = tables.current("order_items")
    assert _same(jobs.carts_to_order_items(spark, small_dir), items)
    customers = tables.current("customers").drop("batch_timestamp", "user_pos")
    assert _same(jobs.load_batches_customers(spark, small_dir).join(customers.select("customer_id"), "customer_id", "left_semi"), customers)


def test_feeds_stored_as_folders_of_part_files(spark, small_dir, scratch):
    for table in ("raw_orders", "api_batches"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    assert _same(jobs.stream_order_dedup_latest(spark, small_dir), jobs.stream_order_dedup_latest(spark, scratch))
    assert _same(jobs.payload_ingest_stream(spark, small_dir), jobs.payload_ingest_stream(spark, scratch))


def _arrow(df):
    """The rows of a small DataFrame as an Arrow table with the same column types."""
    import pyarrow as pa

    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32(), "timestamp": pa.timestamp("us", tz="UTC")}
    schema = pa.schema([(f.name, types[f.dataType.simpleString()]) for f in df.schema.fields])
    return pa.Table.from_pylist([r.asDict() for r in df.collect()], schema=schema)


def test_fact_stream_moves_a_line_between_orders(spark, scratch):
    import os
    from datetime import date, datetime, timezone

    import pyarrow as pa

    from cartwright import schemas
    from cartwright.plans.models import WarehouseModels

    landing, root = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    t1, t2 = datetime(2025, 1, 1, tzinfo=timezone.utc), datetime(2025, 1, 2, tzinfo=timezone.utc)
    # Made-up feed rows: line 10 first lands in order 1, then is re-delivered in order 2;
    # order 3 turns into a test order.
    orders = [
        (1, 5, date(2025, 1, 1), "completed", "N", "EUR", t1),
        (2, 5, date(2025, 1, 1), "pending", "N", "EUR", t1),
        (3, 6, date(2025, 1, 1), "pending", "N", "EUR", t1),
        (3, 6, date(2025, 1, 1), "TEST", "N", "EUR", t2),
    ]
    items = [(10, 1, 7, 2, 250, t1), (11, 1, 7, None, 100, t1), (10, 2, 7, 3, 250, t2), (12, 3, 7, 1, 100, t1)]
    o = spark.createDataFrame(orders, schemas.RAW_ORDERS)
    i = spark.createDataFrame(items, schemas.RAW_ORDER_ITEMS)
    for k, (od, it) in enumerate([(o.where("ingested_at < '2025-01-02'"), i.where("ingested_at < '2025-01-02'")),
                                  (o.where("ingested_at >= '2025-01-02'"), i.where("ingested_at >= '2025-01-02'"))]):
        import pyarrow.parquet as pq

        pq.write_table(_arrow(od), f"{landing}/raw_orders-{k}.parquet")
        pq.write_table(_arrow(it), f"{landing}/raw_order_items-{k}.parquet")
        result = feeds.order_fact_stream(spark, landing, root, files_per_trigger=1)
    expected = WarehouseModels(o, i).fct_orders
    assert _same(expected, result)
    rows = {r.order_id: (r.line_item_count, r.item_count) for r in result.collect()}
    assert rows == {1: (1, 0), 2: (1, 3)}


def test_python_state_is_kept_by_share_of_lines(spark, small_dir, scratch):
    from cartwright.streaming.shares import SHARES

    feeds.order_fact_stream(spark, small_dir, scratch)
    states = spark.read.format("statestore").load(f"{scratch}/_checkpoints/line_deltas")
    assert RawTables(spark, small_dir).raw_order_items.select("order_item_id").distinct().count() > SHARES
    assert 0 < states.count() <= SHARES


def test_report_stream_keeps_its_state_by_share(spark, small_dir, scratch):
    from cartwright.streaming.shares import SHARES

    report_stream.daily_revenue_stream(spark, small_dir, scratch, RawTables(spark, small_dir).raw_products)
    for step in ("contributions", "presence"):
        assert 0 < spark.read.format("statestore").load(f"{scratch}/_checkpoints/{step}").count() <= SHARES + 1
