"""The running flow from landed shop batches to the reporting table."""

import time

import pytest

from cartwright import jobs, schemas
from cartwright.plans.models import WarehouseModels
from cartwright.sources.documents import read_api_responses
from cartwright.sources.tables import RawTables
from cartwright.streaming import shop_feed


def loaded_at_once(spark, data_dir):
    """The reporting table over the raw tables that the four batch loads return."""
    orders, items = jobs.load_batches_orders(spark, data_dir), jobs.load_batches_order_items(spark, data_dir)
    products, customers = jobs.load_batches_products(spark, data_dir), jobs.load_batches_customers(spark, data_dir)
    return sorted(map(repr, WarehouseModels(orders, items, products, customers).orders_enriched.collect()))


def land(spark, data_dir, landing, parts):
    """The batches in files of their own, the latest first and the last file twice."""
    batches = spark.read.schema(schemas.API_BATCHES).parquet(f"{data_dir}/api_batches.parquet").orderBy("batch_timestamp").collect()
    size = -(-len(batches) // 3)
    for i in parts:
        spark.createDataFrame(batches[i * size : (i + 1) * size], schemas.API_BATCHES).coalesce(1).write.mode("append").parquet(f"{landing}/api_batches-{len(parts)}-{i}.parquet")


def test_bounded_runs_and_a_restart_equal_one_load(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(shop_feed, "COMPACT_EVERY", 2)
    raw = {name: getattr(RawTables(spark, small_dir), name) for name in schemas.RAW_TABLES}
    landing, root = f"{scratch}/landing", f"{scratch}/flow"
    for parts in ([2, 0], [0, 1, 2]):
        land(spark, small_dir, landing, parts)
        feed = shop_feed.ShopFeed(spark, root, raw)
        feed.run(landing, available_now=True, files_per_trigger=1).awaitTermination()
    assert len(feed.report.versions()) >= 4
    assert sorted(map(repr, feed.reporting_table().collect())) == loaded_at_once(spark, small_dir)


def test_publishes_while_it_runs(spark, small_dir, scratch):
    raw = {name: getattr(RawTables(spark, small_dir), name) for name in schemas.RAW_TABLES}
    landing = f"{scratch}/landing"
    land(spark, small_dir, landing, [0, 1, 2])
    feed = shop_feed.ShopFeed(spark, f"{scratch}/flow", raw)
    query = feed.run(landing, interval="1 second")
    until = time.time() + 120
    while feed.report.current_version() is None and time.time() < until:
        time.sleep(0.5)
    assert query.isActive
    query.stop()
    assert sorted(map(repr, feed.reporting_table().collect())) == loaded_at_once(spark, small_dir)


def answers(folder, users, carts, name="2026-01-02T03-04-05"):
    """Made-up answers of the shop."""
    for kind, text in (("users", users), ("carts", carts)):
        path = folder / kind
        path.mkdir(exist_ok=True)
        if text is not None:
            (path / f"{name}-{kind}.json").write_text(text, encoding="utf-8")
    return str(folder / "users"), str(folder / "carts")


def test_saved_answers(spark, tmp_path):
    users = '{\n  "extra": 1,\n  "users": [{"email": "zoë@x.es", "id": 7, "firstName": " Zoë"}]\n}'
    row = read_api_responses(spark, *answers(tmp_path, users, "{}")).first()
    assert (row.batch_timestamp, row.carts) == ("2026-01-02T03:04:05", [])
    assert (row.users[0].id, row.users[0].firstName, row.users[0].lastName) == (7, " Zoë", None)


@pytest.mark.parametrize("broken", ['{"carts": [', "not json"])
def test_broken_answers_are_named(spark, tmp_path, broken):
    with pytest.raises(Exception, match="2026-01-02T03-04-05-carts.json"):
        read_api_responses(spark, *answers(tmp_path, "{}", broken)).collect()


def test_batches_with_one_answer_are_named(spark, tmp_path):
    answers(tmp_path, "{}", "{}", "2026-01-01T00-00-00")
    with pytest.raises(Exception, match="2026-01-02T03:04:05"):
        read_api_responses(spark, *answers(tmp_path, "{}", None)).collect()
