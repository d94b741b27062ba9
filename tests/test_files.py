"""CSV export and re-import lose nothing; versioned tables switch only after success."""

from datetime import date
from decimal import Decimal

from cartwright import jobs, schemas
from cartwright.sources import csv
from cartwright.sources.store import VersionedTable


def test_raw_tables_survive_csv(spark, odd_dir):
    rows = {r.table_name: r for r in jobs.raw_csv_export_reload(spark, odd_dir).collect()}
    assert set(rows) == set(schemas.RAW_TABLES)
    assert all(r.rows_changed == 0 and r.rows_read == r.rows_written for r in rows.values())


def test_awkward_text_survives_csv(spark, scratch):
    # Made-up reporting rows with awkward text.
    rows = [
        (1, date(2025, 1, 1), "  Bahía, \"Dorada\"\t", "", None, 3, Decimal("1.50"), "line\nbreak"),
        (2, None, None, " x ", "Ñ", None, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.ORDERS_ENRICHED)
    csv.write_csv(df, f"{scratch}/t")
    back = csv.read_csv(spark, f"{scratch}/t", schemas.ORDERS_ENRICHED)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_enriched_orders_reload(spark, small_dir):
    back = jobs.enriched_orders_csv_reload(spark, small_dir)
    original = jobs.orders_enriched_frame(jobs.models(spark, small_dir))
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_versions_are_published_in_order(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/v")
    assert table.read() is None
    table.publish(spark.range(3))
    table.publish(spark.range(5))
    assert table.versions() == [1, 2] and table.read().count() == 5
    assert table.read(1).count() == 3


def test_session_settings_size_shuffles():
    from cartwright import session

    assert session.shuffle_partitions_for(0) == 8
    assert session.shuffle_partitions_for(100 * 2**40) == 100 * 2**40 // session.ADVISORY_PARTITION_BYTES
    assert session.SETTINGS["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_saved_documents_read_whole_and_missing_arrays_are_empty(spark, scratch):
    import json
    import os

    import pytest

    from cartwright.operators import ingest
    from cartwright.sources import documents

    def save(kind, time, text):
        os.makedirs(f"{scratch}/{kind}", exist_ok=True)
        with open(f"{scratch}/{kind}/{time}.json", "w", encoding="utf-8") as fh:
            fh.write(text)

    def read():
        return documents.read_api_responses(spark, f"{scratch}/users", f"{scratch}/carts")

    # Made-up shop-API responses; the second batch has an empty users array and no carts array at all.
    save("users", "2024-01-01T00-00-00", json.dumps({"users": [{"id": 1, "firstName": "Ana"}]}, indent=2))
    save("carts", "2024-01-01T00-00-00", json.dumps({"carts": [{"id": 1, "userId": 1, "products": [{"id": 5, "price": 0.125}]}]}, indent=2))
    save("users", "2024-01-02T00-00-00", json.dumps({"users": []}))
    save("carts", "2024-01-02T00-00-00", "{}")
    summary = {r.batch_timestamp: (r.orders, r.line_items, r.customers) for r in ingest.batch_summary(read()).collect()}
    assert summary == {"2024-01-01T00:00:00": (1, 1, 1), "2024-01-02T00:00:00": (0, 0, 0)}
    save("users", "2024-01-03T00-00-00", '{"users": []}')
    with pytest.raises(Exception, match="only one saved answer for batch 2024-01-03T00:00:00"):
        read().collect()
    # A document cut off in the middle stops the read with its name.
    save("carts", "2024-01-03T00-00-00", '{"carts": [')
    with pytest.raises(Exception, match="2024-01-03T00-00-00.json"):
        read().collect()


def test_check_run_files(spark, scratch):
    import json
    import os

    from cartwright.operators import check_runs
    from cartwright.sources import documents

    os.makedirs(f"{scratch}/runs")
    # A made-up stored test run.
    run = {"invocation_id": "r1", "generated_at": "2026-01-01T00:00:00Z", "results": [
        {"unique_id": "a", "status": "pass", "failures": 0}, {"unique_id": "b", "status": "fail", "failures": 3, "message": "m"}]}
    with open(f"{scratch}/runs/run.json", "w", encoding="utf-8") as fh:
        json.dump(run, fh, indent=2)
    flat = check_runs.read_check_results(documents.read_check_run_files(spark, f"{scratch}/runs"))
    assert [(r.pos, r.unique_id, r.status) for r in flat.orderBy("pos").collect()] == [(0, "a", "pass"), (1, "b", "fail")]


def test_crlf_csv_with_doubled_quotes(spark, scratch):
    import os

    from cartwright.sources import csv as csv_io

    os.makedirs(f"{scratch}/seed")
    # A made-up catalogue export with CRLF line ends and a doubled quote inside a quoted field.
    text = 'product_id,product_name,category,subcategory,unit_price_cents\r\n1,"Lamp 12"" brass",Home,Lighting,4599\r\n2,Mug,Home,Kitchen,899\r\n'
    with open(f"{scratch}/seed/raw_products.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = csv_io.read_csv(spark, f"{scratch}/seed", schemas.RAW_PRODUCTS).orderBy("product_id").collect()
    assert [tuple(r) for r in rows] == [(1, 'Lamp 12" brass', "Home", "Lighting", 4599), (2, "Mug", "Home", "Kitchen", 899)]


def test_empty_table_exports_nothing_and_reads_no_rows(spark, scratch):
    import os

    empty = spark.createDataFrame([], schemas.ORDERS_ENRICHED)
    assert csv.write_csv(empty, f"{scratch}/empty") is False
    assert not os.path.exists(f"{scratch}/empty")
    back = csv.read_enriched_orders(spark, f"{scratch}/empty")
    assert back.count() == 0 and back.schema == schemas.ORDERS_ENRICHED


def test_every_module_imports_without_a_session():
    import pkgutil
    import subprocess
    import sys

    import cartwright

    names = [m.name for m in pkgutil.walk_packages(cartwright.__path__, "cartwright.")]
    code = "import importlib, sys; [importlib.import_module(n) for n in sys.argv[1:]]; from pyspark import SparkContext; assert SparkContext._active_spark_context is None"
    subprocess.run([sys.executable, "-c", code, *names], check=True, timeout=120)


def test_partitioned_rebuild_replaces_the_whole_table(spark, scratch):
    from cartwright.sources.store import write_table

    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        rows = spark.createDataFrame([(1, 2024), (2, 2025)], "id int, year int")
        write_table(rows, f"{scratch}/facts", ["year"])
        assert [tuple(r) for r in write_table(rows.where("year = 2025"), f"{scratch}/facts", ["year"]).collect()] == [(2, 2025)]
    finally:
        spark.conf.set(mode, before)


def test_partitioned_write_does_not_shuffle(spark, scratch):
    from cartwright.sources.store import write_table

    stages = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("partitioned-write", "")
    try:
        table = write_table(spark.range(0, 1000, 1, 4).selectExpr("id", "id % 20 AS part"), f"{scratch}/parts", ["part"])
        jobs = stages.getJobIdsForGroup("partitioned-write")
        assert [len(stages.getJobInfo(j).stageIds) for j in jobs] == [1]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(tuple(r) for r in table.collect()) == [(i, i % 20) for i in range(1000)]
