"""Settings that a block of work gets from the size of its feeds."""

import shutil

from cartwright import workspace

SETTINGS = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_larger_feeds_get_more_tasks(spark, medium_dir, scratch, monkeypatch):
    monkeypatch.setattr(workspace, "FEED_BYTES_PER_PARTITION", 10_000)
    for copy in range(3):
        for table in ("raw_orders", "raw_order_items"):
            shutil.copytree(medium_dir, f"{scratch}/{table}.parquet/{copy}", ignore=lambda _, names: [n for n in names if n != f"{table}.parquet"])
    before = {name: spark.conf.get(name) for name in SETTINGS}
    counts = []
    for feeds in (f"{scratch}/none", medium_dir, scratch):
        with workspace.bounded_tasks(spark, feeds):
            counts.append(int(spark.conf.get(SETTINGS[0])))
            assert all(int(spark.conf.get(name)) <= workspace.TASK_BYTES for name in SETTINGS[1:])
        assert {name: spark.conf.get(name) for name in SETTINGS} == before
    assert counts[0] == int(before[SETTINGS[0]]) < counts[1] < 3 * counts[1] // 2 < counts[2]


def test_stored_tables_are_built_in_bounded_tasks(spark, small_dir, monkeypatch):
    from cartwright import jobs

    monkeypatch.setattr(workspace, "FEED_BYTES_PER_PARTITION", 1_000)
    wanted = []
    write = jobs.write_table

    def noted(df, path, *rest):
        wanted.append(int(spark.conf.get(SETTINGS[0])))
        return write(df, path, *rest)

    monkeypatch.setattr(jobs, "write_table", noted)
    # A hundred shuffle partitions and more for a feed of this size, against the session's 8.
    assert jobs.orders_enriched(spark, small_dir).count() > 0
    assert wanted and wanted[0] > 50
