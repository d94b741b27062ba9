"""Incremental loads: slices, merges and the daily-schedule replay."""

import os
from datetime import date

import pytest

from cartwright import jobs
from cartwright.operators import incremental
from cartwright.plans.incremental import load_order_fact
from cartwright.sources.store import VersionedTable
from tests import brute_force
from tests.compare import assert_same_rows

FACT_FIELDS = ["order_id", "customer_id", "order_date", "status", "region", "currency", "total_amount", "item_count", "line_item_count"]


def _fact_rows(df):
    return FACT_FIELDS, [tuple(r) for r in df.select(*FACT_FIELDS).collect()]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_daily_replay_equals_one_run_per_day(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = brute_force.daily_replay(data_dir)
    assert_same_rows(_fact_rows(jobs.incremental_daily_replay(spark, data_dir)), (FACT_FIELDS, expected))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_two_incremental_runs_match_step_by_step_loads(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = brute_force.two_run_fact(data_dir)
    assert_same_rows(_fact_rows(jobs.incremental_order_fact(spark, data_dir)), (FACT_FIELDS, expected))


def test_missed_late_orders_lists_every_difference(spark, small_dir):
    full = {r[0]: r for r in brute_force.full_fact(small_dir)}
    inc = {r[0]: r for r in brute_force.daily_replay(small_dir)}
    expected = {}
    for oid in full.keys() | inc.keys():
        if oid not in inc:
            expected[oid] = "missing"
        elif oid not in full:
            expected[oid] = "extra"
        elif full[oid] != inc[oid]:
            expected[oid] = "stale"
    got = {r["order_id"]: r["issue"] for r in jobs.missed_late_orders(spark, small_dir).collect()}
    assert got == expected


def _orders(spark, rows):
    # Made-up order facts for the test.
    return spark.createDataFrame(rows, "order_id long, order_date date, status string")


def test_slice_without_target_takes_every_row(spark):
    src = _orders(spark, [(1, date(2024, 3, 1), "a"), (2, None, "b")])
    assert incremental.incremental_slice(src, None).count() == 2


def test_slice_of_undated_target_starts_at_start_date(spark):
    src = _orders(spark, [(1, date(2023, 12, 31), "a"), (2, date(2024, 1, 1), "b"), (3, None, "c")])
    target = _orders(spark, [(9, None, "x")])
    assert [r.order_id for r in incremental.incremental_slice(src, target).collect()] == [2]


def test_slice_redoes_the_last_day(spark):
    src = _orders(spark, [(1, date(2024, 3, 9), "a"), (2, date(2024, 3, 10), "b"), (3, date(2024, 3, 11), "c")])
    target = _orders(spark, [(9, date(2024, 3, 10), "x"), (8, date(2024, 3, 1), "y")])
    assert sorted(r.order_id for r in incremental.incremental_slice(src, target).collect()) == [2, 3]


def test_merge_replaces_whole_rows_inserts_and_is_idempotent(spark):
    target = _orders(spark, [(1, date(2024, 3, 9), "pending"), (2, date(2024, 3, 10), "pending")])
    updates = _orders(spark, [(2, date(2024, 3, 10), "completed"), (3, date(2024, 3, 11), "pending")])
    once = incremental.merge_upsert(target, updates, "order_id")
    twice = incremental.merge_upsert(once, updates, "order_id")
    expected = [(1, date(2024, 3, 9), "pending"), (2, date(2024, 3, 10), "completed"), (3, date(2024, 3, 11), "pending")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_duplicate_update_keys_are_rejected(spark):
    updates = _orders(spark, [(2, date(2024, 3, 10), "a"), (2, date(2024, 3, 10), "b")])
    with pytest.raises(ValueError):
        incremental.require_unique(updates, "order_id")


def test_second_run_of_same_feed_changes_nothing(spark, small_dir, scratch):
    from cartwright.sources.tables import RawTables

    raw = RawTables(spark, small_dir)
    table = VersionedTable(spark, f"{scratch}/fct")
    first = load_order_fact(table, raw.raw_orders, raw.raw_order_items)
    second = load_order_fact(table, raw.raw_orders, raw.raw_order_items)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert table.versions() == [1, 2]


def test_replay_resumes_after_a_stop(spark, small_dir, scratch):
    from cartwright.plans.incremental import replay_daily_schedule
    from cartwright.sources.store import list_dirs
    from cartwright.sources.tables import RawTables

    raw = RawTables(spark, small_dir)
    full = replay_daily_schedule(spark, scratch, raw.raw_orders, raw.raw_order_items, days_per_commit=100)
    folders = sorted(list_dirs(spark, f"{scratch}/runs"))
    assert len(folders) >= 3
    expected = sorted(tuple(r) for r in full.collect())
    # Simulate a stop before the last folder committed: its marker is gone.
    last = f"{scratch}/runs/{folders[-1]}"
    os.remove(f"{last}/_SUCCESS")
    kept = {f: os.path.getmtime(f"{scratch}/runs/{f}/_SUCCESS") for f in folders[:-1]}
    again = replay_daily_schedule(spark, scratch, raw.raw_orders, raw.raw_order_items, days_per_commit=100)
    assert sorted(list_dirs(spark, f"{scratch}/runs")) == folders
    assert {f: os.path.getmtime(f"{scratch}/runs/{f}/_SUCCESS") for f in folders[:-1]} == kept
    assert os.path.exists(f"{last}/_SUCCESS")
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_replay_restarted_on_a_grown_feed_equals_a_fresh_one(spark, small_dir, scratch):
    from cartwright.plans.incremental import replay_daily_schedule
    from cartwright.sources.tables import RawTables

    raw = RawTables(spark, small_dir)
    # The first replay ends at noon: more rows of its last day arrive afterwards.
    earlier = "ingested_at < timestamp '2025-03-12 12:00:00'"
    replay_daily_schedule(spark, f"{scratch}/grown", raw.raw_orders.where(earlier), raw.raw_order_items.where(earlier))
    grown = replay_daily_schedule(spark, f"{scratch}/grown", raw.raw_orders, raw.raw_order_items)
    fresh = replay_daily_schedule(spark, f"{scratch}/fresh", raw.raw_orders, raw.raw_order_items)
    assert sorted(map(repr, grown.collect())) == sorted(map(repr, fresh.collect()))


def test_replay_of_empty_feeds_is_empty(spark, small_dir, scratch):
    from cartwright.plans.incremental import replay_daily_schedule
    from cartwright.sources.tables import RawTables

    raw = RawTables(spark, small_dir)
    assert replay_daily_schedule(spark, scratch, raw.raw_orders.limit(0), raw.raw_order_items.limit(0)).count() == 0


def test_late_arrival_lateness_counts(spark):
    from datetime import datetime, timezone

    # Made-up feed rows: one on time, one late, one future-dated, one undated.
    day = datetime(2025, 5, 10, 12, tzinfo=timezone.utc)
    rows = [
        (1, date(2025, 5, 10), day),
        (2, date(2025, 5, 1), day),
        (3, date(2025, 6, 1), day),
        (4, None, day),
    ]
    df = spark.createDataFrame(rows, "order_id long, order_date date, ingested_at timestamp")
    r = incremental.late_arrival_profile(df).collect()[0]
    assert (r.rows_loaded, r.late_rows, r.future_rows, r.undated_rows, r.max_lateness_days) == (4, 1, 1, 1, 9)
    assert r.ingest_date == date(2025, 5, 10)


def test_slice_after_first_run_matches_step_by_step(spark, small_dir):
    con = brute_force._connect(small_dir)
    con.execute("CREATE TABLE target AS " + brute_force.FACT_AT.format(visible="ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'"))
    threshold = con.execute("SELECT coalesce(max(order_date), DATE '2024-01-01') FROM target").fetchone()[0]
    source = con.execute("SELECT order_id FROM (" + brute_force.FACT_AT.format(visible="true") + f") WHERE order_date >= DATE '{threshold}'").fetchall()
    got = sorted(r.order_id for r in jobs.incremental_slice(spark, small_dir).collect())
    assert got == sorted(r[0] for r in source)
