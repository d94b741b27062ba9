"""Stateful incremental jobs: order fact loads and the daily-schedule replay.

The target lives in a ``VersionedTable``: a run reads the current version,
writes the merged result as the next version and only then becomes visible,
so a failed run leaves the previous target in place.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions import utc_date
from cartwright.operators import incremental
from cartwright.operators.incremental import DEFAULT_START_DATE
from cartwright.plans.models import WarehouseModels
from cartwright.sources.store import VersionedTable, is_complete
from cartwright.workspace import stored_for_now


def merge_into(target: VersionedTable, current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Merge ``updates`` into ``current`` and publish the result as the target's next version.

    The updates are stored first, so the check for duplicate keys and the
    merge both read them instead of each running the query behind them.
    """
    with stored_for_now(updates, "updates") as stored:
        incremental.require_unique(stored, key)
        return target.publish(incremental.merge_upsert(current, stored, key))


def load_order_fact(
    target: VersionedTable,
    raw_orders: DataFrame,
    raw_order_items: DataFrame,
    start_date: date = DEFAULT_START_DATE,
) -> DataFrame:
    """One incremental run of the order fact against the current target version.

    With no target, the fact is built in full. Otherwise the slice from the
    target's latest order date is rebuilt from all current lines, checked
    for duplicate keys and merged; the merged table is published as a new
    version and returned.
    """
    m = WarehouseModels(raw_orders, raw_order_items)
    current = target.read()
    if current is None:
        return target.publish(m.fct_orders)
    sliced = incremental.incremental_slice(m.stg_orders, current, start_date)
    updates = incremental.fact_rows_for(sliced, m.stg_order_items)
    return merge_into(target, current, updates, "order_id")


def ingested_before(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Feed rows loaded strictly before ``cutoff``: the feed as it stood then."""
    return raw.where(F.col("ingested_at") < F.lit(cutoff))


REPLAY_RUNS = "runs"
REPLAY_TARGET = "target"
EPOCH_DAY = date(1970, 1, 1)


def _load_days(raw_orders: DataFrame, raw_order_items: DataFrame) -> tuple[date, date] | None:
    """First and last load day of both feeds; None when they are empty."""
    loads = raw_orders.select("ingested_at").unionByName(raw_order_items.select("ingested_at"))
    days = loads.agg(utc_date(F.min("ingested_at")).alias("first"), utc_date(F.max("ingested_at")).alias("last")).first()
    return None if days["first"] is None else (days["first"], days["last"])


def replay_daily_schedule(
    spark: SparkSession,
    root: str,
    raw_orders: DataFrame,
    raw_order_items: DataFrame,
    days_per_commit: int = 92,
    start_date: date = DEFAULT_START_DATE,
) -> DataFrame:
    """Replay a daily incremental schedule over a whole feed; return the final target.

    The merges of every run are computed once (``replay_log``) and committed
    below ``root/runs`` in folders of ``days_per_commit`` run days: the target
    after run D is the latest row per order over the run days up to D.

    Folders follow the calendar, whatever day the feed starts or ends on, and
    one is written only when rows of a later day have been loaded, since more
    rows can still arrive for the last day. A replay restarted after a stop,
    or after the feed grew, keeps the committed folders and redoes every run
    day after them. The final target is published last.
    """
    log = incremental.replay_log(raw_orders, raw_order_items, start_date)
    table = VersionedTable(spark, f"{root.rstrip('/')}/{REPLAY_TARGET}")
    loaded = _load_days(raw_orders, raw_order_items)
    if loaded is None:
        return table.publish(log.drop("run_day"))
    first, last = [(day - EPOCH_DAY).days // days_per_commit for day in loaded]

    def folder(period: int) -> str:
        start = EPOCH_DAY + timedelta(days=period * days_per_commit)
        return f"{root.rstrip('/')}/{REPLAY_RUNS}/days={start}_{start + timedelta(days=days_per_commit - 1)}"

    closed = range(first, last)
    missing = [period for period in closed if not is_complete(spark, folder(period))]
    resume = min(missing, default=last)
    period_of = F.floor(F.unix_date("run_day") / days_per_commit).cast("int")
    merges = log.withColumn("period", period_of).where(F.col("period") >= resume)
    # Stored by period, so that each commit reads its own run days alone.
    with stored_for_now(merges, "replay_log", ["period"]) as staged:
        for period in missing:
            staged.where(F.col("period") == period).drop("period").write.mode("overwrite").parquet(folder(period))
        runs = staged.where(F.col("period") == last).drop("period")
        if closed:
            runs = runs.unionByName(spark.read.schema(log.schema).parquet(*[folder(period) for period in closed]))
        return table.publish(incremental.replay_result(runs))
