"""Incremental loading of the order fact.

A run slices the cleaned orders dated on or after the target's latest order
date (the last day is redone), rebuilds their fact rows from all current
lines and merges them by ``order_id``: matched rows are replaced whole, new
ones inserted, nothing deleted.

``replay_log`` answers "what would a daily incremental schedule have loaded?"
over a whole feed without running one job per day. It derives, for every
order and every day on which its data changed, the fact row a run on that day
would compute and whether that run's slice selects it; the last selected row
per order is the target after the final run. All of it is joins and
aggregates keyed by order, line and day, so it scales with the feed rather
than with the number of days times the feed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.functions import line_total, utc_date
from cartwright.operators import marts
from cartwright.operators.staging import clean_orders

DEFAULT_START_DATE = date(2024, 1, 1)


def slice_threshold(target: DataFrame, start_date: date = DEFAULT_START_DATE) -> Column:
    """The target's greatest order date as a scalar subquery, ``start_date`` when it is null."""
    return F.coalesce(target.select(F.max("order_date")).scalar(), F.lit(start_date))


def incremental_slice(source: DataFrame, target: DataFrame | None, start_date: date = DEFAULT_START_DATE) -> DataFrame:
    """Source orders an incremental run reprocesses; every row when there is no target."""
    if target is None:
        return source
    return source.where(F.col("order_date") >= slice_threshold(target, start_date))


def require_unique(updates: DataFrame, key: str) -> None:
    """Fail when the updates hold a key twice: a merge must replace each row by exactly one."""
    twice = updates.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if twice:
        raise ValueError(f"updates hold {key} {twice[0][key]} more than once")


def merge_upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Target rows without an update, plus every update row (replacing matched keys whole)."""
    kept = target.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def fact_rows_for(orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Order fact rows of ``orders``, totalling only the lines of those orders.

    The lines are semi-joined to the sliced orders before aggregation, so a
    run reads all lines but aggregates only the slice's.
    """
    lines = stg_order_items.join(orders.select("order_id"), "order_id", "left_semi")
    return marts.fct_orders(orders, marts.order_totals(lines))


def changed_order_ids(raw_orders: DataFrame, raw_order_items: DataFrame, since) -> DataFrame:
    """Distinct order ids with an order or line row ingested at or after ``since``."""
    o = raw_orders.where(F.col("ingested_at") >= F.lit(since)).select("order_id")
    i = raw_order_items.where(F.col("ingested_at") >= F.lit(since)).select("order_id")
    return o.unionByName(i).where(F.col("order_id").isNotNull()).distinct()


def late_arrival_profile(raw_orders: DataFrame) -> DataFrame:
    """Per load day: rows loaded, late (> 1 day), future-dated and undated rows, largest lateness."""
    rows = raw_orders.select(utc_date("ingested_at").alias("ingest_date"), "order_date").withColumn(
        "lateness", F.datediff("ingest_date", "order_date")
    )
    return (
        rows.groupBy("ingest_date")
        .agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.count_if(F.col("lateness") > 1).alias("late_rows"),
            F.count_if(F.col("order_date") > F.col("ingest_date")).alias("future_rows"),
            F.count_if(F.col("order_date").isNull()).alias("undated_rows"),
            F.max(F.when(F.col("lateness") >= 0, F.col("lateness"))).alias("max_lateness_days"),
        )
        .orderBy("ingest_date")
    )


# Replay of a daily schedule --------------------------------------------------------


def _day_versions(raw: DataFrame, key: str) -> DataFrame:
    """Per key and UTC load day, the row visible at the end of that day.

    Adds ``next_day`` (the key's next load day, null for the last) and, for
    lines, ``prev_order_id`` (the order of the line's previous version).
    """
    cols = [c for c in raw.columns if c not in (key, "ingested_at")]
    per_day = (
        raw.withColumn("day", utc_date("ingested_at"))
        .groupBy(key, "day")
        .agg(F.max_by(F.struct(*cols), F.col("ingested_at")).alias("_v"))
        .select(key, "day", "_v.*")
    )
    by_key = Window.partitionBy(key).orderBy("day")
    out = per_day.withColumn("next_day", F.lead("day").over(by_key))
    if key != "order_id":
        out = out.withColumn("prev_order_id", F.lag("order_id").over(by_key))
    return out


def _current_on(versions: DataFrame, run_day: Column) -> Column:
    return (versions["day"] <= run_day) & (versions["next_day"].isNull() | (run_day < versions["next_day"]))


def _slice_thresholds(cleaned_versions: DataFrame, all_days: DataFrame, start_date: date) -> DataFrame:
    """Per load day: whether it is the first run, and the slice's lower date bound.

    The target's greatest order date after run D is the running maximum of
    the greatest cleaned order date loaded per day, from the first run whose
    target holds a dated order. The table has one row per calendar day, so
    its unpartitioned window stays small whatever the feed size.
    """
    per_day = all_days.join(
        cleaned_versions.groupBy("day").agg(F.max("order_date").alias("newest")), "day", "left"
    )
    everything = Window.partitionBy()
    first_day = F.min("day").over(everything)
    starts = (F.col("day") == F.col("first_day")) & F.col("newest").isNotNull() | (
        F.col("newest") >= F.lit(start_date)
    )
    with_start = per_day.withColumn("first_day", first_day).withColumn(
        "target_dated_from", F.min(F.when(starts, F.col("day"))).over(everything)
    )
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    loaded = F.when(F.col("day") >= F.col("target_dated_from"), F.col("newest"))
    return with_start.select(
        "day",
        (F.col("day") == F.col("first_day")).alias("first_run"),
        F.coalesce(F.max(loaded).over(earlier), F.lit(start_date)).alias("threshold"),
    )


def replay_log(raw_orders: DataFrame, raw_order_items: DataFrame, start_date: date = DEFAULT_START_DATE) -> DataFrame:
    """Every merge a daily incremental schedule performs: one fact row per (run_day, selected order).

    Run D sees the rows ingested before D + 1 day. The first run builds the
    fact from everything visible; later runs select cleaned orders dated on
    or after the target's greatest order date (``start_date`` while that is
    null) and replace them by their recomputed fact rows. An order's row can
    only change on a day its own data changes, and the date bound only rises,
    so checking those days is enough.
    """
    order_versions = _day_versions(raw_orders, "order_id")
    line_versions = _day_versions(raw_order_items, "order_item_id")

    # Days on which an order's fact row can change: a new order version, a
    # line arriving in it, or a line moving out of it to another order.
    events = (
        order_versions.select("order_id", F.col("day").alias("run_day"))
        .unionByName(line_versions.select("order_id", F.col("day").alias("run_day")))
        .unionByName(
            line_versions.where(~F.col("prev_order_id").eqNullSafe(F.col("order_id"))).select(
                F.col("prev_order_id").alias("order_id"), F.col("day").alias("run_day")
            )
        )
        .where(F.col("order_id").isNotNull())
        .distinct()
    )

    # The cleaned order version current on each event day; none before the order arrives.
    ov = order_versions.withColumnRenamed("order_id", "_oid")
    with_order = events.join(ov, (events["order_id"] == ov["_oid"]) & _current_on(ov, events["run_day"]))
    cleaned = clean_orders(with_order, keep=("run_day",))

    # Totals of the lines current on each event day.
    lv = line_versions.select(
        F.col("order_id").alias("_oid"),
        "day",
        "next_day",
        "quantity",
        line_total("quantity", "unit_price_cents").alias("line_total"),
    )
    totals = (
        events.join(lv, (events["order_id"] == lv["_oid"]) & _current_on(lv, events["run_day"]))
        .groupBy("order_id", "run_day")
        .agg(
            F.sum("line_total").cast(marts.MONEY).alias("total_amount"),
            F.sum("quantity").alias("item_count"),
            F.count(F.lit(1)).alias("line_item_count"),
        )
    )

    days = (
        order_versions.select("day").unionByName(line_versions.select("day")).distinct()
    )
    thresholds = _slice_thresholds(
        clean_orders(order_versions, keep=("day",)), days, start_date
    )
    # One row per load day: adaptive execution broadcasts it after measuring it.
    selected = cleaned.join(thresholds.withColumnRenamed("day", "run_day"), "run_day").where(
        F.col("first_run") | (F.col("order_date") >= F.col("threshold"))
    )
    facts = selected.join(totals, ["order_id", "run_day"], "left")
    return marts.order_fact_columns(facts, keep=("run_day",))


def replay_result(log: DataFrame) -> DataFrame:
    """The target after the last run: per order, the row of its latest merge."""
    cols = [c for c in log.columns if c != "run_day"]
    return log.groupBy("order_id").agg(F.max_by(F.struct(*cols), F.col("run_day")).alias("_r")).select("_r.*")


def fact_differences(full: DataFrame, incremental: DataFrame, compared: list[str]) -> DataFrame:
    """Orders whose incremental fact row differs from the full rebuild: missing, extra or stale."""
    f = full.select("order_id", *[F.col(c).alias(f"f_{c}") for c in compared], F.lit(True).alias("_f"))
    i = incremental.select("order_id", *[F.col(c).alias(f"i_{c}") for c in compared], F.lit(True).alias("_i"))
    j = f.join(i, "order_id", "full")
    in_full = F.coalesce("_f", F.lit(False))
    in_inc = F.coalesce("_i", F.lit(False))
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"f_{c}").eqNullSafe(F.col(f"i_{c}"))
    issue = (
        F.when(in_full & ~in_inc, F.lit("missing"))
        .when(in_inc & ~in_full, F.lit("extra"))
        .when(differs, F.lit("stale"))
    )
    return (
        j.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(
            "order_id",
            "issue",
            F.col("f_status").alias("full_status"),
            F.col("i_status").alias("incremental_status"),
            F.col("f_total_amount").alias("full_total_amount"),
            F.col("i_total_amount").alias("incremental_total_amount"),
        )
    )
