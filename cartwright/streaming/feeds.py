"""Streams of the raw order and line feeds: deduplicated orders, the order fact, the daily report.

The latest row per key lives in Spark's state store: a feed stream is a
streaming ``max_by`` aggregation by key in update mode, so a micro-batch
emits only the keys it touched. Sinks are idempotent: a micro-batch replayed
after a failure rewrites the same rows. Checkpoints record processed files
and the state store, so a restarted query resumes where it stopped.

* Deduplicated orders: changed orders are appended to a change log.
* Order fact: line versions become signed per-order deltas, which a
  per-order state aggregation turns into changed fact rows.
* The daily report chains the same line deltas further (see ``report``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwright import schemas
from cartwright.functions import cents_to_euros
from cartwright.operators import marts
from cartwright.operators.staging import clean_order_columns, is_real_order
from cartwright.sources.store import VersionedTable
from cartwright.streaming.changelog import EPOCH, ChangeLog
from cartwright.streaming.shares import newer_rows, packed, share_of, unpacked

ORDER_FIELDS = [f.name for f in schemas.RAW_ORDERS.fields]


def feed_stream(spark: SparkSession, folder: str, table: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one feed landed in ``folder``, as files or as folders of part files (named ``<table>*.parquet``)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{table}*.parquet")


def latest_rows(stream: DataFrame, key: str, order_col: str = "ingested_at") -> DataFrame:
    """Streaming latest-row-per-key: the state store keeps one row per key."""
    return (
        stream.groupBy(key)
        .agg(F.max_by(F.struct(*stream.columns), F.col(order_col)).alias("_latest"))
        .select("_latest.*")
    )


def _run(stream: DataFrame, sink, checkpoint: str, available_now: bool, interval: str | None):
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "5 minutes")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def dedup_order_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    available_now: bool = True,
    interval: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame | None:
    """Keep the latest delivered version of each order from the order feed stream.

    The state store holds the latest row per order; each micro-batch appends
    only the orders it changed to a change log. A bounded run publishes the
    deduplicated table at the end.
    """
    log = ChangeLog(spark, f"{root}/orders_latest_changes")
    stream = latest_rows(feed_stream(spark, landing, "raw_orders", schemas.RAW_ORDERS, files_per_trigger), "order_id")
    _run(stream, lambda batch, epoch_id: log.append(batch, epoch_id), f"{root}/_checkpoints/orders_latest", available_now, interval)
    table = VersionedTable(spark, f"{root}/orders_latest")
    return log.publish_current("order_id", F.col("ingested_at"), table)


# Order fact stream: line deltas, then per-order state ----------------------------------

LINE_STATE = "lines binary"
LINE_DELTA = (
    "order_id long, product_id long, line_delta int, quantity_delta long, quantity_known_delta int, "
    "cents_delta long, cents_known_delta int"
)


def _signed_totals(lines, sign: int):
    """What lines add to their orders (``sign`` 1) or take back from them (-1); lines without an order have no part."""
    import pandas as pd

    lines = lines[lines["has_order"]]
    priced = lines["has_quantity"] & lines["has_cents"]
    return pd.DataFrame(
        {
            "order_id": lines["order_id"],
            "product_id": lines["product_id"].astype("Int64").where(lines["has_product"]),
            "line_delta": sign,
            "quantity_delta": sign * lines["quantity"],
            "quantity_known_delta": sign * lines["has_quantity"].astype("int32"),
            "cents_delta": sign * lines["quantity"] * lines["cents"],
            "cents_known_delta": sign * priced.astype("int32"),
        }
    )


def line_deltas(key, batches, state):
    """Per share of lines: when a newer version of a line arrives, retract the old one's totals from its order and add the new.

    The state holds the current version of every line of the share. Nulls
    travel as flags beside zero-filled values so ids never pass through
    floating point; load times are epoch microseconds.
    """
    import pandas as pd

    rows = pd.concat(list(batches), ignore_index=True).drop(columns="share")
    held = unpacked(state.get[0]) if state.exists else None
    changed, replaced = newer_rows(rows, held, "order_item_id", "ingested_micros")
    if changed.empty:
        return
    if held is None:
        state.update((packed(changed),))
        deltas = _signed_totals(changed, 1)
    else:
        state.update((packed(pd.concat([held[~replaced], changed], ignore_index=True)),))
        deltas = pd.concat([_signed_totals(held[replaced], -1), _signed_totals(changed, 1)], ignore_index=True)
    if len(deltas):
        yield deltas


def line_delta_stream(items: DataFrame) -> DataFrame:
    """Signed changes to per-order line totals, from the line feed stream."""
    zero = F.lit(0).cast("long")
    flagged = items.select(
        share_of("order_item_id").alias("share"),
        F.coalesce("order_item_id", zero).alias("order_item_id"),
        # Load times travel as epoch microseconds: exact, and free of any local time zone.
        F.unix_micros("ingested_at").alias("ingested_micros"),
        F.col("order_id").isNotNull().alias("has_order"),
        F.coalesce("order_id", zero).alias("order_id"),
        F.col("product_id").isNotNull().alias("has_product"),
        F.coalesce("product_id", zero).alias("product_id"),
        F.col("quantity").isNotNull().alias("has_quantity"),
        F.coalesce(F.col("quantity").cast("long"), zero).alias("quantity"),
        F.col("unit_price_cents").isNotNull().alias("has_cents"),
        F.coalesce("unit_price_cents", zero).alias("cents"),
    )
    return flagged.groupBy("share").applyInPandasWithState(line_deltas, LINE_DELTA, LINE_STATE, "append", "NoTimeout")


def order_state_stream(orders: DataFrame, deltas: DataFrame) -> DataFrame:
    """Per order: its latest header row and the running line totals, kept in the state store."""
    o = orders.select(
        "order_id",
        F.struct(*ORDER_FIELDS).alias("order_row"),
        F.col("ingested_at").alias("_ts"),
        F.lit(None).cast("int").alias("line_delta"),
        F.lit(None).cast("long").alias("quantity_delta"),
        F.lit(None).cast("long").alias("cents_delta"),
    )
    d = deltas.select(
        "order_id",
        F.lit(None).cast(schemas.RAW_ORDERS).alias("order_row"),
        F.lit(None).cast("timestamp").alias("_ts"),
        "line_delta",
        "quantity_delta",
        "cents_delta",
    )
    return o.unionByName(d).groupBy("order_id").agg(
        F.max_by("order_row", "_ts").alias("order_row"),
        F.sum("line_delta").alias("lines"),
        F.sum("quantity_delta").alias("quantity"),
        F.sum("cents_delta").alias("cents"),
    )


def fact_changes(order_state: DataFrame) -> DataFrame:
    """Fact rows of changed orders, flagged as deleted where an order is not (or no longer) clean.

    A single pass: the batch would otherwise update the state store once per use.
    """
    totals = [
        cents_to_euros(F.col("cents")).cast(schemas.MONEY).alias("total_amount"),
        F.col("quantity").alias("item_count"),
        F.col("lines").cast("long").alias("line_item_count"),
    ]
    header = [F.col(f"order_row.{c}") for c in ORDER_FIELDS if c not in ("order_id", "ingested_at")]
    orders = order_state.select("order_id", *header, *totals).withColumn("deleted", ~is_real_order())
    carried = ("total_amount", "item_count", "line_item_count", "deleted")
    return marts.order_fact_columns(clean_order_columns(orders, carried), keep=("deleted",))


def order_fact_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    available_now: bool = True,
    interval: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame | None:
    """Keep the order fact current from the order and line feed streams.

    Two chained queries: the first turns line versions into signed deltas
    (retracting a replaced version from whichever order held it) and writes
    them with the exactly-once file sink; the second keeps each order's
    latest header and running totals in the state store and appends the
    changed fact rows to a change log. A micro-batch touches the shares of
    lines that its changes fall into, never the fact itself.
    """
    deltas_path = f"{root}/line_deltas"
    items = feed_stream(spark, landing, "raw_order_items", schemas.RAW_ORDER_ITEMS, files_per_trigger)
    writer = (
        line_delta_stream(items)
        .writeStream.format("parquet")
        .option("path", deltas_path)
        .option("checkpointLocation", f"{root}/_checkpoints/line_deltas")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "5 minutes")
    lines_query = writer.start()
    if available_now:
        lines_query.awaitTermination()

    log = ChangeLog(spark, f"{root}/fct_orders_changes")
    orders = feed_stream(spark, landing, "raw_orders", schemas.RAW_ORDERS, files_per_trigger)
    deltas = spark.readStream.schema(LINE_DELTA).parquet(deltas_path)
    state = order_state_stream(orders, deltas)
    _run(state, lambda batch, epoch_id: log.append(fact_changes(batch), epoch_id), f"{root}/_checkpoints/order_fact", available_now, interval)

    current = log.current("order_id", F.col(EPOCH))
    if current is None:
        return None
    table = VersionedTable(spark, f"{root}/fct_orders")
    return table.publish(current.where(~F.col("deleted")).drop("deleted"))
