"""Streaming ingester of landed shop-API batches.

Landed batch files are read as a file stream with the declared nested
schema. Each micro-batch is reshaped into orders, lines, customers and
products (row-local array functions, no shuffle) and appended to one change
log per table; the tables are the latest row per key over their logs, and a
bounded run publishes them at the end. Ids derive from the batch timestamp,
so a batch landed twice, replayed after a failure or read again after a
restart yields the same keys and values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright import schemas
from cartwright.operators import ingest
from cartwright.sources.store import VersionedTable
from cartwright.streaming.changelog import ChangeLog
from cartwright.streaming.feeds import feed_stream

# Which row of a key wins: the greatest batch timestamp, then the later entry within the batch.
WINNER: dict[str, tuple[str, list[str]]] = {
    "orders": ("order_id", ["batch_timestamp"]),
    "order_items": ("order_item_id", ["batch_timestamp"]),
    "customers": ("customer_id", ["batch_timestamp", "user_pos"]),
    "products": ("product_id", ["batch_timestamp"]),
}


def _winner(name: str) -> tuple[str, Column]:
    key, cols = WINNER[name]
    return key, F.struct(*cols)


class IngestTables:
    """Change logs and published tables of orders, lines, customers and products."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.logs = {name: ChangeLog(spark, f"{self.root}/{name}_changes") for name in WINNER}

    def load(self, landed: DataFrame, epoch_id: int) -> None:
        """Reshape one micro-batch of landed batches and append each table's rows."""
        batches = ingest.distinct_batches(landed)
        rows = {
            "orders": ingest.carts_to_orders(batches),
            "order_items": ingest.carts_to_order_items(batches),
            "customers": ingest.users_to_customers(batches, with_position=True).where(F.col("customer_id").isNotNull()),
            "products": ingest.carts_to_products(batches).where(F.col("product_id").isNotNull()),
        }
        for name, df in rows.items():
            self.logs[name].append(df, epoch_id)

    def current(self, name: str) -> DataFrame | None:
        key, order = _winner(name)
        return self.logs[name].current(key, order)

    def compact(self, epoch_id: int) -> None:
        """Reduce every log to its newest rows up to ``epoch_id``."""
        for name, log in self.logs.items():
            log.compact(*_winner(name), epoch_id)

    def publish(self) -> dict[str, DataFrame | None]:
        """Publish every table's current rows as its next version."""
        out = {}
        for name in WINNER:
            key, order = _winner(name)
            table = VersionedTable(self.spark, f"{self.root}/{name}")
            out[name] = self.logs[name].publish_current(key, order, table)
        return out


def ingest_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    available_now: bool = True,
    interval: str = "300 seconds",
    files_per_trigger: int | None = None,
) -> DataFrame | None:
    """Run the ingester over landed batch files; a bounded run stops once the landing is drained."""
    tables = IngestTables(spark, root)
    stream = feed_stream(spark, landing, "api_batches", schemas.API_BATCHES, files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", f"{root}/_checkpoints/ingest").foreachBatch(tables.load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        orders = tables.publish()["orders"]
    else:
        orders = tables.current("orders")
    if orders is None:
        return None
    return orders.select(*schemas.BATCH_ORDER.fieldNames(), "batch_timestamp")
