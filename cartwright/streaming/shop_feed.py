"""From landed shop batches to the dashboard's reporting table, without a stop.

Every arrival is reshaped and filed in the change logs of orders, lines,
customers and products. The starting tables and the newest logged row per key
then make the loaded raw tables, from which the reporting table is published
anew. Tables are published as versions, so the dashboard always reads a
complete one. Which row wins depends on batch timestamps alone: arrival order,
repeats, and how many batches arrive together make no difference, and a
restart continues from the checkpoint and the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwright import schemas
from cartwright.operators import ingest
from cartwright.plans.models import WarehouseModels
from cartwright.sources.store import VersionedTable
from cartwright.streaming.feeds import feed_stream
from cartwright.streaming.ingest import IngestTables

LOADED = {
    "raw_orders": ("orders", "order_id"),
    "raw_order_items": ("order_items", "order_item_id"),
    "raw_products": ("products", "product_id"),
    "raw_customers": ("customers", "customer_id"),
}
"""The raw tables, the change log that each is loaded from, and its key."""

COMPACT_EVERY = 50
"""Arrivals after which the change logs are reduced to their newest rows."""


class ShopFeed:
    """The flow below ``root``, on top of the four raw tables in ``start``."""

    def __init__(self, spark: SparkSession, root: str, start: dict[str, DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.start = start
        self.changes = IngestTables(spark, self.root)
        self.report = VersionedTable(spark, f"{self.root}/orders_enriched")

    def arrived(self, landed: DataFrame, epoch_id: int) -> None:
        """Load one arrival and publish everything it changes."""
        kept = landed.persist()
        self.changes.load(kept, epoch_id)
        kept.unpersist()
        if (epoch_id + 1) % COMPACT_EVERY == 0:
            self.changes.compact(epoch_id)
        self.publish()

    def publish(self) -> DataFrame:
        """Write the loaded raw tables and the reporting table built from them as new versions."""
        loaded = {}
        for name, (log, key) in LOADED.items():
            rows, updates = self.start[name], self.changes.current(log)
            if updates is not None:
                if "ingested_at" in rows.columns:
                    updates = ingest.with_load_time(updates)
                rows = ingest.upsert_rows(rows, updates.select(*rows.columns), key)
            loaded[name] = VersionedTable(self.spark, f"{self.root}/{name}").publish(rows)
        return self.report.publish(WarehouseModels(**loaded).orders_enriched)

    def run(self, landing: str, available_now: bool = False, interval: str = "300 seconds", files_per_trigger: int | None = None) -> StreamingQuery:
        """Start loading what lands in ``landing``.

        The query runs until it is stopped, or with ``available_now`` until
        everything landed so far is loaded.
        """
        stream = feed_stream(self.spark, landing, "api_batches", schemas.API_BATCHES, files_per_trigger)
        writer = stream.writeStream.option("checkpointLocation", f"{self.root}/_checkpoints/shop_feed").foreachBatch(self.arrived)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    def reporting_table(self) -> DataFrame:
        """The newest reporting table; without any arrival, that of the starting tables."""
        current = self.report.read()
        return self.publish() if current is None else current
