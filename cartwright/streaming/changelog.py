"""Append-only change logs written by streaming sinks.

A micro-batch sink writes only the rows its batch changed, into a folder
named by the batch id. A batch replayed after a failure finds its folder
committed and writes nothing, so the log is exactly-once without a
transaction. The
current table is the latest row per key over all committed folders; a
bounded run ends by publishing that view as a versioned table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.sources.store import VersionedTable, is_complete, list_dirs

EPOCH = "epoch"
COMPACTED = "upto"


class ChangeLog:
    """Changed rows of a table, one folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def append(self, changes: DataFrame, epoch_id: int) -> None:
        """Write one micro-batch's changes once.

        A replayed batch whose folder already committed is skipped; a folder
        left half-written by an earlier attempt of the same batch is replaced.
        """
        folder = f"{self.root}/{EPOCH}={epoch_id:012d}"
        if not is_complete(self.spark, folder):
            changes.write.mode("overwrite").parquet(folder)

    def _complete(self, kind: str) -> list[tuple[int, str]]:
        """Batch ids and paths of the committed folders of one kind, in order."""
        named = [(int(d.partition("=")[2]), f"{self.root}/{d}") for d in list_dirs(self.spark, self.root) if d.startswith(f"{kind}=")]
        return [(epoch, path) for epoch, path in sorted(named) if is_complete(self.spark, path)]

    def changes(self) -> DataFrame | None:
        """Every committed change since the last compaction, and what that kept, with the batch id each came from."""
        compacted = self._complete(COMPACTED)[-1:]
        tables = [self.spark.read.parquet(path) for _, path in compacted]
        folders = [path for epoch, path in self._complete(EPOCH) if not compacted or epoch > compacted[0][0]]
        if folders:
            tables.append(self.spark.read.option("basePath", self.root).parquet(*folders))
        return reduce(DataFrame.unionByName, tables) if tables else None

    def _newest(self, key: str, order: Column) -> DataFrame | None:
        rows = self.changes()
        return None if rows is None else rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), order).alias("_c")).select("_c.*")

    def current(self, key: str, order: Column) -> DataFrame | None:
        """Per key, the change with the greatest ``order`` (a column or struct of the change rows)."""
        rows = self._newest(key, order)
        return None if rows is None else rows.drop(EPOCH)

    def compact(self, key: str, order: Column, epoch_id: int) -> None:
        """Store the newest rows of all batches up to ``epoch_id``, so that readers pass over the folders before."""
        rows = self._newest(key, order)
        folder = f"{self.root}/{COMPACTED}={epoch_id:012d}"
        if rows is not None and not is_complete(self.spark, folder):
            rows.write.mode("overwrite").parquet(folder)

    def publish_current(self, key: str, order: Column, table: VersionedTable) -> DataFrame | None:
        """Write the current view as the table's next version (compaction of the log)."""
        view = self.current(key, order)
        return None if view is None else table.publish(view)
