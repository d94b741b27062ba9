"""Where jobs put the tables they write.

Jobs write their outputs (facts, history versions, landing files, stream
checkpoints) below the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor sees them and a lost executor
never takes a table with it.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartwright.sources.store import remove_folder, stored_bytes, write_table
from cartwright.sources.tables import SOURCE_SCHEMAS, table_path


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A local session without the setting gets a fresh folder of its own; a
    cluster session without it is an error, since a machine-local folder is
    invisible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one job run below the shared root."""
    return f"{shared_root(spark)}/cartwright/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Used between long chains of iterative steps so that a lost executor
    recomputes from the checkpoint rather than from the raw inputs.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new columnar table in the shared folder and return a scan of it.

    For intermediate results that several queries read: each reads only the
    columns it uses, and a lost executor never sends it back to the raw feeds.
    """
    return write_table(df, f"{new_workspace(df.sparkSession, label)}/{label}")


@contextmanager
def stored_for_now(df: DataFrame, label: str, partition_by: list[str] | None = None) -> Iterator[DataFrame]:
    """Like ``stored_copy``, for a block of work: the copy is removed when the block ends."""
    folder = new_workspace(df.sparkSession, label)
    try:
        yield write_table(df, folder, partition_by)
    finally:
        remove_folder(df.sparkSession, folder)


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove each query's shuffle files as soon as it ends, for jobs of many steps that store what each returns."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


TASK_BYTES = 32 * 1024 * 1024
"""Most that a task of ``bounded_tasks`` reads from files or from one coalesced shuffle partition."""

FEED_BYTES_PER_PARTITION = 8 * 1024 * 1024
"""Stored feed bytes per shuffle partition; rows take several times their stored size once they are decoded."""


@contextmanager
def bounded_tasks(spark: SparkSession, data_dir: str) -> Iterator[None]:
    """Run a block of work in tasks whose memory does not grow with the feeds: larger feeds get more tasks.

    With a fixed number of shuffle partitions, and file splits that grow up to
    their limit, each task's sorts and hash tables would grow with the input.
    The session's own settings stay where they already make smaller tasks.
    """
    feeds = sum(stored_bytes(spark, table_path(data_dir, name)) for name in SOURCE_SCHEMAS)
    partitions, split, advisory = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: spark.conf.get(name) for name in (partitions, split, advisory)}
    spark.conf.set(partitions, str(max(int(before[partitions]), feeds // FEED_BYTES_PER_PARTITION)))
    for name in (split, advisory):
        spark.conf.set(name, str(min(_in_bytes(before[name]), TASK_BYTES)))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _in_bytes(size: str) -> int:
    """Bytes of a size setting such as ``64m``, ``128MB`` or ``1048576b``."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
