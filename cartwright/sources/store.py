"""Publishing tables: plain overwrite, and numbered versions switched after success.

Parquet has no transactional ``MERGE``, and Spark refuses to overwrite a
table it is reading. A ``VersionedTable`` writes every new state to a new
numbered folder; Spark's job commit writes ``_SUCCESS`` last, so readers
only ever see the newest complete version and a failed write leaves the
previous one in place.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

OPEN_FOLDERS = 64
"""Folders that a task writes to side by side; rows for any further ones are sorted by folder first."""

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_VERSION = re.compile(r"^v=(\d+)$")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files below ``path``; 0 when it does not exist."""
    fs, hpath = _hadoop_fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made for itself."""
    fs, hpath = _hadoop_fs(spark, path)
    fs.delete(hpath, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` whole and return a scan of what was written.

    With ``partition_by`` each task writes its own rows straight into their
    folders, with up to ``OPEN_FOLDERS`` files open side by side, so the rows
    are neither shuffled nor sorted first. A folder gets at most one file per
    task. Readers filtering on the partition columns skip the other folders.
    """
    spark = df.sparkSession
    if partition_by:
        before = spark.conf.get(_OPEN_FILES)
        spark.conf.set(_OPEN_FILES, str(OPEN_FOLDERS))
        try:
            _writer(df).option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
        finally:
            spark.conf.set(_OPEN_FILES, before)
    else:
        _writer(df).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").option("compression", "zstd")


class VersionedTable:
    """A table kept as immutable numbered versions below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        found = []
        for name in list_dirs(self.spark, self.root):
            m = _VERSION.match(name)
            if m and is_complete(self.spark, self._path(int(m.group(1)))):
                found.append(int(m.group(1)))
        return sorted(found)

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def current_version(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The newest complete version (or the given one); None when nothing was published."""
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self._path(version))

    def publish(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and return a scan of it.

        Numbers are taken past every folder present, complete or not, so a
        retry never writes into the leftovers of a failed attempt.
        """
        taken = [int(m.group(1)) for m in (_VERSION.match(n) for n in list_dirs(self.spark, self.root)) if m]
        path = self._path(max(taken, default=0) + 1)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
