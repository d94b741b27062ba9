"""Spark settings the warehouse jobs are planned for.

``builder`` returns a session builder with adaptive execution (runtime
partition coalescing, skewed-partition splitting, broadcast only below a
measured size), UTC session time, and partition sizes suited to large feeds.
Cluster-specific settings (executors, memory, the shared checkpoint folder)
come from the submitting environment, not from here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024
"""Target size of a shuffle partition after adaptive coalescing."""

MAX_SPLIT_BYTES = 256 * 1024 * 1024
"""Largest Parquet input split read by one task."""

BROADCAST_BELOW_BYTES = 64 * 1024 * 1024
"""Adaptive execution broadcasts a join side only when its measured size is below this."""

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(BROADCAST_BELOW_BYTES),
    "spark.sql.files.maxPartitionBytes": str(MAX_SPLIT_BYTES),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = ADVISORY_PARTITION_BYTES) -> int:
    """Initial shuffle partition count so each partition starts near ``partition_bytes``.

    Adaptive execution coalesces them at run time, so erring high is cheap
    while erring low makes tasks spill.
    """
    return max(8, -(-input_bytes // partition_bytes))


def builder(app_name: str = "cartwright", input_bytes: int | None = None) -> SparkSession.Builder:
    """A session builder with the warehouse's settings; pass the feed size to size shuffles."""
    b = SparkSession.builder.appName(app_name)
    for key, value in SETTINGS.items():
        b = b.config(key, value)
    if input_bytes is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    return b
