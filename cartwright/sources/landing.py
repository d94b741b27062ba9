"""Landing folder of batch documents: one UTF-8 JSON document per batch.

Documents are written below ``batch=<timestamp with ':' replaced by '-'>``
folders, so no file or folder name holds a colon (which breaks Hadoop paths).
Writing with dynamic partition overwrite replaces exactly the batches being
landed: landing a batch again swaps its document and adds no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_FOLDER = "batch"


def batch_folder_key(ts_col: str = "batch_timestamp"):
    """Colon-free folder key of a batch timestamp."""
    return F.regexp_replace(F.col(ts_col), ":", "-")


def write_batches(documents: DataFrame, landing: str) -> None:
    """Land every document row as one JSON document in its batch's folder."""
    keyed = documents.withColumn(BATCH_FOLDER, batch_folder_key())
    (
        keyed.repartition(BATCH_FOLDER)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("encoding", "UTF-8")
        .option("ignoreNullFields", "false")
        .partitionBy(BATCH_FOLDER)
        .json(landing)
    )


def read_batches(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    """Read landed documents with a declared schema, failing on a malformed document."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("basePath", landing)
        .json(f"{landing.rstrip('/')}/{BATCH_FOLDER}=*")
        .select(*schema.fieldNames())
    )
