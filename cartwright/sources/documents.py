"""Saved JSON documents: shop-API responses and data-quality test-run files.

Documents are indented JSON objects, so they are read whole (``multiLine``)
with a declared schema; a malformed document fails the read instead of
turning into a row of nulls. A top-level array missing from a response reads
as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cartwright import schemas


DOCUMENT_OPEN_BYTES = 64 * 1024
"""What opening a document counts for when documents are dealt to tasks."""


@contextmanager
def many_documents_a_task(spark: SparkSession) -> Iterator[None]:
    """Run a block of work that reads small documents in tasks of hundreds of them.

    Spark counts opening a file like reading 4 MB, so a task would get a few
    documents only, and each of those tasks has its own output for every
    shuffle partition. Reads that start after the block are dealt as before.
    """
    setting = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(DOCUMENT_OPEN_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per JSON document under ``path``, failing on a malformed one."""
    return spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)


def _empty_if_missing(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.array().cast(f.dataType)).alias(f.name)
            if isinstance(f.dataType, ArrayType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


_NAMED_TIME = r"(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2})"


def _responses(spark: SparkSession, path: str, array: str) -> DataFrame:
    """The saved answers of one kind, each with the batch timestamp that its name carries."""
    saved = read_documents(spark, path, StructType([schemas.API_BATCHES[array]])).select(array, F.col("_metadata.file_path").alias("path"))
    named = F.regexp_extract("path", _NAMED_TIME, 1)
    unnamed = F.raise_error(F.concat(F.lit("no batch timestamp in the name of "), "path")).cast("string")
    time = F.regexp_replace(named, r"T(\d{2})-(\d{2})-(\d{2})", "T$1:$2:$3")
    return saved.select(F.when(named == "", unnamed).otherwise(time).alias("batch_timestamp"), array).dropDuplicates(["batch_timestamp"])


def read_api_responses(spark: SparkSession, users_path: str, carts_path: str) -> DataFrame:
    """Batches from the shop's saved answers: a document of users and one of carts each, paired by the time in their names.

    A missing array reads as empty. A document that isn't valid JSON stops the
    read with an error that names it, and so does a batch with one answer only.
    """
    users, carts = _responses(spark, users_path, "users"), _responses(spark, carts_path, "carts")
    paired = users.withColumn("has_users", F.lit(True)).join(carts.withColumn("has_carts", F.lit(True)), "batch_timestamp", "full")
    alone = F.raise_error(F.concat(F.lit("only one saved answer for batch "), "batch_timestamp")).cast("string")
    checked = F.when(F.col("has_users") & F.col("has_carts"), F.col("batch_timestamp")).otherwise(alone)
    return _empty_if_missing(paired.withColumn("batch_timestamp", checked), schemas.API_BATCHES)


def read_check_run_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored test-run files: run id, generation time and the results array."""
    return _empty_if_missing(read_documents(spark, path, schemas.CHECK_RUNS), schemas.CHECK_RUNS)
