"""Scans of the raw feeds and of tables built earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwright import schemas

SOURCE_SCHEMAS: dict[str, StructType] = {
    **schemas.RAW_TABLES,
    "customer_extracts": schemas.CUSTOMER_EXTRACTS,
    "api_batches": schemas.API_BATCHES,
    "check_runs": schemas.CHECK_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet dataset per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw feed with its declared schema.

    Parquet keeps column pruning and filter pushdown, so a job that needs two
    columns of a feed reads only those two.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table built earlier, optionally with a declared schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class RawTables:
    """Lazy handles on the raw feeds of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return read_source(self.spark, self.data_dir, name)
        raise AttributeError(name)
