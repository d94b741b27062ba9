"""Headed UTF-8 CSV export and import that lose nothing.

An empty table writes nothing. Fields holding the delimiter, quotes, tabs or
line breaks are quoted and
quotes doubled; leading and trailing spaces are written as they are; a null
is an empty unquoted field while an empty string is written as ``""``;
timestamps keep microseconds. Reading uses the declared schema, allows
quoted line breaks and fails on a malformed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwright.sources.store import path_exists

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

READ_NULL_MARKER = "\u0000"
"""What the parser reports for an unquoted empty field when reading: it maps
to null, while a quoted empty field stays an empty string."""

_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> bool:
    """Write ``df`` as headed UTF-8 CSV, replacing ``path``; an empty ``df`` writes nothing.

    Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quoteAll", "false")
        .csv(path)
    )
    return True


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV written by ``write_csv`` with a declared schema, failing on malformed rows.

    A path where nothing was written (an empty export) reads as no rows.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("nullValue", READ_NULL_MARKER)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_enriched_orders(spark: SparkSession, path: str) -> DataFrame:
    """The exported one-row-per-order reporting table, with parsed dates and exact totals."""
    from cartwright.schemas import ORDERS_ENRICHED

    return read_csv(spark, path, ORDERS_ENRICHED)
