"""Customer history runs over successive full extracts.

Extracts are grouped by the UTC date of ``extracted_at``; each group is one
run whose run time is its greatest ``extracted_at``. Runs apply oldest first
and store their versions after each, so every run starts from a written table
rather than from the lineage of all earlier runs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.functions import utc_date
from cartwright.operators import history
from cartwright.sources.store import is_complete, list_dirs
from cartwright.workspace import cut_lineage

RUN = "run"
IS_OPEN = "is_open"


def extract_runs(extracts: DataFrame) -> DataFrame:
    """One row per extract: its UTC day and its run time (greatest extracted_at), checkpointed."""
    runs = extracts.groupBy(utc_date("extracted_at").alias("extract_day")).agg(
        F.max("extracted_at").alias("run_time")
    )
    return cut_lineage(runs)


def run_snapshots(
    spark: SparkSession,
    extracts: DataFrame,
    root: str,
    snapshot: Callable[[DataFrame | None, DataFrame, object], DataFrame],
    columns: str,
) -> DataFrame:
    """Apply every extract in order with ``snapshot``; return the final history.

    Of a key's rows within one extract, that extracted last counts. Each run
    reads its extract and the open versions, and stores what it made of them
    in a folder of its own: the versions it closed, which no later run reads
    or writes again, apart from those it left open. The history is every
    run's closed versions and the last run's open ones.

    A run whose folder is complete is not repeated, so a stopped job resumes
    at the first extract not yet applied, and a new extract costs one run.
    Without extracts the history is empty and has ``columns``.
    """
    stored = f"{columns}, {RUN} date, {IS_OPEN} int"

    def versions(is_open: int, folders: list[str]) -> DataFrame:
        rows = spark.read.schema(stored).option("basePath", root).parquet(*folders)
        return rows.where(F.col(IS_OPEN) == is_open).drop(RUN, IS_OPEN)

    runs = extract_runs(extracts)
    done = sorted(f"{root}/{name}" for name in list_dirs(spark, root) if name.startswith(f"{RUN}="))
    done = [folder for folder in done if is_complete(spark, folder)]
    for day in [r["extract_day"] for r in runs.orderBy("extract_day").collect()]:
        folder = f"{root}/{RUN}={day}"
        if done and folder <= done[-1]:
            continue
        # Bounds that Parquet can compare with a row group's statistics.
        start = (day - date(1970, 1, 1)).days * 86_400
        rows = extracts.where(F.col("extracted_at") >= F.timestamp_seconds(F.lit(start)))
        rows = rows.where(F.col("extracted_at") < F.timestamp_seconds(F.lit(start + 86_400)))
        # The run time stays inside Spark as a scalar subquery over the small
        # runs table, so no instant passes through the driver's local time zone.
        run_time = runs.where(F.col("extract_day") == F.lit(day)).select("run_time").scalar()
        opened = versions(1, done[-1:]) if done else None
        made = snapshot(opened, history.extract_rows(rows), run_time)
        made.withColumn(IS_OPEN, F.col("valid_to").isNull().cast("int")).write.mode("overwrite").partitionBy(IS_OPEN).parquet(folder)
        done.append(folder)
    if not done:
        return spark.createDataFrame([], columns)
    return versions(0, done).unionByName(versions(1, done[-1:]))


def timestamp_history(spark: SparkSession, extracts: DataFrame, root: str) -> DataFrame:
    """History versioned on the signup date as update time."""
    return run_snapshots(spark, extracts, root, history.snapshot_by_timestamp, columns=history.TIMESTAMP_HISTORY)


def column_change_history(spark: SparkSession, extracts: DataFrame, root: str) -> DataFrame:
    """History that versions any change of name, email or country."""
    return run_snapshots(spark, extracts, root, history.snapshot_by_columns, columns=history.COLUMNS_HISTORY)
