"""Stored data-quality test runs: flattening, summaries and status history.

Run documents hold an array of results. Counts use higher-order functions on
the array (no explode), and "the latest run" is one global ``max_by``
aggregate, so no run is ever sorted or collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_check_results(check_runs: DataFrame) -> DataFrame:
    """One row per check result of every run, with its 0-based position."""
    return check_runs.select(
        "invocation_id", "generated_at", F.posexplode("results").alias("pos", "r")
    ).select(
        "invocation_id",
        "generated_at",
        F.col("pos").cast("int").alias("pos"),
        "r.unique_id",
        "r.status",
        "r.failures",
        "r.message",
        "r.execution_time",
    )


def _count_status(status: str):
    return F.size(F.filter("results", lambda r: r["status"] == F.lit(status))).cast("long")


def check_summary(check_runs: DataFrame) -> DataFrame:
    """Per run: results, passes, failures and the pass percentage (0 for an empty run)."""
    total = F.size("results").cast("long")
    return check_runs.select(
        "invocation_id",
        "generated_at",
        total.alias("total"),
        _count_status("pass").alias("passed"),
        _count_status("fail").alias("failed"),
    ).withColumn(
        "pass_pct",
        F.coalesce(F.try_divide(F.col("passed") * 100.0, F.col("total")), F.lit(0.0)).cast("double"),
    )


def failed_checks(check_runs: DataFrame) -> DataFrame:
    """The failing results of the latest run (greatest generated_at, then invocation_id)."""
    latest = check_runs.agg(
        F.max_by("results", F.struct("generated_at", "invocation_id")).alias("results")
    )
    failed = latest.select(F.explode(F.filter("results", lambda r: r["status"] == F.lit("fail"))).alias("r"))
    return failed.select("r.unique_id", "r.status", "r.message")


def status_history(results: DataFrame) -> DataFrame:
    """Per check: runs, failures, errors and the latest status and failure count."""
    latest_key = F.struct("generated_at", "invocation_id")
    summary = results.groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "fail").alias("fails"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.max_by(F.struct("status", "failures"), latest_key).alias("_last"),
    )
    return summary.select(
        "unique_id",
        "runs",
        "fails",
        "errors",
        F.col("_last.status").alias("last_status"),
        F.col("_last.failures").alias("last_failures"),
    )
