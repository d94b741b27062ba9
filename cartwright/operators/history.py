"""Type-2 slowly changing customer history.

Each run compares the open versions of the history with a cleaned source
extract through one full outer join on the key; closed versions pass through
untouched, so a run shuffles only the open versions and the extract. Every
joined row emits its closing and opening version rows in one pass (an array
of at most two structs, exploded), so the join is evaluated once.

Two change rules:

* ``snapshot_by_timestamp``: a strictly later ``updated_at`` (the signup date
  at 00:00 UTC) closes the open version at that instant and opens a new one
  there; other changes are ignored and a null never counts as later.
* ``snapshot_by_columns``: a change of any compared column (null equals null)
  closes the open version at the run time and opens a new one at the run time.

Both close the open version of a key missing from the extract at the run
time. Rerunning the same extract changes nothing.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.functions import midnight_utc, utc_timestamp_text
from cartwright.operators.staging import clean_customers

KEY = "customer_id"
ATTRIBUTES = ["customer_name", "email", "country", "signup_date", "preferred_language"]
CHECK_COLUMNS = ["customer_name", "email", "country"]

TIMESTAMP_HISTORY = (
    "customer_id bigint, customer_name string, email string, country string, signup_date date, "
    "preferred_language string, version_id string, updated_at timestamp, valid_from timestamp, "
    "valid_to timestamp"
)
COLUMNS_HISTORY = (
    "customer_id bigint, customer_name string, email string, country string, signup_date date, "
    "preferred_language string, valid_from timestamp, valid_to timestamp"
)


def extract_rows(extract: DataFrame) -> DataFrame:
    """The one cleaned row that counts for each key of an extract: that extracted last, of equally late ones the greatest."""
    cleaned = clean_customers(extract, keep=("extracted_at",))
    order = F.struct("extracted_at", *ATTRIBUTES)
    return cleaned.groupBy(KEY).agg(F.max_by(F.struct(KEY, *ATTRIBUTES), order).alias("_r")).select("_r.*")


def version_id(key: Column, updated_at: Column) -> Column:
    """Stable hash of 'key|update time' (either side empty when null)."""
    text = F.concat(
        F.coalesce(key.cast("string"), F.lit("")),
        F.lit("|"),
        F.coalesce(utc_timestamp_text(updated_at), F.lit("")),
    )
    return F.md5(text)


def _ts(value: datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def _joined(opened: DataFrame, source: DataFrame, open_cols: list[str], source_cols: list[str]) -> DataFrame:
    o = opened.select(KEY, *[F.col(c).alias(f"o_{c}") for c in open_cols], F.lit(True).alias("_o"))
    s = source.select(KEY, *[F.col(c).alias(f"s_{c}") for c in source_cols], F.lit(True).alias("_s"))
    return o.join(s, KEY, "full").select(
        "*",
        F.coalesce("_o", F.lit(False)).alias("in_open"),
        F.coalesce("_s", F.lit(False)).alias("in_source"),
    )


def _versions(joined: DataFrame, closing: Column, opening: Column, closed: DataFrame) -> DataFrame:
    rows = F.filter(F.array(closing, opening), lambda v: v.isNotNull())
    emitted = joined.select(F.explode(rows).alias("v")).select("v.*")
    return closed.unionByName(emitted)


def snapshot_by_timestamp(
    history: DataFrame | None, source: DataFrame, run_time: datetime | Column
) -> DataFrame:
    """One timestamp-strategy run: the history after applying ``source`` at ``run_time``."""
    spark = source.sparkSession
    if history is None:
        history = spark.createDataFrame([], TIMESTAMP_HISTORY)
    src = source.withColumn("updated_at", midnight_utc("signup_date"))
    kept = ATTRIBUTES + ["version_id", "updated_at", "valid_from"]
    j = _joined(history.where(F.col("valid_to").isNull()), src, kept, ATTRIBUTES + ["updated_at"])
    j = j.withColumn("_run_ts", _ts(run_time))
    run_ts = F.col("_run_ts")
    newer = F.coalesce(F.col("o_updated_at") < F.col("s_updated_at"), F.lit(False))
    both = F.col("in_open") & F.col("in_source")

    close_at = F.when(~F.col("in_source"), run_ts).when(newer, F.col("s_updated_at"))
    closing = F.when(
        F.col("in_open"),
        F.struct(
            F.col(KEY),
            *[F.col(f"o_{c}").alias(c) for c in kept],
            close_at.alias("valid_to"),
        ),
    )
    opening = F.when(
        F.col("in_source") & (~F.col("in_open") | (both & newer)),
        F.struct(
            F.col(KEY),
            *[F.col(f"s_{c}").alias(c) for c in ATTRIBUTES],
            version_id(F.col(KEY), F.col("s_updated_at")).alias("version_id"),
            F.col("s_updated_at").alias("updated_at"),
            F.col("s_updated_at").alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
        ),
    )
    return _versions(j, closing, opening, history.where(F.col("valid_to").isNotNull()))


def _changed(cols: list[str]) -> Column:
    diffs = [~F.col(f"o_{c}").eqNullSafe(F.col(f"s_{c}")) for c in cols]
    return reduce(lambda a, b: a | b, diffs)


def snapshot_by_columns(
    history: DataFrame | None,
    source: DataFrame,
    run_time: datetime | Column,
    check_cols: list[str] = CHECK_COLUMNS,
) -> DataFrame:
    """One check-columns run: a change of any ``check_cols`` value makes a new version at ``run_time``."""
    spark = source.sparkSession
    if history is None:
        history = spark.createDataFrame([], COLUMNS_HISTORY)
    kept = ATTRIBUTES + ["valid_from"]
    j = _joined(history.where(F.col("valid_to").isNull()), source, kept, ATTRIBUTES)
    j = j.withColumn("_run_ts", _ts(run_time))
    run_ts = F.col("_run_ts")
    both = F.col("in_open") & F.col("in_source")
    changed = both & _changed(check_cols)

    closing = F.when(
        F.col("in_open"),
        F.struct(
            F.col(KEY),
            *[F.col(f"o_{c}").alias(c) for c in kept],
            F.when(~F.col("in_source") | changed, run_ts).alias("valid_to"),
        ),
    )
    opening = F.when(
        F.col("in_source") & (~F.col("in_open") | changed),
        F.struct(
            F.col(KEY),
            *[F.col(f"s_{c}").alias(c) for c in ATTRIBUTES],
            run_ts.alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
        ),
    )
    return _versions(j, closing, opening, history.where(F.col("valid_to").isNotNull()))


def current_versions(history: DataFrame) -> DataFrame:
    """Each key's open version."""
    return history.where(F.col("valid_to").isNull()).select(KEY, *ATTRIBUTES, "valid_from")


def point_in_time(facts: DataFrame, history: DataFrame, at: Column, attributes: list[str]) -> DataFrame:
    """Attach to each fact the version of its key valid at ``at`` (valid_from <= at < valid_to).

    An equi-join on the key with a range condition: every key has few
    versions, so each fact meets only its own key's versions; adaptive
    execution splits a key that holds a large share of the facts.
    """
    versions = history.select(
        F.col(KEY).alias("_key"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
        *[F.col(c).alias(f"_v_{c}") for c in attributes],
    )
    facts = facts.withColumn("_at", at)
    cond = (
        (facts[KEY] == versions["_key"])
        & (versions["_from"] <= facts["_at"])
        & (versions["_to"].isNull() | (facts["_at"] < versions["_to"]))
    )
    joined = facts.join(versions, cond, "left")
    return joined.select(
        *[c for c in facts.columns if c != "_at"], *[F.col(f"_v_{c}").alias(c) for c in attributes]
    )
