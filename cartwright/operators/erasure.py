"""Erasing the personal data of customers that were deleted at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions import utc_date

CUSTOMER_FIELDS = ("customer_name", "email")
USER_FIELDS = ("firstName", "lastName", "email", "birthDate")


def deleted_customers(customer_extracts: DataFrame) -> DataFrame:
    """Ids that were extracted once but are missing from the last extract."""
    days = customer_extracts.select("customer_id", utc_date("extracted_at").alias("day")).where("customer_id is not null")
    last = customer_extracts.select(F.max(utc_date("extracted_at"))).scalar()
    return days.groupBy("customer_id").agg(F.max("day").alias("day")).where(F.col("day") < last).select("customer_id")


def erase_customers(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """``rows`` with name and email of the deleted customers set to null."""
    marked = rows.join(deleted.withColumn("_deleted", F.lit(True)), "customer_id", "left")
    return marked.select(*[F.when(F.col("_deleted").isNull(), F.col(c)).alias(c) if c in CUSTOMER_FIELDS else F.col(c) for c in rows.columns])


def erase_users(api_batches: DataFrame, deleted: DataFrame) -> DataFrame:
    """Batches with the personal fields of the deleted customers' users set to null; all else stays in place.

    Only the ids are looked up, and each batch gets back those of its own that are deleted.
    """
    ids = api_batches.select("batch_timestamp", F.explode("users.id").alias("customer_id")).distinct()
    found = ids.join(deleted, "customer_id").groupBy(F.col("batch_timestamp").alias("_of")).agg(F.collect_set("customer_id").alias("_deleted"))
    joined = api_batches.join(found, F.col("batch_timestamp") == F.col("_of"), "left")
    of_schema = {f.name: f.dataType for f in api_batches.schema["users"].dataType.elementType.fields}

    def without_person(user):
        gone = F.coalesce(F.array_contains("_deleted", user["id"]), F.lit(False))
        return F.struct(*[F.when(~gone, user[c]).alias(c) if c in USER_FIELDS else user[c].alias(c) for c in of_schema])

    users = F.when(F.col("_deleted").isNull(), F.col("users")).otherwise(F.transform("users", without_person))
    return joined.select(*[users.alias(c) if c == "users" else F.col(c) for c in api_batches.columns])
