"""Customer accounts that belong together because they shared an email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.functions import clean_lower
from cartwright.operators.components import connected_components
from cartwright.workspace import cut_lineage


def identity_groups(sightings: DataFrame) -> DataFrame:
    """(``customer_id, group_id, group_size``) from every ``customer_id, email`` ever seen.

    Accounts with an address in common are linked, and links carry on through
    other accounts. The group is named by its smallest id. Every account of an
    address is linked to the smallest one there, so a widely shared address
    adds one link per account instead of one per pair. Null and empty addresses
    link nobody; null ids are left out.
    """
    seen = sightings.where(F.col("customer_id").isNotNull())
    seen = cut_lineage(seen.select("customer_id", clean_lower("email").alias("email")).distinct())
    shared = seen.where(F.col("email") != "")
    smallest = shared.groupBy("email").agg(F.min("customer_id").alias("first"), F.count("*").alias("n")).where(F.col("n") > 1)
    links = shared.join(smallest, "email").select("first", "customer_id")
    linked = cut_lineage(connected_components(links, "first", "customer_id"))
    sizes = linked.groupBy("component").agg(F.count("*").alias("group_size"))
    groups = linked.join(sizes, "component").select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size")
    alone = seen.select("customer_id").distinct().join(groups, "customer_id", "left_anti")
    return groups.union(alone.select("customer_id", "customer_id", F.lit(1).cast("long")))
