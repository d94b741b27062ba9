"""Connected components of a graph whose edges are spread over the cluster.

Each round points every node to the smallest node it can see: first its larger
neighbours are linked to its smallest one, then its smaller neighbours. The
edges become stars around the smallest node of each component within a number
of rounds that grows with the logarithm of its width. Only edges are shuffled,
never a component as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.workspace import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge; the component is its smallest node.

    Edges run both ways; repeated ones count once, and ones with a null end or
    from a node to itself are left out.
    """
    pair = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).alias("a"), F.col(b).alias("b"))
    stars = cut_lineage(pair.where("a is not null and b is not null and high <> low").select("high", "low").distinct())
    before = None
    while True:
        both = stars.union(stars.select("low", "high")).toDF("node", "near")
        stars = _linked_to_smallest(both, F.col("near") > F.col("node"))
        down = stars.toDF("node", "near")
        stars = cut_lineage(_linked_to_smallest(down, F.lit(True)))
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")), F.countDistinct("high")).first()
        if state[0] == state[2] and tuple(state) == before:
            break
        before = tuple(state)
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        stars.select("low", "low").distinct()
    )


def _linked_to_smallest(near: DataFrame, kept) -> DataFrame:
    """Edges from each node's chosen neighbours, and the node itself, to the smallest of node and neighbours."""
    smallest = near.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("smallest"))
    moved = near.where(kept).join(smallest, "node").select(F.col("near").alias("high"), F.col("smallest").alias("low"))
    own = smallest.select(F.col("node").alias("high"), F.col("smallest").alias("low"))
    return moved.union(own).where("high <> low").distinct()
