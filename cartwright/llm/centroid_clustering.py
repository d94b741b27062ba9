"""Clusters of embedding vectors around moving centroids (k-means, in whole numbers).

Most vectors stay with their centroid from round to round, and bounds tell
which ones must without measuring them again. Every vector keeps an upper bound
of the distance to its own centroid and a lower bound of the distance to all
others. When centroids move, a lower bound has to give way; by how much follows
from planar geometry. All vectors of a cluster lie in a sphere around its
centroid. Seen from another centroid that moves, the sphere fills a cone, and
only the part of the movement that points into this cone can bring the two
closer. That is less than the whole drift, and centroids that move away even
raise the bound. Only vectors whose bounds overlap are compared with all
centroids, exactly.

The vectors never leave their partition: a round reads them, passes the bounds
on and sums the components per cluster. A lost partition is worked out again from
its source rows and the centroids of the rounds so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.workspace import new_workspace

SCALE = 1_024
"""Steps per unit that components are rounded down to."""

LARGEST = 1 << 26
"""Largest component, in steps. Squared distances then fit 64 bits for vectors of up to 500 components."""

STATE = "parts array<bigint>, cluster int, upper double, lower double"


@dataclass(frozen=True)
class Clusters:
    """``members`` (key, ``cluster``, squared ``distance`` to its centroid) and the ``centroids`` in steps."""

    members: DataFrame
    centroids: np.ndarray


def squared_distances(parts: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``parts`` to all centroids."""
    found = np.empty((len(parts), len(centroids)), np.int64)
    for j, centroid in enumerate(centroids):
        off = parts - centroid
        found[:, j] = np.einsum("ij,ij->i", off, off)
    return found


def approaches(before: np.ndarray, after: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """How much closer each centroid can have come to any vector of each cluster, at most: one row per cluster.

    The cluster's vectors lie within ``reach`` of its old centroid. A centroid
    moving by ``d`` comes closer to a vector by at most ``d`` times the cosine
    of the angle between the movement and the vector, both seen from its old place.
    """
    step = (after - before).astype(float)
    drift = np.sqrt((step**2).sum(axis=1))
    between = (before[:, None] - before[None, :]).astype(float)
    far = np.sqrt((between**2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((between * step).sum(axis=2) / (far * drift), -1, 1))
        half_cone = np.where(far > reach[:, None], np.arcsin(np.minimum(1, reach[:, None] / far)), np.pi)
    closest = np.maximum(0, angle - half_cone)
    return np.where(drift > 0, drift * np.cos(np.nan_to_num(closest)), 0.0)


@dataclass(frozen=True)
class _Round:
    """What one movement of the centroids does to the bounds of each cluster's vectors."""

    centroids: np.ndarray
    drift: np.ndarray
    approach: np.ndarray
    gap: np.ndarray
    margin: float

    @classmethod
    def moved(cls, before: np.ndarray, after: np.ndarray, reach: np.ndarray) -> _Round:
        own = np.eye(len(after), dtype=bool)
        closer = np.where(own, -np.inf, approaches(before, after, reach)).max(axis=1)
        apart = np.where(own, np.inf, np.sqrt(squared_distances(after, after)))
        drift = np.sqrt(((after - before).astype(float) ** 2).sum(axis=1))
        # Far above what rounding can add up to at these sizes.
        size = max(1.0, float(np.abs(after).max()) * after.shape[1] ** 0.5, float(reach.max()))
        return cls(after, drift, closer, apart.min(axis=1) / 2, 1e-9 * size)

    def assign(self, parts: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cluster and bounds of each vector with the moved centroids."""
        upper, lower = upper + self.drift[cluster], lower - self.approach[cluster]
        safe = np.maximum(lower, self.gap[cluster]) - self.margin
        near = np.flatnonzero(upper >= safe)
        off = parts[near] - self.centroids[cluster[near]]
        upper[near] = np.sqrt(np.einsum("ij,ij->i", off, off))
        open_ = near[upper[near] >= safe[near]]
        cluster = cluster.copy()
        cluster[open_], upper[open_], lower[open_] = nearest(parts[open_], self.centroids)
        return cluster, upper, lower


def nearest(parts: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid (of equally near ones the first), its distance, and that of the next one."""
    squares = squared_distances(parts, centroids)
    cluster = squares.argmin(axis=1)
    rows = np.arange(len(parts))
    upper = np.sqrt(squares[rows, cluster])
    if len(centroids) == 1:
        return cluster, upper, np.full(len(parts), np.inf)
    return cluster, upper, np.sqrt(np.partition(squares, 1, axis=1)[:, 1])


def whole_vectors(vectors: DataFrame, key: str, vector: str, width: int, scale: int = SCALE) -> DataFrame:
    """``key`` and ``parts``, the components in whole steps, of vectors with exactly ``width`` finite components."""
    column = F.col(f"`{vector}`")
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(F.coalesce(x, F.lit(0.0))))
    parts = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    too_large = F.exists("parts", lambda x: F.abs(x) > LARGEST)
    error = F.raise_error(F.lit(f"a vector has a component beyond {LARGEST // scale}")).cast("array<bigint>")
    kept = vectors.where((F.size(column) == width) & finite).select(F.col(f"`{key}`").alias("key"), parts.alias("parts"))
    return kept.select("key", F.when(too_large, error).otherwise(F.col("parts")).alias("parts"))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _summed(state: DataFrame, width: int) -> list:
    """Rows, component sums and largest upper bound of every cluster."""
    sums = F.array(*[F.sum(F.col("parts")[i]) for i in range(width)])
    return state.groupBy("cluster").agg(F.count("*").alias("n"), sums.alias("sums"), F.max("upper").alias("reach")).collect()


def cluster_vectors(
    vectors: DataFrame, k: int, width: int, rounds: int, seed: int, key: str = "vec_id", vector: str = "embedding", scale: int = SCALE
) -> Clusters:
    """Cluster vectors of ``width`` components around ``k`` centroids that move ``rounds`` times.

    The first centroids are the vectors whose key has the smallest SHA-256
    hash after ``seed`` and a colon. A round assigns every vector to the nearest
    centroid, of equally near ones the first, and moves every centroid with
    vectors to their mean, rounded down. Repeated rows count as often as they
    occur. Vectors that are null, of another width, or have null or non-finite
    components are left out; components too large for exact distances are an
    error. Fewer vectors than ``k`` give fewer clusters, none an empty result.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, key, vector, width, scale)
    kind = rows.schema["key"].dataType.simpleString()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = rows.orderBy(order, "parts").limit(k).collect()
    centroids = np.array([r["parts"] for r in first], np.int64).reshape(-1, width)
    folder = new_workspace(spark, "clusters")

    def started(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = nearest(_matrix(batch.column(1), width), start)
            yield _state_batch(batch, state)

    start = centroids
    state = (rows if first else rows.limit(0)).mapInArrow(started, f"key {kind}, {STATE}").persist(StorageLevel.MEMORY_AND_DISK)
    before = None
    for _ in range(rounds if first else 0):
        moved, reach = centroids.copy(), np.zeros(len(centroids))
        for row in _summed(state, width):
            moved[row["cluster"]] = [s // row["n"] for s in row["sums"]]
            reach[row["cluster"]] = row["reach"]
        if before is not None:
            before.unpersist()
        before, state = state, _passed_on(state, _Round.moved(centroids, moved, reach), width).persist(StorageLevel.MEMORY_AND_DISK)
        centroids = moved

    final = centroids

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = _matrix(batch.column(1), width) - final[batch.column(2).to_numpy()]
            columns = [batch.column(0), batch.column(2), pa.array(np.einsum("ij,ij->i", off, off))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "cluster", "distance"])

    state.mapInArrow(measured, f"key {kind}, cluster int, distance long").write.parquet(folder)
    for kept in (before, state):
        if kept is not None:
            kept.unpersist()
    return Clusters(spark.read.parquet(folder).withColumnRenamed("key", key), centroids)


def _passed_on(state: DataFrame, movement: _Round, width: int) -> DataFrame:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = (batch.column(i).to_numpy() for i in (2, 3, 4))
            yield _state_batch(batch, movement.assign(_matrix(batch.column(1), width), *known))

    return state.mapInArrow(assign, state.schema)


def _state_batch(batch: pa.RecordBatch, state: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    cluster, upper, lower = state
    columns = [batch.column(0), batch.column(1), pa.array(cluster.astype(np.int32)), pa.array(upper), pa.array(lower)]
    return pa.RecordBatch.from_arrays(columns, ["key", "parts", "cluster", "upper", "lower"])
