from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from cartwright.llm import centroid_clustering


def plain_clusters(rows: list[tuple[int, list[int]]], k: int, rounds: int, seed: int) -> tuple[list[int], list[list[int]]]:
    """Every vector against every centroid in every round."""
    ranked = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in ranked[:k]]

    def nearest(v: list[int]) -> int:
        squares = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
        return squares.index(min(squares))

    for _ in range(rounds):
        assigned = [nearest(v) for _, v in rows]
        for j in range(len(centroids)):
            members = [v for (_, v), a in zip(rows, assigned, strict=True) if a == j]
            if members:
                centroids[j] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    return [nearest(v) for _, v in rows], centroids


def blobs(n: int, width: int, seed: int) -> list[tuple[int, list[float]]]:
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(6)]
    return [(i, [x + rng.gauss(0, 0.25) for x in rng.choice(centres)]) for i in range(n)]


@pytest.mark.parametrize("k", [1, 2, 7])
def test_equals_plain_rounds(spark, k):
    rows = blobs(600, 5, k)
    rows += [(600 + i, rows[0][1]) for i in range(300)]  # one very common vector
    rows += [rows[3], rows[3]]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, parts string")
    found = centroid_clustering.cluster_vectors(table.repartition(5), k=k, width=5, rounds=6, seed=3)
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    clusters, centroids = plain_clusters(whole, k, 6, 3)
    assert found.centroids.tolist() == centroids
    expected = sorted((i, c, sum((a - b) ** 2 for a, b in zip(v, centroids[c], strict=True))) for (i, v), c in zip(whole, clusters, strict=True))
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found.members.collect()) == expected


def test_odd_vectors_are_left_out(spark):
    rows = [(1, [0.5, 1.0]), (2, None), (3, []), (4, [1.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("-inf"), 1.0]), (8, [2.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = centroid_clustering.cluster_vectors(table, k=8, width=2, rounds=3, seed=1)
    assert {r.vec_id: r.distance for r in found.members.collect()} == {1: 0, 8: 0}
    assert centroid_clustering.cluster_vectors(table.limit(0), k=8, width=2, rounds=3, seed=1).members.count() == 0


def test_components_too_large_are_an_error(spark):
    table = spark.createDataFrame([(1, [1e9, 1.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="beyond 65536"):
        centroid_clustering.cluster_vectors(table, k=1, width=2, rounds=1, seed=1)


def test_bound_of_approach_holds_and_is_less_than_the_drift():
    """No vector within reach comes closer to a moved centroid than the bound says."""
    rng = np.random.default_rng(5)
    below = 0
    for _ in range(200):
        before = rng.integers(-1000, 1000, (4, 3))
        after = before + rng.integers(-300, 300, (4, 3))
        reach = rng.uniform(1, 900, 4)
        bound = centroid_clustering.approaches(before, after, reach)
        below += (bound < np.sqrt(((after - before) ** 2).sum(axis=1)) - 1e-6).sum()
        for a in range(4):
            direction = rng.normal(size=(100, 3))
            points = before[a] + direction / np.linalg.norm(direction, axis=1)[:, None] * reach[a] * rng.uniform(0, 1, (100, 1))
            for j in range(4):
                closer = np.linalg.norm(points - before[j], axis=1) - np.linalg.norm(points - after[j], axis=1)
                assert (closer <= bound[a, j] + 1e-6).all()
    assert below > 800
