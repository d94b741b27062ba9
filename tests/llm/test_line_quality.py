from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from cartwright.llm import jobs, line_quality
from tests.llm.conftest import prose


def junk(seed: int) -> str:
    """A line of made-up noise."""
    words = prose(seed, 12).upper().split()
    return " ".join(w + "!!" for w in words)


def mixed_documents(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Made-up documents of good lines, or of mostly noisy lines between a few good ones."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        good = rng.random() < 0.7
        lines = [prose(rng.randrange(10**9), rng.randrange(4, 30)) for _ in range(rng.randrange(1, 6))]
        if not good:
            at = rng.randrange(len(lines) + 1)
            lines[at:at] = [junk(rng.randrange(10**9)) for _ in range(2 * len(lines) + 1)]
        rows.append((i, "\n".join(lines), int(good)))
    return rows


def test_beliefs_equal_sums_over_all_labellings():
    """Chains short enough to try every labelling."""
    rng = np.random.default_rng(4)
    k, sizes = len(line_quality.STATISTICS), [1, 4, 2, 7]
    starts = np.cumsum(sizes) - sizes
    field = line_quality.LineField(
        np.sort(rng.normal(size=(k, line_quality.BINS - 1))), rng.normal(size=3 * k * (line_quality.BINS + 1)) / 4, rng.normal(size=(2, 2))
    )
    features = field.features(rng.normal(size=(sum(sizes), k)), starts)
    belief, together = field.beliefs(features, starts)
    lean = field.weights[features].sum(axis=1)
    for start, size in zip(starts, sizes, strict=True):
        good, pairs, total = np.zeros(size), np.zeros((2, 2, size)), 0.0
        for labels in itertools.product((0, 1), repeat=size):
            weight = np.exp(sum(lean[start + i] * (y - 0.5) for i, y in enumerate(labels)) + sum(field.follows[a, b] for a, b in itertools.pairwise(labels)))
            total += weight
            good += weight * np.array(labels)
            for i in range(1, size):
                pairs[labels[i - 1], labels[i], i] += weight
        assert np.allclose(belief[start : start + size], good / total)
        assert np.allclose(together[:, :, start : start + size], pairs / total)


def test_neighbours_end_with_the_document():
    k = len(line_quality.STATISTICS)
    field = line_quality.LineField(np.zeros((k, line_quality.BINS - 1)), np.zeros(3 * k * (line_quality.BINS + 1)), np.zeros((2, 2)))
    features = field.features(np.ones((3, k)), np.array([0, 2])) % (line_quality.BINS + 1)
    outside = features == line_quality.BINS
    assert features.shape == (3, 3 * k)
    own, before, after = outside[:, :k], outside[:, k : 2 * k], outside[:, 2 * k :]
    assert not own.any()
    assert not before[1].any() and not after[0].any()
    assert before[0].all() and before[2].all()
    assert after[1].all() and after[2].all()


def test_held_out_documents(spark):
    rows = mixed_documents(900, 1)
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t, _ in rows], "doc_id long, text string, score int, good string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:600]] + [(5_000, 1), (7, None)], "doc_id long, quality int")
    field = line_quality.learn_field(documents, labels)
    scores = {r.doc_id: r.score for r in line_quality.score_quality(documents, field).collect()}
    right = sum((scores[i] >= 0.7) == q for i, _, q in rows[600:])
    assert right >= 0.97 * 300


def test_odd_documents(spark, odd_documents):
    labels = spark.createDataFrame([(4, 1), (5, 1), (7, 0), (None, 0)], "doc_id long, quality int")
    field = line_quality.learn_field(odd_documents, labels)
    found = line_quality.score_quality(odd_documents, field).collect()
    assert len(found) == odd_documents.count()
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.score == 0} >= {0, 1, 2}
    assert line_quality.score_quality(odd_documents.limit(0), field).count() == 0
    untaught = line_quality.learn_field(odd_documents, labels.limit(0))
    assert untaught.scores(["some words\nand more", None]).tolist() == [pytest.approx(0.5), 0]


def test_labels_of_the_test_data(spark, medium_dir):
    scores = jobs.line_quality_scores(spark, medium_dir).where("held_out")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    right = scores.join(labels, "doc_id").selectExpr("avg(int(predicted = quality)) as r").first().r
    assert right >= 0.95
