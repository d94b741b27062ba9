from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from cartwright.llm.sentencepiece_sampling import Lattices, Vocabulary, _uniform, encode_sampled


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_round_trip_of_odd_texts(spark, odd_documents, odd_texts, model):
    vocabulary = Vocabulary(model)
    found = encode_sampled(odd_documents, model).collect()
    assert len(found) == odd_documents.count()
    for r in found:
        assert r.lossless
        if r.doc_id is not None:
            assert vocabulary.decode(r.tokens) == (odd_texts[r.doc_id] or "")


def test_samples_depend_on_key_and_seed_alone(spark, odd_documents, model):
    def tokens(table, seed=0):
        return Counter((r.doc_id, tuple(r.tokens)) for r in encode_sampled(table, model, seed=seed).collect())

    assert tokens(odd_documents) == tokens(odd_documents.repartition(7))
    assert tokens(odd_documents) != tokens(odd_documents, seed=1)


def test_draws_follow_the_probabilities(model):
    """All segmentations of one word, weighed by the product of their pieces' probabilities."""
    vocabulary = Vocabulary(model)
    word = " haven"
    pieces = {vocabulary.spelling[i].decode(): (i, p) for i, p in zip(vocabulary.piece.tolist(), vocabulary.weight.tolist(), strict=True) if p}

    def ways(at: int):
        if at == len(word):
            yield (), 1.0
        for end in range(at + 1, len(word) + 1):
            piece, p = pieces.get(word[at:end], (-1, 0.0))
            if p:
                for rest, q in ways(end):
                    yield (piece, *rest), p * q

    expected = dict(ways(0))
    total = sum(expected.values())
    n = 40_000
    ids, counts = Lattices(vocabulary).draw([word] * n, np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    drawn = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    assert all(abs(drawn[way] / n - p / total) < 0.015 for way, p in expected.items())
    assert set(drawn) <= set(expected)


def test_empty_table(spark, model):
    assert encode_sampled(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_draws_are_those_of_a_search_through_all_edges(model):
    lattices = Lattices(Vocabulary(model))
    lattices.add([" unrelated", " words"])
    words = [" the", " internationalisation", " Zürich", " 漢字\U0001f9ea", " "] * 40
    seeds = np.arange(len(words), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ids, counts = lattices.draw(words, seeds)
    expected = []
    for i, word in enumerate(words):
        at, pieces = lattices.ends[word], []
        while at >= 0:
            edge = np.searchsorted(lattices.bounds[0], at + _uniform(seeds[i : i + 1], len(pieces))[0], "right")
            pieces.append(int(lattices.pieces[0][edge]))
            at = lattices.before[0][edge]
        expected.append(pieces[::-1])
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected
