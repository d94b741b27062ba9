from __future__ import annotations

from collections import Counter

import pytest

from cartwright.llm.sharding import assign_shards, claim_slots

NAMES = [f"s{i}" for i in range(10)]


def test_slots_are_shared_evenly_and_by_weight():
    assert max(Counter(claim_slots(NAMES, 10_007)).values()) - min(Counter(claim_slots(NAMES, 10_007)).values()) <= 1
    weighted = Counter(claim_slots({"a": 1, "b": 3}, 10_007))
    assert abs(weighted["b"] - 3 * weighted["a"]) <= 3
    assert claim_slots(NAMES, 101) == claim_slots(NAMES[::-1], 101)


def test_few_slots_move_when_a_shard_leaves():
    before, after = claim_slots(NAMES, 10_007), claim_slots(NAMES[:-1], 10_007)
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != NAMES[-1])
    assert moved < 0.1 * 10_007


def test_every_row_is_placed_by_its_key(spark, odd_documents):
    found = assign_shards(odd_documents.withColumn("slot", odd_documents["n"]), "doc_id", NAMES, 10_007)
    assert found.count() == odd_documents.count()
    assert found.columns == [*odd_documents.columns, "slot", "shard"]
    assert len({r.shard for r in found.where("doc_id = 4").collect()}) == 1
    assert found.where("shard is null").count() == 0


@pytest.mark.parametrize("shards, size", [([], 7), (["a", "a"], 7), (["a"], 8), ({"a": 0}, 7)])
def test_bad_tables_are_refused(shards, size):
    with pytest.raises(ValueError):
        claim_slots(shards, size)
