from __future__ import annotations

import re

import pytest
import xxhash

from cartwright.llm import simhash
from tests.llm.conftest import prose


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows: list[tuple[int, int]], distance: int) -> dict[int, int]:
    """Smallest key reachable from each, by comparing all pairs."""
    group = {k: k for k, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, x in rows:
            for b, y in rows:
                if (x ^ y).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_odd_documents_match_all_pairs(spark, odd_documents, odd_texts):
    found = simhash.near_duplicate_groups(odd_documents).collect()
    assert len(found) == odd_documents.count()
    prints = [(i, plain_fingerprint(t)) for i, t in enumerate(odd_texts)]
    expected = plain_groups(prints, 4)
    for row in found:
        if row.doc_id is not None:
            assert row.fingerprint % 2**64 == dict(prints)[row.doc_id]
            assert row.component_id == expected[row.doc_id]


@pytest.mark.parametrize("crowded", [20_000, 8])
def test_links_match_all_pairs(spark, crowded):
    """Chains of near fingerprints, with and without divided nodes."""
    import random

    rng = random.Random(3)
    prints = {0, 2**64 - 1}
    for _ in range(25):
        p = rng.getrandbits(64)
        for _ in range(6):
            prints.add(p)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                p ^= 1 << bit
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    links = simhash.links(spark.createDataFrame(signed, "fingerprint long"), crowded=crowded).collect()
    assert all(((r.a ^ r.b) % 2**64).bit_count() for r in links)
    group = {p: p for (p,) in signed}
    changed = True
    while changed:
        changed = False
        for r in links:
            low = min(group[r.a], group[r.b])
            changed |= group[r.a] != low or group[r.b] != low
            group[r.a] = group[r.b] = low
    assert group == plain_groups([(p, p % 2**64) for (p,) in signed], 4)


def test_edited_copy_joins_its_original(spark):
    text = prose(5, 600)
    rows = [(7, text), (9, text.upper()), (8, prose(6, 600))]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {7: 7, 9: 7, 8: 8}


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
