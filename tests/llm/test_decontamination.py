from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwright.llm.decontamination import RECALL, SIMILARITY, Benchmark, contained_items, edit_distance_within
from tests.llm.conftest import prose


def plain_distance(item: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j - 1] + (c != d), last[j] + 1, row[-1] + 1))
    return min(row)


@settings(max_examples=200, deadline=None)
@given(st.text("abc ", min_size=1, max_size=12), st.text("abc ", max_size=25))
def test_distance_matches_the_plain_table(item, text):
    assert edit_distance_within(item.encode(), text.encode()) == plain_distance(item.encode(), text.encode())


def edited(text: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", "q" + text[at]]) + text[at + 1 :]
    return text


def test_copies_are_found_and_others_are_not(spark):
    """Exact copies always, lightly edited ones at least nine times in ten, nothing in clean documents."""
    rng = random.Random(1)
    items = [(i, prose(1_000 + i, 30)) for i in range(100)]
    exact = [(i, f"{prose(i, 40)} {t.upper()}\n{prose(-i, 40)}") for i, t in items]
    near = [(1000 + i, f"{prose(i, 40)} {edited(t, len(t) // 20, rng)} {prose(-i, 40)}") for i, t in items]
    clean = [(2000 + i, prose(5_000 + i, 150)) for i in range(100)]
    table = spark.createDataFrame(exact + near + clean, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contained_items(table, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert {(i, i) for i, _ in items} <= found
    assert len({(1000 + i, i) for i, _ in items} & found) >= 90
    assert all(d % 1000 == i for d, i in found)


@pytest.mark.parametrize("share", [0.1, 0.15, 0.2])
def test_copies_with_many_edits_are_found(share):
    """As many as promised of the copies that the exact distance accepts, up to the limit."""
    rng = random.Random(3)
    items = [prose(3_000 + i, 10 + i % 40).encode() for i in range(500)]
    texts = [f"{prose(i, 20)} {edited(t.decode(), int(len(t) * share), rng)} {prose(-i, 20)}".encode() for i, t in enumerate(items)]
    copies = {i for i, t in enumerate(items) if edit_distance_within(t, texts[i]) <= int(len(t) * (1 - SIMILARITY))}
    assert len(copies) > 450
    found = {i for d, i, _ in Benchmark(items, SIMILARITY).found_in(texts) if d == i}
    assert len(found & copies) >= RECALL * len(copies)


def test_odd_rows(spark, odd_documents):
    items = spark.createDataFrame([(1, None), (2, ""), (3, prose(1, 80)), (3, prose(1, 80)), (None, prose(1, 80)), (5, "\t \n")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id or 0) for r in contained_items(odd_documents, items).collect())
    assert found == [(4, 0), (4, 3), (5, 0), (5, 3)]
    assert contained_items(odd_documents, items.limit(0)).count() == 0
    assert contained_items(odd_documents.limit(0), items).count() == 0


SHORT = ["who wrote the old song?", "name three rivers of the north", "what is 17 times 23?", "why do leaves turn red in late autumn?"]
"""Questions made up for these tests."""


@pytest.mark.parametrize("around", ['"{}"', "({})", "q:{}", "see[1]{}", "\u201c{}\u201d", "{}"])
def test_short_items_are_found_whatever_stands_before_them(around):
    texts = [f"{prose(i, 30)} {around.format(t)} {prose(-i, 30)}".encode() for i, t in enumerate(SHORT)]
    found = Benchmark([t.encode() for t in SHORT], SIMILARITY).found_in(texts)
    assert sorted(found) == [(i, i, 0) for i in range(len(SHORT))]


@pytest.mark.parametrize("at", range(4))
def test_short_items_with_an_early_typo_are_found(at):
    texts = [f"{prose(i, 30)} {t[:at]}z{t[at + 1 :]} {prose(-i, 30)}".encode() for i, t in enumerate(SHORT)]
    found = Benchmark([t.encode() for t in SHORT], SIMILARITY).found_in(texts)
    assert sorted(found) == [(i, i, 1) for i in range(len(SHORT))]
