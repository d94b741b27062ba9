from __future__ import annotations

import random

import numpy as np

from cartwright.llm import suffix_dedup
from cartwright.llm.suffix_dedup import remove_earlier_passages, without_earlier_passages
from tests.llm.conftest import prose


def plain_removal(rows: list[tuple[int, str | None]], length: int = 50) -> dict[int, tuple[bytes, int]]:
    """Kept bytes and number of removed runs, by a table of every string's first document."""
    first: dict[bytes, int] = {}
    texts = {k: (t or "").encode() for k, t in rows}
    for k in sorted(texts):
        for i in range(len(texts[k]) - length + 1):
            first.setdefault(texts[k][i : i + length], k)
    result = {}
    for k, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < k:
                gone[i : i + length] = b"\1" * length
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        result[k] = bytes(b for b, g in zip(text, gone, strict=True) if not g), runs
    return result


def mixed(seed: int) -> list[tuple[int, str]]:
    """Documents that share passages around the limit's length, runs of one letter, and periodic text."""
    rng = random.Random(seed)
    passages = [prose(100 + i, 30) for i in range(6)] + ["a" * 130, "ab" * 70, "é😀" * 45]
    rows = []
    for k in range(60):
        parts = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            begin = rng.randrange(len(p) - 60)
            parts += [p[begin : begin + rng.choice([48, 49, 50, 51, 52, 90, 200])], prose(rng.randrange(10**6), rng.randint(0, 9))]
        rows.append((k * 3 - 20, rng.choice(["", " "]).join(parts)))
    return rows


def test_mixed_passages_match_brute_force(spark):
    for seed in (1, 2):
        rows = mixed(seed)
        table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        found = {r.doc_id: (bytes(r.kept), r.n_spans) for r in remove_earlier_passages(table).collect()}
        assert found == plain_removal(rows)


def test_crowded_grams_match_brute_force(spark, monkeypatch):
    """With every gram that occurs twice taken for crowded, the same is found."""
    monkeypatch.setattr(suffix_dedup, "CROWDED", 1)
    monkeypatch.setattr(suffix_dedup, "SAMPLED", 1)
    rows = mixed(3)
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert len(suffix_dedup.crowded_grams(table.selectExpr("doc_id key", "cast(text as binary) text"), 50).hashes)
    found = {r.doc_id: (bytes(r.kept), r.n_spans) for r in remove_earlier_passages(table).collect()}
    assert found == plain_removal(rows)


def test_a_phrase_in_changing_text_spreads_over_buckets(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED", 500)
    monkeypatch.setattr(suffix_dedup, "SAMPLED", 1)
    phrase = "this article was posted by the editor on duty"
    rows = [(i, f"{prose(i, 4)} {phrase} {prose(-i, 4)}") for i in range(2_000)]
    table = spark.createDataFrame(rows, "key long, text string").selectExpr("key", "cast(text as binary) text")
    crowded = suffix_dedup.crowded_grams(table, 50)
    unevenness, volume = [], []
    for hot in (suffix_dedup.NONE_CROWDED, crowded):
        filed, size_filed = np.zeros(40, int), 0
        for bucket, _, _, size, _, text in suffix_dedup._segment_rows([k for k, _ in rows], [t.encode() for _, t in rows], 50, 40, hot):
            if text is not None:
                size_filed += suffix_dedup._unpack(size, np.int64).sum()
                filed[bucket] += (suffix_dedup._unpack(size, np.int64) - 49).sum()
        unevenness.append(filed.max() / filed.mean())
        volume.append(size_filed)
    assert unevenness[0] > 5
    assert unevenness[1] < 2
    assert volume[1] < 1.5 * volume[0]


def test_odd_documents(spark, odd_documents, odd_texts):
    found = remove_earlier_passages(odd_documents).collect()
    assert len(found) == odd_documents.count()
    expected = plain_removal(list(enumerate(odd_texts)))
    for r in found:
        if r.doc_id is not None:
            assert (bytes(r.kept), r.n_spans) == expected[r.doc_id]


def test_text_stays_valid_and_columns_stay(spark, odd_documents):
    shared = "é😀" * 40
    rows = [(1, shared, "x"), (2, "ü" + shared[1:] + "end", "y"), (3, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, passages string")
    found = {r.doc_id: (r.text, r.passages) for r in without_earlier_passages(table).collect()}
    assert found == {1: (shared, "x"), 2: ("üend", "y"), 3: (None, None)}
    whole = without_earlier_passages(odd_documents)
    assert whole.dtypes == odd_documents.dtypes
    assert whole.count() == odd_documents.count()


def test_empty_table(spark):
    assert remove_earlier_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
