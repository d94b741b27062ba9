from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cartwright.llm import collocations


def plain_collocations(rows: list[tuple[str | None, str | None]], most: int, least: int, covered: int, top: int) -> list[tuple]:
    """All phrases counted at once, in one dictionary per language."""
    result = []
    for lang in {lang or "und" for lang, _ in rows}:
        f: Counter[tuple[str, ...]] = Counter()
        for of, text in rows:
            if (of or "und") != lang:
                continue
            lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
                words = re.findall(r"[^\x20\x09]+", piece)
                f.update(tuple(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if c >= least and len(p) > 1}
        scored = []
        for p, a in frequent.items():
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and 100 * c >= covered * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, c in frequent.items())
            if not inside:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


def made_up_texts(seed: int, n: int) -> list[tuple[str | None, str | None]]:
    """Texts of few words, so that many phrases repeat."""
    rng = random.Random(seed)
    words = ["New", "york", "Été", "a", "b", "c d", "-", "café", "x" * 30]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b"]
    return [(rng.choice(["en", "en", "fr", None]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60)))) for _ in range(n)]


@pytest.mark.parametrize(("most", "least", "top"), [(3, 10, 2_000), (4, 3, 2_000), (2, 5, 7)])
def test_equals_counting_everything(spark, most, least, top):
    rows = [*made_up_texts(most, 150), *[("en", "the same text again, the same text")] * 80, (None, None), ("de", ""), ("de", "only once")]
    table = spark.createDataFrame([(lang, text, 1, "z") for lang, text in rows], "lang string, text string, n int, phrase string")
    found = collocations.mine_collocations(table.repartition(4), most, least, 50, top)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, most, least, 50, top)


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    text = "to be or not. " * 50
    blocks = []
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 100)
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text.encode()])], ["lang", "text"])
    blocks = [block for _, block in collocations._blocks([batch])]
    assert max(map(len, blocks)) < 130
    assert sum(block.count(b"to be or not") for block in blocks) == 50


def test_scores_of_large_counts_are_exact(spark):
    """Products far beyond 64 bits."""
    a, left, right = 999_999_999_989, 999_999_999_999, 1_000_000_000_037
    rows = [("en", "p q", 2, a), ("en", "p", 1, left), ("en", "q", 1, right)]
    scored = collocations._scored(spark.createDataFrame(rows, "lang string, phrase string, words int, n long")).first()
    assert scored.score == 1_000_000 * a * a // (left * right)


def test_no_documents(spark):
    table = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine_collocations(table).count() == 0
