from __future__ import annotations

import re

import numpy as np

from cartwright.llm.quality_outliers import SPREADS, judge_quality, robust_distances
from tests.llm.conftest import prose


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen: set[str] = set()
    repeated_lines = 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, repeated_lines, len(covered)


def test_counts_and_limits_match_the_definitions(spark, odd_documents, odd_texts):
    line = prose(3, 12)
    texts = [*odd_texts, f"{line}\n{line}\n \n \n{prose(4, 90)} # | <b>", f"{line} {line} {line}"]
    rows = [(i, t, "en", None) for i, t in enumerate(texts)]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(found) == len(rows)
    for r in found:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.base_failed and r.kept)
    assert judge_quality(odd_documents).count() == odd_documents.count()


def test_outliers_go_and_ordinary_documents_stay(spark):
    """A tenth of one source is junk; it must not pull the centre towards itself."""
    rows = [(i, prose(i, 60 + i % 200), "en", "web" if i % 3 else "books") for i in range(900)]
    rows += [(1000 + i, " ".join(f"{w}#|*$%{'z' * 40}" for w in prose(i, 80).split()), "en", "web") for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    for broadcast_groups in (100, 0):
        found = judge_quality(documents, broadcast_groups=broadcast_groups).collect()
        assert len(found) == len(rows)
        assert {r.doc_id for r in found if not r.kept} == set(range(1000, 1060))


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def plain_distances(rows: np.ndarray) -> np.ndarray:
    """Squared distances from the tightest three quarters found from many random starts."""
    least = np.diag(np.square(list(SPREADS.values())))
    random = np.random.default_rng(5)
    best = None
    for _ in range(60):
        core = rows[random.choice(len(rows), 8, replace=False)]
        for _ in range(40):
            centre, spread = core.mean(0), np.cov(core.T, bias=True) + least
            off = rows - centre
            distance = np.einsum("ij,jk,ik->i", off, np.linalg.inv(spread), off)
            core = rows[np.argsort(distance)[: int(0.75 * len(rows))]]
        if best is None or np.linalg.det(spread) < best[0]:
            best = np.linalg.det(spread), distance
    return best[1] / max(1.0, np.median(best[1]) / 3.357)


def test_distances_match_the_tightest_core_of_many_starts(spark):
    """Two made-up groups; in one, a fifth of the rows forms a far cluster of its own."""
    random = np.random.default_rng(3)
    even = random.normal(0, 1, (400, 4)) * [0.3, 1, 2, 2]
    split = np.vstack([random.normal(0, 1, (320, 4)), random.normal(12, 0.2, (80, 4))])
    rows = [(g, i, *map(float, r)) for g, table in (("even", even), ("split", split)) for i, r in enumerate(table)]
    found = robust_distances(spark.createDataFrame(rows, ["group", "id", *SPREADS])).toPandas()
    for group, table in (("even", even), ("split", split)):
        got = found[found["group"] == group].sort_values("id")["distance"].to_numpy()
        np.testing.assert_allclose(got, plain_distances(table), rtol=0.15, atol=0.3)
