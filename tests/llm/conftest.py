"""Small tables made up for these tests, odd rows included."""

from __future__ import annotations

import random

import pytest

WORDS = "amber basil cedar delta ember fjord grove haven islet jetty knoll lagoon meadow nectar orchid pebble quarry ripple".split()


def prose(seed: int, n: int) -> str:
    """``n`` words that depend on the seed alone."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, one-word, repeated, accented and very long texts."""
    return [None, "", " \n\t ", "one", prose(1, 80), prose(1, 80), "Ça\x85va bien 😀 ▁ \r\n\n<s> ok", "x" * 5_000, prose(2, 30_000)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts as documents, with a null id, an exact repeat and extra columns named like the operators' own."""
    rows = [(i, t, "en", "web", len(t or ""), "k", "s", 1) for i, t in enumerate(odd_texts)]
    rows += [rows[4], (None, "no id", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, key string, spans string, n int")
