"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters and digits written for
letters do not hide a word. An Aho-Corasick automaton then finds every lexicon
entry in one pass over the folded text, however many entries there are.
Entries are whole words or word beginnings with a weight each. Phrases known
to be harmless cancel the entries inside them, and the sum is set against the
text's length.

``learn_lexicon`` takes the entries, phrases and the threshold from labelled
documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.workspace import cut_lineage

TRAINING_DOCUMENTS = 10_000
"""Labelled documents of each kind, toxic and clean, that a lexicon is learned from, at most."""

SUPPORT = 12
"""Toxic documents that must hold an entry before it is believed."""

ODDS = 30.0
"""An entry is this many times likelier in a toxic document than in a clean one."""

STEM = range(4, 13)
"""Lengths of the word beginnings that can become entries."""

LOOK_ALIKES = {
    # Cyrillic and Greek letters that look like Latin ones
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    # digits and signs written for letters
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "l",
}


class _Folding(dict):
    """What ``str.translate`` puts for each character; worked out on first sight."""

    def __missing__(self, code: int) -> str:
        plain = "".join(
            LOOK_ALIKES.get(c, c) for c in unicodedata.normalize("NFKD", chr(code).lower()) if not unicodedata.combining(c)
        )
        if any(not c.isalnum() for c in plain):
            plain = " "
        self[code] = plain
        return plain


_folding = _Folding()


def fold(text: str | None) -> str:
    """Lower-case words without accents or disguises, each after one space; a sign at a word's end is punctuation."""
    words = (w.rstrip("!|") for w in (text or "").split())
    return "".join(f" {w}" for w in " ".join(words).translate(_folding).split()) + " "


@dataclass(frozen=True)
class Lexicon:
    """Weights by entry, harmless phrases, and the score's threshold.

    An entry that ends in a space is a whole word, any other the beginning of
    one. Entries and phrases are written as ``fold`` writes them.
    """

    weights: dict[str, float]
    exceptions: frozenset[str] = field(default_factory=frozenset)
    threshold: float = 1.0

    @cached_property
    def _automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry) + 1, weight))
        if len(found):
            found.make_automaton()
        return found

    def density(self, text: str | None) -> float:
        """The weights of all entries found outside harmless phrases, over the length's logarithm."""
        folded = fold(text)
        if not len(self._automaton):
            return 0.0
        hits, harmless = [], []
        for end, (length, weight) in self._automaton.iter(folded):
            (hits if weight else harmless).append((end - length + 1, end, weight))
        total = sum(w for a, b, w in hits if not any(x <= a and b <= y for x, y, _ in harmless))
        return total / math.log2(2 + folded.count(" ") - 1) if total else 0.0

    def score(self, text: str | None) -> float:
        """From 0 (nothing found) towards 1; 0.5 at the threshold."""
        x = self.density(text)
        return x / (x + self.threshold)


def _training_rows(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` documents of either label, picked by a hash of their id."""
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for t in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    return cut_lineage(documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"))


def _tallied(rows: DataFrame, terms_of) -> list[tuple[str, int, int]]:
    """(term, toxic documents, clean documents) of terms that enough documents of one kind hold."""

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_label = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_label[toxic > 0].update(terms_of(text))
        terms = list(by_label[0].keys() | by_label[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in reversed(by_label))],
            ["term", "toxic", "clean"],
        )

    counts = rows.mapInArrow(tally, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return counts.where(F.greatest("toxic", "clean") >= SUPPORT)


def _stems(text: str | None) -> set[str]:
    words = set(fold(text).split())
    return {w[:n] for w in words for n in STEM if len(w) >= n} | {f"{w} " for w in words}


def learn_lexicon(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Lexicon:
    """A lexicon from labelled documents (``doc_id, text`` and ``doc_id, toxic``).

    Uses up to ``most`` toxic and as many clean documents. Labels that are
    null are left out. Without toxic examples the lexicon is empty and every
    score 0.
    """
    rows = _training_rows(documents, labels, most)
    sizes = dict(rows.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1

    odds = (F.col("toxic") + 0.5) / toxic / ((F.col("clean") + 0.5) / clean)
    likely = _tallied(rows, _stems).where((F.col("toxic") >= SUPPORT) & (odds >= ODDS)).select("term", "toxic", F.log(odds).alias("weight"))
    weights = _apart(likely.collect())

    def contexts(text: str | None) -> set[str]:
        words = fold(text).split()
        marked = [i for i, w in enumerate(words) if f"{w} " in weights or any(w[:n] in weights for n in STEM)]
        return {" ".join(words[a : a + 2]) for i in marked for a in (i - 1, i) if a >= 0}

    harmless = _tallied(rows, contexts).where((F.col("clean") >= SUPPORT) & (odds * ODDS <= 1)).select("term")
    found = Lexicon(weights, frozenset(r[0] for r in harmless.collect()))

    def densities(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [found.density(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.float64()), batch.column(1)], ["density", "toxic"])

    return Lexicon(weights, found.exceptions, _best_cut(rows.mapInArrow(densities, "density double, toxic int").collect()))


def _apart(likely: list[tuple[str, int, float]]) -> dict[str, float]:
    """Entries none of which begins another: of a word and its beginnings, the one that tells most stays."""
    weights: dict[str, float] = {}
    begun: set[str] = set()
    for term, _, weight in sorted(likely, key=lambda r: (-r[1] * r[2], r[0])):
        beginnings = [term[:n] for n in range(1, len(term))]
        if term not in begun and not any(b in weights for b in beginnings):
            weights[term] = weight
            begun.update(beginnings)
    return weights


def _best_cut(scored: list[tuple[float, int]]) -> float:
    """The density that parts toxic from clean documents with the best mean of both hit rates."""
    toxic = max(1, sum(t for _, t in scored))
    clean = max(1, len(scored) - toxic)
    best, gain, at = 0.0, 0.0, None
    ranked = sorted(scored, reverse=True)
    for i, (density, label) in enumerate(ranked):
        if density <= 0:
            break
        gain += 1 / toxic if label else -1 / clean
        below = ranked[i + 1][0] if i + 1 < len(ranked) else 0.0
        if gain > best and below < density:
            best, at = gain, (density + below) / 2
    return at or 1.0


def score_toxicity(documents: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``score``, from 0 to below 1.

    Null and empty texts score 0. Repeated rows each give a row.
    """
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lexicon.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["key", "score"])

    return rows.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)
