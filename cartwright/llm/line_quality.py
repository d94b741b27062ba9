"""Document quality from the quality of its lines.

A linear-chain conditional random field labels every line good or bad. It sees
what a line and its two neighbours look like, and which labels tend to follow
each other. Forward and backward sums give each line's probability of being
good, and the document's score is their mean, weighted by the lines' lengths.

Labels exist for documents only. All lines of a good document count as good
ones. Those of a bad document start as bad; lines that then look good are
taken for good ones when the field is fitted again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 2_000
"""Labelled documents of each kind that the field is fitted on, at most."""

TRAINING_LINES = 500
"""Documents with more lines are not used for fitting."""

BINS = 8
"""Ranges of equal weight that each of a line's statistics is divided into."""

FITS = 2
"""Times that the field is fitted, each with the line labels of the one before."""

STEPS = 100
"""Steps of a fit."""

STATISTICS = ("length", "word length", "capitals", "digits", "signs", "other letters", "signs alone", "distinct words", "repeated words", "seen before")
"""What is measured of a line."""

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PLAIN = bytes(range(128))


def lines_of(text: str | None) -> tuple[list[tuple[float, ...]], list[int]]:
    """The ``STATISTICS`` and the length in bytes of every line with a word; a null text has none."""
    found, sizes, seen = [], [], set()
    for line in (text or "").encode().split(b"\n"):
        words = line.split()
        if not words:
            continue
        size, n = len(line), len(words)
        letters = sum(map(len, words))
        found.append((
            np.log2(size),
            letters / n,
            (size - len(line.translate(None, _CAPITALS))) / letters,
            (size - len(line.translate(None, _DIGITS))) / letters,
            (size - len(line.translate(None, _SIGNS))) / letters,
            len(line.translate(None, _PLAIN)) / letters,
            sum(not w.translate(None, _SIGNS) for w in words) / n,
            len(set(words)) / n,
            sum(map(bytes.__eq__, words[1:], words)) / n,
            float(line in seen),
        ))
        sizes.append(size)
        seen.add(line)
    return found, sizes


def chain_sums(links: np.ndarray, longest: int) -> np.ndarray:
    """The forward sums of chains laid end to end: for both labels, one weight per line, scaled to one.

    ``links[a, b, t]`` is the weight of line ``t`` having label ``b`` after label
    ``a``; where a chain begins, ``a`` makes no difference. Products over ever
    longer stretches are made side by side, so long documents take few steps too.
    """
    product, reach = links / links.sum(axis=(0, 1)), 1
    while reach < longest:
        left, right = product[:, :, :-reach], product[:, :, reach:]
        longer = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        product = np.concatenate((product[:, :, :reach], longer / longer.sum(axis=(0, 1))), axis=2)
        reach *= 2
    return product[0] / product[0].sum(axis=0)


@dataclass(frozen=True)
class LineField:
    """A fitted field: the statistics' ranges, a weight for each range of a line and its neighbours, and one for each pair of labels."""

    edges: np.ndarray
    weights: np.ndarray
    follows: np.ndarray

    def features(self, statistics: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Which weights each line has: one per statistic of itself, of the line before and of the one after."""
        k = len(STATISTICS)
        own = np.stack([np.searchsorted(self.edges[i], statistics[:, i], "right") for i in range(k)], axis=1)
        none = np.full((1, k), BINS)
        before, after = np.concatenate((none, own[:-1])), np.concatenate((own[1:], none))
        before[starts], after[starts[1:] - 1] = BINS, BINS
        return np.concatenate((own, before, after), axis=1) + np.arange(3 * k) * (BINS + 1)

    def beliefs(self, features: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and those of its and the former line's labels together."""
        lean = np.clip(self.weights[features].sum(axis=1), -30, 30) / 2
        own = np.exp(np.stack((-lean, lean)))
        pair = np.exp(self.follows)[:, :, None]
        longest = int(np.diff(np.append(starts, len(lean))).max())
        ends = np.append(starts[1:], len(lean)) - 1
        links = pair * own
        links[:, :, starts] = own[:, starts]
        forward = chain_sums(links, longest)
        links = pair.transpose(1, 0, 2) * own
        links[:, :, ends] = own[:, ends]
        backward = chain_sums(links[:, :, ::-1], longest)[:, ::-1]
        both = forward * backward / own
        together = np.zeros((2, 2, len(lean)))
        together[:, :, 1:] = forward[:, None, :-1] * pair * backward[None, :, 1:]
        together[:, :, 1:] /= together[:, :, 1:].sum(axis=(0, 1))
        together[:, :, starts] = 0
        return both[1] / both.sum(axis=0), together

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The share of good text in each document; 0 for those without a word."""
        found, sizes = zip(*map(lines_of, texts), strict=True) if texts else ((), ())
        count = np.array([len(s) for s in sizes], np.int64)
        score = np.zeros(len(texts))
        if count.sum():
            starts = (np.cumsum(count) - count)[count > 0]
            good, _ = self.beliefs(self.features(np.concatenate([np.array(f) for f in found if f]), starts), starts)
            weight = np.concatenate([np.array(s, float) for s in sizes if s])
            score[count > 0] = np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)
        return np.clip(score, 0, 1)


def fit_field(statistics: list[np.ndarray], good: list[bool]) -> LineField:
    """The field for documents given by their lines' statistics, with a label each."""
    values = np.concatenate(statistics)
    count = np.array([len(s) for s in statistics])
    starts = np.cumsum(count) - count
    of_good = np.repeat(np.array(good, bool), count)
    balance = np.where(of_good, 0.5 / max(1, of_good.sum()), 0.5 / max(1, (~of_good).sum()))
    edges = np.array([_edges(values[:, i], balance) for i in range(values.shape[1])])
    field = LineField(edges, np.zeros(3 * len(STATISTICS) * (BINS + 1)), np.zeros((2, 2)))
    features = field.features(values, starts)
    labels = of_good.copy()
    for fit in range(FITS):
        field = _climb(field, features, starts, labels)
        belief, _ = field.beliefs(features, starts)
        labels = of_good | (belief > 0.5)
        worst = np.minimum.reduceat(belief, starts)
        labels &= of_good | (belief > np.repeat(worst, count))
    return field


def _edges(values: np.ndarray, balance: np.ndarray) -> np.ndarray:
    """Borders between ranges that hold equal weight."""
    order = np.argsort(values)
    share = np.cumsum(balance[order])
    return values[order][np.searchsorted(share, np.arange(1, BINS) / BINS * share[-1])]


def _climb(field: LineField, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> LineField:
    """Weights under which the labels are likeliest, kept small, by gradient steps whose size adapts to each weight."""
    size, told = len(field.weights), labels.astype(float)
    seen = np.zeros((2, 2, len(labels)))
    seen[labels[:-1].astype(int), labels[1:].astype(int), np.arange(1, len(labels))] = 1
    seen[:, :, starts] = 0
    x = np.append(field.weights, field.follows)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1):
        belief, together = LineField(field.edges, x[:size], x[size:].reshape(2, 2)).beliefs(features, starts)
        slope = np.bincount(features.ravel(), np.repeat(told - belief, features.shape[1]), size)
        slope = np.append(slope, (seen - together).sum(axis=2)) / len(starts) - 1e-3 * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(field.edges, x[:size], x[size:].reshape(2, 2))


def learn_field(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField:
    """A field from labelled documents (``doc_id, text`` and ``doc_id, quality``).

    Uses up to ``most`` good and as many bad documents, picked by a hash of
    their id, and leaves out those of more than ``TRAINING_LINES`` lines. Labels
    that are null are left out. Without examples of both kinds, every line is as
    likely good as bad.
    """
    known = labels.where("quality is not null").select("doc_id", (F.col("quality") > 0).alias("good"))
    picked = [known.where(F.col("good") == good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for good in (False, True)]
    rows = documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "good")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, good in zip(batch.column(0), batch.column(1), strict=True):
                found, _ = lines_of(text.as_py())
                if 0 < len(found) <= TRAINING_LINES:
                    packed = np.array(found, np.float32).tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([packed]), pa.array([good.as_py()])], ["lines", "good"])

    examples = sorted(map(tuple, rows.mapInArrow(measure, "lines binary, good boolean").collect()))
    if len({good for _, good in examples}) < 2:
        k = len(STATISTICS)
        return LineField(np.zeros((k, BINS - 1)), np.zeros(3 * k * (BINS + 1)), np.zeros((2, 2)))
    statistics = [np.frombuffer(lines, np.float32).reshape(-1, len(STATISTICS)).astype(float) for lines, _ in examples]
    return fit_field(statistics, [good for _, good in examples])


def score_quality(documents: DataFrame, field: LineField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``score``, from 0 (all text bad) to 1.

    Null texts and texts without a word score 0. Repeated rows each give a row.
    """
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                piece = batch.slice(start, 1_000)
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(field.scores(piece.column(1).to_pylist()))], ["key", "score"])

    return rows.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)
