"""Quality rules: fixed limits, then documents unlike the rest of their kind.

Each document is described by a few counts. Two plain limits reject texts
that are too short or repeat themselves. Of the rest, the statistics of a
document are compared with those usual for its language and source: the
minimum covariance determinant gives a centre and a spread that odd documents
cannot distort, and a document too far away, by Mahalanobis distance, is
rejected.

The estimate concentrates in steps. Each takes the three quarters of a group
that lie closest to the last centre and measures centre and spread anew, which
never widens the spread. Every group starts from several centres; after a few
steps the start with the smallest determinant goes on until it settles. A step
is one aggregation over all documents, so a source of any size is shared out
over all tasks. Sources with few documents are judged with their language, and
languages with few documents with the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.workspace import cut_lineage

LEAST_WORDS = 20
"""Shorter texts are rejected."""

MOST_REPEATED = 30
"""Percent of words in repeated windows above which a text is rejected."""

WINDOW = 8
"""Words in a window."""

CORE = 0.75
"""Share of a group that the estimate rests on."""

STARTS = (0.5, 0.25, 0.75)
"""Quantiles of the statistics that serve as first centres."""

FIRST_STEPS = 2
"""Concentration steps that every start takes before the best is chosen."""

SETTLED = 0.01
"""A group has settled when a step lowers its determinant by a smaller share than this."""

LEAST_GROUP = 200
"""Groups with fewer documents are judged with the next larger one."""

BROADCAST_GROUPS = 20_000
"""Groups whose estimates, some 200 bytes each, are broadcast. More are joined in parts."""

PARTS = 64
"""Parts in which a group is joined when there are too many groups to broadcast."""

CUTOFF = 45.0
"""Squared distance beyond which a document is an outlier; a normal one exceeds it once in 250 million times."""

SPREADS = {"length": 0.05, "symbols": 0.35, "lines": 0.7, "repeats": 0.7}
"""The transformed statistics, and the least spread that each is taken to have.

Most documents have no repeats at all, so the measured spread can be zero; the
least one keeps the estimate regular and allows a good document a passage that
occurs twice.
"""

MEDIAN = 3.357
"""Median squared distance of normal data in four dimensions."""

_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_BLANK = re.compile(r"[\x20\x09-\x0D]*")


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in them, symbols, repeated lines, and words in repeated windows of a text.

    Words are set apart by ASCII white space. A line repeats when it has a word and equals an earlier one.
    A null text has none of anything.
    """
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode()
    words = raw.split()
    spaces = len(raw) - len(raw.translate(None, _SPACE))
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    lines = [line for line in text.split("\n") if not _BLANK.fullmatch(line)]
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), _repeated_words(words)


def _repeated_words(words: list[bytes]) -> int:
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = (windows ^ (windows >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.concatenate((order[1:][same], order[:-1][same]))
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(starts)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def _transformed() -> dict[str, Column]:
    """Statistics on scales where ordinary documents scatter evenly; a few words' worth of the usual steadies short texts."""
    words = F.col("n_words") + 50
    return {
        "length": F.log((F.col("word_chars") + 300) / words),
        "symbols": F.log1p(1000 * F.col("n_symbols") / (F.col("word_chars") + 300)),
        "lines": F.log1p(1000 * F.col("n_dup_lines") / words),
        "repeats": F.log1p(100 * F.col("n_repeat_words") / words),
    }


def _with_facts(rows: DataFrame, facts: DataFrame, by: list[str], broadcast: bool) -> DataFrame:
    """``rows`` with the facts about their group. Either way, a group of any size is shared out over many tasks."""
    facts = facts.withColumnsRenamed({name: f"of_{name}" for name in by})
    same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in by]
    if broadcast:
        joined = rows.join(F.broadcast(facts), same)
    else:
        facts = facts.withColumn("of_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        rows = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).cast("int"))
        joined = rows.join(facts, [*same, F.col("part") == F.col("of_part")])
    return joined.drop("part", "of_part", *[f"of_{name}" for name in by])


def _grouped(rows: DataFrame, least: int, broadcast_groups: int) -> DataFrame:
    """``rows`` with the name of the group that each is judged with."""
    sizes = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    languages = sizes.groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("n_lang"))
    group = F.when(F.col("n") >= least, F.to_json(F.struct("lang", "source"))).when(F.col("n_lang") >= least, F.to_json(F.struct("lang")))
    named = cut_lineage(
        sizes.join(languages, F.col("lang").eqNullSafe(F.col("of"))).select("lang", "source", F.coalesce(group, F.lit("all")).alias("group"))
    )
    return _with_facts(rows, named, ["lang", "source"], named.count() <= broadcast_groups)


def _inverted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Determinant and inverse of each covariance, widened by the least spreads."""
    k = len(SPREADS)
    for frame in frames:
        spread = np.nan_to_num(np.array(frame["spread"].tolist(), float)).reshape(-1, k, k)
        spread = spread + np.diag(np.square(list(SPREADS.values())))
        inverse = list(np.linalg.inv(spread).reshape(-1, k * k))
        yield frame[["group", "start", "centre"]].assign(inverse=inverse, determinant=np.linalg.det(spread))


def _estimate(core: DataFrame) -> DataFrame:
    """Centre, inverse covariance and its determinant for each group and start of ``core``."""
    spread = F.array(*[F.covar_pop(a, b) for a in SPREADS for b in SPREADS])
    measured = core.groupBy("group", "start").agg(F.array(*[F.avg(a) for a in SPREADS]).alias("centre"), spread.alias("spread"))
    return measured.mapInPandas(_inverted, "group string, start int, centre array<double>, inverse array<double>, determinant double")


def _tightest(estimates: DataFrame) -> DataFrame:
    """Each group's estimate with the smallest determinant; of equal ones that of the first start."""
    best = F.min_by(F.struct(*estimates.columns), F.struct("determinant", "start"))
    return estimates.groupBy("group").agg(best.alias("best")).select("best.*")


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from its group's centre."""
    k = len(SPREADS)
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(SPREADS)]
    return sum((off[i] * off[j] * F.col("inverse")[i * k + j] for i in range(k) for j in range(k)), F.lit(0.0))


def robust_distances(rows: DataFrame, core: float = CORE, broadcast_groups: int = BROADCAST_GROUPS) -> DataFrame:
    """``rows`` (with ``group`` and the transformed statistics) with their squared ``distance``.

    Distances are scaled so that the median one is as large as for normal data.
    """
    unit = F.array(*[F.lit(float(a == b) / SPREADS[a] ** 2) for a in SPREADS for b in SPREADS])
    quantiles = rows.groupBy("group").agg(*[F.percentile_approx(a, list(STARTS), 1000).alias(a) for a in SPREADS])
    centres = F.array(*[F.array(*[F.col(a)[i] for a in SPREADS]) for i in range(len(STARTS))])
    state = cut_lineage(quantiles.select("group", F.posexplode(centres).alias("start", "centre")).withColumn("inverse", unit))
    broadcast = state.count() <= broadcast_groups * len(STARTS)

    def placed(state: DataFrame) -> DataFrame:
        facts = state.select("group", "start", "centre", "inverse")
        return _with_facts(rows, facts, ["group"], broadcast).withColumn("distance", _distance()).drop("centre", "inverse")

    def concentrated(state: DataFrame) -> DataFrame:
        reach = placed(state).groupBy("group", "start").agg(F.percentile_approx("distance", core, 1000).alias("reach"))
        return cut_lineage(_estimate(_with_facts(placed(state), reach, ["group", "start"], broadcast).where("distance <= reach")))

    for _ in range(FIRST_STEPS):
        state = concentrated(state)
    state = cut_lineage(_tightest(state))
    moving = True
    while moving:
        after = concentrated(state)
        before = state.select(F.col("group").alias("of"), F.col("determinant").alias("was"))
        moving = not after.join(before, F.col("group") == F.col("of")).where(F.col("determinant") < (1 - SETTLED) * F.col("was")).isEmpty()
        state = cut_lineage(_tightest(state.union(after)))

    usual = placed(state).groupBy("group").agg(F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5, 1000) / MEDIAN).alias("usual"))
    return _with_facts(placed(state), usual, ["group"], broadcast).withColumn("distance", F.col("distance") / F.col("usual")).drop("usual", "start")


def judge_quality(documents: DataFrame, least_group: int = LEAST_GROUP, cutoff: float = CUTOFF, broadcast_groups: int = BROADCAST_GROUPS) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed``, ``distance`` and ``kept``.

    Takes ``doc_id, text, lang, source``; null languages and sources are
    values like others. Null and empty texts fail the limits. Repeated rows
    each give a row and count as often as they occur. ``distance`` is null
    where the limits already reject.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = documents.select("doc_id", "lang", "source", "text")
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in ("doc_id", "lang", "source"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(t.as_py()) for t in batch.column(3)], np.int64).reshape(-1, len(names))
            columns = [*batch.columns[:3], *(pa.array(counts[:, i]) for i in range(len(names)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "source", *names])

    counted = rows.mapInArrow(count, f"{kinds}, " + ", ".join(f"{n} long" for n in names))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted = cut_lineage(counted.withColumn("base_failed", failed))

    passed = counted.where("not base_failed").withColumns(_transformed())
    judged = robust_distances(cut_lineage(_grouped(passed, least_group, broadcast_groups).drop("lang", "source")), broadcast_groups=broadcast_groups)
    result = ["doc_id", *names, "base_failed"]
    return (
        judged.select(*result, "distance", (F.col("distance") <= cutoff).alias("kept"))
        .union(counted.where("base_failed").select(*result, F.lit(None).cast("double"), F.lit(False)))
    )
