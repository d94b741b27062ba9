"""Phrases whose words belong together, mined by dynamic itemset counting.

A phrase can only be frequent if both phrases one word shorter inside it are.
Instead of counting all words first, then all pairs, then all triples, the
lengths are counted side by side. The texts lie in shards that are scanned in
turn, over and over. After every shard, phrases that have reached the threshold
so far allow longer ones to be counted from the next shard on. A phrase is
counted once in every shard, which makes one full cycle wherever it began, and
the scans end when no shard has anything new to count.

The scans count hashes. Each hash is filed with its range, whose sums say which
phrases have reached the threshold, and a table of bits of fixed size passes
that on to the next scan. Phrases that share a hash or a bit cost a little work,
since some are counted needlessly, but change no result: a last scan spells
out the phrases that reached the threshold and counts them as they are written.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.sources.store import remove_folder
from cartwright.workspace import new_workspace, passing_shuffles

SHARDS = 3
"""Shards of a cycle."""

TABLE_BITS = 27
"""The table of reached phrases has two to this power bits (16 MB) for each length."""

BLOCK_BYTES = 8 << 20
"""Text that a task counts at a time."""

PARTS = 64
"""Parts in which the phrases of one language are ranked before the last ranking."""

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_BREAKS))
_ODD = np.uint64(0x9E3779B97F4A7C15)

RANGE_BYTES = 16 << 20
"""Text per range of hashes, on average."""

DROPPED_BITS = np.uint64(20)
"""Last bits of a hash that are not stored."""

HASHES = "words int, range long, hashes binary, counts binary"


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _ranges(hashes: np.ndarray, range_bits: int) -> np.ndarray:
    """The range that each hash lies in, by its leading bits."""
    return (hashes >> np.uint64(1) >> np.uint64(63 - range_bits)).astype(np.int64)


def _reached(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = _slots(hashes)
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


class Block:
    """The words of a block of text, whose pieces end at line feeds and words at spaces."""

    def __init__(self, lang: str, text: bytes):
        words = pa.array(filter(None, text.replace(b"\n", b" \n ").split(b" ")), pa.binary()).dictionary_encode()
        self.ids, self.spelled = words.indices.to_numpy().astype(np.int64), words.dictionary
        seed = xxhash.xxh64_intdigest(lang.encode())
        self.single = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.spelled.to_pylist()), np.uint64, len(self.spelled))[self.ids]
        self.inside = self.ids != pc.index(self.spelled, pa.scalar(b"\n", pa.binary())).as_py()

    def phrases(self, most_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every number of words: where its phrases begin, and a hash for every place."""
        hashes, whole = self.single, self.inside
        yield 1, np.flatnonzero(whole), hashes
        for n in range(2, most_words + 1):
            whole = whole[:-1] & self.inside[n - 1 :]
            hashes = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(31))) * _ODD + self.single[n - 1 :]
            yield n, np.flatnonzero(whole), hashes

    def new_hashes(self, most_words: int, first_scan: bool, before: np.ndarray, now: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Number of words, hashes and counts of the phrases that this scan counts.

        ``now`` has, for each length, the bits of phrases that have reached the
        threshold, ``before`` those that had when the shard was last scanned. A
        phrase counts if it could not then; single words count on the first scan.
        """
        shorter = None
        for n, at, hashes in self.phrases(most_words):
            if n > 1:
                at = at[_reached(now[n - 2], shorter[at]) & _reached(now[n - 2], shorter[at + 1])]
                if not first_scan:
                    at = at[~(_reached(before[n - 2], shorter[at]) & _reached(before[n - 2], shorter[at + 1]))]
            if len(at) and (first_scan or n > 1):
                yield n, *np.unique(hashes[at], return_counts=True)
            shorter = hashes

    def spelled_out(self, reached: np.ndarray) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        """Number of words, spelling and counts of all phrases whose bits are set in ``reached``."""
        for n, at, hashes in self.phrases(len(reached)):
            at = at[_reached(reached[n - 1], hashes[at])]
            if len(at):
                example, count = _distinct(self.ids, at, n, len(self.spelled))
                yield n, pc.binary_join_element_wise(*(self.spelled.take(pa.array(self.ids[example + i])) for i in range(n)), b" "), count


def _distinct(ids: np.ndarray, at: np.ndarray, n: int, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """A place of every different phrase of ``n`` words among those that begin at ``at``, and how often each occurs."""
    code = ids[at]
    for i in range(1, n):
        if i > 1:
            code = np.unique(code, return_inverse=True)[1]
        code = code * vocabulary + ids[at + i]
    _, example, count = np.unique(code, return_index=True, return_counts=True)
    return at[example], count


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Languages and joined texts of about ``BLOCK_BYTES``, with plain letters, spaces and line feeds; long texts are cut between pieces."""
    texts, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            text, start = text.as_py().translate(_PLAIN), 0
            while start < len(text):
                end = len(text) if len(text) - start <= BLOCK_BYTES else text.find(b"\n", start + BLOCK_BYTES)
                end = len(text) if end < 0 else end
                texts[lang.as_py()].append(text[start:end])
                size, start = size + end - start, end
                if size >= BLOCK_BYTES:
                    yield from ((of, b"\n".join([*parts, b""])) for of, parts in texts.items())
                    texts, size = defaultdict(list), 0
    yield from ((of, b"\n".join([*parts, b""])) for of, parts in texts.items())


def _packed(values: np.ndarray) -> bytes:
    """Compressed, with the bytes of equal weight side by side."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]


def _scan(shard: DataFrame, most_words: int, first_scan: bool, before: np.ndarray, now: np.ndarray, range_bits: int, folder: str) -> None:
    """Store the hashes that a shard's scan counts, by length and range."""
    tables = shard.sparkSession.sparkContext.broadcast([zstandard.compress(t.tobytes()) for t in (before, now)])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.frombuffer(zstandard.decompress(t), np.uint8).reshape(most_words, -1) for t in tables.value]
        for lang, text in _blocks(batches):
            for n, hashes, found in Block(lang, text).new_hashes(most_words, first_scan, *known):
                of = _ranges(hashes, range_bits)
                cuts = np.flatnonzero(np.diff(of, prepend=-1))
                for i, j in zip(cuts, [*cuts[1:], len(of)], strict=True):
                    packed = _packed(np.diff(hashes[i:j] >> DROPPED_BITS, prepend=np.uint64(0))), _packed(found[i:j].astype(np.uint64))
                    columns = [pa.array([n], pa.int32()), pa.array([int(of[i])]), *(pa.array([p]) for p in packed)]
                    yield pa.RecordBatch.from_arrays(columns, ["words", "range", "hashes", "counts"])

    shard.mapInArrow(count, HASHES).write.partitionBy("words").parquet(folder)
    tables.destroy()


def _tables_of(scans: DataFrame, tables: np.ndarray, least: int, range_bits: int) -> np.ndarray:
    """``tables`` with the bits of all phrases in ``scans`` that have reached ``least``; every range makes its own part."""
    slots = 1 << max(0, TABLE_BITS - range_bits)

    def reached(group: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.cumsum(_unpacked(h)) for h in group["hashes"].to_pylist()]) << DROPPED_BITS
        counts = np.concatenate([_unpacked(c) for c in group["counts"].to_pylist()])
        order = np.argsort(hashes)
        new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        slot = np.unique(_slots(hashes[order][new][np.add.reduceat(counts[order], new) >= least]))
        bits = np.zeros(slots, np.uint8)
        bits[slot % slots] = 1
        first = group["range"][0].as_py() << TABLE_BITS >> range_bits
        return pa.table({"words": group["words"][:1], "first": [first], "bits": [zstandard.compress(np.packbits(bits, bitorder="little").tobytes())]})

    tables = tables.copy()
    for words, first, bits in scans.groupBy("words", "range").applyInArrow(reached, "words int, first long, bits binary").collect():
        bits = zstandard.decompress(bits)
        tables[words - 1, first // 8 : first // 8 + len(bits)] |= np.frombuffer(bits, np.uint8)
    return tables


def frequent_phrases(documents: DataFrame, most_words: int, least: int, text: str = "text", lang: str = "lang", shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``most_words`` words that occur ``least`` times or more, and the number of all words, by language.

    Returns (``lang, phrase, words, n``) and (``lang, n``), both stored in the
    shared folder. Upper-case ASCII letters count as lower case. Words end at
    spaces and tabs, phrases also at ``.,;:!?`` and line ends. Null texts have
    no words, and a null language is ``und``. Repeated rows count as often as
    they occur.
    """
    spark = documents.sparkSession
    folder = new_workspace(spark, "phrases")
    rows = documents.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").cast("binary").alias("text"))
    rows = rows.where(F.octet_length("text") > 0).withColumn("shard", F.monotonically_increasing_id() % shards)
    rows.write.option("compression", "zstd").partitionBy("shard").parquet(f"{folder}/texts")
    texts = spark.read.schema("lang string, text binary, shard int").parquet(f"{folder}/texts")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = min(TABLE_BITS - 3, (total // RANGE_BYTES).bit_length())

    with passing_shuffles(spark):
        now = np.zeros((most_words, (1 << TABLE_BITS) // 8), np.uint8)
        used, scans, idle, step = [now] * shards, [], 0, 0
        while idle < shards:
            shard, first_scan = step % shards, step < shards
            idle = 0 if first_scan or (used[shard] != now).any() else idle + 1
            if not idle:
                scans.append(f"{folder}/scan-{step}")
                _scan(texts.where(F.col("shard") == shard).select("lang", "text"), most_words, first_scan, used[shard], now, range_bits, scans[-1])
                used[shard] = now
                if not _counted(spark, scans[-1:]).where(F.col("words") < most_words).isEmpty():
                    now = _tables_of(_counted(spark, scans).where(F.col("words") < most_words), now, least, range_bits)
            step += 1
        for scan in scans:  # What is counted makes room for what comes next.
            for words in range(1, most_words):
                remove_folder(spark, f"{scan}/words={words}")
        now = _tables_of(_counted(spark, scans).where(F.col("words") == most_words), now, least, range_bits)
        for scan in scans:
            remove_folder(spark, scan)
        _spell_out(texts.select("lang", "text"), now, least, f"{folder}/frequent")
    counts = spark.read.parquet(f"{folder}/frequent")
    return counts.where("words > 0"), counts.where("words = 0").select("lang", "n")


def _counted(spark: SparkSession, scans: list[str]) -> DataFrame:
    tables = [spark.read.schema("range long, hashes binary, counts binary, words int").parquet(scan) for scan in scans]
    return reduce(DataFrame.union, tables)


def _spell_out(texts: DataFrame, reached: np.ndarray, least: int, folder: str) -> None:
    """Store the exact counts of phrases that reached the threshold, and each language's words as a phrase of none."""
    table = texts.sparkSession.sparkContext.broadcast(zstandard.compress(reached.tobytes()))
    lengths = len(reached)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(zstandard.decompress(table.value), np.uint8).reshape(lengths, -1)
        for lang, text in _blocks(batches):
            block = Block(lang, text)
            for n, phrase, found in [(0, pa.array([""]), block.inside.sum(keepdims=True)), *block.spelled_out(known)]:
                columns = [pa.repeat(lang, len(phrase)), phrase.cast(pa.string()), pa.repeat(pa.scalar(n, pa.int32()), len(phrase)), pa.array(found)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])

    counts = texts.mapInArrow(count, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    counts.where((F.col("n") >= least) | (F.col("words") == 0)).write.parquet(folder)
    table.destroy()


def _scored(frequent: DataFrame) -> DataFrame:
    """Phrases of several words with ``a``, the counts ``l`` and ``r`` on both sides of their weakest cut, and its ``score``."""
    words = F.split("phrase", " ")
    cuts = frequent.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), words.alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("w", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("rest"),
    )
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumns({"above": F.lit(1_000_000).cast("decimal(7,0)") * a * a, "below": left * right}).withColumn("score", F.expr("above div below"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def _covered(frequent: DataFrame) -> DataFrame:
    """The largest count ``longer`` of a phrase that contains ``phrase`` and has more words."""
    w = F.split("phrase", " ")

    def parts(size):
        starts = F.sequence(F.lit(1), F.col("words") - size + 1)
        return F.transform(starts, lambda at: F.array_join(F.slice(w, at, size), " "))

    inside = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), parts))
    return frequent.where("words > 2").select("lang", F.explode(inside).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def mine_collocations(documents: DataFrame, most_words: int = 3, least: int = 10, covered: int = 50, top: int = 2_000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words stand together than apart.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase's count, those
    of the two parts at its weakest cut, the language's words, and a million
    times a² / (l·r), rounded down. Of equally weak cuts the first counts.
    A phrase is left out if a longer frequent one contains it and has at least
    ``covered`` percent of its occurrences. Ties go to the more frequent
    phrase, then by spelling. Texts are read as by ``frequent_phrases``.
    """
    frequent, languages = frequent_phrases(documents, most_words, least, text, lang)
    scored = _scored(frequent).join(_covered(frequent), ["lang", "phrase"], "left")
    scored = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(languages, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
