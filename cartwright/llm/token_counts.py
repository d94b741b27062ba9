"""Token counts of whole texts without moving a single pre-token.

Texts repeat their words, so tokenising every word again is wasted work. Two
tiers of lookups replace it, both inside the task that reads the text: a
compact table of how many tokens frequent words take, broadcast to all tasks,
and a cache in each Python worker that encodes any other word on first sight.
Only the documents' counts leave a task.

This holds for tokenizers that drop white space and never build a token across
it. Their count for a text is the sum over its words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 2_000
"""Documents, at most in expectation, from which the table of frequent words is drawn; counts do not depend on it."""

TABLE_WORDS = 50_000
"""Entries in the broadcast table, at most."""

CACHE_WORDS = 1_000_000
"""Entries in a worker's cache; when full it starts again from the broadcast table."""

LONG_WORD = 64
"""Longer words are encoded but not kept, which bounds the cache in bytes."""

SEPARATORS = "\x1c\x1d\x1e\x1f"
"""White space to Python but not to tokenizers; texts with these are encoded whole."""


def _tokenizer(definition: str):
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordLengths(dict):
    """Tokens by word: starts with the frequent ones and encodes others when asked for them."""

    def __init__(self, definition: str, frequent: dict[str, int], limit: int = CACHE_WORDS):
        super().__init__(frequent)
        self.tokenizer, self.frequent, self.limit = _tokenizer(definition), frequent, limit

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> int:
        n = self.encoded(word)
        if len(word) <= LONG_WORD:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(c in text for c in SEPARATORS):
            return self.encoded(text)
        return sum(map(self.__getitem__, text.split()))


def pack(words: dict[str, int]) -> bytes:
    """A small byte string that holds the table."""
    return zlib.compress("\n".join(f"{w} {n}" for w, n in words.items()).encode())


def unpack(packed: bytes) -> dict[str, int]:
    lines = zlib.decompress(packed).decode().split("\n")
    return {w: int(n) for w, n in (line.split(" ") for line in lines if line)}


def frequent_words(documents: DataFrame, text: str, sample: int = SAMPLE_DOCUMENTS, size: int = TABLE_WORDS) -> list[str]:
    """The most frequent words of about ``sample`` documents, most frequent first.

    A document adds at most 1,000 different words, so what reaches the driver
    is bounded whatever the documents' number and length.
    """
    texts = documents.select(F.col(f"`{text}`").alias("text"))
    fraction = min(1.0, sample / max(1, texts.count()))

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                if value:
                    words = Counter(w for w in value.split() if len(w) <= LONG_WORD)
                    total.update(dict(words.most_common(1_000)))
        top = total.most_common(size)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    found: Counter[str] = Counter()
    for word, n in texts.sample(fraction, seed=7).mapInArrow(tally, "word string, n long").collect():
        found[word] += n
    return [w for w, _ in sorted(found.items(), key=lambda x: (-x[1], x[0]))[:size]]


_cached: dict[int, WordLengths] = {}


def _worker_cache(definition: str, packed: bytes) -> WordLengths:
    """The cache of this Python worker, which later tasks of the same job find filled."""
    key = hash((definition, packed))
    if key not in _cached:
        _cached.clear()
        _cached[key] = WordLengths(definition, unpack(packed))
    return _cached[key]


def count_tokens(documents: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``n_bytes`` (of UTF-8) and ``n_tokens``.

    ``definition`` is the tokenizer's JSON. No begin or end tokens are added,
    and nothing is truncated. A null text counts as an empty one: no bytes and
    no tokens. Repeated rows each give a row.
    """
    lengths = WordLengths(definition, {})
    packed = pack({w: lengths[w] for w in frequent_words(documents, text)})
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((definition, packed))
    kind = documents.select(F.col(f"`{key}`").alias("key"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _worker_cache(*shared.value)
        for batch in batches:
            tokens = [words.count(v.as_py()) for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens, pa.int64())], ["key", "n_bytes", "n_tokens"])

    rows = documents.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), F.coalesce(F.octet_length(f"`{text}`"), F.lit(0)).cast("long").alias("n_bytes")
    )
    schema = f"key {kind.schema['key'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(count, schema).withColumnRenamed("key", key)
