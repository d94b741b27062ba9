"""Removal of long passages that an earlier document already has.

Repeats are found with enhanced suffix arrays. A stack scan of the array's
common-prefix lengths walks the tree of intervals; an interval whose
occurrences continue differently to the left is a maximal repeat, and it
lists all its occurrences, not just neighbours.

One suffix array over a corpus would not fit any machine, so the suffixes are
shared out such that equal ones meet. Every window of ``length`` bytes is
filed under the smallest hash of the grams inside it, which depends on the
window alone. Neighbouring windows mostly have the same one and travel as one
segment. Each bucket of segments gets a suffix array of its own, over those
segments whose gram occurs in more than one document.

Before segments leave a task, those equal to one of an earlier document in the
same block are settled on the spot, so a passage that a large share of all
documents have does not pile up in one bucket. A gram can still be crowded when
the text around it changes from document to document. Such grams are passed
over: a window is filed under the smallest hash of its other grams, and under a
hash of its own if it has none. Equal strings still meet, and different ones
spread over all buckets. Which grams are crowded is estimated from some of the
documents; it decides where strings are compared, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.workspace import new_workspace

LENGTH = 50
"""Bytes of the shortest passage to remove."""

GRAM = 16
"""Bytes of the grams that windows are filed under."""

BLOCK_BYTES = 6 << 20
"""Text that a task cuts into segments at a time."""

BUCKET_BYTES = 8 << 20
"""Text per bucket, on average."""

CROWDED = 20_000
"""Segments of one gram that are too many for one bucket."""

SAMPLED = 50
"""One in so many documents is looked at to tell which grams are crowded."""

_ODD = np.uint64(0x9E3779B97F4A7C15)
_PASSED_OVER = np.uint64(2**64 - 1)
_TABLE_BITS = 20


def _gram_hashes(text: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the gram at every byte of ``text``, or at the bytes ``at``."""
    words = np.lib.stride_tricks.sliding_window_view(text, GRAM)
    words = (words if at is None else words[at]).reshape(-1, GRAM)
    low, high = (np.ascontiguousarray(words[:, i : i + 8]).view("<u8")[:, 0] for i in (0, 8))
    h = (low ^ (low >> np.uint64(29))) * _ODD
    h = (h ^ (h >> np.uint64(32)) ^ high) * np.uint64(0xBF58476D1CE4E5B9)
    return (h ^ (h >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


class Crowded:
    """Hashes of grams that no window is filed under."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.slots = np.zeros(1 << _TABLE_BITS, bool)
        self.slots[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def passed_over(self, hashes: np.ndarray) -> np.ndarray:
        """``hashes`` with those of crowded grams made the largest there is."""
        if not len(self.hashes):
            return hashes
        likely = np.flatnonzero(self.slots[self._slot(hashes)])
        hashes = hashes.copy()
        hashes[likely[np.isin(hashes[likely], self.hashes)]] = _PASSED_OVER
        return hashes


NONE_CROWDED = Crowded(np.zeros(0, np.uint64))


def cut_segments(text: np.ndarray, ends: np.ndarray, length: int, crowded: Crowded = NONE_CROWDED) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of joined documents: start, length, place of the gram within, and the gram's hash.

    ``ends`` says where each document ends. Every window of ``length`` bytes
    inside a document lies in exactly one segment. Segments of crowded grams
    alone have the largest hash there is.
    """
    none = np.zeros(0, np.int64)
    if len(text) < length:
        return none, none, none, none.view(np.uint64)
    span = length - GRAM + 1
    hashes = crowded.passed_over(_gram_hashes(text))
    smallest = _sliding_min(hashes, span)
    inside = np.ones(len(smallest), bool)
    for end in ends[:-1]:
        inside[max(0, end - length + 1) : end] = False
    new = np.ones(len(smallest), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | ~inside[:-1]
    starts = np.flatnonzero(new & inside)
    stops = np.append(np.flatnonzero(new | ~inside), len(smallest))
    run = stops[np.searchsorted(stops, starts, "right")] - starts
    pieces = -(-run // span)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, run = np.repeat(starts, pieces) + part * span, np.minimum(np.repeat(run, pieces) - part * span, span)
    gram = (hashes[starts[:, None] + np.arange(span)] == smallest[starts, None]).argmax(axis=1)
    return starts, run + length - 1, gram, smallest[starts]


def _string_hashes(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each whole string, from the hashes of the grams that cover it."""
    same = sizes.astype(np.uint64)
    for offset in range(0, int(sizes.max(initial=0)), GRAM):
        same = (same ^ (same >> np.uint64(31))) * _ODD + hashes[starts + np.minimum(offset, sizes - GRAM)]
    return same


def _first_in_block(same: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each string, the smallest key among the block's equal strings."""
    order = np.lexsort((keys, same))
    new = np.concatenate(([True], same[order][1:] != same[order][:-1]))
    first = np.empty_like(keys)
    first[order] = keys[order][new][np.cumsum(new) - 1]
    return first


def merged_spans(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans with those that touch or overlap, in the same document, made one."""
    if not len(keys):
        return keys, starts, ends
    order = np.lexsort((starts, keys))
    keys, starts, ends = keys[order], starts[order], ends[order]
    document = np.cumsum(np.concatenate(([0], keys[1:] != keys[:-1])))
    shift = document * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + shift)
    new = np.concatenate(([True], (starts + shift)[1:] > reach[:-1]))
    at = np.flatnonzero(new)
    return keys[at], starts[at], (reach - shift)[np.append(at[1:], len(keys)) - 1]


def _pack(values: np.ndarray) -> bytes:
    """Compressed, with the bytes of equal weight side by side."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes(), 3)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


SEGMENTS = "bucket int, keys binary, starts binary, sizes binary, grams binary, text binary"
"""Segments of one bucket and block; rows without text hold spans already settled."""


def _unsettled(keys: list[int], texts: list[bytes], length: int, crowded: Crowded) -> tuple:
    """The joined text of a block, its grams' hashes and its segments, with those that no earlier document of the block has marked."""
    text = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts, sizes, grams, smallest = cut_segments(text, ends, length, crowded)
    document = np.searchsorted(ends, starts, "right")
    key = np.array(keys, np.int64)[document]
    at = starts - np.concatenate(([0], ends[:-1]))[document]
    hashes = _gram_hashes(text) if len(starts) else smallest
    open_ = key == _first_in_block(_string_hashes(hashes, starts, sizes), key) if len(starts) else np.zeros(0, bool)
    return text, hashes, (starts, sizes, grams, key, at, smallest), open_


def _settled_row(key: np.ndarray, at: np.ndarray, sizes: np.ndarray, buckets: int) -> tuple:
    spans = merged_spans(key, at, at + sizes)
    return int(spans[0][0] % buckets), _pack(spans[0]), _pack(spans[1]), _pack(spans[2]), None, None


def _segment_rows(keys: list[int], texts: list[bytes], length: int, buckets: int, crowded: Crowded) -> Iterator[tuple]:
    """Rows of ``SEGMENTS`` for a block."""
    text, hashes, segments, open_ = _unsettled(keys, texts, length, crowded)
    if not len(open_):
        return
    if not open_.all():
        _, sizes, _, key, at, _ = (x[~open_] for x in segments)
        yield _settled_row(key, at, sizes, buckets)
    starts, sizes, grams, key, at, filed = (x[open_] for x in segments)

    many = filed == _PASSED_OVER
    if many.any():
        n = sizes[many] - length + 1
        shift = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        window, owner, place = np.repeat(starts[many], n) + shift, np.repeat(key[many], n), np.repeat(at[many], n) + shift
        size = np.full(len(window), length)
        whole = _string_hashes(hashes, window, size)
        first = owner == _first_in_block(whole, owner)
        if not first.all():
            yield _settled_row(owner[~first], place[~first], size[~first], buckets)
        windows = (window, size, np.zeros_like(size), owner, place, whole)
        starts, sizes, grams, key, at, filed = (
            np.concatenate((x[~many], y[first])) for x, y in zip((starts, sizes, grams, key, at, filed), windows, strict=True)
        )

    bucket = ((filed * _ODD) >> np.uint64(33)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order].astype(np.int64))) + 1
    for chosen in np.split(order, cuts):
        size = sizes[chosen]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        content = text[np.repeat(starts[chosen], size) + within]
        yield (
            int(bucket[chosen[0]]), _pack(key[chosen]), _pack(at[chosen]), _pack(size), _pack(grams[chosen].astype(np.uint8)),
            zstandard.compress(content.tobytes(), 3),
        )


def repeat_groups(strings: np.ndarray, sizes: np.ndarray, first: np.ndarray, last: np.ndarray, length: int):
    """Maximal repeats among different strings, by a suffix array with common-prefix intervals.

    ``strings`` are rows of bytes, padded with zeros, of ``sizes`` bytes each,
    and ``first`` and ``last`` the smallest and largest document of each.
    Returns, for every occurrence of every repeat, the string, the place in
    it, the repeat's length and the repeat's smallest document. Repeats
    within one document are left out.
    """
    width = strings.shape[1]
    windows = sizes - length + 1
    of = np.repeat(np.arange(len(strings)), windows)
    at = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    padded = np.concatenate((strings, np.zeros_like(strings)), axis=1)
    suffixes = np.empty((len(of), width + 1), np.uint8)
    suffixes[:, :width] = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)[of, at]
    suffixes[:, width] = sizes[of] - at
    order = np.argsort(suffixes.view(f"S{width + 1}")[:, 0], kind="stable")
    suffixes, of, at = suffixes[order], of[order], at[order]

    differ = suffixes[1:, :width] != suffixes[:-1, :width]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(suffixes[1:, width], suffixes[:-1, width]))
    left = np.where(at > 0, strings[of, at - 1].astype(np.int64), -1)

    groups: list[tuple[int, int, int, int]] = []
    alone = np.flatnonzero((at == 0) & (first[of] < last[of]))
    near = np.flatnonzero(common >= length)
    runs = np.split(near, np.flatnonzero(np.diff(near) > 1) + 1) if len(near) else []
    for run in runs:
        lo, hi = int(run[0]), int(run[-1]) + 2
        _scan(common[lo : hi - 1].tolist(), left[lo:hi].tolist(), first[of[lo:hi]].tolist(), last[of[lo:hi]].tolist(), lo, groups)
    found = np.array(groups, np.int64).reshape(-1, 4)
    n = found[:, 2] - found[:, 1]
    index = np.repeat(found[:, 1], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return (
        np.concatenate((of[alone], of[index])),
        np.concatenate((at[alone], at[index])),
        np.concatenate((sizes[of[alone]], np.repeat(found[:, 0], n))),
        np.concatenate((first[of[alone]], np.repeat(found[:, 3], n))),
    )


def _scan(common: list[int], left: list[int], first: list[int], last: list[int], offset: int, groups: list) -> None:
    """Add the maximal repeats of one stretch of the suffix array as (length, from, to, smallest document).

    ``left`` is the byte before each suffix, -1 where it isn't known, which
    counts as different from any other.
    """
    open_: list[list] = []  # length, from, byte to the left (-1: several), smallest and largest document
    for i in range(1, len(left) + 1):
        depth = common[i - 1] if i < len(left) else 0
        start, byte, low, high = i - 1, left[i - 1], first[i - 1], last[i - 1]
        while open_ and open_[-1][0] > depth:
            length, start, other, a, b = open_.pop()
            byte, low, high = (byte if byte == other else -1), min(low, a), max(high, b)
            if byte < 0 and low < high:
                groups.append((length, offset + start, offset + i, low))
        if open_ and open_[-1][0] == depth:
            top = open_[-1]
            top[2], top[3], top[4] = (top[2] if top[2] == byte else -1), min(top[3], low), max(top[4], high)
        elif i < len(left):
            open_.append([depth, start, byte, low, high])


def repeated_spans(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (document, start, end) of one bucket that an earlier document has as well."""
    rows = table.to_pylist()
    settled = [tuple(_unpack(r[c], np.int64) for c in ("keys", "starts", "sizes")) for r in rows if r["text"] is None]
    rows = [r for r in rows if r["text"] is not None]
    if rows:
        keys, starts, sizes = (np.concatenate([_unpack(r[c], np.int64) for r in rows]) for c in ("keys", "starts", "sizes"))
        grams = np.concatenate([_unpack(r["grams"], np.uint8) for r in rows])
        text = np.frombuffer(b"".join(zstandard.decompress(r["text"]) for r in rows) + bytes(2 * length), np.uint8)
        begins = np.cumsum(sizes) - sizes
        gram = _gram_hashes(text, begins + grams)
        order = np.lexsort((keys, gram))
        new = np.flatnonzero(np.concatenate(([True], gram[order][1:] != gram[order][:-1])))
        stop = np.append(new[1:], len(order))
        shared = np.repeat(keys[order][new] < keys[order][stop - 1], stop - new)
        chosen = np.sort(order[shared])
        if len(chosen):
            settled.append(_judge(text, begins[chosen], sizes[chosen], keys[chosen], starts[chosen], length))
    if not settled:
        return (np.zeros(0, np.int64),) * 3
    return merged_spans(*(np.concatenate(x) for x in zip(*settled, strict=True)))


def _judge(text, begins, sizes, keys, starts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    width = 2 * length - GRAM
    rows = np.zeros((len(begins), width + 1), np.uint8)
    rows[:, :width] = np.lib.stride_tricks.sliding_window_view(text, width)[begins]
    rows[:, :width][np.arange(width) >= sizes[:, None]] = 0
    rows[:, width] = sizes
    _, example, string = np.unique(rows.view(f"S{width + 1}")[:, 0], return_index=True, return_inverse=True)
    order = np.lexsort((keys, string))
    count = np.bincount(string)
    stop = np.cumsum(count)
    first, last = keys[order][stop - count], keys[order][stop - 1]
    of, at, size, smallest = repeat_groups(rows[example, :width], sizes[example], first, last, length)
    n = count[of]
    member = order[np.repeat((stop - count)[of], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
    later = keys[member] > np.repeat(smallest, n)
    member, at, size = member[later], np.repeat(at, n)[later], np.repeat(size, n)[later]
    return keys[member], starts[member] + at, starts[member] + at + size


def crowded_grams(rows: DataFrame, length: int) -> Crowded:
    """Grams under which too many different segments would be filed, judged by a sample of ``rows``.

    A common phrase has many grams, and passing over one leaves the next. So
    all grams near those found first are counted as well.
    """
    sample = rows.where(F.pmod(F.xxhash64("key"), F.lit(SAMPLED)) == 0)

    def common(near: Crowded | None) -> np.ndarray:
        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, texts in _blocks(batches):
                _, hashes, (starts, sizes, *_, smallest), open_ = _unsettled(keys, texts, length, NONE_CROWDED)
                if near is None:
                    grams = smallest[open_]
                else:
                    chosen = np.flatnonzero(open_ & (near.passed_over(smallest) == _PASSED_OVER))
                    n = sizes[chosen] - GRAM + 1
                    grams = hashes[np.repeat(starts[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                grams, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))], ["gram", "n"])

        counts = sample.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        return np.array([r["gram"] for r in counts.where(F.col("n") * SAMPLED > CROWDED).collect()], np.int64).view(np.uint64)

    first = common(None)
    return Crowded(np.concatenate((first, common(Crowded(first))))) if len(first) else NONE_CROWDED


def earlier_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(key, ``spans``) of documents with bytes that lie in a passage which a document with a smaller key has too.

    Keys are whole numbers. Spans are byte offsets in the UTF-8 text and may
    overlap. The table is stored in the shared folder, so that what was
    shuffled to find it can go.
    """
    spark = documents.sparkSession
    rows = documents.where(F.octet_length(f"`{text}`") >= length).where(F.col(f"`{key}`").isNotNull())
    rows = rows.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    crowded = crowded_grams(rows, length)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in _blocks(batches):
            for row in _segment_rows(keys, texts, length, buckets, crowded):
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema)

    schema = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("keys", "starts", "sizes", "grams", "text"))])

    def judge(bucket: pa.Table) -> pa.Table:
        found = repeated_spans(bucket, length)
        return pa.table([pa.array(x, pa.int64()) for x in found], ["key", "start", "end"])

    spans = rows.mapInArrow(cut, SEGMENTS).groupBy("bucket").applyInArrow(judge, "key long, start long, end long")
    folder = new_workspace(spark, "passages")
    spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")).write.parquet(folder)
    return spark.read.parquet(folder).withColumnRenamed("key", key)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Keys and texts of about ``BLOCK_BYTES``; a longer document is a block of its own."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for k, t in zip(batch.column(0), batch.column(1), strict=True):
            if texts and size + len(t.as_buffer()) > BLOCK_BYTES:
                yield keys, texts
                keys, texts, size = [], [], 0
            keys.append(k.as_py())
            texts.append(t.as_py())
            size += len(texts[-1])
    if texts:
        yield keys, texts


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The bytes outside all spans, the number of bytes removed and the number of gaps that leaves."""
    kept, at, gaps, gap_end = [], 0, 0, -1
    for start, end in sorted(spans):
        if start > gap_end:
            gaps += 1
            kept.append(text[at:start])
        gap_end = at = max(at, end)
    kept.append(text[at:])
    rest = b"".join(kept)
    return rest, len(text) - len(rest), gaps


def remove_earlier_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: its key, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes when a string of ``length`` bytes that covers it also starts
    in a document with a smaller key. Strings are judged on the texts as they
    came. Null texts are empty. Rows that share a key are one document to each
    other: none loses bytes to another, and each gives a row. Rows without a
    key keep their text.
    """
    spans = earlier_passages(documents, key, text, length).withColumnRenamed(key, "of")
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("text"))
    joined = rows.join(spans, F.col("key") == F.col("of"), "left").select("key", "text", "spans")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 1_000):
                piece = batch.slice(part, 1_000)
                done = []
                for content, found in zip(piece.column(1), piece.column(2), strict=True):
                    spans = [] if not found.is_valid else list(zip(*(found.values.field(i).to_pylist() for i in (0, 1)), strict=True))
                    done.append((*without_spans(content.as_py(), spans), len(content.as_buffer())))
                kept, removed, gaps, sizes = zip(*done, strict=True)
                columns = [piece.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, gaps))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "kept", "n_bytes", "n_removed", "n_spans"])

    kind = rows.schema["key"].dataType.simpleString()
    return joined.mapInArrow(cut, f"key {kind}, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("key", key)


def whole_characters(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans widened to the characters that they cut through."""

    def inside(at: int) -> bool:
        return at < len(text) and text[at] & 0xC0 == 0x80

    widened = []
    for start, end in spans:
        while inside(start):
            start -= 1
        while inside(end):
            end += 1
        widened.append((start, end))
    return widened


def without_earlier_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``documents`` with all their columns, their texts less the passages that documents with a smaller key have.

    Judges as ``remove_earlier_passages`` does. A character that a passage
    ends within goes as a whole. Null texts stay null.
    """
    spans = earlier_passages(documents, key, text, length).toDF("passages_of", "passages")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept = []
        for content, passages in zip(texts, found, strict=True):
            if not passages.is_valid:
                kept.append(content.as_py())
                continue
            raw = content.as_py().encode()
            pairs = list(zip(*(passages.values.field(i).to_pylist() for i in (0, 1)), strict=True))
            kept.append(without_spans(raw, whole_characters(raw, pairs))[0].decode())
        return pa.array(kept, pa.string())

    joined = documents.join(spans, documents[key] == spans["passages_of"], "left")
    remaining = cut.asNondeterministic()(documents[text], spans["passages"]).alias(text)  # so that filters on the result don't cut it twice
    return joined.select(*[remaining if c == text else documents[c] for c in documents.columns])
