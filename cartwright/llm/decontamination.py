"""Documents that contain benchmark items, word for word or with edits.

A random walk embeds strings such that few edits become few differing
positions: at each step the walk writes down the character it stands on, and a
random function of step and character says whether it moves on. A walk begins at
every byte of a text, and some of its steps are sampled for a key. Copies agree
with their item in the keys of all walks that meet no edit. Drawing edits at
random tells how many keys nearly all copies keep for an item's length.

A document is a candidate where a window of an item's size has so many of the
item's keys, each at about its place. As walks begin at every byte, a window is
tried again and again, and what stands before or after a copy makes no difference. Short items have shorter walks. Each candidate is verified by the exact
edit distance between the item and the text around the window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.8
"""Share of an item's characters that must survive in a copy."""

RECALL = 0.99
"""Share of copies to find among those with as many edits as ``SIMILARITY`` allows, if edits fall anywhere with equal chance."""

WALKS = 1
"""Walks with moves and samples of their own. One is enough for ``RECALL``, as it begins anew at every byte of an item."""

SAMPLES = (7, 6, 5, 4, 3, 2, 1)
"""Sampled steps of a walk, every second one; an item has the most with which enough keys survive."""

ENOUGH = 3
"""Surviving keys that tell a copy from other text."""

TRIALS = 400
"""Draws of edits behind the number of keys that survive."""

LONGEST_DRAWN = 512
"""Bytes of an item for which edits are drawn; longer ones keep keys in proportion."""

ITEM_BYTES = 4 << 20
"""Benchmark text that is broadcast at a time; a larger benchmark takes several passes."""

BLOCK_BYTES = 1 << 20
"""Document text that a task searches at a time."""

GRAMS = (3, 4)
"""Characters of the grams by which hopeless candidates are told before their distance is measured."""

SIDE_BY_SIDE = 1 << 14
"""Walks made at a time; few enough to stay in a processor's cache."""

PADDING = 2 * max(SAMPLES)
"""Bytes that a walk can go beyond the end of a text."""

_TABLE_BITS = 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def normalised(text: str | None) -> bytes:
    """Lower-case words with one space between them."""
    return " ".join((text or "").lower().split()).encode()


def edit_distance_within(item: bytes, text: bytes) -> int:
    """The fewest edits that turn the item into some part of the text, with whole columns as the bits of a number."""
    n = len(item)
    full, top = (1 << n) - 1, 1 << (n - 1)
    where: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    up, down, score, best = full, 0, n, n
    for c in text:
        match = where.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(right & top) - bool(left & top)
        right, left = (right << 1) & full, (left << 1) & full
        up, down = left | (full & ~(diagonal | right)), right & diagonal
        best = min(best, score)
    return best


@cache
def surviving_keys(size: int, edits: int, samples: int) -> int:
    """Keys that all but the unluckiest copies keep, of an item with ``size`` bytes."""
    rng = np.random.default_rng(size)
    edited = rng.random((TRIALS, size)).argsort(axis=1) < edits
    before = np.concatenate((np.zeros((TRIALS, 1), np.int32), np.cumsum(edited, axis=1, dtype=np.int32)), axis=1)
    ends = np.arange(size) + samples + rng.binomial(samples - 1, 0.25, (TRIALS, size))
    kept = (ends <= size) & (np.take_along_axis(before, np.minimum(ends, size), axis=1) == before[:, :-1])
    return int(np.quantile(kept.sum(axis=1), 1 - RECALL, method="lower"))


def walk_length(size: int, similarity: float) -> tuple[int, int]:
    """Samples of the walks by which an item of ``size`` bytes is looked for, and how many keys a copy has at least."""
    drawn = min(size, LONGEST_DRAWN)
    drawn -= drawn % 8 if drawn > 64 else 0
    edits = int(drawn * (1 - similarity))
    for enough in (ENOUGH, 1):
        for samples in SAMPLES:
            if samples <= drawn and (kept := surviving_keys(drawn, edits, samples)) >= enough:
                return samples, kept * max(size, LONGEST_DRAWN) // LONGEST_DRAWN
    return 1, 1


class WalkTable:
    """Where each key of one walk stands in the items, for items with walks of one length."""

    def __init__(self, seed: int, samples: int, items: dict[int, bytes], needed: list[int], similarity: float):
        self.steps = 2 * samples - 2
        # A bit per step, then the letter. Of two steps on one letter exactly one moves, so no walk gets stuck.
        first = np.random.default_rng([seed, samples]).integers(0, 2, (256, samples - 1))
        self.moves = ((2 - first) << 2 * np.arange(samples - 1)).sum(axis=1) << 8 | np.arange(256)
        self.numbers, self.needed = np.array(list(items), np.int64), np.array(needed, np.int64)
        self.sizes = np.array([len(item) for item in items.values()], np.int64)
        self.slack = (self.sizes * (1 - similarity)).astype(np.int64)
        self.apart = self.slack // 2
        self.before = int(self.sizes.max())
        slots, places = [], []
        for n, (item, apart) in enumerate(zip(items.values(), self.apart.tolist(), strict=True)):
            seen: dict[int, int] = {}
            keys, ends = self._walk(np.frombuffer(item + bytes(PADDING), np.uint8))
            for at, slot in enumerate(keys[ends < len(item)].tolist()):
                if slot not in seen or at - seen[slot] > apart:  # in periodic items a near place stands for those after it
                    seen[slot] = at
                    slots.append(slot)
                    places.append((n << 32) + self.before - at)
        order = np.argsort(slots, kind="stable")
        self.places = np.array(places, np.int64)[order]
        self.count = np.bincount(slots, minlength=1 << _TABLE_BITS).astype(np.int32)
        self.first = (np.cumsum(self.count) - self.count).astype(np.int32)

    def _walk(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the walk from each byte: where its key is filed, and where it ends. ``text`` is padded by ``PADDING`` bytes."""
        letters = self.moves.take(text)
        slots, ends = np.empty((2, len(text) - PADDING), np.int64)
        for begin in range(0, len(slots), SIDE_BY_SIDE):
            at = np.arange(begin, min(begin + SIDE_BY_SIDE, len(slots)))
            letter = letters[at[0] : at[-1] + 1]
            keys = letter & 255
            for step in range(self.steps):
                at += letter >> (8 + step) & 1
                letter = letters.take(at)
                if step % 2:
                    keys = keys << 8 | letter & 255
            ends[begin : begin + len(at)] = at
            slots[begin : begin + len(at)] = (keys.view(np.uint64) * _ODD >> np.uint64(64 - _TABLE_BITS)).view(np.int64)
        return slots, ends

    def candidates(self, text: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(document, item, from, to) of the stretches that may hold a copy."""
        slots, _ = self._walk(text)
        count = self.count.take(slots)
        at = np.flatnonzero(count)
        count, first = count[at], self.first.take(slots[at])
        shift = first - (np.cumsum(count) - count)
        begins = self.places.take(np.arange(count.sum()) + np.repeat(shift, count)) + np.repeat(at, count)
        begins.sort()  # by item, then by where its copy would begin
        item = begins >> 32
        last = np.arange(len(begins)) + self.needed.take(item) - 1
        inside = np.flatnonzero(last < len(begins))
        dense = inside[begins[last[inside]] - begins[inside] <= (self.slack + self.apart).take(item[inside])]
        if not len(dense):
            return
        item = item[dense]
        low, high = ((begins[x] & 0xFFFFFFFF) - self.before for x in (dense, last[dense]))
        size, slack = self.sizes[item], self.slack[item]
        document = np.minimum(np.searchsorted(ends, low + size // 2, "right"), len(ends) - 1)
        place = np.stack((item, document, low // size))
        new = np.flatnonzero(np.concatenate(([True], (place[:, 1:] != place[:, :-1]).any(axis=0))))
        begin = np.minimum.reduceat(high - slack - self.apart[item], new)
        end = np.maximum.reduceat(low + slack + size, new)
        item, document = item[new], document[new]
        begin = np.maximum(begin, np.concatenate(([0], ends))[document])
        end = np.minimum(end, ends[document] - 1)
        yield from zip(document.tolist(), self.numbers[item].tolist(), begin.tolist(), end.tolist(), strict=True)


class Benchmark:
    """Items ready to be looked for."""

    def __init__(self, items: list[bytes], similarity: float):
        self.items, self.similarity = items, similarity
        chosen: dict[int, dict[int, int]] = defaultdict(dict)
        for number, item in enumerate(items):
            samples, needed = walk_length(len(item), similarity)
            chosen[samples][number] = needed
        self.tables = [
            WalkTable(seed, samples, {n: items[n] for n in needed}, list(needed.values()), similarity) for samples, needed in chosen.items() for seed in range(WALKS)
        ]
        self.grams = [[[item[i : i + n] for i in range(len(item) - n + 1)] for n in GRAMS] for item in items]

    def _hopeless(self, number: int, part: bytes, slack: int) -> bool:
        """An edit changes at most as many grams of the item as one has characters, so with few enough edits the others are in the text."""
        for n, grams in zip(GRAMS, self.grams[number], strict=True):
            there = {part[i : i + n] for i in range(len(part) - n + 1)}
            if sum(map(there.__contains__, grams)) < len(grams) - n * slack:
                return True
        return False

    def found_in(self, texts: list[bytes]) -> list[tuple[int, int, int]]:
        """(text, item, edits) for every item that a text contains, with the fewest edits seen."""
        joined = b" ".join(texts)
        text = np.frombuffer(joined + bytes(1 + PADDING), np.uint8)
        ends = np.cumsum([len(t) + 1 for t in texts])
        best: dict[tuple[int, int], int] = {}
        tried: set[tuple[int, int, int, int]] = set()
        for table in self.tables:
            for candidate in table.candidates(text, ends):
                if candidate in tried:
                    continue
                tried.add(candidate)
                document, number, begin, end = candidate
                item, part = self.items[number], joined[begin:end]
                slack = int(len(item) * (1 - self.similarity))
                if best.get((document, number)) == 0 or len(part) < len(item) - slack or self._hopeless(number, part, slack):
                    continue
                edits = 0 if item in part else edit_distance_within(item, part)
                if edits <= slack:
                    best[document, number] = min(edits, best.get((document, number), edits))
        return [(d, i, e) for (d, i), e in best.items()]


def contained_items(
    documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, ``item_id``, ``similarity``) for every benchmark item that a document contains.

    ``benchmark`` has ``item_id`` and ``text``. Upper and lower case and the
    kind of white space make no difference. Items without words are never
    found, repeated items count once for each id, and documents without text
    contain nothing. Documents that share a key are looked at one by one.
    """
    items = benchmark.where(F.length(F.trim("text")) > 0).select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // ITEM_BYTES))
    rows = documents.where(F.length(f"`{text}`") > 0).select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = [_search(rows, items.where(part == n), similarity) for n in range(passes)]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("key", key)


def _search(rows: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    wanted = [(r["item_id"], n) for r in items.collect() if (n := normalised(r["text"]))]
    ids, contents = [i for i, _ in wanted], [n for _, n in wanted]
    shared = rows.sparkSession.sparkContext.broadcast((ids, Benchmark(contents, similarity)))
    key, item = rows.schema["key"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known = shared.value
        for batch in batches:
            for rows in _blocks(batch):
                hits = known.found_in([normalised(t.as_py()) for t in rows.column(1)])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0).take(pa.array([d for d, _, _ in hits], pa.int64())),
                        pa.array([ids[i] for _, i, _ in hits], batch_type),
                        pa.array([1 - e / len(known.items[i]) for _, i, e in hits], pa.float64()),
                    ],
                    ["key", "item_id", "similarity"],
                )

    batch_type = pa.string() if item == "string" else pa.int64() if item == "bigint" else pa.int32()
    return rows.mapInArrow(search, f"key {key}, item_id {item}, similarity double").distinct()


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BLOCK_BYTES`` of text."""
    size, begin = 0, 0
    for i, text in enumerate(batch.column(1)):
        size += len(text.as_buffer())
        if size >= BLOCK_BYTES or i == batch.num_rows - 1:
            yield batch.slice(begin, i + 1 - begin)
            size, begin = 0, i + 1
