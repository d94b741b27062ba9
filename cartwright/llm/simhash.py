"""Near-duplicate documents by SimHash and a binary trie joined with itself.

A document's fingerprint has a bit set where more than half of the hashes of
its word shingles have it. Alike documents differ in few bits. All pairs of
fingerprints within a number of bits are found by walking a binary trie
against itself: pairs of nodes go down together, the bits in which they differ
add up, and a pair that exceeds the budget is dropped with everything below.

The trie is spread over tasks by its top levels. Which bits come first is free
to choose, so several tries order the bits differently: the 64 bits form
blocks, and two fingerprints that differ in at most ``distance`` bits agree on
some ``LEADING`` blocks. In the trie that starts with those blocks the pair
lies below one node, so each such node is walked on its own. Nodes that hold
many fingerprints are divided again, by pairs of the nodes below them.

Equal fingerprints are one leaf. A task returns a spanning forest of the links
it finds, not every pair, which leaves the groups the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.components import connected_components
from cartwright.workspace import cut_lineage

PARTS = 32
"""Parts in which the fingerprints of one group learn its smallest key."""

SHINGLE_WORDS = 4
"""Words in a shingle."""

DISTANCE = 4
"""Bits in which the fingerprints of near-duplicates may differ."""

LEADING = 2
"""Blocks of bits that lead a trie."""

CROWDED = 20_000
"""A node with more fingerprints than this is divided among tasks."""

DIVIDING_BITS = 5
"""Levels of the trie by which a crowded node is divided."""

LEAF_PAIRS = 64
"""Two nodes with at most this many leaf pairs are compared leaf by leaf."""


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: over its shingles, repeats included, of words set apart by ASCII white space.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle_words + 1)
    hash_of = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        stop = min(last, at + (1 << 16))
        spans = zip(starts[at:stop].tolist(), ends[np.minimum(np.arange(at, stop) + shingle_words, len(words)) - 1].tolist(), strict=True)
        hashes = np.array([hash_of(joined[a:b], 42) for a, b in spans], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > last).tobytes(), "big")


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: (key, fingerprint as a signed 64-bit integer). A null text counts as an empty one."""
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["key", "fingerprint"])

    return rows.mapInArrow(hashed, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long").withColumnRenamed("key", key)


def bit_blocks(distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of ``distance + LEADING`` blocks that make up 64 bits."""
    n = distance + LEADING
    edges = [round(64 * i / n) for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _roots(unique: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint below one node of every trie: (trie, node, rest), where rest holds the bits that follow."""
    blocks = bit_blocks(distance)

    def joined(chosen: tuple[int, ...]):
        value, width = F.lit(0).cast("long"), 0
        for low, size in (blocks[i] for i in chosen):
            bits = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << size) - 1))
            value, width = value.bitwiseOR(F.shiftleft(bits, width)), width + size
        return value

    tries = []
    for number, lead in enumerate(combinations(range(len(blocks)), LEADING)):
        below = tuple(i for i in range(len(blocks)) if i not in lead)
        tries.append(F.struct(F.lit(number).alias("trie"), joined(lead).alias("node"), joined(below).alias("rest")))
    return unique.select("fingerprint", F.explode(F.array(*tries)).alias("at")).select("fingerprint", "at.*")


def _split_crowded(rows: DataFrame, distance: int, crowded: int) -> DataFrame:
    """Rows with ``part`` and ``side``: crowded nodes go to one part per pair of nodes below that can hold links.

    A pair of equal nodes has one side; otherwise links run between side 0 and side 1.
    """
    large = rows.groupBy("trie", "node").count().where(F.col("count") > crowded).select("trie", "node", F.lit(True).alias("crowded"))
    width = 64 - max(size for _, size in bit_blocks(distance)) * LEADING
    top = F.shiftrightunsigned("rest", width - DIVIDING_BITS).bitwiseAND(F.lit((1 << DIVIDING_BITS) - 1)).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.lit((1 << DIVIDING_BITS) - 1)), lambda o: F.bit_count(o.bitwiseXOR(F.col("top"))) <= distance)
    pairs = F.transform(
        others,
        lambda o: F.struct(
            (F.least(o, F.col("top")) * (1 << DIVIDING_BITS) + F.greatest(o, F.col("top"))).alias("part"), (F.col("top") > o).cast("int").alias("side")
        ),
    )
    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).alias("side")))
    dealt = rows.join(large, ["trie", "node"], "left").withColumn("top", top)
    dealt = dealt.withColumn("to", F.explode(F.when(F.col("crowded"), pairs).otherwise(whole)))
    return dealt.select("trie", "node", "to.part", "to.side", "rest", "fingerprint")


def walk_pairs(leaves: np.ndarray, root_of: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``leaves`` below the same root that differ in at most ``distance`` bits.

    ``leaves`` are unsigned 64-bit integers in ascending order within each
    root, and ``root_of`` numbers the roots in ascending order.
    """
    n = len(leaves)
    if n < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate(([True], root_of[1:] != root_of[:-1])))
    ends = np.append(starts[1:], n)
    several = ends - starts > 1
    a0, a1 = starts[several], ends[several]
    b0, b1, differ = a0, a1, np.zeros(len(a0), np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in range(63, -2, -1):
        small = (a1 - a0) * (b1 - b0) <= (LEAF_PAIRS if bit >= 0 else np.iinfo(np.int64).max)
        if small.any():
            found.append(_compare(leaves, a0[small], a1[small], b0[small], b1[small], distance))
        a0, a1, b0, b1, differ = (x[~small] for x in (a0, a1, b0, b1, differ))
        if not len(a0):
            break
        a, b = (_halfway(leaves, lo, hi, bit) for lo, hi in ((a0, a1), (b0, b1)))
        same = a0 == b0
        down = [(a0, a, b0, b, differ), (a, a1, b, b1, differ), (a0, a, b, b1, differ + 1)]
        crossed = tuple(x[~same] for x in (a, a1, b0, b, differ + 1))
        a0, a1, b0, b1, differ = (np.concatenate(x) for x in zip(*down, crossed, strict=True))
        alive = (differ <= distance) & (a1 > a0) & (b1 > b0) & ~((a0 == b0) & (a1 - a0 < 2))
        a0, a1, b0, b1, differ = (x[alive] for x in (a0, a1, b0, b1, differ))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _halfway(leaves: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
    """Where, between ``lo`` and ``hi``, the leaves with this bit set begin: a binary search in all nodes at once."""
    lo, hi = lo.copy(), hi.copy()
    mask = np.uint64(1 << bit)
    while (open_ := lo < hi).any():
        mid = (lo + hi) // 2
        ones = (leaves[np.minimum(mid, len(leaves) - 1)] & mask) != 0
        hi = np.where(open_ & ones, mid, hi)
        lo = np.where(open_ & ~ones, mid + 1, lo)
    return lo


def _compare(leaves, a0, a1, b0, b1, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the leaves of each pair of nodes, a block of pairs at a time."""
    sizes = (a1 - a0) * (b1 - b0)
    left, right = [], []
    at = 0
    bounds = np.cumsum(sizes)
    while at < len(sizes):
        stop = max(at + 1, int(np.searchsorted(bounds, (bounds[at - 1] if at else 0) + (1 << 22), "right")))
        size = sizes[at:stop]
        pair = np.repeat(np.arange(at, stop), size)
        k = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        wide = (b1 - b0)[pair]
        i, j = a0[pair] + k // wide, b0[pair] + k % wide
        near = ((a0[pair] != b0[pair]) | (i < j)) & (np.bitwise_count(leaves[i] ^ leaves[j]) <= distance)
        left.append(i[near])
        right.append(j[near])
        at = stop
    return np.concatenate(left), np.concatenate(right)


def spanning_links(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``n`` nodes that links join to a lower one, the lowest node it is joined to."""
    root = np.arange(n)
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root] != root).any():
            root[up] = root[root[up]]
    joined = np.flatnonzero(root != np.arange(n))
    return joined, root[joined]


def links(unique: DataFrame, distance: int = DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """(a, b) pairs of fingerprints that join all those linked within ``distance`` bits, directly or through others.

    ``unique`` has each ``fingerprint`` once.
    """
    roots = ["trie", "node", "part"]
    dealt = _split_crowded(_roots(unique, distance), distance, crowded)
    ordered = dealt.repartition(*roots).sortWithinPartitions(*roots, "rest")

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= 100_000:
                done, rest = _cut_at_root(pa.Table.from_batches(held))
                held = rest.to_batches()
                yield from joined(done)
        if held:
            yield from joined(pa.Table.from_batches(held))

    def joined(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows < 2:
            return
        prints = table["fingerprint"].to_numpy()
        left, right = walk_pairs(table["rest"].to_numpy().view(np.uint64), _root_numbers(table), distance)
        side = table["side"].to_numpy()
        part = table["part"].to_numpy()
        across = (part[left] < 0) | (part[left] // (1 << DIVIDING_BITS) == part[left] % (1 << DIVIDING_BITS)) | (side[left] != side[right])
        a, b = spanning_links(len(prints), left[across], right[across])
        yield pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], ["a", "b"])

    return ordered.mapInArrow(walk, "a long, b long")


def _root_numbers(table: pa.Table) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    for name in ("trie", "node", "part"):
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def _cut_at_root(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The rows of all roots but the last, which may go on in the next batch, and the rest."""
    number = _root_numbers(table)
    at = int(np.searchsorted(number, number[-1]))
    return table.slice(0, at), table.slice(at)


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """One row per document: its key, ``fingerprint`` (signed 64-bit) and ``component_id``, the smallest key of its group.

    Documents belong together when their fingerprints differ in at most
    ``distance`` bits, directly or through other documents. Texts without
    words, null ones included, share fingerprint 0 and are linked like any
    others. Repeated rows each give a row. Null keys are never the smallest
    unless the group has no other.
    """
    prints = cut_lineage(fingerprints(documents, key, text, shingle_words))
    unique = cut_lineage(prints.groupBy("fingerprint").agg(F.min(f"`{key}`").alias("first")))
    groups = connected_components(links(unique.select("fingerprint"), distance), "a", "b")
    grouped = unique.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    grouped = cut_lineage(grouped.withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.lit(PARTS)).cast("int")))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("n"))
    # Only groups of several fingerprints need their smallest key looked up, in parts, so that a large one is shared out.
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    several = smallest.where("n > 1").select("component", "component_id", parts)
    named = grouped.join(several, ["component", "part"], "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col(f"`{key}`"), "fingerprint", "component_id")
