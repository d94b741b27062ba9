"""Sampled segmentations with a SentencePiece vocabulary, and back to text.

A word can be split into pieces in many ways. They form a lattice, and this
module draws one by its probability: a forward pass sums the probabilities of
all ways to reach each place in the word, and a backward pass picks, from the
end, each piece in proportion to what leads to it. Training on such samples
makes a model robust to how words are split.

The draws depend on the row's key, the word's place and a seed alone, so a run
gives the same pieces whatever the number of tasks and however often a lost
task is repeated. Decoding any sample returns the text, byte for byte:
characters without a piece, and characters that a vocabulary uses as marks,
are spelt in bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMOOTHING = 1.0
"""Exponent of the pieces' probabilities: 0 makes all ways to split a word alike, large values favour the likeliest."""

SPACE = "▁"
"""The mark that stands for a space in pieces."""

LONGEST_WORD = 48
"""Characters of a word that are split into pieces together."""

LATTICE_EDGES = 2_000_000
"""Edges a task keeps for words seen before; then it starts again."""

BATCH_CHARACTERS = 1 << 20
"""Text whose words are drawn side by side."""

LATTICE_CHARACTERS = 1 << 16
"""Characters of new words whose lattices are made side by side."""

_GRAIN = 2.0**-24
"""Shares and random numbers are multiples of this, so that adding a node's number to them is exact and no draw depends on it."""

_NO_LETTER = (1 << 21) - 1

_PARTS = re.compile(rf"\n|[^\n]{{1,{LONGEST_WORD}}}")


class Vocabulary:
    """Pieces of a SentencePiece model: their text, bytes and probability."""

    def __init__(self, model: bytes, smoothing: float = SMOOTHING):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        size = pieces.get_piece_size()
        self.byte_ids = {int(pieces.id_to_piece(i)[3:5], 16): i for i in range(size) if pieces.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the vocabulary cannot spell every byte")
        self.spelling: list[bytes] = [b""] * size
        for byte, i in self.byte_ids.items():
            self.spelling[i] = bytes([byte])
        plain = [i for i in range(size) if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))]
        # Scores of merged vocabularies are ranks; a piece's frequency falls with its rank.
        rank = {i: n for n, i in enumerate(sorted(plain, key=lambda i: (-pieces.get_score(i), i)))}
        texts: dict[str, int] = {}
        for i in plain:
            text = pieces.id_to_piece(i)
            self.spelling[i] = text.replace(SPACE, " ").encode()
            if SPACE not in text[1:]:
                texts[text.replace(SPACE, " ")] = i
        self.longest = max(map(len, texts))
        # A tree of the pieces' characters: from a node, a character leads to the next one if some piece goes on so.
        nodes, steps = {"": 0}, {}
        for text in texts:
            for n in range(1, len(text) + 1):
                if text[:n] not in nodes:
                    nodes[text[:n]] = len(nodes)
                    steps[nodes[text[: n - 1]] << 21 | ord(text[n - 1])] = nodes[text[:n]]
        self.steps = np.array(sorted(steps), np.int64)
        self.next = np.array([steps[k] for k in self.steps.tolist()], np.int64)
        # Every place of a word begins here, so the first characters are looked up without a search.
        self.first = np.full(_NO_LETTER + 1, -1, np.int32)
        begin = self.steps <= _NO_LETTER
        self.first[self.steps[begin]] = self.next[begin]
        self.piece = np.full(len(nodes), -1, np.int32)
        self.weight = np.zeros(len(nodes))
        for text, i in texts.items():
            self.piece[nodes[text]], self.weight[nodes[text]] = i, (1 / (rank[i] + 10)) ** smoothing

    def decode(self, ids: Iterable[int]) -> str:
        """The text of any ids that ``encode`` or the library gives; the space that starts every text is dropped."""
        spelling = self.spelling
        text = b"".join([spelling[i] for i in ids])
        return text[text[:1] == b" " :].decode("utf-8", "replace")


class Lattices:
    """Lattices of all words seen, as arrays in which many words are walked at once.

    A node is a place in a word and has the edges that end there, side by side.
    Each edge holds the node's number plus the share of probability that it and
    the edges before it have. The first edge of a node that holds more than the
    node's number plus a random one is drawn; mostly it is among the first few.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.ends: dict[str, int] = {}
        self.nodes = 0
        self.bounds, self.pieces, self.before = [np.zeros(0)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        self.starts = np.zeros(0, np.int64)
        self.held = 0

    def add(self, words: Iterable[str]) -> None:
        """Make the lattices of words that are not there yet."""
        new = [word for word in words if word not in self.ends]
        made, size, begin = [], 0, 0
        for i, word in enumerate(new):
            size += len(word) + 1
            if size >= LATTICE_CHARACTERS or i == len(new) - 1:
                made.append(self._forward(new[begin : i + 1]))
                size, begin = 0, i + 1
        if made:
            self.bounds, self.pieces, self.before = (
                [np.concatenate((*old, *more))] for old, more in zip((self.bounds, self.pieces, self.before), zip(*made, strict=True), strict=True)
            )
            self.held = len(self.bounds[0])
            edges = np.bincount(np.ceil(self.bounds[0]).astype(np.int64) - 1, minlength=self.nodes)
            self.starts = np.cumsum(edges) - edges

    def _forward(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum what leads to each place of the words, and return the edges that end there.

        Places are rows, one more than a word has characters. Edges stand in
        the columns, the longest first.
        """
        vocabulary, longest = self.vocabulary, self.vocabulary.longest
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = longest + np.cumsum(sizes + 1) - sizes - 1
        places = int(starts[-1] + sizes[-1]) + 1
        inner = np.ones(places, bool)
        inner[:longest] = inner[starts + sizes] = False
        letters = np.full(places, _NO_LETTER, np.int64)
        letters[inner] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)

        pieces = np.full((places, longest), -1, np.int32)
        shares = np.zeros((places, longest))
        at = np.flatnonzero(inner)
        for length in range(1, longest + 1):
            if length == 1:
                node = vocabulary.first[letters[at]].astype(np.int64)
                known = node >= 0
                at, node = at[known] + 1, node[known]
            else:
                step = node << 21 | letters[at]
                found = np.minimum(np.searchsorted(vocabulary.steps, step), len(vocabulary.steps) - 1)
                known = vocabulary.steps[found] == step
                at, node = at[known] + 1, vocabulary.next[found[known]]
            pieces[at, longest - length] = vocabulary.piece[node]
            shares[at, longest - length] = vocabulary.weight[node]

        reach = np.zeros(places)
        reach[starts] = 1.0
        spelt = np.zeros(places, bool)
        back = np.arange(longest, 0, -1)
        for place in range(1, int(sizes.max()) + 1):
            here = starts[sizes >= place] + place
            fitting = slice(max(longest - place, 0), None)  # no piece is longer than what lies before its end
            ways = np.cumsum(shares[here, fitting] * reach[here[:, None] - back[fitting]], axis=1)
            total = ways[:, -1]
            spelt[here] = none = total == 0
            reach[here] = np.where(none, reach[here - 1], total)
            shares[here, fitting] = np.floor(ways / np.where(none, 1.0, total)[:, None] / _GRAIN) * _GRAIN

        letters = np.concatenate(([_NO_LETTER], letters[:-1]))  # now the one before each place
        nodes = np.ones(places, np.int64)
        nodes[:longest] = nodes[starts] = 0
        nodes[spelt] += np.searchsorted([0x80, 0x800, 0x10000], letters[spelt], "right")
        last = self.nodes + np.cumsum(nodes) - 1
        self.nodes = int(last[-1]) + 1
        last[starts] = -1
        self.ends.update(zip(words, last[starts + sizes].tolist(), strict=True))

        row, column = np.nonzero((pieces >= 0) & (shares > 0))
        edges = last[row] + shares[row, column], pieces[row, column], last[row - longest + column]
        if not spelt.any():
            return edges
        spelt = np.flatnonzero(spelt)
        count = nodes[spelt]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        node = np.repeat(last[spelt] - count + 1, count) + within
        spelling = np.frombuffer(letters[spelt].astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        ids = np.array([vocabulary.byte_ids[b] for b in range(256)], np.int32)[spelling]
        bytes_ = node + 1.0, ids, np.where(within > 0, node - 1, np.repeat(last[spelt - 1], count))
        order = np.argsort(np.concatenate((edges[0], bytes_[0])), kind="stable")
        return tuple(np.concatenate(x)[order] for x in zip(edges, bytes_, strict=True))

    def draw(self, words: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A sampled segmentation of each word: all pieces in order, and the number that each word has."""
        self.add(dict.fromkeys(words))
        bounds, pieces, before = self.bounds[0], self.pieces[0], self.before[0]
        at = np.fromiter(map(self.ends.__getitem__, words), np.int64, len(words))
        active = np.arange(len(words))
        counts = np.zeros(len(words), np.int64)
        drawn: list[tuple[np.ndarray, np.ndarray]] = []
        while len(active):
            target = at + _uniform(seeds[active], len(drawn))
            edge = self.starts[at]
            short = np.flatnonzero(bounds[edge] <= target)
            while len(short):
                edge[short] += 1
                short = short[bounds[edge[short]] <= target[short]]
            drawn.append((active, pieces[edge]))
            counts[active] += 1
            at = before[edge]
            going = at >= 0
            active, at = active[going], at[going]
        result = np.empty(counts.sum(), np.int32)
        ends = np.cumsum(counts)
        for step, (word, piece) in enumerate(drawn):
            result[ends[word] - 1 - step] = piece
        return result, counts


def _uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers from 0 to below 1 that depend on seed and step alone."""
    x = seeds + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(40)) * _GRAIN


def split_words(text: str) -> list[str]:
    """Words that each begin with their space; the text gets a first one, which decoding drops.

    Lines part words too, and very long words are cut.
    """
    words = [f" {w}" for w in text.split(" ")]
    if "\n" in text or max(map(len, words)) > LONGEST_WORD:
        words = [p for w in words for p in ((w,) if "\n" not in w and len(w) <= LONGEST_WORD else _PARTS.findall(w))]
    return words


def sample(lattices: Lattices, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
    """The sampled pieces of each text. Empty texts have none."""
    words, sizes = [], []
    for text in texts:
        found = split_words(text) if text else []
        words += found
        sizes.append(len(found))
    size = np.array(sizes, np.int64)
    place = np.arange(len(words)) - np.repeat(np.cumsum(size) - size, size)
    seeds = np.repeat(keys, size) + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    ids, counts = lattices.draw(words, seeds)
    if lattices.held > LATTICE_EDGES:
        lattices.clear()
    stops = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], np.cumsum(size)))]
    return [ids[a:b] for a, b in zip(stops, stops[1:], strict=False)]


_vocabularies: dict[int, Vocabulary] = {}


def _worker_vocabulary(model: bytes, smoothing: float) -> Vocabulary:
    """The vocabulary as this Python worker's tasks share it. Lattices end with their task, so that an idle worker stays small."""
    key = hash((model, smoothing))
    if key not in _vocabularies:
        _vocabularies.clear()
        _vocabularies[key] = Vocabulary(model, smoothing)
    return _vocabularies[key]


def encode_sampled(
    documents: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", seed: int = 0, smoothing: float = SMOOTHING
) -> DataFrame:
    """One row per document: its key, ``tokens`` (a sampled segmentation) and ``lossless``.

    ``model`` is the SentencePiece model file's content. ``lossless`` says
    that decoding the tokens gave the text again, which is checked for each
    row. Null and empty texts have no tokens. Rows with equal key and text get
    equal tokens; another ``seed`` draws anew.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.xxhash64(F.col(f"`{key}`"), F.lit(seed)).alias("seed"), F.col(f"`{text}`").alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(_worker_vocabulary(shared.value, smoothing))
        for batch in batches:
            for part in _parts(batch):
                texts = [t or "" for t in part.column(2).to_pylist()]
                tokens = sample(lattices, texts, part.column(1).to_numpy().view(np.uint64))
                decode = lattices.vocabulary.decode
                lossless = [decode(ids.tolist()) == t for ids, t in zip(tokens, texts, strict=True)]
                offsets = np.concatenate(([0], np.cumsum([len(ids) for ids in tokens]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(tokens)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(lossless)], ["key", "tokens", "lossless"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, tokens array<int>, lossless boolean").withColumnRenamed("key", key)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BATCH_CHARACTERS`` of text."""
    size, begin = 0, 0
    for i, text in enumerate(batch.column(2)):
        size += len(text.as_buffer()) if text.is_valid else 0
        if size >= BATCH_CHARACTERS or i == batch.num_rows - 1:
            yield batch.slice(begin, i + 1 - begin)
            size, begin = 0, i + 1
