"""Sampled SentencePiece segmentations that are reproducible and lossless.

The pieces of a vocabulary span a lattice over the bytes of a text.  Forward
filtering sums the probability of all segmentations up to each byte, backward
sampling then draws one segmentation from the end, with random numbers made of
the row's key and the position, so a row gets the same pieces on every run and
however the table is partitioned.

Pieces do not cross the start of a word, so the lattice falls into words and is
solved once for each distinct word of a chunk.  Every byte has a fallback
piece, so any text has a segmentation, and decoding gives back the same text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.llm.text import chunks, mix, text_bytes
from cardpulse.session import ship_package
from cardpulse.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
FALLBACK = np.exp(-14.0)
SPACE = 0x20
#: Bytes of a word after which its forward sums are scaled to 1.
RESCALE = 32
CHUNK = 800_000


@dataclass
class Vocabulary:
    """Pieces as bytes (a word start is a space) with their probabilities."""

    data: np.ndarray
    offsets: np.ndarray
    chance: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model.

        Merge vocabularies rank their pieces instead of weighting them; the
        rank stands for a probability by Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, byte_ids = [], np.zeros(256, np.int32)
        for i in range(len(model)):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(name[3:5], 16)] = i
                pieces.append(bytes([int(name[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                pieces.append(b"")
            else:
                pieces.append(name.replace("▁", " ").encode())
        score = np.array([model.get_score(i) for i in range(len(model))])
        rank = np.empty(len(score))
        rank[np.argsort(-score, kind="stable")] = np.arange(len(score))
        chance = 1 / (rank + 10)
        chance[byte_ids] = 0  # bytes are a fallback, not a choice of the lattice
        return cls(
            np.frombuffer(b"".join(pieces), np.uint8),
            np.cumsum([0, *map(len, pieces)]), chance, byte_ids,
        )


def _running(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that give any substring's hash, and their correction."""
    base = 0x9E3779B97F4A7C15
    up, down = np.full(len(data) + 1, base, np.uint64), np.full(len(data) + 1, pow(base, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return sums, down


class Sampler:
    """Draws segmentations over a vocabulary."""

    def __init__(self, vocabulary: Vocabulary, smoothing: float):
        self.vocabulary = vocabulary
        sums, down = _running(vocabulary.data)
        start, end = vocabulary.offsets[:-1], vocabulary.offsets[1:]
        ids = np.flatnonzero((vocabulary.chance > 0) & (end > start))
        h = mix((sums[end[ids]] - sums[start[ids]]) * down[start[ids]])
        order = np.argsort(h)
        self.hashes, self.ids = h[order], ids[order]
        self.chance = vocabulary.chance ** smoothing
        self.longest = int((end - start)[ids].max())
        # First piece of each range of hashes; -1 where there is none.
        ranges = self.hashes >> np.uint64(42)
        self.first = np.full(2**22, -1, np.int32)
        self.first[ranges[::-1]] = np.arange(len(ranges), dtype=np.int32)[::-1]
        self.most = int(np.bincount(np.unique(ranges, return_inverse=True)[1]).max())

    def _edges(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces found in ``data`` as (start, length, id, chance); ``room`` is
        the number of bytes from each position to the end of its word."""
        sums, down = _running(data)
        at = np.arange(len(data))
        found, single = [], np.zeros(len(data), bool)
        for length in range(1, self.longest + 1):
            at = at[room[at] >= length]
            h = mix((sums[at + length] - sums[at]) * down[at])
            place = self.first[h >> np.uint64(42)]
            likely = np.flatnonzero(place >= 0)
            place, h = place[likely], h[likely]
            for _ in range(self.most - 1):
                place += (self.hashes[place] < h) & (place < len(self.hashes) - 1)
            hit = self.hashes[place] == h
            start, ids = at[likely[hit]], self.ids[place[hit]]
            found.append((start, np.full(len(start), length), ids, self.chance[ids]))
            if length == 1:
                single[start] = True
        rest = np.flatnonzero(~single)
        found.append((rest, np.ones(len(rest), int), self.vocabulary.byte_ids[data[rest]], np.full(len(rest), FALLBACK)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def sample(self, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts and the offset of each text's first piece."""
        data, offsets = text_bytes(texts)
        # Each text gets a leading space, as SentencePiece adds one.
        offsets = offsets + np.arange(len(offsets))
        body = np.full(offsets[-1], SPACE, np.uint8)
        inside = np.ones(len(body), bool)
        inside[offsets[:-1]] = False
        body[inside] = data

        starts = np.flatnonzero(body == SPACE)
        ends = np.append(starts[1:], len(body))
        row = np.searchsorted(offsets, starts, "right") - 1

        sums, down = _running(body)
        length = ends - starts
        h = mix((sums[ends] - sums[starts]) * down[starts] + length.astype(np.uint64))
        _, first, word = np.unique(h, return_index=True, return_inverse=True)

        # Distinct words side by side; node n of a word is the place after its n-th byte.
        size = length[first]
        base = np.concatenate([[0], np.cumsum(size)])
        within = np.arange(base[-1]) - np.repeat(base[:-1], size)
        letters = body[np.repeat(starts[first], size) + within]
        start, span, ids, chance = self._edges(letters, np.repeat(size, size) - within)
        end, depth = start + span, within[start] + span
        order = np.argsort((depth * (base[-1] + 1) + end) * (self.longest + 1) + span)  # distinct keys: one order everywhere
        start, span, ids, chance, end, depth = (x[order] for x in (start, span, ids, chance, end, depth))

        # Forward: total[e] is the probability of all segmentations up to byte e of a word,
        # up to a factor that a long word gets anew before it leaves double precision.
        total = np.zeros(base[-1] + 1)
        weight = np.empty(len(start))
        levels = np.searchsorted(depth, np.arange(1, size.max(initial=0) + 2))
        for level, (a, b) in enumerate(zip(levels[:-1], levels[1:]), 1):
            if b > a:
                before = np.where(within[start[a:b]] == 0, 1.0, total[start[a:b]])
                weight[a:b] = before * chance[a:b]
                new = np.flatnonzero(np.diff(end[a:b], prepend=-1))
                node = end[a:b][new]
                sum_ = np.add.reduceat(weight[a:b], new)
                # A word's end is the next word's start; deeper levels only read inner nodes.
                total[node] = sum_
                weight[a:b] /= np.repeat(sum_, np.diff(np.append(new, b - a)))
            if level % RESCALE == 0:
                last = base[:-1][size > level] + level
                near = last[:, None] - np.arange(min(self.longest, level))
                total[near] /= total[last][:, None]
        new = np.flatnonzero(np.diff(end, prepend=-1) | np.diff(depth, prepend=-1))
        node_size = np.diff(np.append(new, len(end)))
        running = np.cumsum(weight)
        running -= np.repeat(running[new] - weight[new], node_size)
        ladder = np.repeat(np.arange(len(new)), node_size) + np.minimum(running, 1.0)
        step = np.empty(base[-1] + 1, int)
        step[end[new]] = np.arange(len(new))

        # Backward: all words of the chunk step from their ends to their starts.
        left, node = np.arange(len(starts)), base[word + 1]
        drawn = []
        seed = mix(keys.astype(np.uint64))[row]
        while len(left):
            inner = node - base[word[left]]
            position = starts[left] - offsets[row[left]] + inner
            u = mix(mix(seed[left] + position.astype(np.uint64))) >> np.uint64(11)
            rung = step[node]
            edge = np.searchsorted(ladder, rung + u * 2.0**-53, "right")
            edge = np.minimum(edge, new[rung] + node_size[rung] - 1)
            drawn.append((starts[left] + inner - span[edge], ids[edge]))
            stays = inner > span[edge]
            node, left = (node - span[edge])[stays], left[stays]
        at, pieces = (np.concatenate(x) for x in zip(*drawn))
        order = np.argsort(at)
        return pieces[order].astype(np.int32), np.searchsorted(at[order], offsets)


def encode_sampled(docs: DataFrame, vocabulary: Vocabulary, smoothing: float = 0.5, seed: int = 0) -> DataFrame:
    """Add ``pieces``, the piece ids of a sampled segmentation of ``text``.

    ``smoothing`` is the power of the piece probabilities: 0 draws all
    segmentations alike, large values draw the likeliest.  Rows are seeded by
    ``doc_id`` (null counts as a value of its own) and ``seed``, so repeated
    rows get equal pieces.  A null text is an empty one, with a single space
    piece.  An input column named pieces is replaced.
    """
    ship_package(docs.sparkSession)
    fields = [f for f in docs.schema if f.name != "pieces"]
    names = [f.name for f in fields]
    key = "__key"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(vocabulary, smoothing)
        for batch in batches:
            for part in chunks(batch, "text", CHUNK):
                ids, bounds = sampler.sample(part.column("text"), part.column(key).to_numpy())
                pieces = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + [pieces], names=names + ["pieces"])

    keyed = docs.select(*names, F.xxhash64(F.lit(seed), "doc_id").alias(key))
    return keyed.mapInArrow(run, T.StructType([*fields, T.StructField("pieces", T.ArrayType(T.IntegerType()))]))


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` spell; null pieces give null."""
    ship_package(encoded.sparkSession)
    fields = [f for f in encoded.schema if f.name != "decoded"]
    names = [f.name for f in fields]
    size = np.diff(vocabulary.offsets)

    def spell(pieces: pa.Array) -> pa.Array:
        ids = pieces.flatten().to_numpy()
        counts = pieces.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(size[ids])])
        source = np.repeat(vocabulary.offsets[ids] - ends[:-1], size[ids]) + np.arange(ends[-1])
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        full = np.diff(bounds) > 0
        keep = np.ones(ends[-1], bool)
        keep[bounds[:-1][full]] = False  # the leading space
        text = vocabulary.data[source[keep]]
        bounds = bounds - np.concatenate([[0], np.cumsum(full)])
        spelt = pa.Array.from_buffers(
            pa.large_string(), len(pieces), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text)]
        ).cast(pa.string())
        return pa.compute.if_else(pieces.is_valid(), spelt, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in names] + [spell(part.column("pieces"))], names=names + ["decoded"]
                )

    return encoded.mapInArrow(run, T.StructType([*fields, T.StructField("decoded", T.StringType())]))


def sampled_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, decoded again: doc_id, pieces,
    n_pieces and whether the decoded text equals the document's."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    vocabulary = Vocabulary.load(model)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_sampled(docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"),
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("lossless"),
    )
