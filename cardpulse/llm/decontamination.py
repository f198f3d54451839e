"""Benchmark items inside documents, edits included.

An item with some allowed edits is cut into one piece more than that.  An edit
spoils one piece at most, so wherever the item occurs, one of its pieces occurs
word for word.  Pieces are looked up at every word of a document, and around
each hit the exact edit distance decides.  No occurrence is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.text import LETTERS, Words, map_text, run_hashes
from cardpulse.session import ship_package
from cardpulse.sources.tables import read_table

MATCHES = "array<struct<item_id: bigint, similarity: double>>"
#: A character of a script without spaces between words, or punctuation beyond ASCII.
APART = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
    r"|[\x{a0}\x{a1}\x{a7}\x{ab}\x{b6}\x{b7}\x{bb}\x{bf}\x{2000}-\x{206f}\x{3000}-\x{3004}\x{3008}-\x{3020}\x{3030}\x{30fb}"
    r"\x{ff01}-\x{ff0f}\x{ff1a}-\x{ff20}\x{ff3b}-\x{ff40}\x{ff5b}-\x{ff65}]"
)
#: Words of a piece that are looked up.
KEY_WORDS = 4


def words_of(texts: pa.Array) -> Words:
    """Words of texts; in scripts without spaces every character is one."""
    if not pc.all(pc.string_is_ascii(texts)).as_py():
        texts = pc.replace_substring_regex(texts, APART, r" \1 ")
    return Words(texts, LETTERS)


def fewest_edits(item: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Edits between the item and the nearest stretch of each column of words."""
    index = np.arange(len(texts) + 1, dtype=np.int32)[:, None]
    row = np.zeros((len(texts) + 1, texts.shape[1]), np.int32)
    for word in item:
        new = row + 1
        np.minimum(new[1:], row[:-1] + (texts != word), out=new[1:])
        row = np.minimum.accumulate(new - index, axis=0) + index
    return row.min(axis=0)


@dataclass
class Pieces:
    """Hashes of equally long pieces in order, with the item and the place in it."""

    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def __post_init__(self):
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.items, self.offsets = self.keys[order], self.items[order], self.offsets[order]
        bits = min(24, max(10, len(order).bit_length() + 4))
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.keys >> self.shift] = True

    def hits(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position in ``keys``, item and place in the item of every equal pair."""
        at = np.flatnonzero(self.seen[keys >> self.shift])
        first, last = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
        many = last - first
        own = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.repeat(at, many), self.items[own], self.offsets[own]


@dataclass
class ItemIndex:
    """Pieces of benchmark items by their length in words."""

    ids: list
    words: list[np.ndarray]
    edits: list[int]
    pieces: dict[int, Pieces]

    @classmethod
    def build(cls, ids: list, texts: list, similarity: float) -> ItemIndex:
        found = words_of(pa.array(texts, pa.string()))
        h = found.hash()
        words = [h[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:])]
        edits = [max(0, min(len(w) - 1, int(len(w) * (1 - similarity) + 1e-9))) for w in words]
        places: dict[int, list[tuple[int, int]]] = {}
        for item, (own, most) in enumerate(zip(words, edits)):
            if len(own):
                cuts = [len(own) * n // (most + 1) for n in range(most + 2)]
                for start, end in zip(cuts, cuts[1:]):
                    places.setdefault(min(end - start, KEY_WORDS), []).append((item, start))
        pieces = {}
        for length, where in places.items():
            items, offsets = np.array(where).T
            pieces[length] = Pieces(run_hashes(h, length)[found.bounds[items] + offsets], items, offsets)
        return cls(ids, words, edits, pieces)

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """Items found in each text, each with its greatest similarity."""
        found = words_of(texts)
        h = found.hash()
        likely = [np.zeros((0, 3), np.int64)]
        for length, pieces in self.pieces.items():
            at, items, offsets = pieces.hits(run_hashes(h, length))
            within = found.row[at] == found.row[at + length - 1]
            likely.append(np.stack([items, found.row[at], at - offsets], axis=1)[within])
        likely = np.unique(np.concatenate(likely), axis=0)
        out: list[dict] = [{} for _ in range(len(texts))]
        for near in np.split(likely, np.flatnonzero(np.diff(likely[:, 0])) + 1) if len(likely) else []:
            item = int(near[0, 0])
            for part in range(0, len(near), 10_000):
                rows, begins = near[part:part + 10_000, 1:].T
                for row, edits in self._edits(item, rows, begins, h, found.bounds):
                    out[row][item] = max(1 - edits / len(self.words[item]), out[row].get(item, 0))
        return [[{"item_id": self.ids[i], "similarity": s} for i, s in sorted(row.items())] for row in out]

    def _edits(
        self, item: int, rows: np.ndarray, begins: np.ndarray, h: np.ndarray, bounds: np.ndarray
    ) -> list[tuple[int, int]]:
        """Row and edits of the places where the item occurs."""
        words, most = self.words[item], self.edits[item]
        at = begins + np.arange(-most, len(words) + most)[:, None]
        inside = (at >= bounds[rows]) & (at < bounds[rows + 1])
        near = h[np.clip(at, 0, len(h) - 1)]
        # Every word missing from the text is an edit, so most hits end here.
        known = np.sort(words)
        same = known[np.minimum(np.searchsorted(known, near), len(known) - 1)] == near
        kept = np.flatnonzero((same & inside).sum(axis=0) >= len(words) - most)
        edits = fewest_edits(words, np.where(inside, near, np.uint64(0))[:, kept])
        return [(r, e) for r, e in zip(rows[kept].tolist(), edits.tolist()) if e <= most]


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, block: int = 20000
) -> DataFrame:
    """Add ``benchmark_items``: items whose words occur in ``text`` with at
    most ``1 - similarity`` edits per word, and how similar they are.

    Words are runs of letters and digits, A-Z in lower case, so case and
    punctuation do not count; in scripts without spaces, such as Chinese,
    Japanese and Thai, every character is a word.  Short items allow no edits
    (at 0.8, those of fewer than five words) and match word for word.  Items
    go to the tasks in blocks of at most ``block``.  Items without id or words
    match nothing, repeated items are reported once each; null and empty texts
    hold no item.
    An input column named benchmark_items is replaced.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    blocks = max(1, -(-items.count() // (block // 2)))  # half full on average, so none overflows
    marked = docs.withColumn("benchmark_items", F.lit(None).cast(MATCHES))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())]))
    for number in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        rows = part.orderBy("item_id", "text").toPandas()
        index = ItemIndex.build(rows["item_id"].tolist(), rows["text"].tolist(), similarity)
        before = marked.withColumnRenamed("benchmark_items", "__before")
        marked = map_text(before, f"benchmark_items {MATCHES}", lambda t, i=index: [pa.array(i.matches(t), kind)])
        marked = marked.withColumn(
            "benchmark_items", F.concat(F.coalesce("__before", F.array().cast(MATCHES)), "benchmark_items")
        ).drop("__before")
    return marked


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of ``benchmark``: one row per document and
    item, with the similarity."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", F.inline("benchmark_items"))
