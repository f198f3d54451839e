"""Ranked lexical search of all documents for a set of texts.

A document's score is the sum of what each term of the query is worth in it.  Tasks turn
their documents, some megabytes at a time, into posting lists of the terms asked for and
search them with every query.  The short lists of a query are summed up at once into one
list of accumulators with a known bound.  That list and the long ones are then walked
document range by document range: only lists whose bounds together can still reach the
k-th best score bring up documents, and the others are looked up for these alone.  The
best score so far carries over from one part of a task's documents to the next.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.llm.text import LETTERS, Words, chunks, words_by_chunk
from cardpulse.session import ship_package
from cardpulse.sources.tables import read_table

#: Text that is searched at a time, and documents of a range.
PART_BYTES, RANGE = 16_000_000, 2048
#: Lists are short while they hold no more postings together than this share of the documents.
SHORT_SHARE = 0.25
NO_ID = 2**63 - 1
LENGTH_SHARE = 75  # Percent of a document's weight that depends on its length.


@dataclass
class Queries:
    """Query texts as terms: ``terms`` sorted, and per query its terms and how often it has each."""

    ids: list[int]
    terms: np.ndarray
    queries: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, ids: list[int], texts: list[str]) -> Queries:
        found = []
        for _, words in words_by_chunk(pa.array(texts, pa.string()), LETTERS):
            h = words.hash()
            found += [np.unique(h[a:b], return_counts=True) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *[t for t, _ in found]]))
        return cls(ids, terms, [(np.searchsorted(terms, t), n) for t, n in found])

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, term and number of occurrences, in this order, of the terms asked for."""
        h = words.hash()
        term = np.minimum(np.searchsorted(self.terms, h), len(self.terms) - 1)
        known = self.terms[term] == h
        key, n = np.unique(words.row[known] * len(self.terms) + term[known], return_counts=True)
        return key // len(self.terms), key % len(self.terms), n


@dataclass
class Corpus:
    """Documents with terms, their terms in all, and the documents of each term."""

    documents: int
    length: int
    having: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in self.having.tolist()])

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """How much each document's length counts against its occurrences."""
        return np.array([
            100 - LENGTH_SHARE + LENGTH_SHARE * n * self.documents // self.length for n in lengths.tolist()
        ], np.int64)


@dataclass
class Best:
    """The best documents of one query so far."""

    k: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def least(self) -> int:
        """Score below which a document cannot be among them."""
        return max(int(self.scores[-1]), 1) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


class Postings:
    """Posting lists of one part of the documents: document and worth per term."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, worth: np.ndarray, terms: int):
        order = np.argsort(term, kind="stable")
        self.ids, self.doc, self.worth = ids, doc[order], worth[order]
        self.bounds = np.searchsorted(term[order], np.arange(terms + 1))

    def lists(self, terms: np.ndarray, times: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Bound, documents and worth of each list of a query, least bound first; the
        short lists are summed up into one."""
        first, last = self.bounds[terms], self.bounds[terms + 1]
        order = np.argsort(last - first, kind="stable")
        short = np.searchsorted(np.cumsum((last - first)[order]), SHORT_SHARE * len(self.ids), "right")
        lists = [(self.doc[first[i]:last[i]], self.worth[first[i]:last[i]] * times[i]) for i in order]
        if short > 1:
            doc, place = np.unique(np.concatenate([d for d, _ in lists[:short]]), return_inverse=True)
            total = np.zeros(len(doc), np.int64)
            np.add.at(total, place, np.concatenate([w for _, w in lists[:short]]))
            lists = [(doc, total), *lists[short:]]
        return sorted(((int(w.max()), d, w) for d, w in lists if len(d)), key=lambda one: one[0])

    def search(self, terms: np.ndarray, times: np.ndarray, best: Best) -> None:
        lists = self.lists(terms, times)
        reach = np.cumsum([0, *[bound for bound, _, _ in lists]])
        for start in range(0, len(self.ids), RANGE):
            least = best.least()
            # The first lists together cannot lift a document among the best.
            passed = int(np.searchsorted(reach[1:], least, "left"))
            if passed == len(lists):
                return
            spans = [np.searchsorted(d, (start, start + RANGE)) for _, d, _ in lists[passed:]]
            doc = np.unique(np.concatenate([d[a:b] for (_, d, _), (a, b) in zip(lists[passed:], spans)]))
            score = np.zeros(len(doc), np.int64)
            for i in range(len(lists) - 1, -1, -1):
                _, has, worth = lists[i]
                at = np.minimum(np.searchsorted(has, doc), len(has) - 1)
                score += np.where(has[at] == doc, worth[at], 0)
                kept = score + reach[i] >= least
                doc, score = doc[kept], score[kept]
                if not len(doc):
                    break
            if len(doc):
                best.add(score, self.ids[doc])


def _corpus(docs: DataFrame, queries: Queries) -> Corpus:
    """Statistics over all documents; one row per term reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, documents, length = np.zeros(len(queries.terms), np.int64), 0, 0
        for batch in batches:
            for _, words in words_by_chunk(batch.column("text"), LETTERS):
                lengths = np.diff(words.bounds)
                documents, length = documents + int((lengths > 0).sum()), length + int(lengths.sum())
                having += np.bincount(queries.occurrences(words)[1], minlength=len(having))
        found = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([
            pa.array([-2, -1, *found.tolist()], pa.int64()), pa.array([documents, length, *having[found].tolist()], pa.int64()),
        ], names=["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(counted["term"].to_pylist(), counted["n"].to_pylist()))
    having = np.array([found.get(i, 0) for i in range(len(queries.terms))], np.int64)
    return Corpus(found.get(-2, 0), found.get(-1, 0), having)


def _search(docs: DataFrame, queries: Queries, corpus: Corpus, k: int) -> DataFrame:
    """The k best documents of every task for every query: (query, doc_id, score)."""
    weights = corpus.weights()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries.ids]
        held: list[tuple] = []
        size = rows = 0

        def search() -> None:
            ids, doc, term, worth = (np.concatenate(c) for c in zip(*held))
            postings = Postings(ids, doc, term, worth, len(queries.terms))
            for one, (terms, times) in zip(best, queries.queries):
                postings.search(terms, times, one)
            held.clear()

        for batch in batches:
            for part in chunks(batch, "text"):
                words = Words(part.column("text"), LETTERS)
                doc, term, n = queries.occurrences(words)
                norm = corpus.norms(np.diff(words.bounds))
                worth = weights[term] * (1_000_000_000 * n // (1000 * n + 8 * norm[doc]))
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
                held.append((ids, doc + rows, term, worth))
                size, rows = size + len(words.data), rows + len(part)
                if size >= PART_BYTES:
                    search()
                    size = rows = 0
        if held:
            search()
        number = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.array(queries.ids, np.int64)[number]), pa.array(number),
            pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best])),
        ], names=["item_id", "query", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "item_id long, query long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, block: int = 2000) -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank, doc_id, score.

    Terms are runs of letters and digits, A-Z in lower case.  A term weighs more the
    fewer documents have it, and repeated occurrences count less and less, the more so
    in long documents.  Equal scores rank by doc_id, null last.  Items go to the tasks
    in blocks of at most ``block``; equal rows of ``items`` are searched once.  Items
    without id or terms have no results, and neither have documents without terms.
    Repeated documents are ranked one by one.
    """
    ship_package(docs.sparkSession)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    blocks = max(1, -(-items.count() // (block // 2)))  # half full on average, so none overflows
    ranked = None
    for number in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        rows = part.orderBy("item_id", "text").toPandas()
        queries = Queries.build(rows["item_id"].tolist(), rows["text"].tolist())
        if not len(queries.terms):
            continue
        order = Window.partitionBy("item_id", "query").orderBy(F.desc("score"), "doc_id")
        found = _search(docs, queries, _corpus(docs, queries), k).withColumn("rank", F.row_number().over(order))
        found = found.filter(F.col("rank") <= k).select(
            "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"
        )
        ranked = found if ranked is None else ranked.unionByName(found)
    if ranked is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return ranked


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten of ``documents`` that are lexically nearest to each ``benchmark`` item."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
