"""Exact similarity join of documents on word n-grams, and its components.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  Linked documents share at least k n-grams within their *extended
prefixes*, the first n - ceil(threshold * n) + k n-grams in one global order.
With k = 2, either a shared one is rare, and the index of single rare n-grams
finds the pair, or two shared ones are frequent, and the index of combinations
of frequent n-grams finds it.  Found pairs are verified on whole texts.

The order puts n-grams of many documents last, so prefixes hold what is special
about a text.  Equal sets are joined up first, and the sets that share an n-gram
are tied to the most typical one of them, so that only pairs between different
groups are left to look for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.components import connected_components
from cardpulse.llm.text import Words, chunks, mix
from cardpulse.session import run_folder, ship_package
from cardpulse.sources.tables import read_table

NO_ID = -(2**63)
#: At most so many n-grams count as frequent; the list goes to every task.
MOST_FREQUENT = 4_000_000
#: N-grams are counted by 32 bits of their hash within so many buckets at least.
BUCKETS = 64
#: Bits, in words of 64, that say which parts of all hashes a set's n-grams fall into.
SIGNATURE = 32
#: Documents are dealt into so many slots to tell early whose text is not needed.
SLOTS = 2**20


def gram_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each row's n-grams of ``size`` words.

    A shorter text has one n-gram, all its words; a text without words none.
    """
    h = words.hash()
    many = max(len(h) - size + 1, 0)
    grams = np.zeros(many, np.uint64)
    for k in range(size):
        grams += h[k:k + many] * np.uint64(2 * k + 3)
    grams = mix(grams)
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        if last - first >= size:
            yield np.unique(grams[first:last - size + 1])
        elif last > first:
            short = h[first:last] * np.arange(101, 101 + 2 * (last - first), 2).astype(np.uint64)
            yield mix(np.array([short.sum(dtype=np.uint64)]))
        else:
            yield np.zeros(0, np.uint64)


def prefix_length(n: int, percent: int) -> int:
    """Length of the extended prefix of a set of ``n`` for two shared n-grams."""
    return min(n, n - -(-percent * n // 100) + 2)


def signature(grams: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * SIGNATURE, bool)
    bits[grams % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64)


#: Bits in which two signatures differ: no more than n-grams that one set has alone.
DIFFERING = "aggregate(zip_with(signature, signature_b, (x, y) -> bit_count(x ^ y)), 0, (bits, more) -> bits + more)"


class NgramJoin:
    """The join over one document table; intermediate tables go to ``folder``."""

    def __init__(self, docs: DataFrame, folder: str, size: int, percent: int, rare: int):
        self.spark, self.folder = docs.sparkSession, folder
        self.size, self.percent, self.rare = size, percent, rare
        text = F.coalesce("text", F.lit(""))
        self.docs = docs.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
            F.xxhash64(text).alias("body"), text.alias("text"),
        )

    def _keep(self, table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(table.schema).parquet(f"{self.folder}/{name}")

    def _remove(self, name: str) -> None:
        """Free the space of a table that this run wrote and has read to the end."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def frequent_grams(self) -> np.ndarray:
        """Hash beginnings, sorted, of the n-grams that many documents have.

        Chunks send the beginnings of their n-grams' hashes packed by bucket;
        each bucket is sorted and counted by itself.  Of more than
        ``MOST_FREQUENT`` such n-grams the most frequent ones are taken.
        """
        bits = max(BUCKETS, self.docs.count() // 20_000).bit_length() - 1
        size = self.size

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, "text"):
                    grams = np.concatenate(list(gram_sets(Words(part.column("text")), size)))
                    grams = np.sort(grams >> np.uint64(32 - bits))
                    ends = np.searchsorted(grams, np.arange(1, 2**bits + 1, dtype=np.uint64) << np.uint64(32))
                    packed = np.split(grams.astype(np.uint32), ends[:-1])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.arange(2**bits), pa.int32()), pa.array([p.tobytes() for p in packed], pa.binary()),
                    ], names=["bucket", "packed"]).filter(pa.array(np.diff(ends, prepend=0) > 0))

        least = self.rare

        def count(table: pa.Table) -> pa.Table:
            grams = np.sort(np.frombuffer(b"".join(table["packed"].to_pylist()), np.uint32))
            starts = np.flatnonzero(np.diff(grams.astype(np.int64), prepend=-1))
            sizes = np.diff(np.append(starts, len(grams)))
            many = grams[starts[sizes > least]].astype(np.int64)
            return pa.table({
                "gram": (np.int64(table["bucket"][0].as_py()) << np.int64(32)) | many, "many": sizes[sizes > least],
            })

        packed = self.docs.select("text").mapInArrow(pack, "bucket int, packed binary")
        counted = self._keep(packed.groupBy("bucket").applyInArrow(count, "gram long, many long"), "frequent")
        found = counted.orderBy(F.desc("many"), "gram").limit(MOST_FREQUENT).select("gram").toArrow().column(0).to_numpy()
        self.shift = 32 - bits
        return np.sort(found).astype(np.uint64)

    def sets(self) -> DataFrame:
        """Per document: set size, set hash (``node``), extended prefix and signature."""
        size, percent = self.size, self.percent
        frequent = self.frequent_grams()
        shift = np.uint64(self.shift)
        schema = pa.schema([
            ("doc", pa.int64()), ("body", pa.int64()), ("n", pa.int64()), ("node", pa.int64()),
            ("prefix", pa.list_(pa.int64())), ("signature", pa.list_(pa.int64())),
        ])

        def describe(grams: np.ndarray) -> tuple:
            n = len(grams)
            if not n:
                return 0, None, [], []
            common = np.zeros(n, bool)
            if len(frequent):
                short = grams >> shift
                common = frequent[np.minimum(np.searchsorted(frequent, short), len(frequent) - 1)] == short
            ordered = np.concatenate([grams[~common], grams[common]])
            node = mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(n)]))
            return n, int(node.view(np.int64)[0]), ordered[:prefix_length(n, percent)].view(np.int64), signature(grams)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, "text"):
                    rows = [describe(grams) for grams in gram_sets(Words(part.column("text")), size)]
                    columns = [pa.array(list(c), f.type) for c, f in zip(zip(*rows), list(schema)[2:])]
                    yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("body"), *columns], schema=schema)

        return self.docs.mapInArrow(
            run, "doc long, body long, n long, node long, prefix array<long>, signature array<long>"
        )

    def distinct_sets(self, members: DataFrame) -> DataFrame:
        """One row per set, that of its least document.

        The whole row is the minimum, so it crosses a single shuffle, and copies are
        reduced before it.
        """
        row = F.struct("doc", "body", "n", "prefix", "signature")
        return members.filter("n > 0").groupBy("node").agg(F.min(row).alias("one")).select("node", "one.*")

    def texts_of(self, wanted: DataFrame) -> DataFrame:
        """(node, text) of the documents in ``wanted`` (node, doc, body).

        Texts are by far the widest rows, so most of those not wanted are dropped
        before the shuffle, by a list of the slots that wanted documents fall into.
        It never has more than ``SLOTS`` entries.
        """
        slot = F.pmod(F.xxhash64("doc", "body"), F.lit(SLOTS)).alias("slot")
        slots = wanted.select(slot).distinct()
        docs = self.docs.select("*", slot).join(F.broadcast(slots), "slot", "left_semi")
        # Rows of one document lie together after the join, so that repeated ones go without a shuffle.
        return wanted.join(docs, ["doc", "body"]).dropDuplicates(["node", "doc", "body"]).select("node", "text")

    def similar(self, pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
        """Those of the distinct pairs (a, b) of sets that link.

        Pairs whose signatures allow it are compared on whole texts.
        """
        brief = sets.select("node", "n", "signature")
        # Both sides rename every column, which lets them share one shuffle.
        a, b = (brief.select(*[F.col(c).alias(f"{c}{x}") for c in brief.columns]) for x in ("_a", "_b"))
        likely = (
            pairs.join(a, F.col("a") == F.col("node_a")).join(b, F.col("b") == F.col("node_b"))
            .withColumnsRenamed({"n_a": "n", "signature_a": "signature"})
            .filter(self.signatures_allow()).select("a", "b")
        )
        likely = self._keep(likely, f"{name}-likely")
        needed = likely.select(F.col("a").alias("node")).union(likely.select("b")).distinct()
        wanted = self._keep(sets.join(needed, "node").select("node", "doc", "body"), f"{name}-wanted")
        texts = self._keep(self.texts_of(wanted), f"{name}-texts")
        size, percent = self.size, self.percent

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, "text_a", 250_000):
                    for small in chunks(part, "text_b", 250_000):
                        links = []
                        both = zip(*(gram_sets(Words(small.column(c)), size) for c in ("text_a", "text_b")))
                        for x, y in both:
                            shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                            links.append(100 * shared >= percent * (len(x) + len(y) - shared))
                        yield pa.RecordBatch.from_arrays(
                            [small.column("a"), small.column("b")], names=["a", "b"]
                        ).filter(pa.array(links, pa.bool_()))

        compared = likely.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
            texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"
        )
        return self._keep(compared.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"), name)

    def may_link(self) -> Column:
        """Whether sets of ``n`` and ``n_b`` whose first or second shared n-gram
        stands at ``place`` and ``place_b`` of their prefixes can still reach the
        overlap."""
        left = F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b")) + 1
        return (100 + self.percent) * left >= self.percent * (F.col("n") + F.col("n_b"))

    def signatures_allow(self) -> Column:
        """Whether sets of ``n`` and ``n_b`` n-grams can link, given what their signatures differ in."""
        both = F.col("n") + F.col("n_b")
        return (100 + self.percent) * (both - F.expr(DIFFERING)) >= 2 * self.percent * both

    def across(self, index: DataFrame, groups: DataFrame) -> DataFrame:
        """Pairs of sets that share a key and lie in different groups.

        ``groups`` has each key's largest group.  Members of that one meet only
        the others, never each other.  Where the index has signatures, only pairs that
        these allow come out.
        """
        columns = [c for c in index.columns if c != "key"]
        allowed = self.signatures_allow() if "signature" in columns else F.lit(True)
        others = index.join(groups, "key").filter(F.col("group") != F.col("largest")).select(
            "key", *[F.col(c).alias(f"{c}_b") for c in columns]
        )
        return (
            index.join(others, "key").filter((F.col("group") != F.col("group_b")) & self.may_link() & allowed)
            .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()
        )

    def index_groups(self, index: DataFrame) -> DataFrame:
        """Keys that more than one group has: (key, largest, groups)."""
        several = index.groupBy("key").agg(F.min("group").alias("x"), F.max("group").alias("y")).filter("x <> y")
        sizes = index.join(several.select("key"), "key").groupBy("key", "group").count()
        return sizes.groupBy("key").agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups"))

    def run(self) -> DataFrame:
        """(doc, body, n, component) of every document."""
        members = self._keep(self.sets(), "sets")
        # Equal sets are one node, with the texts of one of their documents.
        sets = self._keep(self.distinct_sets(members), "nodes")

        members = self._keep(members.select("doc", "body", "n", "node"), "members")
        self._remove("sets")

        grams = sets.select("node", "n", F.posexplode("prefix").alias("place", "key"))
        shared = grams.groupBy("key").count().filter("count > 1").select("key")
        grams = self._keep(grams.join(shared, "key"), "grams")
        typical = grams.groupBy("key").agg(
            F.min(F.struct(F.col("place") / F.col("n"), "node", "n", "place")).alias("typical"), F.min("n").alias("least")
        )
        # Sets too special before the n-gram to link with even the smallest set that has it
        # need not meet the others: in a large group of copies, that is most of its outsiders.
        smallest = F.greatest(F.col("least"), F.ceil(F.col("n") * self.percent / 100))
        reaches = (100 + self.percent) * (F.col("n") - F.col("place") + 1) >= self.percent * (F.col("n") + smallest)
        grams = self._keep(grams.join(typical, "key").filter(reaches), "reaching")
        self._remove("grams")

        # Near copies: each set is compared with the one that has least before the shared n-gram.
        near = grams.select("node", "n", "place", *[F.col(f"typical.{c}").alias(f"{c}_b") for c in ("node", "n", "place")])
        near = near.filter((F.col("node") != F.col("node_b")) & self.may_link()).select(
            F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")
        ).distinct()
        links = self.similar(near, sets, "near")
        groups = self._keep(connected_components(links, f"{self.folder}/near-components"), "groups")

        grams = grams.join(groups, "node", "left").select(
            "key", "node", "n", "place", F.coalesce("label", "node").alias("group")
        )
        grams = self._keep(grams, "grouped")
        keys = self._keep(self.index_groups(grams), "keys")
        single = self.across(grams, keys.filter(F.col("groups") <= self.rare))
        frequent = grams.join(keys.filter(F.col("groups") > self.rare).select("key"), "key")
        lists = frequent.groupBy("node", "n", "group").agg(
            F.array_sort(F.collect_set(F.struct("place", "key"))).alias("keys")
        ).filter(F.size("keys") > 1)
        # Variants of one text share most of their frequent n-grams, linked or not: signatures tell them apart.
        combined = (
            lists.join(sets.select("node", "signature"), "node")
            .select("node", "n", "group", "signature", "keys", F.posexplode("keys").alias("i", "x"))
            .select("node", "n", "group", "signature", "x", F.explode(F.slice("keys", F.col("i") + 2, F.size("keys"))).alias("y"))
            .select(F.xxhash64("x.key", "y.key").alias("key"), "node", "n", "x.place", "group", "signature")
        )
        combined = self._keep(combined, "combined")
        double = self.across(combined, self.index_groups(combined))
        more = self.similar(single.union(double).distinct(), sets, "far")
        labels = self._keep(connected_components(links.union(more), f"{self.folder}/components"), "labels")

        labelled = members.select("doc", "body", "n", "node").join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
        least = labelled.filter("n > 0").groupBy("label").agg(F.min("doc").alias("component"))
        return labelled.join(least, "label", "left").select(
            "doc", "body", "n", F.coalesce("component", "doc").alias("component")
        )


def join_similar(
    docs: DataFrame, size: int = 5, percent: int = 80, rare: int = 32
) -> DataFrame:
    """Set size and component of every row: doc_id, n_shingles, component_id.

    ``size`` is the number of words of an n-gram, ``percent`` the least Jaccard
    similarity of a link in percent, ``rare`` how many groups of documents may
    share an n-gram before only combinations of two are indexed.  Words are
    parted by ASCII white space; A-Z count as lower case.

    A component is named by the smallest ``doc_id`` reachable by links.  Texts
    without words, null ones included, link with nothing.  Repeated rows have
    equal sets and so one component; a null ``doc_id`` counts as smallest.
    """
    ship_package(docs.sparkSession)
    found = NgramJoin(docs, run_folder(docs.sparkSession, "ngram_join"), size, percent, rare).run()
    as_id = {c: F.when(F.col(c) != NO_ID, F.col(c)) for c in ("doc", "component")}
    return found.select(
        as_id["doc"].alias("doc_id"), F.col("n").alias("n_shingles"), as_id["component"].alias("component_id")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of ``documents`` that share nine tenths of their word triples."""
    return join_similar(read_table(spark, folder, "documents"), size=3, percent=90)
