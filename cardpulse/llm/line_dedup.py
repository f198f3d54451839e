"""Corpus-wide line deduplication over levelled sorted runs of line hashes.

Every line long enough to matter has a 128-bit hash of its key (the line
without surrounding white space, A-Z lower-cased).  The hashes of each batch
of documents are aggregated, merge-anti-joined with the runs written so far
and written as a run of their own; ``fanout`` runs of a level are compacted
into one of the next.  A key that one run already holds as *settled* (found in
enough documents, in a later document than the batch has) needs no further
entry, so a line repeated all over the corpus stops costing anything after the
first batches.

Only DataFrame functions run here; text never leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.session import run_folder
from cardpulse.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_ID = -(2**63)
HASH = ["hash_a", "hash_b"]


def bare(line: Column) -> Column:
    """The line without surrounding ASCII white space."""
    return F.btrim(line, F.lit(SPACE))


def line_key(line: Column) -> Column:
    """What makes two lines the same: the bare line, A-Z lower-cased."""
    return F.translate(bare(line), UPPER, LOWER)


class LineRuns:
    """Levelled runs of (hash, documents, keeper), each sorted by hash.

    ``keeper`` is the greatest document id seen with the line.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, fanout: int = 4):
        self.spark, self.folder = spark, folder
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, entries: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written:05d}"
        entries.sortWithinPartitions(*HASH).write.parquet(path)
        self.written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths)

    @staticmethod
    def merge(entries: DataFrame) -> DataFrame:
        return entries.groupBy(*HASH).agg(
            F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")
        )

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (hash_a, hash_b, doc) rows as a run of level 0."""
        entries = (
            lines.select(*HASH, "doc").distinct()
            .groupBy(*HASH)
            .agg(F.count("*").alias("documents"), F.max("doc").alias("keeper"))
        )
        runs = [path for level in self.levels for path in level]
        if runs:
            settled = self._read(runs).filter(F.col("documents") >= self.min_docs).alias("s")
            same = [F.col(f"n.{h}") == F.col(f"s.{h}") for h in HASH]
            entries = entries.alias("n").join(
                settled.hint("merge"),
                reduce(Column.__and__, same) & (F.col("s.keeper") >= F.col("n.keeper")),
                "left_anti",
            )
        self._write(entries, 0)
        self._compact(0)

    def _compact(self, level: int) -> None:
        if len(self.levels[level]) >= self.fanout:
            merged = self.merge(self._read(self.levels[level]))
            self.levels[level] = []
            self._write(merged, level + 1)
            self._compact(level + 1)

    def repeated(self) -> DataFrame:
        """Lines found in at least ``min_docs`` documents, with their keeper."""
        runs = [path for level in self.levels for path in level]
        return self.merge(self._read(runs)).filter(F.col("documents") >= self.min_docs)


def dedup_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4, fanout: int = 4
) -> DataFrame:
    """Drop repeated lines from ``text``, keeping them in one document.

    A line whose key has at least ``min_chars`` code points and occurs in at
    least ``min_docs`` documents stays only in the document with the greatest
    ``doc_id`` (every occurrence there).  Returns the input's columns with the
    new ``text`` and ``n_lines`` (before) and ``n_dropped``; input columns of
    those two names are replaced.

    A null or empty text is one empty line and comes back as empty text.  Rows
    with equal ``doc_id`` are one document; a null ``doc_id`` counts as the
    smallest.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line_dedup")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    text = F.coalesce("text", F.lit(""))

    key = line_key(F.col("line"))
    hashed = (
        docs.select(doc.alias("doc"), F.xxhash64(text).alias("body"), text.alias("text"))
        .select("doc", "body", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
        .filter(F.char_length(bare(F.col("line"))) >= min_chars)
        .select(
            "doc", "body", "line_no",
            F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b"),
            F.pmod(F.xxhash64("doc"), F.lit(batches)).cast("int").alias("batch"),
        )
    )
    hashed.write.parquet(f"{folder}/lines")
    lines = spark.read.schema(hashed.schema).parquet(f"{folder}/lines")

    runs = LineRuns(spark, f"{folder}/runs", min_docs, fanout)
    for batch in range(batches):
        runs.add(lines.filter(F.col("batch") == batch))

    # Written first: Spark splits a key with very many lines in a join of two tables,
    # but not where one side still has to be aggregated.
    found = runs.repeated()
    found.write.parquet(f"{folder}/repeated")
    repeated = spark.read.schema(found.schema).parquet(f"{folder}/repeated")

    # One flag per line up to the last dropped one: false where it goes.
    gone = (
        lines.join(repeated, HASH)
        .filter(F.col("doc") != F.col("keeper"))
        .groupBy("doc", "body")
        .agg(F.array_sort(F.collect_set("line_no")).alias("gone"))
        .select(
            F.col("doc").alias("__doc"), F.col("body").alias("__body"),
            F.size("gone").alias("__dropped"),
            F.flatten(F.transform("gone", lambda n, i: F.concat(
                F.array_repeat(F.lit(True), n - F.when(i > 0, F.get("gone", i - 1)).otherwise(-1) - 1),
                F.array(F.lit(False)),
            ))).alias("__stays"),
        )
    )
    split = F.split(text, "\n", -1)
    kept = F.array_join(
        F.filter(split, lambda _, i: F.coalesce(F.get("__stays", i), F.lit(True))), "\n"
    )
    joined = docs.join(gone, (doc == F.col("__doc")) & (F.xxhash64(text) == F.col("__body")), "left")
    return joined.withColumns({
        "n_lines": F.size(split).cast("long"),
        "n_dropped": F.coalesce("__dropped", F.lit(0)).cast("long"),
        "text": F.when(F.col("__dropped").isNull(), text).otherwise(kept),
    }).drop("__doc", "__body", "__dropped", "__stays")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line deduplication of ``documents``: per document its lines, the lines
    dropped and the SHA-256 of what is kept."""
    out = dedup_lines(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
