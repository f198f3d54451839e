"""How far the sources of a language differ in their use of words.

Each source gives every kept word a price, its smoothed share of the source's words.
The distance of two sources is the sum of the differences of their prices.  Few
different prices occur, so the words are laid out as a matrix of indicators, one column
per source and price level.  The product of two such matrices counts the words for every
pair of levels, a joint table per pair of sources, and pricing these tables gives all
distances at once.  Products are taken over blocks of words and of sources, with whole
numbers throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.llm.text import LETTERS, LOWER, Words, chunks, mix
from cardpulse.session import run_folder, ship_package
from cardpulse.sources.tables import read_table

#: ASCII letters and every byte of a non-ASCII character.
ALPHABETIC = LETTERS & ~np.isin(np.arange(256), np.arange(48, 58))
#: Words times sources of a block, sources of a column block, and most columns of a product.
BLOCK_CELLS, SOURCES, COLUMNS = 500_000, 64, 1024
UNIT = 1_000_000_000


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of every word per lang and source, in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = Words(part.column("text"), ALPHABETIC)
                groups: dict = {}
                pairs = zip(part.column("lang").to_pylist(), part.column("source").to_pylist())
                group = np.array([groups.setdefault(p, len(groups)) for p in pairs], np.uint64)
                key = mix(words.hash() + group[words.row] * np.uint64(0x9E3779B97F4A7C15))
                _, first, place, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                in_docs = np.unique(place.astype(np.int64) * len(part) + words.row) // len(part)
                lower = LOWER[words.data].tobytes()
                spans = zip(words.start[first].tolist(), words.end[first].tolist())
                names = [*groups]
                of = group[words.row[first]].astype(int).tolist()
                yield pa.RecordBatch.from_arrays([
                    pa.array([names[g][0] for g in of], pa.string()), pa.array([names[g][1] for g in of], pa.string()),
                    pa.array([lower[a:b] for a, b in spans], pa.binary()).cast(pa.string()),
                    pa.array(n, pa.int64()), pa.array(np.bincount(in_docs, minlength=len(n)), pa.int64()),
                ], names=["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def indicators(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indicator matrix of words by (source, price level), the levels and where each
    source's columns start."""
    levels, places, starts = [], [], [0]
    for column in prices.T:
        known, place = np.unique(column, return_inverse=True)
        levels.append(known)
        places.append(place + starts[-1])
        starts.append(starts[-1] + len(known))
    ones = np.zeros((len(prices), starts[-1]), np.float32)
    ones[np.arange(len(prices))[:, None], np.stack(places, axis=1)] = 1
    return ones, np.concatenate(levels), np.array(starts[:-1])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum over the words (rows) of the difference between each source (column) of
    ``a`` and each of ``b``."""
    (ones_a, levels_a, starts_a), (ones_b, levels_b, starts_b) = indicators(a), indicators(b)
    if len(a) > 1 and max(len(levels_a), len(levels_b)) > COLUMNS:
        half = len(a) // 2
        return distances(a[:half], b[:half]) + distances(a[half:], b[half:])
    # Counts stay far below 2^24, so single precision holds them exactly.
    joint = (ones_a.T @ ones_b).astype(np.int64)
    priced = joint * np.abs(levels_a[:, None] - levels_b[None, :])
    return np.add.reduceat(np.add.reduceat(priced, starts_a, axis=0), starts_b, axis=1)


def _block_distances(table: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over one block of words.

    Rows without a word give each source's price of words that it lacks.
    """
    number, price = table["number"].to_numpy(), table["price"].to_numpy()
    word = table["word"]
    absent = word.is_null().to_numpy()
    base = np.zeros(absent.sum(), np.int64)
    base[number[absent]] = price[absent]
    names, row = np.unique(word.drop_null().to_numpy(), return_inverse=True)
    prices = np.tile(base, (len(names), 1))
    prices[row, number[~absent]] = price[~absent]
    # Words of like use share levels, so they go into the same products.
    prices = prices[np.argsort(prices.sum(axis=1), kind="stable")]
    out = []
    for i in range(0, len(base), SOURCES):
        for j in range(i, len(base), SOURCES):
            a, b = prices[:, i:i + SOURCES], prices[:, j:j + SOURCES]
            found = np.zeros((a.shape[1], b.shape[1]), np.int64)
            for k in range(0, len(prices), 4096):
                found += distances(a[k:k + 4096], b[k:k + 4096])
            x, y = np.indices(found.shape)
            kept = x + i < y + j
            out.append((x[kept] + i, y[kept] + j, found[kept]))
    x, y, value = (np.concatenate(c) for c in zip(*out))
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(x), pa.string()), "x": x, "y": y, "value": value})


def _price(n: str, total: str, terms: str) -> F.Column:
    return F.expr(f"1 + (cast({n} + 5 AS decimal(20,0)) * {UNIT}L) div cast({total} + 5 * {terms} AS decimal(20,0))")


def audit_sources(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each lang, and the words that set one apart.

    A lang keeps the words that ``least_docs`` of its documents have.  Rows of part
    ``pair`` compare a source with each other one of its lang; rows of part ``term``
    name the ``top`` words that a source uses most above its lang's average.  Returns
    lang, source, part, item, value (in billionths) and rank.

    Words are runs of letters and non-ASCII characters, A-Z in lower case.  Null text,
    lang and source count as empty, repeated rows one by one; sources without words
    have the same price for every word.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "divergence")
    ship_package(spark)

    def keep(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = keep(word_counts(docs).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    ), "counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    counts = keep(counts.drop("docs").join(terms.filter(F.col("docs") >= least_docs).drop("docs"), ["lang", "term"]), "kept")

    langs = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total")
    )
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0).withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    in_lang = F.count("*").over(Window.partitionBy("lang"))
    groups = keep(groups.withColumn("blocks", F.ceil((F.col("terms") * in_lang + 1) / BLOCK_CELLS)), "groups")

    priced = counts.join(groups, ["lang", "source"]).withColumns({
        "price": _price("n", "total", "terms"), "average": _price("lang_n", "lang_total", "terms"),
    })
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    words = priced.filter("price > average").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("price") - F.col("average")).alias("value")
    ).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)

    word = F.xxhash64("term")
    cells = priced.select("lang", F.pmod(word, "blocks").alias("block"), word.alias("word"), "number", "price")
    absent = groups.filter("terms > 0").withColumn("price", _price("0", "total", "terms")).unionByName(
        groups.filter("terms = 0").withColumn("price", F.lit(0).cast("long"))
    ).select("lang", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), F.lit(None).cast("long").alias("word"), "number", "price")
    parts = cells.unionByName(absent).groupBy("lang", "block").applyInArrow(
        _block_distances, "lang string, x long, y long, value long"
    )
    pairs = parts.groupBy("lang", "x", "y").agg(F.sum("value").alias("value"))
    pairs = pairs.unionByName(pairs.select("lang", F.col("y").alias("x"), F.col("x").alias("y"), "value"))
    names = groups.select("lang", "number", "source")
    pairs = pairs.join(names.withColumnRenamed("number", "x"), ["lang", "x"]).join(
        names.select("lang", F.col("number").alias("y"), F.col("source").alias("item")), ["lang", "y"]
    ).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(words)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances and telling words of the sources of ``documents``, per language."""
    return audit_sources(read_table(spark, folder, "documents"))
