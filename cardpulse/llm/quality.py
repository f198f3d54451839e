"""Document quality by pairwise ranking (Bradley-Terry).

The chance that one document is better than another is the logistic function
of the difference of their qualities, a weighted sum of features of the text.
The weights are learnt from preference pairs, a good document over a bad one,
by logistic loss on feature differences.  The quality that parts good from bad
documents best becomes the threshold.  All labelled documents take part in both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.labelled import copy_hashes, held_out, usable_labels
from cardpulse.llm.text import Words, map_text
from cardpulse.session import run_folder, ship_package
from cardpulse.sources.tables import read_table

#: Score of a document exactly at the threshold.
THRESHOLD_SCORE = 0.3
FEATURES = [
    "words", "word_length", "upper", "symbols", "digits", "distinct_words", "repeated_next",
    "long_words", "odd_endings", "lines", "lone_symbols",
]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text, each between 0 and about 1.

    Texts without words have all features 0.
    """
    words = Words(texts)
    n = len(texts)
    count = np.diff(words.bounds)
    per_word = 1 / np.maximum(count, 1)
    data = words.data
    upper = (data >= 65) & (data <= 90)
    letter = upper | ((data >= 97) & (data <= 122)) | (data >= 128)
    digit = (data >= 48) & (data <= 57)
    symbol = (data > 32) & ~letter & ~digit

    def in_rows(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])[words.offsets]
        return np.diff(total)

    def of_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(words.row, flags, minlength=n) * per_word

    length = words.end - words.start
    size = np.maximum(in_rows(data > 32), 1)
    h = words.hash()
    # Row number on top of the hash: one plain sort finds each row's distinct words.
    row_bits = np.uint64(max(n, 2).bit_length())
    of_row = (words.row.astype(np.uint64) << (np.uint64(64) - row_bits)) | (h >> row_bits)
    different = np.unique(of_row)
    distinct = np.bincount((different >> (np.uint64(64) - row_bits)).astype(np.int64), minlength=n)
    again = np.zeros(len(h))
    again[1:] = (h[1:] == h[:-1]) & (words.row[1:] == words.row[:-1])
    symbol_word = symbol[words.start] & (length == 1) if len(h) else np.zeros(0)
    ending = np.zeros(len(h))
    two = length >= 2
    ending[two] = symbol[words.end[two] - 1] & symbol[words.end[two] - 2]
    out = np.stack([
        np.minimum(np.log1p(count) / 10, 1),
        np.minimum(in_rows(data > 32) * per_word / 20, 1),
        in_rows(upper) / np.maximum(in_rows(letter), 1),
        in_rows(symbol) / size,
        in_rows(digit) / size,
        # Distinct words grow slower than the text; a power of the length makes texts comparable.
        distinct / np.maximum(count, 1) ** 0.8,
        of_words(again),
        of_words(length > 24),
        of_words(ending),
        np.minimum(in_rows(data == 10) * per_word, 1),
        of_words(symbol_word),
    ], axis=1)
    out[count == 0] = 0
    return np.concatenate([out, np.sqrt(out)], axis=1)


@dataclass
class QualityModel:
    """Weights of the standardised features and the threshold of quality."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def quality(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.spread @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Quality from 0 to 1; the threshold is at :data:`THRESHOLD_SCORE`."""
        above = self.quality(features) - self.threshold + np.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE))
        return 1 / (1 + np.exp(-np.clip(above, -50, 50)))


def labelled_features(docs: DataFrame, labels: DataFrame, signatures: int = 3) -> DataFrame:
    """Columns doc_id, label and features of every labelled document outside the
    held-out fold.

    Of near copies, which share a min-hash, the one with the smallest doc_id stays.
    Texts are measured where they are read, so only features are shuffled.
    """
    ship_package(docs.sparkSession)

    def measure(texts: pa.Array) -> list:
        found, has = copy_hashes(Words(texts), len(texts), signatures)
        return [pa.array(list(text_features(texts))), *[pa.array(h.view(np.int64), mask=~has) for h in found]]

    hashes = [f"hash{k}" for k in range(signatures)]
    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    measured = map_text(texts, ", ".join(["features array<double>", *[f"{h} bigint" for h in hashes]]), measure)
    of_doc = usable_labels(labels, "quality").groupBy("doc_id").agg(F.min("label").alias("label"))
    rows = measured.drop("text").join(of_doc, "doc_id")
    for h in hashes:  # texts too short for a hash are nobody's copy
        rows = rows.groupBy(F.coalesce(h, F.xxhash64("doc_id")).alias("copies")).agg(
            F.min(F.struct("doc_id", "label", "features", *hashes)).alias("first")
        ).select("first.*")
    return rows.drop(*hashes)


def preference_pairs(
    rows: DataFrame, good: int, bad: int, pairs_per_document: int, part_rows: int = 20_000, least: int = 1000
) -> DataFrame:
    """Feature differences ``apart`` of pairs of a good and a bad document; ``first_better``
    is 1 where the good one comes first and 0 where the bad one does, half of them each.

    Documents are dealt at random into parts of about ``part_rows`` and paired within
    them, every one in ``pairs_per_document`` pairs or more.  Documents of a label too
    rare to give each part ``least`` of them go to several parts.
    """
    parts = -(-(good + bad) // part_rows)
    again = [min(parts, -(-least * parts // many)) - 1 for many in (bad, good)]
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 1, again[1]).otherwise(again[0])))
    dealt = rows.select("*", copy.alias("copy")).withColumn("part", F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(parts)))

    def pair(part: pa.Table) -> pa.Table:
        part = part.sort_by("doc_id")
        is_good, x = part["label"].to_numpy() == 1, np.stack(part["features"].to_numpy())
        rng = np.random.default_rng(part["part"][0].as_py())
        many = pairs_per_document * max(is_good.sum(), (~is_good).sum())
        better, worse = (np.resize(rng.permutation(np.flatnonzero(kind)), many) for kind in (is_good, ~is_good))
        rng.shuffle(worse)
        first_better = np.arange(many) % 2
        apart = (x[better] - x[worse]) * (2 * first_better - 1)[:, None]
        return pa.table({"apart": pa.array(list(apart)), "first_better": pa.array(first_better.astype(float))})

    return dealt.groupBy("part").applyInArrow(pair, "apart array<double>, first_better double")


def best_threshold(rows: DataFrame, good: int, bad: int) -> float:
    """The value of ``quality`` that parts good from bad ``rows`` best, where both labels
    weigh the same.  Rows are counted per hundredth, so the driver gets 10,001 counts at most.
    """
    step = F.round(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), "quality")) * 100)
    levels = rows.groupBy(step.alias("step")).agg(
        F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("bad"),
        F.min("quality").alias("low"), F.max("quality").alias("high"),
    ).orderBy("step").toPandas()
    below = levels[["good", "bad"]].cumsum().shift(fill_value=0)
    best = int(np.argmax(below["bad"] / bad - below["good"] / good))
    return float(levels["low"][best] + levels["high"][best - 1]) / 2 if best else float(levels["low"][0])


def fit_quality(
    docs: DataFrame, labels: DataFrame, pairs_per_document: int = 8, penalty: float = 1e-3, steps: int = 100,
) -> QualityModel:
    """Learn from every labelled document outside the held-out fold, each in
    ``pairs_per_document`` pairs or more.

    Without labelled documents of both kinds all documents score alike, above
    the threshold.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'quality')}/features"
    labelled_features(docs, labels).write.parquet(path)
    rows = spark.read.parquet(path)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    if not good or not bad:
        columns = 2 * len(FEATURES)
        return QualityModel(np.zeros(columns), np.ones(columns), np.zeros(columns), -1.0)
    every = rows.select(Summarizer.metrics("mean", "std").summary(array_to_vector("features")).alias("s")).first().s
    mean, spread = every["mean"].toArray(), every["std"].toArray() + 1e-6

    def standard(column: str) -> Column:
        return F.zip_with(column, F.lit(spread.tolist()), lambda value, by: value / by)

    pairs = preference_pairs(rows, good, bad, pairs_per_document)
    learner = LogisticRegression(
        featuresCol="apart", labelCol="first_better", fitIntercept=False, standardization=False, regParam=penalty,
        maxIter=steps,
    )
    weights = learner.fit(pairs.select(array_to_vector(standard("apart")).alias("apart"), "first_better")).coefficients.toArray()
    terms = F.zip_with(standard("features"), F.lit(weights.tolist()), lambda value, weight: value * weight)
    quality = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term) - F.lit(float(mean / spread @ weights))
    return QualityModel(mean, spread, weights, best_threshold(rows.select("label", quality.alias("quality")), good, bad))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to documents.

    Null, empty and wordless texts get the score of a text whose features are
    all 0.  Rows are scored one by one, so repeated rows score alike.
    """
    ship_package(docs.sparkSession)
    return map_text(docs, "quality_score double", lambda texts: [model.score(text_features(texts))])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with whether its label was held out from
    learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD_SCORE).cast("int").alias("predicted"),
    )
