"""Documents to training pieces: clean, deduplicate, decontaminate, tokenise.

Every stage takes (session, documents, data folder) and returns documents for
the next one; the last adds the pieces.  :func:`run` writes each stage's result
to the cluster's shared folder and reads it again, so a lost executor repeats
one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.decontamination import mark_contamination
from cardpulse.llm.line_dedup import dedup_lines
from cardpulse.llm.ngram_join import join_similar
from cardpulse.llm.pieces import MODEL_FILE, Vocabulary, encode_sampled
from cardpulse.llm.toxicity import fit_toxicity, score_toxicity
from cardpulse.session import run_folder
from cardpulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a word that is more likely toxic than not."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).filter("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many others have; n_chars follows."""
    out = dedup_lines(docs)
    return out.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five
    words, the one with the smallest doc_id.  Repeated rows stay together."""
    copies = join_similar(docs).filter("doc_id <> component_id OR component_id IS NULL AND doc_id IS NOT NULL")
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    marked = mark_contamination(docs, read_table(spark, folder, "benchmark"))
    return marked.filter(F.size("benchmark_items") == 0).select(*docs.columns)


def add_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a sampled segmentation of their text."""
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encode_sampled(docs, vocabulary).withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pieces", add_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of a data folder."""
    docs = read_table(spark, folder, "documents")
    target = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
