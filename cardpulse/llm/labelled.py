"""Labelled documents for learning, and the fold held out from it."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.text import Words, mix, words_by_chunk

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that learning never sees."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS)) == 0, F.lit(False))


def usable_labels(labels: DataFrame, label: str) -> DataFrame:
    """Columns doc_id and label of the 0/1 labels outside the held-out fold."""
    return labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label).alias("label")
    )


def training_rows(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Columns text, doc_id and label of labelled documents outside the held-out fold.

    At most ``per_class`` documents of each label, taken in the order of a hash
    of their ids, so there are ``2 * per_class`` texts however large the corpus
    is.  Null labels and texts teach nothing and are left out.
    """
    usable = usable_labels(labels, label)
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [usable.filter(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    both = chosen[0].union(chosen[1]).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").join(F.broadcast(both), "doc_id").filter("text IS NOT NULL")
    return rows.select("text", "doc_id", "label")


def distinct_texts(sample: pd.DataFrame) -> pd.DataFrame:
    """Columns text and label, in a fixed order.  Near copies count once, as their
    words would look telling by repetition alone."""
    return without_copies(sample.sort_values(["doc_id", "text"]))


def copy_hashes(words: Words, rows: int, signatures: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Min-hashes of each row's word triples, one line per signature, and which rows
    have a triple.  Near copies are likely to share one."""
    least = np.full((signatures, rows), 2**64 - 1, np.uint64)
    h = words.hash()
    triples = mix(h[:-2] * np.uint64(3) + h[1:-1] * np.uint64(5) + h[2:] * np.uint64(7))
    whole = words.row[:-2] == words.row[2:]
    row, triples = words.row[:-2][whole], triples[whole]
    for k in range(signatures):
        np.minimum.at(least[k], row, mix(triples + np.uint64(k)))
    return least, np.bincount(row, minlength=rows) > 0


def without_copies(sample: pd.DataFrame, signatures: int = 3) -> pd.DataFrame:
    """Rows that share no min-hash of their word triples with an earlier row."""
    least = np.tile(np.arange(len(sample), dtype=np.uint64), (signatures, 1))  # texts without a triple stay
    for first, words in words_by_chunk(pa.array(sample["text"], pa.string())):
        rows = len(words.offsets) - 1
        found, has = copy_hashes(words, rows, signatures)
        least[:, first:first + rows][:, has] = found[:, has]
    sample = sample.assign(**{f"hash{k}": least[k] for k in range(signatures)})
    for k in range(signatures):
        sample = sample.drop_duplicates(f"hash{k}")
    return sample[["text", "label"]]
