"""The per-row inputs of the profile fold.

Every profile column is a function of these few derived columns, so the
jobs project them once, right after the scan, and the wide text columns of
a payment never reach a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.dates import bucket, date10, local_date_time
from cardpulse.functions.methods import is_credit, is_debit
from cardpulse.functions.money import beyond_money, money
from cardpulse.schemas import HORIZONS


def bucket_col(size: int) -> str:
    return f"b{size}"


def payment_inputs(acc: DataFrame, key: str = "key", extra: tuple[str, ...] = ()) -> DataFrame:
    """key, seq, record_ts, cred, deb, d10, ctime, amt and beyond (both parts of
    the amount, see :mod:`cardpulse.functions.money`) for accepted rows, plus the
    ``extra`` columns passed through unchanged."""
    return acc.select(
        F.col(key).alias("key"),
        F.col("seq").cast("long").alias("seq"),
        F.col("record_ts"),
        is_credit().alias("cred"),
        is_debit().alias("deb"),
        date10().alias("d10"),
        F.when(is_credit(), local_date_time()).alias("ctime"),
        money().alias("amt"),
        beyond_money().alias("beyond"),
        *[F.col(c) for c in extra],
    )


def with_windows(rows: DataFrame) -> DataFrame:
    """Add one window index per horizon size (``b60`` ... ``b86400``)."""
    return rows.select("*", *[bucket("record_ts", s).alias(bucket_col(s)) for _, _, s in HORIZONS])


def fold_inputs(acc: DataFrame, key: str = "key", extra: tuple[str, ...] = ()) -> DataFrame:
    """:func:`payment_inputs` with the window indexes."""
    return with_windows(payment_inputs(acc, key, extra))
