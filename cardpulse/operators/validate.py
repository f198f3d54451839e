"""Checks that decide which payments the profiler can fold.

A row is rejected, with the first reason that applies, when

* ``missing_key``: its record key is null;
* ``missing_method``: its payment method is null (an empty string is fine);
* ``bad_date``: ``transaction_date`` is null, shorter than ten characters, or
  does not start with a real ``yyyy-MM-dd`` date;
* ``bad_credit_time``: it is a credit card payment whose date is not a full
  ISO date-time.

Nothing else is checked by default; amount, currency and status never reject
a row.  ``require_all_fields=True`` adds ``missing_field`` for a row with any
of the twelve transaction fields null, a documented but optional check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.dates import date10, is_iso_date_time
from cardpulse.functions.methods import is_credit, method_class
from cardpulse.schemas import TX_FIELDS

REASONS = ["missing_key", "missing_method", "bad_date", "bad_credit_time", "missing_field"]


def reject_reason(
    key: str = "key",
    method: str = "payment_method",
    date: str = "transaction_date",
    require_all_fields: bool = False,
) -> Column:
    """Reason a row is rejected, or null when it is accepted."""
    reason = (
        F.when(F.col(key).isNull(), F.lit("missing_key"))
        .when(F.col(method).isNull(), F.lit("missing_method"))
        .when(date10(date).isNull(), F.lit("bad_date"))
        .when(is_credit(method) & ~is_iso_date_time(date), F.lit("bad_credit_time"))
    )
    if require_all_fields:
        any_null = F.lit(False)
        for name in TX_FIELDS:
            any_null = any_null | F.col(name).isNull()
        reason = reason.when(any_null, F.lit("missing_field"))
    return reason.otherwise(F.lit(None).cast("string"))


def with_reject_reason(tx: DataFrame, key: str = "key", require_all_fields: bool = False) -> DataFrame:
    return tx.withColumn("reject_reason", reject_reason(key=key, require_all_fields=require_all_fields))


def validate_transactions(
    tx: DataFrame, key: str = "key", require_all_fields: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``tx`` into (accepted rows, rejected rows with ``reject_reason``)."""
    tagged = with_reject_reason(tx, key, require_all_fields)
    accepted = tagged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.filter(F.col("reject_reason").isNotNull())
    return accepted, rejected


def accepted(tx: DataFrame, key: str = "key") -> DataFrame:
    """Only the rows the profiler accepts."""
    return tx.filter(reject_reason(key=key).isNull())


def reasons(tx: DataFrame) -> DataFrame:
    """One row per input row: seq, key and reject_reason (null if accepted)."""
    return tx.select("seq", "key", reject_reason().alias("reject_reason"))


def classify_methods(tx: DataFrame) -> DataFrame:
    """seq, payment_method and its class: 'credit', 'debit' or 'other'."""
    return tx.select("seq", "payment_method", method_class().alias("method_class"))
