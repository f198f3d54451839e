"""Card activity and spend per customer.

All of these are aggregates by key, so Spark combines a hot customer's rows
map-side before the shuffle.  The rows-since-last-credit counter needs the
last credit's position first and comes from the snapshot plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.money import money_total
from cardpulse.operators.fold import fold_inputs
from cardpulse.operators.snapshot import profile_snapshot


def customer_totals(tx: DataFrame) -> DataFrame:
    """Exact lifetime sum of amount per record key (null key rows ignored;
    currency, status and repeated ids do not matter)."""
    return (
        tx.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(money_total("amount").alias("total_amount"))
        .withColumnRenamed("key", "customer_id")
    )


def last_debit(acc: DataFrame) -> DataFrame:
    """Date of the last debit card payment to arrive per key, else null."""
    return (
        fold_inputs(acc)
        .groupBy("key")
        .agg(F.max_by("d10", F.when(F.col("deb"), F.col("seq"))).alias("last_debit_date"))
        .withColumnRenamed("key", "customer_id")
    )


def last_credit(acc: DataFrame) -> DataFrame:
    """Date and local time of the last credit card payment to arrive."""
    cr = F.max_by(
        F.struct(F.col("d10").alias("d"), F.col("ctime").alias("t")),
        F.when(F.col("cred"), F.col("seq")),
    )
    return (
        fold_inputs(acc)
        .groupBy("key")
        .agg(cr.alias("cr"))
        .select(
            F.col("key").alias("customer_id"),
            F.col("cr.d").alias("last_credit_date"),
            F.col("cr.t").alias("last_time_using_credit"),
        )
    )


def activity_profile(acc: DataFrame, **skew) -> DataFrame:
    """Last debit and credit use, rows since the last credit and total."""
    return profile_snapshot(acc, with_counts=False, **skew)


def since_last_credit(acc: DataFrame, **skew) -> DataFrame:
    """Rows after each key's last credit card payment (all rows if none)."""
    return activity_profile(acc, **skew).select("customer_id", "trx_count_since_last_credit")
