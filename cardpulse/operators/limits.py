"""Approving payments against a customer's spending limit.

Each decision depends on those before it, so a customer's payments are decided one
after the other: tasks stream through their customers' payments in order of arrival
and hold one total.  A hot customer is cut into chunks (see
:mod:`cardpulse.operators.skew`), which are decided in turn, each from the exact
total that the one before left; all hot customers advance together.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.skew import assign_chunks, plan_skew
from cardpulse.session import run_folder, ship_package

#: Digits that hold any sum of doubles exactly.
_EXACT = Context(prec=800)

#: A hot customer's chunks are decided in turn, so they are larger than those of profiles.
HOT_ROWS = 4_000_000
CHUNK_ROWS = 2_000_000


def _decide(rows: DataFrame, limit: float) -> DataFrame:
    """Decide rows with key, seq, amount and ``spent`` (the total before, as text)."""
    most = Decimal(repr(float(limit)))

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, total = None, Decimal(0)
        for batch in batches:
            approved, totals = [], []
            for now, amount, spent in zip(batch["key"], batch["amount"], batch["spent"]):
                if now != key:
                    key, total = now, Decimal(spent)
                # NaN and infinite amounts never fit.
                after = _EXACT.add(total, Decimal(repr(amount))) if abs(amount) < float("inf") else None
                fits = after is not None and after <= most
                total = after if fits else total
                approved.append(fits)
                totals.append(total)
            yield pd.DataFrame({
                "seq": batch["seq"], "key": batch["key"], "is_approved": approved,
                "approved_total": [float(t) for t in totals], "spent": [str(t) for t in totals],
            })

    ship_package(rows.sparkSession)
    return rows.repartition("key").sortWithinPartitions("key", "seq").mapInPandas(
        decide, "seq bigint, key string, is_approved boolean, approved_total double, spent string"
    )


def enforce_limit(
    acc: DataFrame, limit: float, hot_rows: int = HOT_ROWS, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Approve or decline accepted payments in order of arrival.

    A payment is approved when the customer's approved total so far plus its amount
    is at most ``limit``; a declined one leaves the total as it was.  An amount of
    null is 0; NaN and infinite amounts are declined.  Returns seq, customer_id,
    is_approved and approved_total, the total just after the payment.
    """
    rows = acc.select(
        "key", F.col("seq").cast("long").alias("seq"), "record_ts", F.lit(False).alias("cred"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )
    plan = plan_skew(rows, hot_rows, chunk_rows)
    rows = assign_chunks(rows, plan).select("key", "seq", "amount", "chunk", "is_hot")
    decided = _decide(rows.filter("NOT is_hot").withColumn("spent", F.lit("0")), limit)
    if plan.has_hot:
        decided = decided.unionByName(_decide_hot(rows.filter("is_hot").drop("is_hot"), plan.hot.select("key"), limit))
    return decided.select("seq", F.col("key").alias("customer_id"), "is_approved", "approved_total")


def _decide_hot(rows: DataFrame, keys: DataFrame, limit: float) -> DataFrame:
    """Decide the chunks of hot customers in turn; every step is written down."""
    spark = rows.sparkSession
    out = run_folder(spark, "spending-limit")
    rows.repartition("key", "chunk").write.partitionBy("chunk").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    totals = keys.withColumn("spent", F.lit("0"))
    for chunk in range(rows.agg(F.max("chunk")).first()[0] + 1):
        started = rows.filter(F.col("chunk") == chunk).drop("chunk").join(F.broadcast(totals), "key")
        _decide(started, limit).write.parquet(f"{out}/decided/chunk={chunk}")
        done = spark.read.parquet(f"{out}/decided/chunk={chunk}").groupBy("key").agg(F.max_by("spent", "seq").alias("spent"))
        # A customer with fewer chunks has no payments left, so only those seen go on.
        done.write.parquet(f"{out}/totals/chunk={chunk}")
        totals = spark.read.parquet(f"{out}/totals/chunk={chunk}")
    return spark.read.parquet(f"{out}/decided").drop("chunk")
