"""Current profile per customer (the snapshot).

Plan: one shuffle of the narrow fold inputs on (key, chunk).  Within each
partition a window without ordering gives the key's last record time and
last credit ``seq`` (hot keys take both from the broadcast hot table, as
their rows span chunks); one aggregate then counts the rows sharing the
last row's window for each size, the rows after the last credit, the exact
total, and the last debit and credit values by ``seq``.  A final aggregate
over the (few) chunk summaries per key merges them.  No join with the rows,
no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.operators.fold import bucket_col, fold_inputs
from cardpulse.operators.skew import (
    DEFAULT_CHUNK_ROWS,
    DEFAULT_HOT_ROWS,
    assign_chunks,
    plan_skew,
)
from cardpulse.functions.dates import bucket
from cardpulse.functions.money import total_as_double
from cardpulse.schemas import HORIZONS, PROFILE_COLS


def _chunk_summaries(x: DataFrame, with_counts: bool) -> DataFrame:
    w = Window.partitionBy("key", "chunk")
    x = x.withColumn(
        "last_ts", F.coalesce(F.col("g_last_ts"), F.max_by("record_ts", "seq").over(w))
    ).withColumn(
        "c",
        F.when(F.col("is_hot"), F.col("g_last_credit_seq")).otherwise(
            F.max(F.when(F.col("cred"), F.col("seq"))).over(w)
        ),
    )
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum("amt").alias("amt"),
        F.sum("beyond").alias("beyond"),
        F.count_if(F.col("c").isNull() | (F.col("seq") > F.col("c"))).alias("since"),
        F.max(F.when(F.col("deb"), F.col("seq"))).alias("deb_seq"),
        F.max_by("d10", F.when(F.col("deb"), F.col("seq"))).alias("deb_date"),
        F.max(F.when(F.col("cred"), F.col("seq"))).alias("cr_seq"),
        F.max_by("d10", F.when(F.col("cred"), F.col("seq"))).alias("cr_date"),
        F.max_by("ctime", F.when(F.col("cred"), F.col("seq"))).alias("cr_time"),
    ]
    if with_counts:
        aggs += [
            F.count_if(F.col(bucket_col(s)) == bucket("last_ts", s)).alias(col)
            for col, _, s in HORIZONS
        ]
    return x.groupBy("key", "chunk").agg(*aggs)


def profile_snapshot(
    acc: DataFrame,
    with_counts: bool = True,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Current profile of every key of accepted payments ``acc``.

    Columns as :data:`cardpulse.schemas.PROFILE_COLS` (without the five
    counts when ``with_counts`` is false).
    """
    rows = fold_inputs(acc)
    plan = plan_skew(rows, hot_rows, chunk_rows)
    parts = _chunk_summaries(assign_chunks(rows, plan), with_counts)
    aggs = [
        F.sum("since").alias("trx_count_since_last_credit"),
        F.max_by("deb_date", "deb_seq").alias("last_debit_date"),
        F.max_by("cr_date", "cr_seq").alias("last_credit_date"),
        F.max_by("cr_time", "cr_seq").alias("last_time_using_credit"),
        total_as_double(F.sum("amt"), F.sum("beyond")).alias("total_amount"),
    ]
    if with_counts:
        aggs += [F.sum(col).cast("long").alias(col) for col, _, _ in HORIZONS]
    prof = parts.groupBy("key").agg(*aggs)
    prof = prof.select(
        F.col("key").alias("customer_id"),
        *([F.col(c) for c, _, _ in HORIZONS] if with_counts else []),
        "last_debit_date",
        "last_credit_date",
        "last_time_using_credit",
        F.col("trx_count_since_last_credit").cast("long"),
        "total_amount",
    )
    cols = PROFILE_COLS if with_counts else [c for c in PROFILE_COLS if not c.startswith("trx_") or c == "trx_count_since_last_credit"]
    return prof.select(*cols)
