"""Tumbling window counts and the late-data rule.

Windows are epoch-aligned ``[start, start + size)`` on ``record_ts``.  The five
sizes are whole minutes, so payments are counted per minute and the minutes are
rolled up; partial aggregation keeps hot customers cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.dates import bucket, floor_div
from cardpulse.operators.history import profile_history
from cardpulse.schemas import HORIZONS, LATE_HORIZON_SECONDS


def _per_size(df: DataFrame, ts: str = "record_ts") -> DataFrame:
    """Explode each row into one row per size with its window index."""
    sizes = F.explode(
        F.array(
            *[
                F.struct(F.lit(s).cast("long").alias("size_seconds"), bucket(ts, s).alias("b"))
                for _, _, s in HORIZONS
            ]
        )
    )
    return df.select("*", sizes.alias("_w")).select("*", "_w.size_seconds", "_w.b").drop("_w")


def _window_bounds(df: DataFrame) -> DataFrame:
    size_micros = F.col("size_seconds") * F.lit(1_000_000)
    return df.withColumn("window_start", F.timestamp_micros(F.col("b") * size_micros)).withColumn(
        "window_end", F.timestamp_micros((F.col("b") + 1) * size_micros)
    )


def tumbling_counts(acc: DataFrame, with_last_seq: bool = False) -> DataFrame:
    """One row per key, size and window holding rows: customer_id,
    size_seconds, window_start, window_end, n (and last_seq if asked)."""
    minute = bucket("record_ts", HORIZONS[0][2])
    minutes = acc.groupBy("key", minute.alias("minute")).agg(F.count("*").alias("n"), F.max("seq").alias("last_seq"))
    sizes = F.explode(F.array(*[
        F.struct(F.lit(s).cast("long").alias("size_seconds"), floor_div(F.col("minute"), s // HORIZONS[0][2]).alias("b"))
        for _, _, s in HORIZONS
    ])).alias("w")
    counts = minutes.select("key", "n", "last_seq", sizes).groupBy("key", "w.size_seconds", "w.b").agg(
        F.sum("n").alias("n"), F.max("last_seq").alias("last_seq")
    )
    out = _window_bounds(counts).withColumnRenamed("key", "customer_id")
    cols = ["customer_id", "size_seconds", "window_start", "window_end", "n"]
    return out.select(*cols, *(["last_seq"] if with_last_seq else []))


def latest_window_count(acc: DataFrame) -> DataFrame:
    """Per key and size, the count of the window holding the key's last row.

    The window whose greatest ``seq`` is largest holds that row, so two
    aggregates suffice: counts per window carrying their last ``seq``, then
    the count with the largest one.
    """
    counts = tumbling_counts(acc, with_last_seq=True)
    return counts.groupBy("customer_id", "size_seconds").agg(
        F.max_by("n", "last_seq").alias("n")
    )


def drop_late(acc: DataFrame, **skew) -> DataFrame:
    """Per accepted row and size: seq, customer_id, size_seconds,
    window_start and is_late.

    A row is late for a size when its key's stream time (the greatest
    record_ts among its rows with seq at most its own) is at or after the
    start of its window plus 24 hours.
    """
    hist = profile_history(acc, keep_stream_ts=True, **skew).select(
        "seq", "customer_id", "record_ts", "stream_ts"
    )
    per = _window_bounds(_per_size(hist))
    late = F.unix_micros("stream_ts") >= F.unix_micros("window_start") + F.lit(
        LATE_HORIZON_SECONDS * 1_000_000
    )
    return per.select(
        "seq", "customer_id", "size_seconds", "window_start", late.alias("is_late")
    )


def split_late(flags: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(on-time rows, late rows) of :func:`drop_late` output."""
    return flags.filter(~F.col("is_late")), flags.filter(F.col("is_late"))


def horizon_label() -> F.Column:
    """Label '1m' ... '24h' of a ``size_seconds`` column."""
    expr = None
    for _, label, s in HORIZONS:
        expr = (F.when if expr is None else expr.when)(F.col("size_seconds") == s, F.lit(label))
    return expr



def late_payment_report(flags: DataFrame) -> DataFrame:
    """Per UTC day and window size: accepted payments, how many arrived too
    late for their window, and that share, from :func:`drop_late` flags.

    A window of at most a day lies within one day, so the day of its start
    is the payment's day.  One aggregate with map-side combining.
    """
    day = F.date_from_unix_date(bucket("window_start", 86400).cast("int"))
    agg = flags.groupBy(day.alias("day"), "size_seconds").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("is_late")).alias("late_payments"),
    )
    return agg.withColumn("late_share", F.col("late_payments") / F.col("payments"))
