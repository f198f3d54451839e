"""Feed and data-quality monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.dates import bucket
from cardpulse.sources.feeds import distinct_records

HOUR = 3600


def _hour_start(ts: str) -> F.Column:
    return F.timestamp_micros(bucket(ts, HOUR) * F.lit(HOUR * 1_000_000))


def feed_throughput(records: DataFrame, interval_seconds: int = HOUR) -> DataFrame:
    """Records and value bytes per topic and interval of feed time, with
    per-second rates; each (topic, partition, offset) counts once."""
    recs = distinct_records(records)
    start = F.timestamp_micros(bucket("timestamp", interval_seconds) * F.lit(interval_seconds * 1_000_000))
    agg = recs.groupBy("topic", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("bytes"),
    )
    return agg.select(
        "topic",
        "window_start",
        "records",
        "bytes",
        (F.col("records") / F.lit(float(interval_seconds))).alias("records_per_second"),
        (F.col("bytes") / F.lit(float(interval_seconds))).alias("bytes_per_second"),
    )


def approx_feed_customers(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null record keys per topic and hour
    (HyperLogLog++; relative standard deviation ``rsd``)."""
    return records.groupBy("topic", _hour_start("timestamp").alias("window_start")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_customers")
    )


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Rejected rows per UTC day of record_ts and reason, with the number of
    distinct non-null keys among them."""
    return rejected.groupBy(
        F.date_from_unix_date(bucket("record_ts", 86400).cast("int")).alias("day"), "reject_reason"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("key").alias("distinct_keys"),
    )


def approx_quantiles(
    df: DataFrame, measures: list[str], ps: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles (rank error at most 1/accuracy of n) of each
    measure: one row per measure and p with its value as double."""
    aggs = [F.percentile_approx(F.col(m).cast("double"), ps, accuracy).alias(m) for m in measures]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(m).alias("measure"), F.lit(p).alias("p"), F.col(m).getItem(i).alias("value"))
                for m in measures
                for i, p in enumerate(ps)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.measure", "r.p", "r.value")


def hot_customer_report(tx: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of a UTC day's payments.

    Over rows with a record key: one row per day and key whose payments are
    at least ``min_share`` of the day's: day, customer_id, payments,
    day_payments and share.  Two aggregates with map-side combining; the
    per-day totals (one row per day) are joined back, so no customer's rows
    meet in one task.
    """
    keyed = tx.filter(F.col("key").isNotNull()).select(
        "key", F.date_from_unix_date(bucket("record_ts", 86400).cast("int")).alias("day")
    )
    per_key = keyed.groupBy("day", "key").agg(F.count(F.lit(1)).alias("payments"))
    per_day = per_key.groupBy("day").agg(F.sum("payments").alias("day_payments"))
    joined = per_key.join(per_day, "day")
    share = F.col("payments") / F.col("day_payments")
    return joined.filter(share >= F.lit(min_share)).select(
        "day",
        F.col("key").alias("customer_id"),
        "payments",
        "day_payments",
        share.alias("share"),
    )
