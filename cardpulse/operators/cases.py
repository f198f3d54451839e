"""Alert cases: one per burst of suspicious payments of a customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.dates import bucket
from cardpulse.functions.money import beyond_money, money, total_as_double


def alert_cases(alerts: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Group the rows of each ``key`` into cases more than ``gap_seconds`` apart.

    Two rows in the same stretch of ``gap_seconds`` always share a case, so rows are
    first combined per stretch, before any shuffle; only these stretches are put in
    order, and a customer has no more of them than time allows.
    """
    stretches = alerts.groupBy("key", bucket("record_ts", gap_seconds).alias("stretch")).agg(
        F.min("record_ts").alias("started_at"), F.max("record_ts").alias("ended_at"), F.count("*").alias("payments"),
        F.sum(money()).alias("exact"), F.sum(beyond_money()).alias("beyond"),
    )
    in_order = Window.partitionBy("key").orderBy("stretch")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    opens = F.coalesce((pause > gap_seconds * 1_000_000).cast("int"), F.lit(1))
    cases = stretches.withColumn("opens", opens).withColumn("case", F.sum("opens").over(in_order))
    return cases.groupBy("key", "case").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("payments").alias("payments"), total_as_double(F.sum("exact"), F.sum("beyond")).alias("total_amount"),
    ).select(F.col("key").alias("customer_id"), "started_at", "ended_at", "payments", "total_amount")
