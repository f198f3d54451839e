"""Routes that assemble a profile from separate pieces.

The first profiler joins five per-size count snapshots and the card
activity on the key; the second merges the five count streams into one
labelled stream, pivots it, and looks up the activity.  Both are kept as
operators: they give the same values as the fused snapshot and are used to
check it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.windows import horizon_label
from cardpulse.schemas import COUNT_COLS, HORIZONS

LABELS = [label for _, label, _ in HORIZONS]
LABEL_TO_COL = {label: col for col, label, _ in HORIZONS}


def merge_horizons(counts: DataFrame) -> DataFrame:
    """Tumbling counts of all sizes as one labelled stream, duplicates kept:
    customer_id, horizon, window_start, n."""
    return counts.select(
        "customer_id", horizon_label().alias("horizon"), "window_start", "n"
    )


def pivot_horizons(updates: DataFrame) -> DataFrame:
    """Labelled count updates (key, horizon, n, seq) to one velocity row per
    key: the latest n of each known label, 0 when it never occurs; other
    labels are ignored."""
    known = updates.filter(F.col("horizon").isin(LABELS))
    pivoted = known.groupBy("key").pivot("horizon", LABELS).agg(F.max_by("n", "seq"))
    return pivoted.select(
        F.col("key").alias("customer_id"),
        *[F.coalesce(F.col(label), F.lit(0)).cast("long").alias(LABEL_TO_COL[label]) for label in LABELS],
    )


def join_horizons(snapshots: dict[str, DataFrame]) -> DataFrame:
    """Inner-join per-size snapshots (customer_id, n) on the key, one count
    column per size, keys compared exactly."""
    frames = [
        snapshots[label].select("customer_id", F.col("n").cast("long").alias(LABEL_TO_COL[label]))
        for label in LABELS
    ]
    joined = reduce(lambda a, b: a.join(b, "customer_id", "inner"), frames)
    return joined.select("customer_id", *COUNT_COLS)


def split_latest_counts(latest: DataFrame) -> dict[str, DataFrame]:
    """Per-size snapshots from latest_window_count output."""
    return {
        label: latest.filter(F.col("size_seconds") == s).select("customer_id", "n")
        for _, label, s in HORIZONS
    }


def join_activity(velocity: DataFrame, activity: DataFrame) -> DataFrame:
    """The first profiler's profile: velocity inner-joined with activity,
    without the total; the record key is returned as column ``key``."""
    act = activity.drop("total_amount")
    joined = velocity.join(act, "customer_id", "inner")
    return joined.select(
        F.col("customer_id").alias("key"),
        *COUNT_COLS,
        "last_debit_date",
        "last_credit_date",
        "last_time_using_credit",
        "trx_count_since_last_credit",
    )


def enrich_velocity(velocity: DataFrame, activity: DataFrame) -> DataFrame:
    """Left-join velocity records to current activity (customer_id = key);
    a miss gives null dates and time, counter 0 and total 0.0."""
    act = activity.withColumnRenamed("customer_id", "_akey")
    joined = velocity.join(act, velocity["customer_id"] == act["_akey"], "left")
    return joined.select(
        *[c for c in velocity.columns],
        "last_debit_date",
        "last_credit_date",
        "last_time_using_credit",
        F.coalesce("trx_count_since_last_credit", F.lit(0)).cast("long").alias(
            "trx_count_since_last_credit"
        ),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
    )


def complete_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles whose five window counts are all above zero."""
    cond = reduce(lambda a, b: a & b, [F.col(c) > 0 for c in COUNT_COLS])
    return profiles.filter(cond)


def model_features(profiles: DataFrame, id_cols: tuple[str, ...] = ("offset",)) -> DataFrame:
    """The model's feature record: ids, customer_id and the five counts, for
    profiles that name their customer."""
    return profiles.filter(F.col("customer_id").isNotNull()).select(
        *id_cols, "customer_id", *[F.col(c).cast("long") for c in COUNT_COLS]
    )
