"""Splitting hot customers.

Profiles are folds in arrival order per customer, and one customer (a
settlement account, say) may hold a large share of all payments.  A window
partitioned by customer alone would send all of its rows to one task.

Customers with more than ``hot_rows`` accepted rows are therefore cut into
chunks of consecutive ``seq`` ranges, none of them with more than twice
``chunk_rows`` rows; every other customer is one chunk, number 0.  Jobs partition by
(key, chunk) and carry state across a hot customer's chunks with small
per-chunk summaries.

The table of hot customers is broadcast.  Its size is bounded by
construction: at most ``total rows / hot_rows`` customers can exceed
``hot_rows`` rows, so at the default of 200,000 rows even 10^11 payments
give at most 500,000 entries, with a million cuts in all (some 20 MB).

Sorting a payment's running values takes over a kilobyte of memory.  Shuffles
are sized in compressed bytes, of which a payment has a few dozen, so
:func:`deal` makes partitions of about ``PART_ROWS`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.dates import floor_div

PART_ROWS = 100_000
# A part may get a chunk or two besides its share of the other rows.
DEFAULT_CHUNK_ROWS = PART_ROWS
DEFAULT_HOT_ROWS = 2 * PART_ROWS


@dataclass
class SkewPlan:
    """Hot customers of one input, and how their rows are cut."""

    hot: DataFrame | None  # key, cuts, g_last_ts, g_last_credit_seq
    hot_rows: int
    chunk_rows: int
    rows: int = 0

    @property
    def has_hot(self) -> bool:
        return self.hot is not None


def deal(rows: DataFrame, many: int, *keys: str) -> DataFrame:
    """Shuffle ``many`` rows by ``keys``, into a fixed number of partitions where there
    are too many rows for Spark to choose it by their bytes."""
    parts = [-(-many // PART_ROWS)] if many > 2 * PART_ROWS else []
    return rows.repartition(*parts, *keys)


def key_stats(rows: DataFrame) -> DataFrame:
    """Per key: n, the last row's record_ts and last credit seq.

    Aggregates only, so hot keys are combined map-side before the shuffle.
    """
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by("record_ts", "seq").alias("g_last_ts"),
        F.max(F.when(F.col("cred"), F.col("seq"))).alias("g_last_credit_seq"),
    )


def cut_points(rows: DataFrame, keys: DataFrame, chunk_rows: int) -> DataFrame:
    """Per key of ``keys``: ``cuts``, the first seq of each chunk but the first.

    Rows are counted in steps of ``chunk_rows`` seq values.  A seq occurs once per
    key, so a step holds ``chunk_rows`` rows at most, and a chunk, which ends with
    the step that fills it, less than twice as many.
    """
    step = floor_div(F.col("seq"), chunk_rows)
    counts = rows.join(F.broadcast(keys), "key", "left_semi").groupBy("key", step.alias("step")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("key").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    chunk = floor_div(F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long"), chunk_rows)
    starts = F.sort_array(F.collect_list(F.col("step") * chunk_rows))
    return counts.select("key", "step", chunk.alias("chunk")).groupBy("key", "chunk").agg(
        F.min("step").alias("step")
    ).groupBy("key").agg(F.slice(starts, 2, 2**31 - 1).alias("cuts"))


def plan_skew(
    rows: DataFrame,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> SkewPlan:
    """Find the hot keys of fold-input ``rows``.

    Runs a small aggregate job, and more where there are hot keys: the hot
    table is bounded (see module doc) and is kept in memory so that the jobs using
    it do not recompute it; if it is lost with an executor it is recomputed from
    its lineage.
    """
    if hot_rows < 1 or chunk_rows < 1:
        raise ValueError("hot_rows and chunk_rows must be positive")
    stats = key_stats(rows)
    size = stats.agg(F.sum("n").alias("rows"), F.max("n").alias("most")).first()
    if (size.most or 0) <= hot_rows:
        return SkewPlan(None, hot_rows, chunk_rows, size.rows or 0)
    keys = stats.filter(F.col("n") > F.lit(hot_rows)).drop("n").persist(StorageLevel.MEMORY_AND_DISK)
    hot = keys.join(cut_points(rows, keys.select("key"), chunk_rows), "key").persist(StorageLevel.MEMORY_AND_DISK)
    return SkewPlan(hot, hot_rows, chunk_rows, size.rows)


# Step widths of a binary search in up to 2^24 cuts.
_STEPS = "array(" + ", ".join(str(1 << bit) for bit in range(23, -1, -1)) + ")"


def assign_chunks(rows: DataFrame, plan: SkewPlan) -> DataFrame:
    """Add ``chunk`` and ``is_hot`` (and the hot key's global last values
    ``g_last_ts``, ``g_last_credit_seq``; null for other keys)."""
    if not plan.has_hot:
        return (
            rows.withColumn("chunk", F.lit(0).cast("long"))
            .withColumn("is_hot", F.lit(False))
            .withColumn("g_last_ts", F.lit(None).cast("timestamp"))
            .withColumn("g_last_credit_seq", F.lit(None).cast("long"))
        )
    joined = rows.join(F.broadcast(plan.hot), "key", "left")
    # The number of cuts up to the row's seq, by binary search.
    passed = F.expr(f"aggregate({_STEPS}, 0, (at, step) -> IF(get(cuts, at + step - 1) <= seq, at + step, at))")
    return joined.withColumn("is_hot", F.col("cuts").isNotNull()).withColumn(
        "chunk", F.when(F.col("is_hot"), passed).otherwise(0).cast("long")
    ).drop("cuts")
