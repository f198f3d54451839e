"""The continuous profiler: summaries that merge in any order.

A profile is defined by its customer's payments in ``seq`` order, but files and
records may be delivered in another order.  Each micro-batch is therefore reduced
to one summary per key, and summaries merge without regard to order:

* the total is a sum, and last uses are those with the greatest ``seq``;
* a count shows the window of the last payment that its window took.  That
  window is still open under the late-data rule (it takes payments while the
  key's stream time is before its start plus 24 hours), and an open window has
  taken all of its payments.  So the payments per minute of the last 24 hours,
  with their greatest ``seq``, give all five counts;
* payments after the last credit card use are counted as they come.  Only when a
  credit payment arrives behind payments that came before it are those after it
  counted again, in the log of payments.

All of this is done by Spark's own aggregates: a hot customer's rows are combined
before the shuffle, and no task gets all of them.  The summaries lie in a table
that changes bucket by bucket (:class:`~cardpulse.sources.buckets.BucketedTable`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.functions.dates import bucket
from cardpulse.functions.money import total_as_double
from cardpulse.operators.fold import with_windows
from cardpulse.operators.history import history_rows
from cardpulse.operators.skew import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_ROWS, deal, plan_skew
from cardpulse.schemas import ACTIVITY_COLS, COUNT_COLS, HORIZONS, LATE_HORIZON_SECONDS, MONEY_TOTAL
from cardpulse.sources.buckets import BucketedTable
from cardpulse.sources.sinks import is_written, write_once

STATE_COLS = [
    "key", "total", "beyond", "last_seq", "stream_ts", "debit_seq", "debit_date", "credit_seq", "credit_date",
    "credit_time", "since", "minutes",
]
_MINUTES = "map<bigint,struct<n:bigint,last:bigint>>"


def _still_open(minute: str, stream_ts: str) -> str:
    return f"({minute} * 60 + {LATE_HORIZON_SECONDS}) * 1000000 > unix_micros({stream_ts})"


def summarise(rows: DataFrame) -> DataFrame:
    """One summary per key of payment inputs, without ``since``.

    Rows are combined by minute first, so what a hot key sends is bounded by the
    minutes that its payments span.  Both shuffles get parts by the number of rows.
    """
    many = rows.count()
    debit, credit = F.when(F.col("deb"), F.col("seq")), F.when(F.col("cred"), F.col("seq"))
    by_minute = deal(rows.withColumn("minute", bucket("record_ts", 60)), many, "key", "minute")
    minutes = by_minute.groupBy("key", "minute").agg(
        F.count("*").alias("n"), F.sum("amt").alias("amt"), F.sum("beyond").alias("beyond"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.max("record_ts").alias("ts"),
        F.max(debit).alias("debit_seq"), F.max_by("d10", debit).alias("debit_date"),
        F.max(credit).alias("credit_seq"), F.max_by("d10", credit).alias("credit_date"),
        F.max_by("ctime", credit).alias("credit_time"),
    )
    minutes = deal(minutes, many, "key").withColumn("stream_ts", F.max("ts").over(Window.partitionBy("key")))
    entry = F.struct("minute", F.struct("n", F.col("last_seq").alias("last")))
    return minutes.groupBy("key").agg(
        F.sum("amt").cast(MONEY_TOTAL).alias("total"), F.sum("beyond").alias("beyond"),
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"), F.max("ts").alias("stream_ts"),
        F.max("debit_seq").alias("debit_seq"), F.max_by("debit_date", "debit_seq").alias("debit_date"),
        F.max("credit_seq").alias("credit_seq"), F.max_by("credit_date", "credit_seq").alias("credit_date"),
        F.max_by("credit_time", "credit_seq").alias("credit_time"),
        F.map_from_entries(F.collect_list(F.when(F.expr(_still_open("minute", "stream_ts")), entry)))
        .cast(_MINUTES).alias("minutes"),
    )


def merge_summaries(new: DataFrame, before: DataFrame | None) -> DataFrame:
    """Summaries of both, for the keys of ``new``.

    ``old`` keeps the state before, ``since`` the payments after the last credit
    that are known without looking at rows, and ``recount`` says that payments
    from before may follow a credit of the new ones.
    """
    if before is None:
        nothing = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in new.schema if f.name in STATE_COLS)
        before = new.sparkSession.createDataFrame([], f"{nothing}, since bigint")
    both = new.alias("new").join(
        before.select(F.col("key"), F.struct(*STATE_COLS).alias("old")), "key", "left"
    )

    def later(name: str, of: str) -> F.Column:
        newer = F.coalesce(F.col(f"new.{of}_seq") > F.col(f"old.{of}_seq"), F.col(f"new.{of}_seq").isNotNull())
        return F.when(newer, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}")).alias(name)

    moved = F.coalesce(F.col("new.credit_seq") > F.coalesce("old.credit_seq", F.lit(-(2**63))), F.lit(False))
    stream_ts = F.greatest("new.stream_ts", "old.stream_ts")
    summed = F.map_zip_with(
        F.coalesce("old.minutes", F.create_map().cast(_MINUTES)), F.col("new.minutes"),
        lambda _, a, b: F.struct(
            (F.coalesce(a["n"], F.lit(0)) + F.coalesce(b["n"], F.lit(0))).alias("n"),
            F.greatest(a["last"], b["last"]).alias("last"),
        ),
    )
    return both.select(
        "key", "old", "new.first_seq",
        (F.col("new.total") + F.coalesce("old.total", F.lit(0).cast(MONEY_TOTAL))).cast(MONEY_TOTAL).alias("total"),
        (F.col("new.beyond") + F.coalesce("old.beyond", F.lit(0.0))).alias("beyond"),
        F.greatest("new.last_seq", "old.last_seq").alias("last_seq"), stream_ts.alias("stream_ts"),
        later("debit_seq", "debit"), later("debit_date", "debit"),
        later("credit_seq", "credit"), later("credit_date", "credit"), later("credit_time", "credit"),
        F.when(moved, F.lit(0)).otherwise(F.coalesce("old.since", F.lit(0))).cast("long").alias("since"),
        (moved & F.coalesce(F.col("old.last_seq") > F.col("new.credit_seq"), F.lit(False))).alias("recount"),
        F.map_filter(
            summed, lambda m, _: (m * 60 + LATE_HORIZON_SECONDS) * 1_000_000 > F.unix_micros(stream_ts)
        ).alias("minutes"),
    )


def _after_credit(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Rows after the last credit payment of their key, counted per key."""
    found = rows.select("key", "seq").join(states.select("key", "credit_seq"), "key")
    return found.filter("credit_seq IS NULL OR seq > credit_seq").groupBy("key").agg(F.count("*").alias("after"))


def with_profile(states: DataFrame) -> DataFrame:
    """Add the profile columns that a state stands for."""
    counts = []
    for col, _, size in HORIZONS:
        window = f"floor(e.key / {size // 60})"
        last = (
            f"array_max(transform(filter(_e, e -> {_still_open(f'{window} * {size // 60}', 'stream_ts')}), "
            f"e -> struct(e.value.last AS last, {window} AS w))).w"
        )
        counts.append(F.expr(
            f"aggregate(filter(_e, e -> {window} = {last}), 0L, (n, e) -> n + e.value.n)".replace(last, f"_w{size}")
        ).alias(col))
        states = states.withColumn("_e", F.map_entries("minutes")).withColumn(f"_w{size}", F.expr(last))
    return states.select(
        *STATE_COLS, F.col("key").alias("customer_id"), *counts, F.col("debit_date").alias("last_debit_date"),
        F.col("credit_date").alias("last_credit_date"), F.col("credit_time").alias("last_time_using_credit"),
        F.col("since").alias("trx_count_since_last_credit"), total_as_double("total", "beyond").alias("total_amount"),
    )


def _as_start(states: DataFrame) -> DataFrame:
    """Earlier states in the layout of a history's chunk summaries."""
    old = states.filter("old IS NOT NULL").select("old.*")
    whole = with_profile(old).select(
        "key", F.lit(-1).cast("long").alias("chunk"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("b"),
        F.col("since").alias("n"), F.col("total").alias("amt"), "beyond", F.col("stream_ts").alias("mts"),
        F.col("debit_date").alias("deb"), F.col("credit_date").alias("cr_date"), F.col("credit_time").alias("cr_time"),
        F.col("credit_seq").alias("cj"), F.col("since").alias("after"), F.struct(*COUNT_COLS).alias("shown"),
    )
    minutes = old.select("key", F.explode("minutes").alias("minute", "v"))
    sizes = F.explode(F.array(*[
        F.struct(F.lit(s).alias("size"), F.floor(F.col("minute") / (s // 60)).alias("b")) for _, _, s in HORIZONS
    ])).alias("w")
    windows = minutes.select("key", "v.n", sizes).groupBy("key", "w.size", "w.b").agg(F.sum("n").alias("n"))
    return whole.unionByName(windows.withColumn("chunk", F.lit(-1).cast("long")), allowMissingColumns=True)


def payment_updates(
    rows: DataFrame, states: DataFrame, log: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """The profile as of each new payment, late-data rule included.

    Keys whose payments come in order continue from their state.  Where some
    came behind earlier ones, the key's payments are read from the log, and all
    from the first new one on get their profile again.
    """

    def history(part: DataFrame, start: DataFrame | None) -> DataFrame:
        part = with_windows(part)
        return history_rows(part, plan_skew(part, hot_rows, chunk_rows), late_rule=True, start=start)

    behind = states.filter("first_seq < old.last_seq").select("key", "first_seq")
    if behind.isEmpty():
        return history(rows, _as_start(states))
    in_order = states.join(behind, "key", "left_anti")
    again = history(log.join(behind, "key", "left_semi"), None).join(behind, "key").filter("seq >= first_seq")
    return history(rows.join(behind, "key", "left_anti"), _as_start(in_order)).unionByName(again.drop("first_seq"))


def profile_table(spark: SparkSession, out: str, buckets: int = 64) -> BucketedTable:
    """The current state of every key that a profiler writing to ``out`` has seen."""
    return BucketedTable(spark, f"{out}/state", "key", buckets)


def fold_batch(rows: DataFrame, batch_id: int, out: str, every: bool, buckets: int = 64, **skew: int) -> None:
    """Fold one micro-batch of payment inputs into the profiles under ``out``.

    Writes the inputs to ``payments``, each touched key's new profile to
    ``profiles`` and, with ``every``, the profile as of each payment to
    ``updates``, in a folder per batch; then the state table takes the new
    profiles in.  Every step finds out by itself that it was done before.
    """
    spark, tag = rows.sparkSession, f"batch={batch_id:012d}"
    table = profile_table(spark, out, buckets)
    write_once(rows, f"{out}/payments/{tag}")
    rows = spark.read.parquet(f"{out}/payments/{tag}")
    if not is_written(spark, f"{out}/profiles/{tag}"):
        write_once(merge_summaries(summarise(rows), table.touched(rows)), f"{out}/merged/{tag}")
        states = spark.read.parquet(f"{out}/merged/{tag}")
        log = spark.read.parquet(f"{out}/payments").filter(F.col("batch") <= batch_id).drop("batch")
        if every:
            write_once(payment_updates(rows, states, log, **skew), f"{out}/updates/{tag}")
        recount = states.filter("recount")
        after = _after_credit(rows, states.filter("NOT recount"))
        if not recount.isEmpty():
            first = recount.agg(F.min("credit_seq")).first()[0]
            after = after.unionByName(_after_credit(log.filter(F.col("seq") > first), recount))
        states = states.join(after, "key", "left").withColumn("since", F.col("since") + F.coalesce("after", F.lit(0)))
        write_once(with_profile(states), f"{out}/profiles/{tag}")
    table.replace(spark.read.parquet(f"{out}/profiles/{tag}").select(*STATE_COLS), batch_id)


def current_profiles(spark: SparkSession, out: str) -> DataFrame:
    """The last profile of every key."""
    return with_profile(profile_table(spark, out).read()).select("customer_id", *COUNT_COLS, *ACTIVITY_COLS)


def last_updates(spark: SparkSession, out: str) -> DataFrame:
    """The last update of every payment (a late one changes those after it)."""
    updates = spark.read.parquet(f"{out}/updates")
    cols = [c for c in updates.columns if c != "batch"]
    # Dealt first, as the aggregate sorts whole updates and a file's part may hold millions.
    dealt = deal(updates, updates.count(), "key", "seq")
    return dealt.groupBy("key", "seq").agg(F.max_by(F.struct(*cols), "batch").alias("u")).select("u.*")
