"""Profile as of every accepted payment (the history).

Each profile column is a running value over the key's rows in ``seq``
order: running count, exact running total, running maximum record time
(the key's stream time), the last debit and credit values, the rows since
the last credit, and for every window size the number of rows so far that
share the row's own window.

Plan.  The fold inputs are shuffled once on (key, chunk) and every running
value is a window over that partitioning, so Catalyst plans one exchange
and no join.  Keys that are not hot are a single chunk, so the windows see
all of their rows.  For a hot key (see :mod:`cardpulse.operators.skew`) the
state at the start of each chunk is computed from per-chunk summaries of the
hot rows only and enters the windows as *marker rows*, unioned with the data
before the shuffle and ordered before the chunk's first row:

* one state marker per chunk carrying the count, total, stream time, last
  debit and credit and last-credit position of all earlier chunks;
* one bucket marker per (chunk, size, window) carrying the rows of that
  window in earlier chunks.

Both come from one aggregate over the hot rows, checkpointed to the shared
folder.  Markers are removed after the windows.  The summaries are bounded
by the windows the hot rows touch, so nothing is collected per key.

Late-data rule.  With ``late_rule`` a row counts for a window only while the
key's stream time is before the window's start plus 24 hours, and each count
keeps its value from the last row that its window took.  While a window takes
rows it has taken all of its rows so far, so the rule only chooses among counts
that are there anyway.

A stream continues from the state before its new rows: ``start`` gives it in the
layout of the chunk summaries, as a chunk before the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.operators.fold import bucket_col, fold_inputs
from cardpulse.operators.skew import (
    DEFAULT_CHUNK_ROWS,
    DEFAULT_HOT_ROWS,
    SkewPlan,
    assign_chunks,
    deal,
    plan_skew,
)
from cardpulse.functions.money import total_as_double
from cardpulse.schemas import HORIZONS, LATE_HORIZON_SECONDS, MONEY_TOTAL
from cardpulse.session import shared_dir

_CR = "struct<date:date,time:timestamp_ntz>"
_SIZES = [s for _, _, s in HORIZONS]


def _data_rows(x: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return x.select(
        *extra,
        "key",
        "chunk",
        F.lit(1).alias("mk"),
        "seq",
        "record_ts",
        F.lit(1).cast("long").alias("cw"),
        F.col("amt").cast(MONEY_TOTAL).alias("aw"),
        F.col("beyond").alias("ow"),
        F.col("record_ts").alias("tw"),
        F.when(F.col("deb"), F.col("d10")).alias("dv"),
        F.when(
            F.col("cred"), F.struct(F.col("d10").alias("date"), F.col("ctime").alias("time"))
        ).alias("cv"),
        F.col("cred"),
        F.lit(None).cast("long").alias("pv"),
        *[F.col(bucket_col(s)) for s in _SIZES],
        *[F.lit(1).cast("long").alias(f"w{s}") for s in _SIZES],
    )


def _hot_summaries(hot_rows: DataFrame) -> DataFrame:
    """Per hot (key, chunk): the chunk's state summary (size 0) and its row
    count in every window of every size, from one pass over the hot rows.

    ``hot_rows`` is partitioned by (key, chunk), so the window and the
    aggregate need no further shuffle of rows.  The result is small (bounded
    by the windows the hot rows touch) and is checkpointed to the shared
    folder, so both marker families read it without a second scan.
    """
    in_chunk = Window.partitionBy("key", "chunk")
    tagged = hot_rows.withColumn("cj", F.max(F.when(F.col("cred"), F.col("seq"))).over(in_chunk))
    per_size = F.explode(
        F.array(
            F.struct(F.lit(0).alias("size"), F.lit(0).cast("long").alias("b")),
            *[
                F.struct(F.lit(s).alias("size"), F.col(bucket_col(s)).alias("b"))
                for s in _SIZES
            ],
        )
    ).alias("sb")
    exploded = tagged.select("*", per_size).select("*", "sb.size", "sb.b").drop("sb")
    summ = exploded.groupBy("key", "chunk", "size", "b").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amt").cast(MONEY_TOTAL).alias("amt"),
        F.sum("beyond").alias("beyond"),
        F.max("record_ts").alias("mts"),
        F.max_by("d10", F.when(F.col("deb"), F.col("seq"))).alias("deb"),
        F.max_by("d10", F.when(F.col("cred"), F.col("seq"))).alias("cr_date"),
        F.max_by("ctime", F.when(F.col("cred"), F.col("seq"))).alias("cr_time"),
        F.max("cj").alias("cj"),
        F.count_if(F.col("cj").isNull() | (F.col("seq") > F.col("cj"))).alias("after"),
    )
    shared_dir(summ.sparkSession)
    return summ.checkpoint(eager=True)


def _state_markers(summaries: DataFrame) -> DataFrame:
    """One marker per hot (key, chunk) with the state of all earlier chunks."""
    summ = summaries.filter(F.col("size") == 0).withColumn(
        "cr",
        F.when(
            F.col("cj").isNotNull(),
            F.struct(F.col("cr_date").alias("date"), F.col("cr_time").alias("time")),
        ),
    )
    wk = Window.partitionBy("key").orderBy("chunk")
    thru = wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = wk.rowsBetween(Window.unboundedPreceding, -1)
    summ = summ.withColumn("cum_n", F.sum("n").over(thru)).withColumn(
        "cpos", F.when(F.col("cj").isNotNull(), F.col("cum_n") - F.col("after"))
    )
    return summ.select(
        "key",
        "chunk",
        F.lit(0).alias("mk"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("timestamp").alias("record_ts"),
        F.coalesce(F.sum("n").over(prior), F.lit(0)).cast("long").alias("cw"),
        F.coalesce(F.sum("amt").over(prior), F.lit(0)).cast(MONEY_TOTAL).alias("aw"),
        F.coalesce(F.sum("beyond").over(prior), F.lit(0.0)).alias("ow"),
        F.max("mts").over(prior).alias("tw"),
        F.last("deb", ignorenulls=True).over(prior).alias("dv"),
        F.last("cr", ignorenulls=True).over(prior).alias("cv"),
        F.lit(False).alias("cred"),
        F.last("cpos", ignorenulls=True).over(prior).cast("long").alias("pv"),
        *[F.lit(None).cast("long").alias(bucket_col(s)) for s in _SIZES],
        *[F.lit(0).cast("long").alias(f"w{s}") for s in _SIZES],
        *([F.lag("shown").over(wk).alias("shown")] if "shown" in summ.columns else []),
    ).filter(F.col("tw").isNotNull())


def _bucket_markers(summaries: DataFrame) -> DataFrame:
    """One marker per hot (key, chunk, size, window) with the window's rows
    in earlier chunks."""
    counts = summaries.filter(F.col("size") > 0).select("key", "chunk", "size", "b", "n")
    prior = Window.partitionBy("key", "size", "b").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = counts.withColumn("prior", F.sum("n").over(prior)).filter(
        F.col("prior").isNotNull()
    )
    return counts.select(
        "key",
        "chunk",
        F.lit(0).alias("mk"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("timestamp").alias("record_ts"),
        F.lit(0).cast("long").alias("cw"),
        F.lit(0).cast(MONEY_TOTAL).alias("aw"),
        F.lit(0.0).alias("ow"),
        F.lit(None).cast("timestamp").alias("tw"),
        F.lit(None).cast("date").alias("dv"),
        F.lit(None).cast(_CR).alias("cv"),
        F.lit(False).alias("cred"),
        F.lit(None).cast("long").alias("pv"),
        *[
            F.when(F.col("size") == s, F.col("b")).cast("long").alias(bucket_col(s))
            for s in _SIZES
        ],
        *[
            F.when(F.col("size") == s, F.col("prior")).otherwise(0).cast("long").alias(f"w{s}")
            for s in _SIZES
        ],
    )


def _with_start(summaries: DataFrame | None, start: DataFrame, plan: SkewPlan) -> DataFrame:
    """Chunk summaries after those of an earlier state (chunk -1).

    Keys that are not hot have no summary of their only chunk; empty ones make
    room for the markers.
    """
    single = start.join(F.broadcast(plan.hot), "key", "left_anti") if plan.has_hot else start
    nothing = single.select(
        *["key", "size", "b"], F.lit(0).cast("long").alias("chunk"), F.lit(0).cast("long").alias("n")
    )
    both = start.unionByName(nothing, allowMissingColumns=True)
    return both if summaries is None else both.unionByName(summaries, allowMissingColumns=True)


def history_rows(
    rows: DataFrame, plan: SkewPlan, extra: tuple[str, ...] = (), late_rule: bool = False,
    start: DataFrame | None = None,
) -> DataFrame:
    """Running profile values for fold-input ``rows`` (see module doc).

    Columns: seq, record_ts, key, stream_ts, the five counts, the activity
    columns and total_amount.
    """
    x = assign_chunks(rows, plan)
    u = _data_rows(x, extra)
    summaries = None
    if plan.has_hot:
        summaries = _hot_summaries(deal(x.filter(F.col("is_hot")), plan.rows, "key", "chunk"))
    if start is not None:
        summaries = _with_start(summaries, start, plan)
    if summaries is not None:
        u = u.unionByName(_state_markers(summaries), allowMissingColumns=True).unionByName(
            _bucket_markers(summaries), allowMissingColumns=True
        ).filter("chunk >= 0")
    # One exchange serves every window below, whichever columns are read.
    u = deal(u, plan.rows, "key", "chunk") if plan.has_hot else deal(u, plan.rows, "key")
    w0 = (
        Window.partitionBy("key", "chunk")
        .orderBy("mk", "seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    u = u.select(
        "*",
        F.sum("cw").over(w0).alias("cnt_run"),
        F.sum("aw").over(w0).alias("amt_run"),
        F.sum("ow").over(w0).alias("beyond_run"),
        F.max("tw").over(w0).alias("stream_ts"),
        F.last("dv", ignorenulls=True).over(w0).alias("last_deb"),
        F.last("cv", ignorenulls=True).over(w0).alias("last_cr"),
    )
    u = u.withColumn(
        "last_cpos",
        F.last(
            F.when((F.col("mk") == 1) & F.col("cred"), F.col("cnt_run")).otherwise(F.col("pv")),
            ignorenulls=True,
        ).over(w0),
    )
    for col, _, s in HORIZONS:
        ws = (
            Window.partitionBy("key", "chunk", bucket_col(s))
            .orderBy("mk", "seq")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        u = u.withColumn(col, F.sum(f"w{s}").over(ws))
    if late_rule:
        u = _counts_shown(u, w0, plan)
    return u.filter(F.col("mk") == 1).select(
        *extra,
        "seq",
        "record_ts",
        "key",
        "stream_ts",
        *[F.col(c).cast("long") for c, _, _ in HORIZONS],
        F.col("last_deb").alias("last_debit_date"),
        F.col("last_cr.date").alias("last_credit_date"),
        F.col("last_cr.time").alias("last_time_using_credit"),
        (F.col("cnt_run") - F.coalesce(F.col("last_cpos"), F.lit(0)))
        .cast("long")
        .alias("trx_count_since_last_credit"),
        total_as_double("amt_run", "beyond_run").alias("total_amount"),
    )


def _counts_shown(u: DataFrame, in_order: Window, plan: SkewPlan) -> DataFrame:
    """Replace each count by that of the last row its window took."""
    now = F.unix_micros("stream_ts")
    carried = "shown" in u.columns

    def shown(col: str, size: int) -> F.Column:
        closes = (F.col(bucket_col(size)) * size + LATE_HORIZON_SECONDS) * 1_000_000
        own = F.when((F.col("mk") == 1) & (now < closes), F.col(col))
        return F.last(F.coalesce(own, F.col(f"shown.{col}")) if carried else own, ignorenulls=True).over(in_order)

    u = u.withColumns({f"_{col}": shown(col, size) for col, _, size in HORIZONS})
    if plan.has_hot:
        # A hot key's chunk may begin with late rows: they show what the chunks before ended with.
        # One row per chunk of a hot key, at most total rows / chunk_rows of them.
        ends = u.join(F.broadcast(plan.hot.select("key")), "key", "left_semi").groupBy("key", "chunk").agg(
            *[F.max_by(f"_{col}", F.when(F.col(f"_{col}").isNotNull(), F.struct("mk", "seq"))).alias(f"end_{col}")
              for col, _, _ in HORIZONS]
        )
        before = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        ends = ends.select("key", "chunk", *[
            F.last(f"end_{col}", ignorenulls=True).over(before).alias(f"end_{col}") for col, _, _ in HORIZONS
        ])
        u = u.join(F.broadcast(ends), ["key", "chunk"], "left")
        u = u.withColumns({f"_{col}": F.coalesce(f"_{col}", f"end_{col}") for col, _, _ in HORIZONS})
    return u.withColumns({col: F.coalesce(f"_{col}", F.lit(0)) for col, _, _ in HORIZONS})


HISTORY_COLS = [
    "seq",
    "record_ts",
    "customer_id",
    *[c for c, _, _ in HORIZONS],
    "last_debit_date",
    "last_credit_date",
    "last_time_using_credit",
    "trx_count_since_last_credit",
    "total_amount",
]


def profile_history(
    acc: DataFrame,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    keep_stream_ts: bool = False,
    extra: tuple[str, ...] = (),
    late_rule: bool = False,
) -> DataFrame:
    """Profile as of each accepted payment in ``acc`` (no look-ahead).

    ``extra`` payment columns are carried through to the output.
    """
    rows = fold_inputs(acc, extra=extra)
    plan = plan_skew(rows, hot_rows, chunk_rows)
    h = history_rows(rows, plan, extra, late_rule).withColumnRenamed("key", "customer_id")
    cols = HISTORY_COLS + (["stream_ts"] if keep_stream_ts else []) + list(extra)
    return h.select(*cols)


def latest_profiles(history: DataFrame) -> DataFrame:
    """Compact profile updates to each customer's last one (greatest seq).

    An aggregate with ``max_by``, so a hot customer is reduced map-side.
    """
    cols = [c for c in history.columns if c != "customer_id"]
    last = history.groupBy("customer_id").agg(F.max_by(F.struct(*cols), "seq").alias("_h"))
    rest = [c for c in cols if c not in ("seq", "record_ts")]
    return last.select("_h.seq", "_h.record_ts", "customer_id", *[f"_h.{c}" for c in rest])


def coalesce_updates(history: DataFrame, interval_seconds: int = 1) -> DataFrame:
    """Collapse each customer's updates within one flush interval of
    record time to the last one, as a write cache emits them."""
    from cardpulse.functions.dates import bucket

    start = F.timestamp_micros(bucket("record_ts", interval_seconds) * F.lit(interval_seconds * 1_000_000))
    cols = [c for c in history.columns if c != "customer_id"]
    last = history.groupBy("customer_id", start.alias("interval_start")).agg(
        F.max_by(F.struct(*cols), "seq").alias("_h")
    )
    rest = [c for c in cols if c not in ("seq", "record_ts")]
    return last.select("interval_start", "_h.seq", "_h.record_ts", "customer_id", *[f"_h.{c}" for c in rest])
