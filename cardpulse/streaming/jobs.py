"""Streams: the continuous profiler, the scorers and the ingest of feeds.

Every query works through ``foreachBatch`` and writes one folder per output and
batch id, with its checkpoint next to it.  A batch replayed after a stop finds its
folders complete and does not write them again; nothing is deleted.  Feeds may
deliver a record twice and in any order, so their queries keep a
:class:`~cardpulse.sources.ledger.Ledger` of handled records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardpulse.functions.dates import floor_div
from cardpulse.operators import store
from cardpulse.operators.assemble import model_features
from cardpulse.operators.fold import payment_inputs
from cardpulse.operators.scoring import score
from cardpulse.operators.validate import reject_reason, with_reject_reason
from cardpulse.schemas import COUNT_COLS, HORIZONS, LATE_HORIZON_SECONDS, TX_FIELDS
from cardpulse.sources.feeds import PROFILE_TOPIC, REPLAY_TOPIC, STORE_TOPIC, decode_replay, decode_store, feed_ledger
from cardpulse.sources.profile_feed import decode_profiles
from cardpulse.sources.sinks import JSON_OPTIONS, profile_json, write_once
from cardpulse.streaming.profiler import fold_batch

Publish = Callable[[DataFrame], None]
#: What decides which write of a transaction is the last.
RECORD_ORDER = ["timestamp", "partition", "offset"]


def file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream (a landing folder, or a
    table's files replayed in order)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(path))


def stream_path(path: str) -> str:
    """A path the file source accepts: a table stored as a single file is
    named by a glob matching just that file."""
    path = path.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def start(
    rows: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``handle`` on every micro-batch: of all there is now, or from now on
    every ``interval`` (one second by default)."""
    query = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    when = {"availableNow": True} if available_now else {"processingTime": interval or "1 second"}
    return query.trigger(**when).start()


def await_all(queries: list[StreamingQuery], timeout: float | None = None) -> None:
    for q in queries:
        q.awaitTermination(timeout)
        if q.exception():
            raise q.exception()


def batch_folder(batch_id: int) -> str:
    return f"batch={batch_id:012d}"


# ---------------------------------------------------------------- profiles


def profile_messages(updates: DataFrame) -> DataFrame:
    """Keyed JSON message of each update (the profile topic's format)."""
    return updates.select(
        *[c for c in ("seq",) if c in updates.columns], F.col("customer_id").alias("key"), profile_json().alias("value")
    )


def start_profiler(
    tx: DataFrame, out: str, checkpoint: str, every: bool = True, publish: Publish | None = None, **trigger
) -> list[StreamingQuery]:
    """Keep the profiles of streaming payments ``tx`` under ``out``.

    Rejected payments go to ``quarantine`` with their reason.  The profiles are
    read with :func:`~cardpulse.streaming.profiler.current_profiles`; each batch
    writes those it changed to ``profiles`` and, with ``every``, the profile as of
    each payment to ``updates``.  ``publish`` gets these as keyed messages, for
    example ``functools.partial(kafka_sink, servers=..., topic=...)``; after a
    stop it may get those of the last batch again.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        tagged = with_reject_reason(batch)
        write_once(tagged.filter("reject_reason IS NOT NULL"), f"{out}/quarantine/{batch_folder(batch_id)}")
        fold_batch(payment_inputs(tagged.filter("reject_reason IS NULL")), batch_id, out, every)
        if publish:
            publish(profile_messages(_emitted(batch.sparkSession, out, batch_id, every)))

    return [start(tx, fold, checkpoint, **trigger)]


def _emitted(spark: SparkSession, out: str, batch_id: int, every: bool) -> DataFrame:
    """The updates that a batch gave: one per payment, or one per key."""
    if not every:
        return spark.read.parquet(f"{out}/profiles/{batch_folder(batch_id)}")
    return spark.read.parquet(f"{out}/updates/{batch_folder(batch_id)}").withColumn("customer_id", F.col("key"))


def _counted_windows(updates: DataFrame) -> DataFrame:
    """Each payment's window of every size, and whether it came too late for it."""
    sizes = F.explode(F.array(*[
        F.struct(F.lit(s).cast("long").alias("size_seconds"), floor_div(F.unix_micros("record_ts"), s * 1_000_000).alias("b"))
        for _, _, s in HORIZONS
    ])).alias("w")
    closes = (F.col("b") * F.col("size_seconds") + LATE_HORIZON_SECONDS) * 1_000_000
    return updates.select("key", "seq", "record_ts", "stream_ts", sizes).select("*", "w.*").withColumn(
        "is_late", F.unix_micros("stream_ts") >= closes
    ).drop("w")


def stream_window_counts(updates: DataFrame) -> DataFrame:
    """Per key, size and window: the payments that the window took."""
    counts = _counted_windows(updates).filter("NOT is_late").groupBy("key", "size_seconds", "b").agg(F.count("*").alias("n"))
    size_us = F.col("size_seconds") * F.lit(1_000_000)
    return counts.select(
        F.col("key").alias("customer_id"), "size_seconds", F.timestamp_micros(F.col("b") * size_us).alias("window_start"),
        F.timestamp_micros((F.col("b") + 1) * size_us).alias("window_end"), "n",
    )


def stream_late_rows(updates: DataFrame) -> DataFrame:
    """The payments that came too late for a window, once per such size."""
    return _counted_windows(updates).filter("is_late").select("seq", "key", "record_ts", "size_seconds")


# ------------------------------------------------------------------- feeds


def _checked_records(records: DataFrame) -> DataFrame:
    """Replay records decoded and checked, ``reject_reason`` null if accepted."""
    decoded = decode_replay(records, dedupe=False).withColumn("record_ts", F.col("timestamp"))
    return decoded.withColumn("reject_reason", F.coalesce("reject_reason", reject_reason()))


def feed_batches(
    topic: str, out: str, handle: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Give ``handle`` the records of ``topic`` that no earlier batch had.

    They are remembered in ``out/handled`` once ``handle`` is done, so a batch
    stopped half-way gets the same records again.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        ledger = feed_ledger(batch.sparkSession, f"{out}/handled")
        if ledger.has_batch(batch_id):
            return
        new = ledger.new(batch.filter(F.col("topic") == topic)).persist()
        try:
            handle(new, batch_id)
            ledger.commit(new, batch_id)
        finally:
            new.unpersist()

    return run


def _fold_feed(out: str, per_partition: bool, every: bool, after: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Set bad replay records aside, fold the others, and give ``after`` the updates."""

    def fold(records: DataFrame, batch_id: int) -> None:
        checked = _checked_records(records).withColumn("seq", F.col("offset"))
        bad = checked.filter("reject_reason IS NOT NULL")
        write_once(
            bad.select("partition", "offset", "timestamp", "key", F.col("raw_value").alias("value"), "reject_reason"),
            f"{out}/quarantine/{batch_folder(batch_id)}",
        )
        good = checked.filter("reject_reason IS NULL")
        if per_partition:
            good = good.withColumn("key", F.concat_ws(":", "partition", "key"))
        fold_batch(payment_inputs(good), batch_id, out, every)
        after(_emitted(records.sparkSession, out, batch_id, every), batch_id)

    return fold


def start_feed_profiler(
    records: DataFrame, out: str, checkpoint: str, publish: Publish | None = None, **trigger
) -> list[StreamingQuery]:
    """Keep profiles over the replay topic and publish their updates.

    The record key is the customer, the feed timestamp the window time and the
    offset the order of arrival.  Each batch writes the keyed JSON messages of its
    updates to ``out/profile-updates`` and gives them to ``publish``; undecodable
    and invalid records go to ``out/quarantine`` with their reason.
    """

    def send(updates: DataFrame, batch_id: int) -> None:
        write_once(profile_messages(updates), f"{out}/profile-updates/{batch_folder(batch_id)}")
        if publish:
            publish(profile_messages(updates))

    return [start(records, feed_batches(REPLAY_TOPIC, out, _fold_feed(out, False, True, send)), checkpoint, **trigger)]


def start_live_scoring(records: DataFrame, model, out: str, checkpoint: str, **trigger) -> list[StreamingQuery]:
    """Profile and score the replay topic's records as they arrive.

    Profiles are kept per partition and key, in offset order.  Each batch writes a
    verdict per accepted record to ``out/verdicts`` and the updates' keyed JSON
    messages to ``out/profile-updates``; rejected records go to ``out/quarantine``.
    A record that arrives after a higher offset of its key is folded in where it
    belongs, and the verdicts that this changes are written again;
    :func:`read_verdicts` gives the last of each.
    """

    def judge(updates: DataFrame, batch_id: int) -> None:
        parts = F.split("key", ":", 2)
        rows = updates.withColumns({"partition": parts[0].cast("int"), "customer_id": parts[1], "offset": F.col("seq")})
        write_once(
            score(rows.select("partition", "offset", "customer_id", *COUNT_COLS), model),
            f"{out}/verdicts/{batch_folder(batch_id)}",
        )
        write_once(profile_messages(rows), f"{out}/profile-updates/{batch_folder(batch_id)}")

    return [start(records, feed_batches(REPLAY_TOPIC, out, _fold_feed(out, True, True, judge)), checkpoint, **trigger)]


def start_scoring_pipeline(tx: DataFrame, model, out: str, checkpoint: str, **trigger) -> list[StreamingQuery]:
    """Ingest, profile and score: every accepted payment of stream ``tx`` is folded
    into its customer's profile (late-data rule included) and the five counts of
    that update are scored by ``model``.  Verdicts go to ``out/verdicts``, again
    when a late payment changes them; rejected payments go to ``out/quarantine``."""

    def judge(batch: DataFrame, batch_id: int) -> None:
        tagged = with_reject_reason(batch)
        write_once(tagged.filter("reject_reason IS NOT NULL"), f"{out}/quarantine/{batch_folder(batch_id)}")
        fold_batch(payment_inputs(tagged.filter("reject_reason IS NULL")), batch_id, out, True)
        updates = _emitted(batch.sparkSession, out, batch_id, True)
        write_once(score(updates.select("seq", "customer_id", *COUNT_COLS), model), f"{out}/verdicts/{batch_folder(batch_id)}")

    return [start(tx, judge, checkpoint, **trigger)]


def read_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """The last verdict on each record that a scoring stream wrote to ``out``."""
    verdicts = spark.read.parquet(f"{out}/verdicts")
    cols = [c for c in verdicts.columns if c != "batch"]
    ids = [c for c in ("partition", "offset", "seq") if c in cols]
    last = verdicts.groupBy(*ids).agg(F.max_by(F.struct(*cols), "batch").alias("_v"))
    return last.select("_v.*")


def start_landing(records: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Land the replay topic as a typed table in ``out/transactions``; rejected
    records go to ``out/quarantine`` with their raw value and reason."""

    def land(new: DataFrame, batch_id: int) -> None:
        checked = _checked_records(new)
        write_once(
            checked.filter("reject_reason IS NULL").select("partition", "offset", "record_ts", "key", *TX_FIELDS),
            f"{out}/transactions/{batch_folder(batch_id)}",
        )
        write_once(
            checked.filter("reject_reason IS NOT NULL").select(
                "partition", "offset", F.col("raw_value").alias("value"), "reject_reason"
            ),
            f"{out}/quarantine/{batch_folder(batch_id)}",
        )

    return start(records, feed_batches(REPLAY_TOPIC, out, land), checkpoint, **trigger)


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/transactions").drop("batch")


def start_store_consumer(records: DataFrame, out: str, checkpoint: str, initial: str, **trigger) -> StreamingQuery:
    """Consume the store topic and upsert each batch into the store table.

    The table (:func:`~cardpulse.operators.store.store_table` of ``out/store``)
    starts from the one at ``initial``; a batch rewrites the buckets it touches.
    The last write per id wins by timestamp, partition and offset, also across
    batches.  Rejected records go to ``out/quarantine``.
    """

    def upsert(new: DataFrame, batch_id: int) -> None:
        spark, decoded = new.sparkSession, decode_store(new, dedupe=False)
        write_once(decoded.filter("reject_reason IS NOT NULL"), f"{out}/quarantine/{batch_folder(batch_id)}")
        store.upsert(
            store.store_table(spark, f"{out}/store"), spark.read.parquet(initial),
            decoded.filter("reject_reason IS NULL"), RECORD_ORDER, batch_id,
        )

    return start(records, feed_batches(STORE_TOPIC, out, upsert), checkpoint, **trigger)


def start_scorer(records: DataFrame, out: str, checkpoint: str, model, **trigger) -> StreamingQuery:
    """Score every profile on the profile topic; verdicts go to ``out/verdicts``."""

    def judge(new: DataFrame, batch_id: int) -> None:
        scored = score(model_features(decode_profiles(new, dedupe=False)), model)
        write_once(scored, f"{out}/verdicts/{batch_folder(batch_id)}")

    return start(records, feed_batches(PROFILE_TOPIC, out, judge), checkpoint, **trigger)


def start_audit_tap(
    rows: DataFrame, folder: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Log every row of a stream as one JSON line in ``folder`` (nulls
    written, microsecond timestamps), exactly once across restarts."""
    writer = rows.writeStream.format("json").options(**JSON_OPTIONS).option("path", folder).option(
        "checkpointLocation", checkpoint
    )
    when = {"availableNow": True} if available_now else {"processingTime": interval or "1 second"}
    return writer.trigger(**when).start()
