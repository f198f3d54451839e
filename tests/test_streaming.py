"""Streams give the same results however the input is cut into micro-batches, in
whatever order it comes, and across a stop and restart from their checkpoint."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cardpulse.plans import jobs
from cardpulse.plans import sql_equivalents as sql
from cardpulse.plans.jobs import PAYMENT_COLS
from cardpulse.operators.store import read_store, store_table, upsert
from cardpulse.schemas import TX_FIELDS
from cardpulse.sources.ledger import BLOCK, Ledger
from cardpulse.sources.tables import read_payments
from cardpulse.streaming import jobs as sj
from cardpulse.streaming.profiler import current_profiles, fold_batch, last_updates, summarise
from tests.frames import assert_same, duck, duck_rows, spark_rows


def _land_in_order(folder: str, landing: str, parts: int, upto: int) -> None:
    """Write payments into ``landing`` as ``parts`` files in seq order, the
    first ``upto`` of them, with increasing modification times."""
    table = pq.read_table(f"{folder}/payments.parquet")
    table = table.take(pc.sort_indices(table, [("seq", "ascending")]))
    step = -(-table.num_rows // parts)
    for i in range(upto):
        path = os.path.join(landing, f"payments-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_batches_and_restart(spark, odd):
    work = tempfile.mkdtemp(dir=spark.sparkContext._jsc.sc().getCheckpointDir().get().replace("file:", ""))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    schema = read_payments(spark, odd).select(*PAYMENT_COLS).schema
    _land_in_order(odd, landing, parts=5, upto=3)
    src = sj.file_stream(spark, landing, schema, files_per_trigger=1)
    sj.await_all(sj.start_profiler(src, f"{work}/out", f"{work}/cp"))
    _land_in_order(odd, landing, parts=5, upto=5)
    src = sj.file_stream(spark, landing, schema, files_per_trigger=1)
    sj.await_all(sj.start_profiler(src, f"{work}/out", f"{work}/cp"))

    _assert_whole(spark, f"{work}/out", odd)


def _assert_whole(spark, out: str, folder: str) -> None:
    """Profiles, updates, window counts and quarantine are those of the table."""
    con = duck(folder)
    for result, want in (
        (current_profiles(spark, out), sql.STREAM_PROFILES_SQL),
        (sj.stream_window_counts(last_updates(spark, out)), sql.STREAM_TUMBLING_COUNTS_SQL),
        (last_updates(spark, out).drop("stream_ts").withColumnRenamed("key", "customer_id"),
         sql.STREAM_PROFILE_UPDATES_LOG_SQL),
    ):
        assert_same(spark_rows(result), duck_rows(con, want, result.columns))
    rejected = spark.read.parquet(f"{out}/quarantine").count()
    assert rejected == con.execute(
        f"SELECT count(*) FROM ({sql.VALIDATE_TRANSACTIONS_SQL}) AS v WHERE reject_reason IS NOT NULL"
    ).fetchone()[0] > 0


def test_landing_resumes_without_loss_or_duplicates(spark, odd):
    work = tempfile.mkdtemp(dir=spark.sparkContext._jsc.sc().getCheckpointDir().get().replace("file:", ""))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    table = pq.read_table(f"{odd}/feed_records.parquet")
    table = table.take(pc.sort_indices(table, [("offset", "ascending")]))
    step = -(-table.num_rows // 4)
    schema = spark.read.parquet(f"{odd}/feed_records.parquet").schema
    for upto in (2, 4):
        for i in range(upto):
            path = os.path.join(landing, f"records-{i:03d}.parquet")
            if not os.path.exists(path):
                # the last file repeats records of the first one: a redelivery
                part = table.slice(i * step, step) if i < 3 else pa.concat_tables([table.slice(0, 50), table.slice(i * step, step)])
                pq.write_table(part, path)
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        src = sj.file_stream(spark, landing, schema, files_per_trigger=1)
        sj.await_all([sj.start_landing(src, f"{work}/out", f"{work}/cp")])
    landed = sj.read_landed(spark, f"{work}/out")
    cols = landed.columns
    assert_same(spark_rows(landed, cols), duck_rows(duck(odd), sql.LAND_DECODED_FEED_SQL, cols))
    quarantined = spark.read.parquet(f"{work}/out/quarantine").count()
    distinct = duck(odd).execute(
        'SELECT count(*) FROM (SELECT DISTINCT "partition", "offset" FROM feed_records WHERE topic = \'txn-replay\')'
    ).fetchone()[0]
    assert landed.count() + quarantined == distinct


def test_store_consumer_resumes_and_last_write_wins(spark, odd):
    work = tempfile.mkdtemp(dir=spark.sparkContext._jsc.sc().getCheckpointDir().get().replace("file:", ""))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    table = pq.read_table(f"{odd}/feed_records.parquet")
    table = table.take(pc.sort_indices(table, [("offset", "ascending")]))
    step = -(-table.num_rows // 3)
    schema = spark.read.parquet(f"{odd}/feed_records.parquet").schema
    for upto in (1, 3):
        for i in range(upto):
            path = os.path.join(landing, f"records-{i:03d}.parquet")
            if not os.path.exists(path):
                pq.write_table(table.slice(i * step, step), path)
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        src = sj.file_stream(spark, landing, schema, files_per_trigger=1)
        sj.await_all([sj.start_store_consumer(src, f"{work}/out", f"{work}/cp", f"{odd}/stored_txns.parquet")])
    result = read_store(spark, f"{work}/out/store")
    cols = result.columns
    assert_same(spark_rows(result, cols), duck_rows(duck(odd), sql.STORE_TRANSACTIONS_SQL, cols))


def test_continuous_trigger_publishes_the_changed_profiles(spark, sf001):
    work = tempfile.mkdtemp(dir=spark.sparkContext._jsc.sc().getCheckpointDir().get().replace("file:", ""))
    schema = read_payments(spark, sf001).select(*PAYMENT_COLS).schema
    src = sj.file_stream(spark, f"{sf001}/payments.parquet", schema)
    published = []
    query, = sj.start_profiler(
        src, f"{work}/out", f"{work}/cp", every=False, publish=lambda m: published.extend(m.collect()),
        available_now=False, interval="1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    result = current_profiles(spark, f"{work}/out")
    assert_same(spark_rows(result), duck_rows(duck(sf001), sql.STREAM_PROFILES_SQL, result.columns))
    wanted = duck_rows(duck(sf001), sql.STREAM_PROFILES_SQL, ["customer_id"])
    assert sorted((m.key,) for m in published) == sorted(wanted)


def _interleaved(table: pa.Table, order: str, landing: str) -> None:
    """Two files with every other row each, read one after the other."""
    os.makedirs(landing)
    table = table.take(pc.sort_indices(table, [(order, "ascending")]))
    for i in range(2):
        path = os.path.join(landing, f"part-{i}.parquet")
        pq.write_table(table.take(list(range(i, table.num_rows, 2))), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_records_out_of_order_are_all_landed(spark, odd):
    work = tempfile.mkdtemp(dir=spark.sparkContext._jsc.sc().getCheckpointDir().get().replace("file:", ""))
    _interleaved(pq.read_table(f"{odd}/feed_records.parquet"), "offset", f"{work}/landing")
    # What a stopped attempt may leave behind: a part of the first batch.
    spark.range(3).write.parquet(f"{work}/out/transactions/_attempt-batch-000000000000-stopped")
    schema = spark.read.parquet(f"{odd}/feed_records.parquet").schema
    src = sj.file_stream(spark, f"{work}/landing", schema, files_per_trigger=1)
    sj.await_all([sj.start_landing(src, f"{work}/out", f"{work}/cp")])
    landed = sj.read_landed(spark, f"{work}/out")
    assert_same(spark_rows(landed), duck_rows(duck(odd), sql.LAND_DECODED_FEED_SQL, landed.columns))


@pytest.mark.parametrize("skew", [{}, {"hot_rows": 40, "chunk_rows": 13}])
def test_interleaved_files_give_the_profiles_of_the_whole(spark, odd, skew, monkeypatch):
    work = tempfile.mkdtemp(dir=spark.sparkContext._jsc.sc().getCheckpointDir().get().replace("file:", ""))
    _interleaved(pq.read_table(f"{odd}/payments.parquet"), "seq", f"{work}/landing")
    monkeypatch.setattr(sj, "fold_batch", lambda *args: fold_batch(*args, **skew))
    schema = read_payments(spark, odd).select(*PAYMENT_COLS).schema
    src = sj.file_stream(spark, f"{work}/landing", schema, files_per_trigger=1)
    sj.await_all(sj.start_profiler(src, f"{work}/out", f"{work}/cp"))
    assert not spark.read.parquet(f"{work}/out/merged").filter("first_seq < old.last_seq").isEmpty()
    _assert_whole(spark, f"{work}/out", odd)


def test_ledger_keeps_merged_ranges_and_returns_only_new_records(spark):
    root = tempfile.mkdtemp(dir=spark.sparkContext._jsc.sc().getCheckpointDir().get().replace("file:", "")) + "/ledger"
    ledger = Ledger(spark, root, ["topic"], "offset")

    def records(*ranges):
        return spark.createDataFrame([(t, o) for t, a, b in ranges for o in range(a, b)], "topic string, offset bigint")

    first = records(("a", 0, 50), ("a", 40, 60), ("a", 70, 80), ("b", BLOCK - 5, BLOCK + 5))
    assert ledger.new(first).count() == 80
    ledger.commit(first, batch=0)
    ledger.commit(records(("a", 900, 999)), batch=0)  # a batch replayed after its commit
    second = records(("a", 0, 100), ("b", BLOCK, BLOCK + 6), ("c", 0, 1))
    assert sorted(map(tuple, ledger.new(second).collect())) == [
        ("a", o) for o in (*range(60, 70), *range(80, 100))
    ] + [("b", BLOCK + 5), ("c", 0)]
    ledger.commit(ledger.new(second), batch=1)
    ranges = [(r["first"], r["last"]) for row in ledger.table.read().collect() for r in row.ranges]
    assert sorted(ranges) == [(0, 0), (0, 99), (BLOCK - 5, BLOCK - 1), (BLOCK, BLOCK + 5)]
    assert ledger.new(second).isEmpty()


def test_feed_reader_continues_where_it_stopped(spark, odd):
    work = tempfile.mkdtemp(dir=spark.sparkContext._jsc.sc().getCheckpointDir().get().replace("file:", ""))
    table = pq.read_table(f"{odd}/feed_records.parquet")
    first, whole = f"{work}/first", f"{work}/whole"
    for folder, part in ((first, table.take(list(range(0, table.num_rows, 3)))), (whole, table)):
        os.makedirs(folder)
        pq.write_table(part, f"{folder}/feed_records.parquet")
    got = [jobs.read_payment_feed(spark, f, progress=f"{work}/progress") for f in (first, whole, whole)]
    assert got[2].isEmpty() and not got[1].isEmpty()
    both = got[0].union(got[1])
    assert_same(spark_rows(both), duck_rows(duck(odd), sql.READ_PAYMENT_FEED_SQL, both.columns))
    late = f"{work}/late"
    assert jobs.read_payment_feed(spark, first, start="latest", progress=late).isEmpty()
    assert_same(spark_rows(jobs.read_payment_feed(spark, whole, start="latest", progress=late)), spark_rows(got[1]))


def test_upsert_rewrites_only_the_buckets_it_touches(spark):
    root = tempfile.mkdtemp(dir=spark.sparkContext._jsc.sc().getCheckpointDir().get().replace("file:", "")) + "/store"
    table = store_table(spark, root, buckets=8)
    schema = ", ".join(f"{f} {'double' if f == 'amount' else 'string'}" for f in TX_FIELDS) + ", seq bigint"

    def rows(ids, seq, amount):
        return spark.createDataFrame([
            tuple(i if f == "transaction_id" else amount if f == "amount" else None for f in TX_FIELDS) + (seq,) for i in ids
        ], schema)

    upsert(table, rows(map(str, range(100)), 0, 1.0), rows(["7", None], 5, None), ["seq"])
    before = table.manifest()["folders"]
    upsert(table, rows([], 0, 1.0), rows(["7"], 3, 9.0).union(rows(["8"], 3, 9.0)), ["seq"])
    changed = [b for b, folder in table.manifest()["folders"].items() if before[b] != folder]
    assert 0 < len(changed) <= 2 < len(before)
    stored = {r.transaction_id: r.amount for r in read_store(spark, root).collect()}
    assert stored == {str(i): 1.0 for i in range(100)} | {"7": 0.0, "8": 9.0}


def test_summaries_of_many_keys_are_dealt_in_bounded_parts(spark):
    rows = spark.range(1_000_000).selectExpr(
        "CAST(id AS string) AS key", "id AS seq", "timestamp_seconds(id) AS record_ts", "false AS cred", "true AS deb",
        "DATE'2025-03-01' AS d10", "CAST(NULL AS timestamp_ntz) AS ctime", "CAST(1 AS decimal(20, 2)) AS amt", "0D AS beyond",
    )
    sizes = summarise(rows).groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert sizes[0] < 110_000 and sizes[1] == 1_000_000
