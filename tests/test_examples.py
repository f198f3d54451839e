"""Worked examples with small made-up inputs: arrival order, window
boundaries, offsets in dates, late data, decode faults and the assembly
routes."""

import datetime as dt
import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from cardpulse.operators import assemble as asm
from cardpulse.operators.activity import customer_totals
from cardpulse.operators.fold import payment_inputs
from cardpulse.operators.history import profile_history
from cardpulse.operators.snapshot import profile_snapshot
from cardpulse.operators.store import read_store, store_table, upsert
from cardpulse.operators.validate import validate_transactions
from cardpulse.schemas import TX_FIELDS
from cardpulse.sources.feeds import decode_replay, decode_store, normalize_dialects
from cardpulse.sources.profile_feed import decode_profiles
from cardpulse.sources.requests import decode_requests
from cardpulse.sources.sinks import publish_profiles
from cardpulse.functions.dates import is_iso_date_time
from cardpulse.functions.json import raw_object
from cardpulse.functions.money import decimal_text_to_double
from cardpulse.sources.uploads import parse_upload_lines
from cardpulse.session import run_folder
from cardpulse.streaming import jobs as sj
from cardpulse.streaming.profiler import current_profiles, fold_batch, last_updates

PAY = "seq long, record_ts timestamp, key string, " + ", ".join(
    f"{f} {'double' if f == 'amount' else 'string'}" for f in TX_FIELDS
)


def _pay(spark, rows):
    """Payments of one made-up customer C1: (seq, time, date text, method, amount)."""
    recs = []
    for seq, ts, date, method, amount in rows:
        recs.append(
            (seq, ts, "C1", f"T{seq}", "A1", "C1", amount, "EUR", method, "In Store", date,
             "France", "Lyon", "Shop", "Done")
        )
    return spark.createDataFrame(recs, PAY)


def _t(h, m, s, day=12):
    return dt.datetime(2025, 5, day, h, m, s)


# Made-up payments of one customer: window boundaries, offsets, padded
# methods, a refund and a late row.
ORDER_ROWS = [
    (1, _t(8, 59, 59), "2025-05-12T08:59:59Z", "Cash", 10.0),
    (2, _t(9, 0, 0), "2025-05-11T23:30:00-05:00", "CREDIT CARD", 20.0),
    (3, _t(9, 0, 59), "2025-05-12", "debit card", 30.0),
    (4, _t(9, 1, 0), "2025-05-12T09:01:00Z", " credit card", -5.0),
    (5, _t(9, 10, 0), "2025-05-01T07:15:30Z", "Credit Card", 40.0),
    (6, _t(9, 0, 30), "2025-05-02T00:00:00Z", "Debit Card", 0.0),
]

ORDER_EXPECTED = [
    (1, (1, 1, 1, 1, 1), None, None, 1, 10.0),
    (2, (1, 1, 1, 1, 2), None, _t(23, 30, 0, 11), 0, 30.0),
    (3, (2, 2, 2, 2, 3), dt.date(2025, 5, 12), _t(23, 30, 0, 11), 1, 60.0),
    (4, (1, 3, 3, 3, 4), dt.date(2025, 5, 12), _t(23, 30, 0, 11), 2, 55.0),
    (5, (1, 1, 4, 4, 5), dt.date(2025, 5, 12), dt.datetime(2025, 5, 1, 7, 15, 30), 0, 95.0),
    (6, (3, 4, 5, 5, 6), dt.date(2025, 5, 2), dt.datetime(2025, 5, 1, 7, 15, 30), 1, 95.0),
]


def test_history_follows_arrival_order(spark):
    for split in ({}, {"hot_rows": 2, "chunk_rows": 2}):
        hist = profile_history(_pay(spark, ORDER_ROWS), **split).orderBy("seq").collect()
        for row, (seq, counts, deb, cr, since, total) in zip(hist, ORDER_EXPECTED):
            assert row.seq == seq
            assert (row.trx_1m, row.trx_10m, row.trx_1h, row.trx_3h, row.trx_24h) == counts
            assert row.last_debit_date == deb
            assert row.last_time_using_credit == cr
            assert row.last_credit_date == (cr.date() if cr else None)
            assert row.trx_count_since_last_credit == since
            assert row.total_amount == total


def test_snapshot_is_last_history_row(spark):
    snap = profile_snapshot(_pay(spark, ORDER_ROWS)).collect()[0]
    assert (snap.trx_1m, snap.trx_10m, snap.trx_1h, snap.trx_3h, snap.trx_24h) == (3, 4, 5, 5, 6)
    assert snap.trx_count_since_last_credit == 1 and snap.total_amount == 95.0


def test_recorded_trace(spark):
    """13 payments of 250.75, one per second from 10:00:50 to 10:00:54 and
    10:01:00 to 10:01:07."""
    times = [_t(10, 0, s) for s in range(50, 55)] + [_t(10, 1, s) for s in range(0, 8)]
    rows = [(i + 1, t, t.isoformat() + "Z", "Wallet", 250.75) for i, t in enumerate(times)]
    hist = {r.seq: r for r in profile_history(_pay(spark, rows)).collect()}
    assert (hist[1].trx_1m, hist[1].trx_24h, hist[1].total_amount) == (1, 1, 250.75)
    assert (hist[2].trx_1m, hist[2].trx_24h, hist[2].total_amount) == (2, 2, 501.5)
    assert (hist[11].trx_1m, hist[11].trx_1h, hist[11].total_amount) == (6, 11, 2758.25)
    assert (hist[13].trx_1m, hist[13].trx_3h, hist[13].total_amount) == (8, 13, 3259.75)


def test_late_rule_per_window(spark):
    rows = [
        (1, _t(23, 59, 30), "2025-05-12", "Cash", 1.0),
        (2, _t(0, 0, 10, 13), "2025-05-13", "Cash", 1.0),
        (3, _t(23, 59, 40), "2025-05-12", "Cash", 1.0),
        (4, _t(0, 0, 0, 14), "2025-05-14", "Cash", 1.0),
        (5, _t(23, 59, 50), "2025-05-12", "Cash", 1.0),
    ]
    work = tempfile.mkdtemp(dir=spark.sparkContext._jsc.sc().getCheckpointDir().get().replace("file:", ""))
    df = _pay(spark, rows)
    for seq, *_ in rows:
        df.filter(F.col("seq") == seq).coalesce(1).write.parquet(f"{work}/landing/p{seq}")
        path = glob.glob(f"{work}/landing/p{seq}/*.parquet")[0]
        os.utime(path, (1_700_000_000 + seq, 1_700_000_000 + seq))
        os.rename(path, f"{work}/landing/p{seq}.parquet")
    src = sj.file_stream(spark, f"{work}/landing/*.parquet", df.schema, files_per_trigger=1)
    sj.await_all(sj.start_profiler(src, f"{work}/out", f"{work}/cp"))
    updates = last_updates(spark, f"{work}/out")
    out = {r.seq: r for r in updates.collect()}
    assert [(out[i].trx_1m, out[i].trx_3h, out[i].trx_24h) for i in range(1, 6)] == [
        (1, 1, 1), (1, 1, 1), (2, 2, 1), (1, 1, 1), (1, 1, 1)
    ]
    late = sorted((r.seq, r.size_seconds) for r in sj.stream_late_rows(updates).collect())
    assert late == [(3, 86400), (5, 60), (5, 600), (5, 3600), (5, 10800), (5, 86400)]
    assert out[5].total_amount == 5.0


def _upload(spark, lines):
    return spark.createDataFrame(
        [("landing/day.csv", i + 2, line) for i, line in enumerate(lines)], "upload_name string, line_no long, line string"
    )


def test_csv_fields_by_hand(spark):
    """Made-up upload lines, some deliberately malformed."""
    long_name = "Kiosk, " * 15_000
    lines = [
        ",ACC-7,CU-NORTH,12.5,chf,WALLET,Phone,2025-06-03,Norway,Bergen,Tea & Co,ok",
        f'P-2,ACC-7,CU-NORTH,3,chf,Debit CARD,Shop,2025-06-04T08:30:00+02:00,Norway,Bergen,"{long_name}",ok',
        'P-3,ACC-8,CU-SOUTH,-4.25,chf,CREDIT card,Shop,2025-06-05T23:59:01Z,Chile,Arica,"Moon" Bakery,ok\r',
        'P-4,ACC-8,CU-SOUTH,1,chf,Cash,"say ""no""",2025-06-05,Chile,Arica,"",ok',
        'P-5,ACC-8,CU-SOUTH,"7,000",chf,Cash,Shop,2025-06-05,Chile,Arica,Stall,ok',
        "P-6,ACC-8,CU-SOUTH,1,chf,Cash",
        ",,,,,,,,,,,,",
        "\r",
    ]
    parsed = {r.line_no: r for r in parse_upload_lines(_upload(spark, lines), keep_line=True).collect()}
    assert set(parsed) == set(range(2, 9))
    assert [parsed[n].reject_reason for n in range(2, 9)] == [None] * 4 + ["bad_amount"] + ["wrong_field_count"] * 2
    assert parsed[2].transaction_id is None and parsed[2].account_number == "ACC-7" and parsed[2].status == "ok"
    assert parsed[3].merchant_name == long_name and parsed[4].merchant_name == '"Moon" Bakery'
    assert (parsed[5].payment_type, parsed[5].merchant_name) == ('say "no"', None)
    assert all(parsed[n].line == lines[n - 2] for n in parsed)


def test_uploads_to_profiles_messages_and_store(spark):
    """Made-up payments of two customers, one id sent again with another amount."""
    lines = [
        "P-1,ACC-7,CU-NORTH,40,chf,credit CARD,Shop,2025-06-03T07:05:09Z,Norway,Bergen,Tea & Co,ok",
        "P-2,ACC-7,CU-NORTH,2.5,chf,Debit card,Shop,2025-06-04,Norway,Bergen,Tea & Co,ok",
        "P-1,ACC-7,CU-NORTH,41,chf,Cash,Shop,2025-06-03T07:05:09Z,Norway,Bergen,Tea & Co,ok",
        "P-3,ACC-8,CU-SOUTH,9,chf,Cash,Shop,2025-06-05,Chile,Arica,Stall,ok",
    ]
    tx = parse_upload_lines(_upload(spark, lines)).drop("reject_reason").withColumns({
        "key": F.col("customer_id"), "seq": F.col("line_no"), "record_ts": F.lit(dt.datetime(2025, 6, 5, 12, 0, 0)),
    })
    north, south = sorted(profile_snapshot(tx).collect(), key=lambda r: r.customer_id)
    assert (north.trx_1m, north.trx_24h, north.total_amount, north.trx_count_since_last_credit) == (3, 3, 83.5, 2)
    assert (north.last_debit_date, south.last_debit_date) == (dt.date(2025, 6, 4), None)
    messages = {r.key: json.loads(r.value) for r in publish_profiles(profile_snapshot(tx)).collect()}
    assert messages["CU-NORTH"]["last_time_using_credit"] == "2025-06-03T07:05:09"
    assert messages["CU-SOUTH"]["last_time_using_credit"] is None and messages["CU-SOUTH"]["complete"] is True
    stored = spark.createDataFrame([], ", ".join(f"{f} {'double' if f == 'amount' else 'string'}" for f in TX_FIELDS))
    root = run_folder(spark, "store-test")
    upsert(store_table(spark, root), stored, tx, ["seq"])
    table = {r.transaction_id: r.amount for r in read_store(spark, root).collect()}
    assert table == {"P-1": 41.0, "P-2": 2.5, "P-3": 9.0}


def test_json_must_be_one_object(spark):
    """Made-up bodies: only the first two are a single valid object."""
    bodies = ['{"a": 1}', ' {"a": "x]["}\n', '{"a": 1} more', '{"a": 1}{"b": 2}', "{'a': 1}", '{"a": 1}, {"b": 2}',
              '[{"a": 1}]', '{"a": NaN}', "", "null", "7", '{"a": ', None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    read = rows.filter(raw_object(F.col("body")).isNotNull()).collect()
    assert [r.n for r in read] == [0, 1]


def test_every_decoder_refuses_text_after_the_object(spark):
    """Made-up messages, the second with a closing bracket and more behind it."""
    good = '{"transaction_id": "P-1", "clientId": "CU-WEST"}'
    rows = spark.createDataFrame([(0, good), (1, good + "] junk")], "offset bigint, text string")
    body = F.col("text").cast("binary").alias("value")
    at = F.lit(dt.datetime(2025, 7, 9, 21, 4, 0)).alias("timestamp")

    def records(topic):
        return rows.select(F.lit(topic).alias("topic"), F.lit(0).alias("partition"), "offset", at, body.alias("key"), body)

    for read in (decode_profiles(records("profile-updates")), normalize_dialects(records("txn-store"))):
        assert [r.offset for r in read.collect()] == [0]
    requests = rows.select(
        F.col("offset").alias("request_id"), at.alias("received_at"), F.lit("application/json").alias("content_type"),
        F.col("text").alias("body"),
    )
    for read, row_id, reason in (
        (decode_store(records("txn-store")), "offset", None),
        (decode_replay(records("txn-replay")), "offset", "unknown_field"),
        (decode_requests(requests), "request_id", None),
    ):
        assert {r[row_id]: r.reject_reason for r in read.collect()} == {0: reason, 1: "malformed_json"}


def test_totals_are_exact_at_any_size(spark):
    amounts = {"big": [5e14, 5e14, 0.01], "small": [0.00004] * 10, "beyond": [1e300, 1e300], "none": [None, 0.1, 0.2],
               "odd": [float("nan"), 1.0]}
    rows = [(i, k, a) for i, (k, a) in enumerate((k, a) for k, v in amounts.items() for a in v)]
    tx = spark.createDataFrame(rows, "seq bigint, key string, amount double").withColumns({
        "payment_method": F.lit("Cash"), "transaction_date": F.lit("2025-06-05"),
        "record_ts": F.lit(dt.datetime(2025, 6, 5, 12, 0, 0)),
    })
    work = run_folder(spark, "totals-test")
    for batch in range(3):
        fold_batch(payment_inputs(tx.filter(F.col("seq") % 3 == batch)), batch, work, False)
    for totals in (customer_totals(tx), profile_snapshot(tx), current_profiles(spark, work),
                   profile_history(tx).groupBy("customer_id").agg(F.max_by("total_amount", "seq").alias("total_amount"))):
        got = {r.customer_id: r.total_amount for r in totals.collect()}
        assert got.pop("odd") != 1.0
        assert got == {"big": 1e15 + 0.01, "small": 0.0004, "beyond": 2e300, "none": 0.3}


def test_line_break_after_the_text_is_refused(spark):
    row = spark.createDataFrame([("2025-06-03T07:05:09Z", "12.5")], "time string, amount string")
    broken = row.select(F.concat("time", F.lit("\n")).alias("time"), F.concat("amount", F.lit("\n")).alias("amount"))
    read = row.union(broken).select(is_iso_date_time("time").alias("time"), decimal_text_to_double(F.col("amount")).alias("amount"))
    assert [tuple(r) for r in read.collect()] == [(True, 12.5), (False, None)]


def test_decode_faults(spark):
    # A made-up transaction and deliberately corrupted copies of it.
    base = {
        "transactionId": "P-77", "accountNumber": "ACC-3", "customerId": "CU-EAST", "amount": 18.4,
        "currency": "sek", "paymentMethod": "CREDIT card", "paymentType": "Phone",
        "transactionDate": "2025-07-09T21:04:00Z", "country": "Kenya", "city": "Kisumu",
        "merchantName": "Lake Ferry", "status": "ok",
    }

    def rec(i, change=None, drop=None, raw=None):
        body = dict(base)
        body.update(change or {})
        for k in drop or []:
            body.pop(k)
        text = raw if raw is not None else json.dumps(body)
        return ("txn-replay", 0, i, dt.datetime(2025, 7, 9, 21, 4, i), b"CU-EAST", None if text is None else text.encode())

    recs = [
        rec(0), rec(1, raw='{"transactionId": "P-77"'), rec(2, {"channel": "web"}), rec(3, {"amount": "abc"}),
        rec(4, {"amount": "1.5"}), rec(5, drop=["amount"]), rec(6, drop=["paymentMethod"]),
        rec(7, {"transactionDate": "2025-02-30T10:00:00Z"}), rec(8, {"transactionDate": "2025-05-12"}),
        rec(0),
    ]
    recs[-1] = rec(0)
    df = spark.createDataFrame(recs, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    out = {r.offset: r for r in decode_replay(df).collect()}
    assert len(out) == 9
    assert out[1].reject_reason == "malformed_json" and out[2].reject_reason == "unknown_field"
    assert out[3].reject_reason == "bad_amount" and out[3].transaction_id is None
    assert out[4].amount == 1.5 and out[5].amount == 0.0
    tx = decode_replay(df).filter(F.col("reject_reason").isNull()).drop("reject_reason").withColumn(
        "seq", F.col("offset")
    ).withColumn("record_ts", F.col("timestamp"))
    _, rejected = validate_transactions(tx)
    reasons = {r.offset: r.reject_reason for r in rejected.collect()}
    assert reasons == {6: "missing_method", 7: "bad_date", 8: "bad_credit_time"}


def test_assembly_routes(spark):
    updates = spark.createDataFrame(
        [
            ("K1", "1m", 1, 1), ("K1", "1m", 3, 2), ("K1", "10m", 3, 3), ("K1", "1h", 3, 4),
            ("K1", "3h", 4, 5), ("K1", "24h", 9, 6),
            ("K2", "1m", 1, 1), ("K2", "10m", 1, 2), ("K2", "1h", 1, 3), ("K2", "3h", 1, 4), ("K2", "7d", 5, 5),
            *[("K3", h, 1, i) for i, h in enumerate(["1m", "10m", "1h", "3h", "24h"])],
        ],
        "key string, horizon string, n long, seq long",
    )
    velocity = {r.customer_id: r for r in asm.pivot_horizons(updates).collect()}
    assert tuple(velocity["K1"][1:]) == (3, 3, 3, 4, 9)
    assert velocity["K2"].trx_24h == 0
    complete = {r.customer_id for r in asm.complete_profiles(asm.pivot_horizons(updates)).collect()}
    assert complete == {"K1", "K3"}
    activity = spark.createDataFrame(
        [("K1", None, None, None, 2, 10.0), ("K2", None, None, None, 1, 5.0)],
        "customer_id string, last_debit_date date, last_credit_date date, "
        "last_time_using_credit timestamp_ntz, trx_count_since_last_credit long, total_amount double",
    )
    joined = {r.key for r in asm.join_activity(asm.pivot_horizons(updates), activity).collect()}
    assert joined == {"K1", "K2"}
    enriched = {r.customer_id: r for r in asm.enrich_velocity(asm.pivot_horizons(updates), activity).collect()}
    assert enriched["K3"].trx_count_since_last_credit == 0 and enriched["K3"].total_amount == 0.0


def test_required_fields_check_is_optional(spark):
    rows = _pay(spark, [(1, _t(10, 0, 0), "2025-05-12", "Cash", None)])
    rows = rows.withColumn("status", F.lit(None).cast("string"))
    assert validate_transactions(rows)[1].count() == 0
    rejected = validate_transactions(rows, require_all_fields=True)[1].collect()
    assert [r.reject_reason for r in rejected] == ["missing_field"]
