"""Published messages, audit logs, store versions and approximate results."""

import glob
import json
import math
import os

from pyspark.sql import functions as F

from cardpulse.operators import store as st
from cardpulse.operators.snapshot import profile_snapshot
from cardpulse.operators.validate import accepted
from cardpulse.plans import jobs
from cardpulse.schemas import PROFILE_MESSAGE_NAMES, TX_CAMEL, TX_FIELDS
from cardpulse.session import run_folder
from cardpulse.sources import sinks
from cardpulse.sources.tables import read_payments, read_table
from tests.frames import assert_same, duck, spark_rows


def test_audit_round_trip(spark, odd):
    rows = jobs._payments(spark, odd)
    folder = run_folder(spark, "audit-test")
    passed = sinks.audit_tap(rows, folder)
    back = sinks.read_audit(spark, folder, rows.schema)
    assert_same(spark_rows(back), spark_rows(rows))
    assert passed is rows


def test_profile_messages(spark, odd):
    snap = {r.customer_id: r for r in profile_snapshot(accepted(read_payments(spark, odd))).collect()}
    msgs = jobs.publish_profiles(spark, odd).collect()
    assert len(msgs) == len(snap)
    names = set(PROFILE_MESSAGE_NAMES.values()) | {"last_time_using_type", "complete"}
    for m in msgs:
        v = json.loads(m.value)
        assert set(v) == names and v["clientId"] == m.key
        p = snap[m.key]
        assert v["trxCountLastMinute"] == p.trx_1m and v["trxCountLast24Hours"] == p.trx_24h
        assert v["totalTxAmount"] == p.total_amount
        assert v["last_time_using_type"] is None
        assert v["complete"] == all(getattr(p, c) > 0 for c in ("trx_1m", "trx_10m", "trx_1h", "trx_3h", "trx_24h"))
        if p.last_time_using_credit is None:
            assert v["last_time_using_credit"] is None
        else:
            t = p.last_time_using_credit
            text = v["last_time_using_credit"]
            assert text.startswith(t.strftime("%Y-%m-%dT%H:%M"))
            assert (len(text) == 16) == (t.second == 0 and t.microsecond == 0)


def _files_in_order(folder):
    """(file, key, order fields) of JSON lines in each written file."""
    out = []
    for path in sorted(glob.glob(os.path.join(folder.replace("file:", ""), "*.json"))):
        with open(path) as fh:
            out.append([json.loads(line) for line in fh])
    return out


def test_published_transactions_keep_key_order(spark, odd):
    result = jobs.publish_transactions(spark, odd)
    assert result.count() == accepted(read_payments(spark, odd)).count()
    sample = json.loads(result.first().value)
    assert list(sample) == TX_CAMEL
    folder = result.inputFiles()[0].rsplit("/", 1)[0]
    seen = {}
    for i, lines in enumerate(_files_in_order(folder)):
        last = {}
        for rec in lines:
            assert seen.setdefault(rec["key"], i) == i  # one file per key
            assert rec["seq"] > last.get(rec["key"], -1)
            last[rec["key"]] = rec["seq"]


def test_http_ingest_ten_copies(spark, odd):
    out = jobs.http_request_ingest(spark, odd).collect()
    by_req = {}
    for r in out:
        by_req.setdefault(r.request_id, []).append(r)
    for rid, copies in by_req.items():
        assert sorted(c.copy for c in copies) == list(range(10))
        for c in copies:
            v = json.loads(c.value)
            assert list(v) == TX_FIELDS
            assert c.key == v["customer_id"] + str(c.copy)


def test_store_replay_gives_same_table(spark, odd):
    stored = read_table(spark, odd, "stored_txns")
    batch = jobs._payments(spark, odd)
    table = st.store_table(spark, run_folder(spark, "store-test"))
    st.upsert(table, stored, batch, ["seq"])
    once = table.read()
    st.upsert(table, stored, batch, ["seq"])
    twice = table.read()
    assert_same(spark_rows(twice), spark_rows(once))
    ids = once.groupBy("transaction_id").count().filter(F.col("count") > 1).count()
    assert ids == 0


def test_latest_start_is_empty(spark, odd):
    assert jobs.read_payment_feed(spark, odd, start="latest").count() == 0
    assert jobs.read_payment_feed(spark, odd).count() == duck(odd).execute(
        "SELECT count(*) FROM (SELECT DISTINCT topic, \"partition\", \"offset\" FROM feed_records "
        "WHERE topic IN ('txn-replay', 'txn-store'))"
    ).fetchone()[0]


def test_approx_customers_within_five_percent(spark, sf001):
    approx = {(r.topic, r.window_start): r.approx_customers for r in jobs.approx_feed_customers(spark, sf001).collect()}
    exact = duck(sf001).execute(
        "SELECT topic, to_timestamp(epoch_us(\"timestamp\") // 3600000000 * 3600) AS w, count(DISTINCT key) "
        "FROM (SELECT * FROM feed_records UNION ALL SELECT * FROM profile_messages) GROUP BY 1, 2"
    ).fetchall()
    assert len(exact) == len(approx)
    for topic, w, n in exact:
        got = approx[(topic, w.replace(tzinfo=None))]
        assert abs(got - n) <= 0.05 * n


def test_approx_quantiles_rank(spark, sf001):
    prof = profile_snapshot(accepted(read_payments(spark, sf001))).toPandas()
    n = len(prof)
    for r in jobs.approx_profile_quantiles(spark, sf001).collect():
        col = prof[r.measure].astype(float).sort_values().reset_index(drop=True)
        target = math.ceil(r.p * n)
        lo = (col < r.value).sum() + 1
        hi = (col <= r.value).sum()
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.measure, r.p)
