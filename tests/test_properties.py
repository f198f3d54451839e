"""Properties of the profile history on generated inputs: it equals a plain
row-by-row fold, with and without the hot-customer split, and the windows
nest for time-ordered input."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardpulse.operators.history import profile_history
from cardpulse.schemas import TX_FIELDS

PAY = "seq long, record_ts timestamp, key string, " + ", ".join(
    f"{f} {'double' if f == 'amount' else 'string'}" for f in TX_FIELDS
)
METHODS = ["Credit Card", "credit card", "DEBIT CARD", "Debit  Card", " credit card", "Wallet", ""]
BASE = dt.datetime(2025, 3, 1)
SIZES = [60, 600, 3600, 10800, 86400]


def fold(rows):
    """Plain fold over one key's rows in seq order (made-up payments)."""
    out, seen, total, deb, cr, since = {}, [], Decimal(0), None, None, 0
    for seq, ts, date, method, amount in sorted(rows):
        seen.append(ts)
        total += Decimal(str(amount))
        low = method.lower() if method.isascii() else method
        if low == "debit card":
            deb = dt.date.fromisoformat(date[:10])
        since = 0 if low == "credit card" else since + 1
        if low == "credit card":
            cr = dt.datetime.fromisoformat(date[:19])
        epoch = dt.datetime(1970, 1, 1)
        counts = tuple(
            sum(1 for t in seen if int((t - epoch).total_seconds()) // s == int((ts - epoch).total_seconds()) // s)
            for s in SIZES
        )
        out[seq] = (counts, deb, cr, since, float(total))
    return out


payment = st.tuples(
    st.integers(0, 3 * 86400),  # seconds after the base time
    st.sampled_from(METHODS),
    st.sampled_from([-5.5, 0.0, 1.25, 10.0, 99.999]),
    st.integers(-3, 3),  # hours between the payer's date text and the record time
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), payment), min_size=1, max_size=40))
def test_history_equals_plain_fold(spark, events):
    rows, per_key = [], {}
    for seq, (key, (secs, method, amount, shift)) in enumerate(events):
        ts = BASE + dt.timedelta(seconds=secs)
        date = (ts + dt.timedelta(hours=shift)).strftime("%Y-%m-%dT%H:%M:%S") + "+01:00"
        rows.append((seq, ts, key, f"T{seq}", "A1", key, amount, "EUR", method, "x", date, "F", "L", "M", "S"))
        per_key.setdefault(key, []).append((seq, ts, date, method, amount))
    expected = {}
    for key_rows in per_key.values():
        expected.update(fold(key_rows))
    df = spark.createDataFrame(rows, PAY)
    for split in ({}, {"hot_rows": 3, "chunk_rows": 2}):
        got = profile_history(df, **split).collect()
        assert len(got) == len(rows)
        for r in got:
            counts, deb, cr, since, total = expected[r.seq]
            assert (r.trx_1m, r.trx_10m, r.trx_1h, r.trx_3h, r.trx_24h) == counts
            assert r.last_debit_date == deb and r.last_time_using_credit == cr
            assert r.last_credit_date == (cr.date() if cr else None)
            assert r.trx_count_since_last_credit == since
            assert abs(r.total_amount - total) < 1e-9


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 2 * 86400), min_size=1, max_size=30))
def test_windows_nest_for_time_ordered_input(spark, offsets):
    times = sorted(BASE + dt.timedelta(seconds=s) for s in offsets)
    rows = [
        (i, t, "A", f"T{i}", "A1", "A", 1.0, "EUR", "Wallet", "x", t.isoformat() + "Z", "F", "L", "M", "S")
        for i, t in enumerate(times)
    ]
    for r in profile_history(spark.createDataFrame(rows, PAY)).collect():
        assert 1 <= r.trx_1m <= r.trx_10m <= r.trx_1h <= r.trx_3h <= r.trx_24h
