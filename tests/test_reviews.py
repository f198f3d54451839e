"""Dispute rates, the store audit and live scoring."""

from collections import Counter

from cardpulse.plans import jobs
from cardpulse.sources.tables import read_table
from cardpulse.plans import sql_equivalents as sql
from tests.frames import duck


def test_dispute_rates_by_velocity(spark, sf001):
    disputes: dict[str, list] = {}
    for row in read_table(spark, sf001, "disputes").collect():
        disputes.setdefault(row.transaction_id, []).append(row.is_fraud)
    want: Counter = Counter()
    acc, _ = jobs._validate(jobs._payments(spark, sf001))
    for row in jobs._history(acc, extra=("transaction_id",)).collect():
        found = disputes.get(row.transaction_id)
        if found:
            band = row.trx_1m, 2 ** (row.trx_24h.bit_length() - 1)
            want[band, "all"] += 1
            want[band, "fraud"] += True in found
            want[band, "resolved"] += True in found or None not in found
    rates = jobs.dispute_rate_by_velocity(spark, sf001).collect()
    assert len(rates) == len({band for band, _ in want})
    for r in rates:
        band = r.trx_1m, r.trx_24h_from
        resolved, fraud = want[band, "resolved"], want[band, "fraud"]
        assert (r.disputed_payments, r.resolved_payments, r.fraud_payments) == (want[band, "all"], resolved, fraud)
        assert r.fraud_share == (fraud / resolved if resolved else None)


def test_store_audit(spark, sf001):
    found = jobs.reconcile_store(spark, sf001)
    assert {r.state for r in found.select("state").distinct().collect()} == {"missing", "different"}
    assert found.filter("(state = 'missing') <> (differing_fields IS NULL)").count() == 0
    kept = jobs.store_transactions(spark, sf001)
    good = jobs.feeds.decode_store(read_table(spark, sf001, "feed_records")).filter("reject_reason IS NULL")
    written = jobs.st.latest_per_id(good, ["timestamp", "partition", "offset"])
    assert jobs.differing_transactions(written, kept).count() == 0


def test_live_scoring_scores_every_accepted_record(spark, odd):
    verdicts = jobs.live_scoring(spark, odd)
    assert verdicts.filter("is_transaction_legit <> (trx_1m < 3) OR customer_id IS NULL").count() == 0
    landed = duck(odd).execute(f'SELECT "partition", "offset" FROM ({sql.LAND_DECODED_FEED_SQL}) AS l').fetchall()
    assert sorted((r.partition, r.offset) for r in verdicts.collect()) == sorted(landed)
