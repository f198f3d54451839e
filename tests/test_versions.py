"""Versions of stored transactions against replaying the writes one by one."""

from cardpulse.plans import jobs
from cardpulse.plans import sql_equivalents as sql
from cardpulse.schemas import TX_FIELDS
from cardpulse.sources.feeds import decode_store
from cardpulse.sources.tables import read_table
from tests.frames import assert_same, duck, duck_rows, spark_rows


def test_versions_replay_the_writes(spark, odd):
    versions = {r.transaction_id: [tuple(r[f] for f in TX_FIELDS)] for r in read_table(spark, odd, "stored_txns").collect()}
    writes = decode_store(read_table(spark, odd, "feed_records")).filter("reject_reason IS NULL").collect()
    for r in sorted(writes, key=lambda r: (r.timestamp, r.partition, r.offset)):
        known, fields = versions.setdefault(r.transaction_id, []), tuple(r[f] for f in TX_FIELDS)
        if not known or known[-1] != fields:
            known.append(fields)
    history = jobs.store_version_history(spark, odd)
    got = {(r.transaction_id, r.version): tuple(r[f] for f in TX_FIELDS) for r in history.collect()}
    assert got == {(key, n): fields for key, known in versions.items() for n, fields in enumerate(known, 1)}
    assert max(n for _, n in got) > 2
    current = history.filter("valid_to IS NULL").select(*TX_FIELDS)
    assert_same(spark_rows(current), duck_rows(duck(odd), sql.STORE_TRANSACTIONS_SQL, TX_FIELDS))
