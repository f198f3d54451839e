"""Spending limits and alert cases equal plain Python versions."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardpulse.operators.cases import alert_cases
from cardpulse.operators.limits import enforce_limit
from cardpulse.operators.validate import accepted
from cardpulse.plans import jobs
from cardpulse.sources.tables import read_payments
from tests.frames import assert_same


@pytest.mark.parametrize("skew", [{}, {"hot_rows": 300, "chunk_rows": 150}])
def test_spending_limit(spark, odd, skew):
    special = {5: float("nan"), 6: float("inf"), 7: float("-inf"), 8: 0.1, 9: 0.2}
    amount = F.coalesce(*[F.when(F.col("seq") % 1000 == n, F.lit(a)) for n, a in special.items()], "amount")
    acc = accepted(read_payments(spark, odd)).withColumn("amount", amount)
    want, totals = [], {}
    for r in sorted(acc.collect(), key=lambda r: r.seq):
        total, value = totals.get(r.key, Decimal(0)), r.amount or 0.0
        fits = abs(value) < float("inf") and total + Decimal(repr(value)) <= 2000
        totals[r.key] = total + Decimal(repr(value)) if fits else total
        want.append((r.seq, r.key, fits, float(totals[r.key])))
    decided = enforce_limit(acc, 2000.0, **skew)
    assert sorted(map(tuple, decided.collect())) == want
    assert {fits for _, _, fits, _ in want} == {True, False}


def test_alert_cases(spark, sf001):
    history = jobs._history(accepted(read_payments(spark, sf001)), extra=("amount",)).filter("trx_1m >= 3").collect()
    want: list[list] = []
    for r in sorted(history, key=lambda r: (r.customer_id, r.record_ts)):
        if not want or want[-1][0] != r.customer_id or (r.record_ts - want[-1][2]).total_seconds() > 3600:
            want.append([r.customer_id, r.record_ts, r.record_ts, 0, Decimal(0)])
        want[-1][2:] = r.record_ts, want[-1][3] + 1, want[-1][4] + Decimal(repr(r.amount or 0.0))
    cases = jobs.fraud_alert_cases(spark, sf001)
    assert len(want) > 10
    assert_same(sorted(map(tuple, cases.collect())), [(*case[:4], float(case[4])) for case in want])


def test_pause_of_exactly_the_gap_keeps_a_case(spark):
    rows = spark.sql(
        "SELECT 'k' AS key, timestamp_seconds(s) AS record_ts, 1.0D AS amount FROM VALUES (3599), (7199), (10800) AS t(s)"
    )
    assert sorted(r.payments for r in alert_cases(rows).collect()) == [1, 2]
