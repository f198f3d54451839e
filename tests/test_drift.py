"""Drift of the window counts against plain cumulative shares."""

from collections import Counter, defaultdict

from cardpulse.operators.drift import feature_drift
from cardpulse.plans import jobs
from cardpulse.schemas import COUNT_COLS
from cardpulse.sources.tables import read_payments
from cardpulse.operators.validate import accepted


def test_feature_drift(spark, sf001):
    history = jobs._history(accepted(read_payments(spark, sf001)))
    counts = defaultdict(Counter)
    for r in history.select(history.record_ts.cast("string").alias("at"), *COUNT_COLS).collect():
        for c in COUNT_COLS:
            counts[r["at"][:10] if r["at"] >= jobs.TRAIN_UNTIL else "", c][r[c]] += 1
    got = {(str(r.day), r.feature): (r.payments, r.distance) for r in jobs.feature_drift(spark, sf001).collect()}
    assert set(got) == {key for key in counts if key[0]}
    for (day, feature), (payments, distance) in got.items():
        now, trained = counts[day, feature], counts["", feature]

        def share(c, v):
            return sum(n for value, n in c.items() if value <= v) / c.total()

        assert payments == now.total()
        assert abs(distance - max(abs(share(now, v) - share(trained, v)) for v in {*now, *trained})) < 1e-12
    untrained = feature_drift(history, "2000-01-01")
    assert untrained.filter("distance IS NOT NULL").isEmpty() and not untrained.isEmpty()
