"""Scoring with each kind of model gives one verdict per row from that
row's own values."""

from pyspark.sql import functions as F
from cardpulse.operators.validate import accepted
from cardpulse.plans import jobs
from cardpulse.sources.tables import read_payments
from tests.frames import assert_same, spark_rows


def test_payments_are_checked_once_for_the_history(spark, odd):
    """The history reads its input several times; it must not be the unchecked payments."""
    scored = jobs.score_transactions(spark, odd)
    read = {path.rsplit("/", 2)[-2] for path in scored.inputFiles()}
    assert read == {"accepted"}
    want = accepted(read_payments(spark, odd)).select("seq", F.col("key").alias("customer_id"))
    assert_same(spark_rows(scored.select("seq", "customer_id")), spark_rows(want))
