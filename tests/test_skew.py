"""Splitting hot customers into chunks changes nothing in the results."""

import pytest
from pyspark.sql import functions as F

from cardpulse.operators.history import latest_profiles, profile_history
from cardpulse.operators.skew import assign_chunks, deal, plan_skew
from cardpulse.operators.snapshot import profile_snapshot
from cardpulse.operators.validate import accepted
from cardpulse.schemas import COUNT_COLS
from cardpulse.sources.tables import read_payments
from tests.frames import assert_same, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_snapshot_same_with_hot_keys(spark, request, which):
    acc = accepted(read_payments(spark, request.getfixturevalue(which)))
    plain = profile_snapshot(acc)
    split = profile_snapshot(acc, hot_rows=40, chunk_rows=13)
    assert_same(spark_rows(split), spark_rows(plain))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_same_with_hot_keys(spark, request, which):
    acc = accepted(read_payments(spark, request.getfixturevalue(which)))
    plain = profile_history(acc, keep_stream_ts=True)
    split = profile_history(acc, hot_rows=40, chunk_rows=13, keep_stream_ts=True)
    assert_same(spark_rows(split), spark_rows(plain))


@pytest.mark.parametrize("build", [profile_snapshot, profile_history])
def test_profile_plans_have_one_exchange_and_no_python(spark, sf001, build):
    acc = accepted(read_payments(spark, sf001))
    plan = build(acc)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    for python in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert python not in plan


def test_counts_alone_plan_one_exchange(spark, sf001):
    history = profile_history(accepted(read_payments(spark, sf001)))
    plan = history.select("seq", "customer_id", *COUNT_COLS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_burst_does_not_fill_one_chunk(spark):
    """A customer with a third of its payments at one time still gets even chunks."""
    seqs = [*range(0, 100_000, 100), *range(200_000, 200_500)]
    rows = spark.createDataFrame([("k", s, s % 7 == 0) for s in seqs] + [("other", 1, False)], "key string, seq bigint, cred boolean")
    rows = rows.withColumn("record_ts", F.timestamp_seconds("seq"))
    chunks = assign_chunks(rows, plan_skew(rows, hot_rows=100, chunk_rows=50)).filter("is_hot").groupBy("chunk").agg(
        F.count("*").alias("n"), F.min("seq").alias("first"), F.max("seq").alias("last")
    ).orderBy("chunk").collect()
    assert sum(c.n for c in chunks) == len(seqs) and all(25 <= c.n < 100 for c in chunks[:-1]) and chunks[-1].n < 100
    assert all(a.last < b.first for a, b in zip(chunks, chunks[1:]))


def test_no_task_folds_a_large_share_of_many_payments(spark, sf001):
    """Half a million payments of one customer and half a million of others."""
    customer = F.when(F.col("id") % 2 == 0, "busy").otherwise(F.concat(F.lit("c"), F.col("id") % 9999))
    one = accepted(read_payments(spark, sf001)).limit(1).drop("seq", "key")
    acc = one.crossJoin(F.broadcast(spark.range(1_000_000).select(F.col("id").alias("seq"), customer.alias("key"))))
    tasks = profile_history(acc).groupBy(F.spark_partition_id()).count()
    assert tasks.agg(F.max("count")).first()[0] < 450_000
    assert tasks.agg(F.sum("count")).first()[0] == 1_000_000


def busy_payments(spark, folder):
    """A quarter of a million payments of one customer, made up from a single one."""
    one = accepted(read_payments(spark, folder)).limit(1).drop("seq", "key", "transaction_id")
    rows = spark.range(250_000).select(
        F.col("id").alias("seq"), F.lit("busy").alias("key"), F.col("id").cast("string").alias("transaction_id")
    )
    return rows.crossJoin(F.broadcast(one))


def most_in_a_task(history):
    return history.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_latest_profile_of_a_busy_customer_is_folded_in_parts(spark, sf001):
    history = profile_history(busy_payments(spark, sf001))
    assert most_in_a_task(history) <= 200_000
    last = latest_profiles(history).collect()
    assert [(p.customer_id, p.seq, p.trx_1m, p.trx_24h) for p in last] == [("busy", 249_999, 250_000, 250_000)]


def test_disputed_payments_of_a_busy_customer_are_folded_in_parts(spark, sf001):
    history = profile_history(busy_payments(spark, sf001), extra=("transaction_id",))
    assert most_in_a_task(history) <= 200_000
    disputed = history.filter(F.col("transaction_id").isin("7", "240000")).orderBy("seq").collect()
    assert [(p.seq, p.trx_1m, p.trx_24h) for p in disputed] == [(7, 8, 8), (240_000, 240_001, 240_001)]


def test_many_rows_are_dealt_by_number(spark):
    rows = spark.range(1_000_000).withColumn("seq", F.col("id"))
    sizes = deal(rows, 1_000_000, "id", "seq").groupBy(F.spark_partition_id()).count()
    assert sizes.count() == 10 and sizes.agg(F.max("count")).first()[0] < 110_000
