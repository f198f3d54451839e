"""Keyed transaction feeds.

Feed records have Kafka's columns: topic, partition, offset, timestamp,
key (binary) and value (binary).  They come from a Kafka topic
(:func:`kafka_stream`) or from an archive table with the same columns; a
repeated (topic, partition, offset) is the same record delivered twice.

The replay topic carries camelCase JSON, the store topic snake_case JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.json import amount_and_fault, raw_object, unknown_names
from cardpulse.schemas import SNAKE_TO_CAMEL, TX_CAMEL, TX_FIELDS
from cardpulse.sources.ledger import Ledger

REPLAY_TOPIC = "txn-replay"
STORE_TOPIC = "txn-store"
PROFILE_TOPIC = "profile-updates"
RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once."""
    return records.dropDuplicates(RECORD_ID)


def kafka_stream(
    spark: SparkSession, servers: str, topics: list[str], start: str = "earliest", **options: str
) -> DataFrame:
    """Subscribe to Kafka topics (needs the Spark Kafka connector).

    ``start`` is 'earliest' (the store) or 'latest' (the profilers); the
    checkpoint of the query using the stream keeps the committed offsets.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", start)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_feed(records: DataFrame, topics: list[str] | None = None, handled: Ledger | None = None) -> DataFrame:
    """Keyed records of ``topics`` as text, each record once.

    With ``handled``, only records that no earlier run committed to it; the caller
    commits the new ones once it has dealt with them.  Returns topic, partition,
    offset, timestamp, key, value.
    """
    chosen = records if topics is None else records.filter(F.col("topic").isin(topics))
    chosen = distinct_records(chosen) if handled is None else handled.new(chosen)
    return chosen.select(
        *RECORD_ID, "timestamp", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def feed_ledger(spark: SparkSession, root: str) -> Ledger:
    """The handled offsets of keyed feeds."""
    return Ledger(spark, root, ["topic", "partition"], "offset")


def _typed_fields(obj: F.Column, names: list[str]) -> list[F.Column]:
    amount, _ = amount_and_fault(obj, "amount")
    out = []
    for snake, name in zip(TX_FIELDS, names):
        out.append((amount if snake == "amount" else obj.getItem(name)).alias(snake))
    return out


def decode_replay(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Strictly type camelCase records of the replay topic.

    One row per distinct record: partition, offset, timestamp, key (UTF-8),
    the twelve fields (snake_case names) and reject_reason -- malformed_json,
    unknown_field (any name but the twelve camelCase ones) or bad_amount.
    Rejected rows have all twelve fields null.  ``dedupe=False`` leaves
    repeated deliveries to the consumer (the streaming profiler skips
    offsets it has folded).
    """
    recs = records.filter(F.col("topic") == REPLAY_TOPIC)
    recs = distinct_records(recs) if dedupe else recs
    value = F.col("value").cast("string")
    obj = raw_object(value)
    _, bad_amount = amount_and_fault(obj, "amount")
    reason = (
        F.when(obj.isNull(), F.lit("malformed_json"))
        .when(F.size(unknown_names(obj, TX_CAMEL)) > 0, F.lit("unknown_field"))
        .when(bad_amount, F.lit("bad_amount"))
        .otherwise(F.lit(None).cast("string"))
    )
    staged = recs.select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        value.alias("raw_value"),
        obj.alias("_obj"),
        reason.alias("reject_reason"),
    )
    fields = _typed_fields(F.col("_obj"), TX_CAMEL)
    return staged.select(
        "partition",
        "offset",
        "timestamp",
        "key",
        "raw_value",
        *[F.when(F.col("reject_reason").isNull(), f).alias(n) for f, n in zip(fields, TX_FIELDS)],
        "reject_reason",
    )


def normalize_dialects(records: DataFrame) -> DataFrame:
    """Read either JSON naming style into one schema.

    Each field takes the snake_case name's value when present and not null,
    else the camelCase one; amount parses from a number or numeric text,
    missing or null is 0.0 and anything else null.  Records that are not a
    JSON object give no row.
    """
    recs = distinct_records(records)
    obj = raw_object(F.col("value").cast("string"))
    staged = recs.select("topic", "partition", "offset", obj.alias("_obj")).filter(
        F.col("_obj").isNotNull()
    )
    o = F.col("_obj")
    cols = []
    for snake in TX_FIELDS:
        camel = SNAKE_TO_CAMEL[snake]
        raw = F.coalesce(o.getItem(snake), o.getItem(camel)) if camel != snake else o.getItem(snake)
        if snake == "amount":
            from cardpulse.functions.money import decimal_text_to_double

            raw = F.when(raw.isNull(), F.lit(0.0)).otherwise(decimal_text_to_double(raw))
        cols.append(raw.alias(snake))
    return staged.select("topic", "partition", "offset", *cols)


def decode_store(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Type snake_case records of the store topic, leniently.

    Unknown names are ignored.  reject_reason: malformed_json (null, invalid
    or not an object), missing_transaction_id, bad_amount (a value that is
    neither a number nor numeric text).  Missing fields are null, a missing
    or null amount 0.0.
    """
    recs = records.filter(F.col("topic") == STORE_TOPIC)
    recs = distinct_records(recs) if dedupe else recs
    obj = raw_object(F.col("value").cast("string"))
    staged = recs.select("topic", "partition", "offset", "timestamp", obj.alias("_obj"))
    o = F.col("_obj")
    _, bad_amount = amount_and_fault(o, "amount")
    reason = (
        F.when(o.isNull(), F.lit("malformed_json"))
        .when(o.getItem("transaction_id").isNull(), F.lit("missing_transaction_id"))
        .when(bad_amount, F.lit("bad_amount"))
        .otherwise(F.lit(None).cast("string"))
    )
    return staged.select(
        "topic", "partition", "offset", "timestamp", *_typed_fields(o, TX_FIELDS), reason.alias("reject_reason")
    )
