"""Writers: keyed JSON messages, audit logs and versioned tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.dates import format_local_date_time
from cardpulse.schemas import COUNT_COLS, PROFILE_MESSAGE_NAMES, SNAKE_TO_CAMEL, TX_FIELDS

# JSON text options: nulls are written, timestamps keep microseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def transaction_json(camel: bool = True) -> F.Column:
    """The twelve fields as one JSON object, nulls included."""
    names = [SNAKE_TO_CAMEL[f] if camel else f for f in TX_FIELDS]
    return F.to_json(
        F.struct(*[F.col(f).alias(n) for f, n in zip(TX_FIELDS, names)]),
        {"ignoreNullFields": "false"},
    )


def profile_json() -> F.Column:
    """A profile as the profile topic's JSON message, nulls included."""
    n = PROFILE_MESSAGE_NAMES
    complete = F.lit(True)
    for c in COUNT_COLS:
        complete = complete & (F.col(c) > 0)
    fields = [
        F.col("customer_id").alias(n["customer_id"]),
        *[F.col(c).alias(n[c]) for c in COUNT_COLS],
        F.date_format("last_debit_date", "yyyy-MM-dd").alias("last_debit_date"),
        F.date_format("last_credit_date", "yyyy-MM-dd").alias("last_credit_date"),
        F.lit(None).cast("string").alias("last_time_using_type"),
        format_local_date_time("last_time_using_credit").alias("last_time_using_credit"),
        F.col("trx_count_since_last_credit"),
        F.col("total_amount").alias(n["total_amount"]),
        complete.alias("complete"),
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def publish_profiles(profiles: DataFrame) -> DataFrame:
    """key (the customer id) and value (the JSON message) per profile."""
    return profiles.select(F.col("customer_id").alias("key"), profile_json().alias("value"))


def publish_transactions(acc: DataFrame) -> DataFrame:
    """seq, key and the camelCase JSON value of each accepted payment."""
    return acc.select("seq", "key", transaction_json(camel=True).alias("value"))


def keyed_in_order(messages: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """All messages of a key in one partition, in ``order`` within it --
    the layout a keyed topic or folder sink needs."""
    parted = messages.repartition(partitions, "key") if partitions else messages.repartition("key")
    return parted.sortWithinPartitions("key", *order)


def write_keyed(messages: DataFrame, path: str, order: list[str], partitions: int | None = None) -> None:
    """Write keyed messages as JSON lines, each key in one file in order."""
    keyed_in_order(messages, order, partitions).write.mode("errorifexists").options(**JSON_OPTIONS).json(path)


def kafka_sink(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish key/value messages to a Kafka topic (needs the connector)."""
    (
        messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def audit_tap(df: DataFrame, folder: str) -> DataFrame:
    """Write every row as one JSON line (nulls written) and pass the rows on
    unchanged.  Reading the folder back with the same schema gives the
    input rows exactly."""
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(folder)
    return df


def read_audit(spark: SparkSession, folder: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(folder)


def write_table(
    df: DataFrame, path: str, key: list[str] | None = None, clustered: bool = False
) -> str:
    """Write ``df`` as parquet, each ``key`` in one file and sorted by it.

    ``clustered`` says that ``df`` already comes hash-partitioned by ``key``
    (the output of an aggregate on it), so only a sort is needed.
    """
    if key:
        out = (df if clustered else df.repartition(*key)).sortWithinPartitions(*key)
    else:
        out = df
    out.write.mode("errorifexists").parquet(path)
    return path


def is_written(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_once(df: DataFrame, path: str, format: str = "parquet") -> bool:
    """Write ``df`` at ``path`` unless a completed write is
    already there (a micro-batch replayed after a restart produces the same
    rows).  Returns whether it wrote.

    Each attempt has a folder of its own, hidden from readers by its leading
    underscore, and is moved into place once complete; what a stopped attempt
    left behind is never read or added to.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    if is_written(spark, path):
        return False
    parent, _, name = path.rpartition("/")
    attempt = f"{parent}/_attempt-{name.replace('=', '-')}-{uuid.uuid4().hex}"
    df.write.format(format).options(**(JSON_OPTIONS if format == "json" else {})).save(attempt)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    source, target = jvm_path(attempt), jvm_path(path)
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
        raise RuntimeError(f"could not move {attempt} to {path}")
    return True
