"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.session import ensure_session_conf


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (one parquet dataset) from ``folder``."""
    ensure_session_conf(spark)
    return spark.read.parquet(table_path(folder, name))


def read_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded payments with their envelope: seq, record_ts, key and the
    twelve transaction fields."""
    return read_table(spark, folder, "payments")
