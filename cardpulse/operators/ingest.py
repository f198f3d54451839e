"""Ingest-side transformations: checks of uploaded lines and requests, and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.validate import reject_reason
from cardpulse.sources.requests import decode_requests
from cardpulse.sources.uploads import parse_upload_lines


def fan_out(df: DataFrame, copies: int = 10, id_col: str = "customer_id") -> DataFrame:
    """Replicate each row under ``copies`` record keys: ``id_col`` followed
    by the decimal digit(s) of copy 0 .. copies-1; the payload is unchanged.

    A narrow ``explode``: no shuffle, each copy stays in its input task.
    """
    if copies < 1:
        raise ValueError("copies must be positive")
    fanned = df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return fanned.withColumn("key", F.concat(F.col(id_col), F.col("copy").cast("string")))


def _checked(decoded: DataFrame) -> DataFrame:
    keyed = decoded.withColumn("key", F.col("customer_id"))
    return keyed.withColumn("reject_reason", F.coalesce("reject_reason", reject_reason()))


def check_uploads(lines: DataFrame) -> DataFrame:
    """Parsed upload lines with their text, key and why they are rejected, if so."""
    return _checked(parse_upload_lines(lines, keep_line=True))


def check_requests(requests: DataFrame) -> DataFrame:
    """Decoded requests with their body, key and why they are rejected, if so."""
    return _checked(decode_requests(requests, keep_body=True))
