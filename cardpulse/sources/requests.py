"""Bodies received by the HTTP ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.json import amount_and_fault, raw_object
from cardpulse.functions.methods import ascii_lower
from cardpulse.schemas import TX_FIELDS


def decode_requests(requests: DataFrame, keep_body: bool = False) -> DataFrame:
    """Decode snake_case JSON request bodies into transactions.

    reject_reason, first that applies: unsupported_media_type (content type
    null or not application/json), malformed_json (empty, invalid or not an
    object), bad_amount.  Other names are ignored; amount from a number or
    numeric text, missing or null 0.0.  Rejected rows have the twelve fields
    null.  ``keep_body`` adds the original ``body``.
    """
    obj = raw_object(F.col("body"))
    _, bad_amount = amount_and_fault(obj, "amount")
    json_type = F.coalesce(ascii_lower(F.col("content_type")).startswith("application/json"), F.lit(False))
    reason = (
        F.when(~json_type, F.lit("unsupported_media_type"))
        .when(obj.isNull(), F.lit("malformed_json"))
        .when(bad_amount, F.lit("bad_amount"))
        .otherwise(F.lit(None).cast("string"))
    )
    staged = requests.select("request_id", "received_at", "body", obj.alias("_obj"), reason.alias("reject_reason"))
    o = F.col("_obj")
    amount, _ = amount_and_fault(o, "amount")
    ok = F.col("reject_reason").isNull()
    cols = [F.when(ok, amount if n == "amount" else o.getItem(n)).alias(n) for n in TX_FIELDS]
    return staged.select("request_id", "received_at", *cols, "reject_reason", *["body"] * keep_body)


def string_customer_id(body: F.Column) -> F.Column:
    """customer_id of a JSON object body when it is a non-null string."""
    v = F.try_parse_json(body)
    cid = F.try_variant_get(v, "$.customer_id", "variant")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    is_str = F.coalesce(F.schema_of_variant(cid) == "STRING", F.lit(False))
    return F.when(raw_object(body).isNotNull() & is_obj & is_str, F.try_variant_get(v, "$.customer_id", "string"))


def read_request_files(spark, path: str, content_type: str = "application/json") -> DataFrame:
    """JSON request bodies landed as files, one body per file (pretty
    printing allowed), in the layout of the request table: request_id,
    received_at (file modification time), content_type and body."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("request_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.lit(content_type).alias("content_type"),
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("file_path"),
    )
