"""The profile topic read by the scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.json import raw_object
from cardpulse.schemas import COUNT_COLS, PROFILE_MESSAGE_NAMES

_LOCAL_DT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?\z"


def _date(text: F.Column) -> F.Column:
    return F.when(F.regexp_like(text, F.lit(r"^\d{4}-\d{2}-\d{2}\z")), F.try_to_date(text, "yyyy-MM-dd"))


def _count(text: F.Column) -> F.Column:
    return F.coalesce(text.try_cast("long"), F.lit(0).cast("long"))


def decode_profiles(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed profiles, each offset once; non-object values give no row.

    Unknown names, nested or not, and ``complete`` are ignored; missing or
    null counts are 0 and a missing total 0.0, so older messages without
    clientId and total still decode.  A clientId that is not a string is null.
    """
    recs = records.dropDuplicates(["topic", "partition", "offset"]) if dedupe else records
    obj = raw_object(F.col("value").cast("string"))
    is_text = F.schema_of_variant(F.try_variant_get(
        F.try_parse_json(F.col("value").cast("string")), f"$.{PROFILE_MESSAGE_NAMES['customer_id']}", "variant"
    )) == "STRING"
    staged = recs.select(
        "offset", "timestamp", F.col("key").cast("string").alias("key"), obj.alias("_o"), is_text.alias("_id_is_text")
    )
    staged = staged.filter(F.col("_o").isNotNull())
    o = F.col("_o")
    n = PROFILE_MESSAGE_NAMES
    credit_time = o.getItem(n["last_time_using_credit"])
    return staged.select(
        "offset",
        "timestamp",
        "key",
        F.when(F.col("_id_is_text"), o.getItem(n["customer_id"])).alias("customer_id"),
        *[_count(o.getItem(n[c])).alias(c) for c in COUNT_COLS],
        _date(o.getItem(n["last_debit_date"])).alias("last_debit_date"),
        _date(o.getItem(n["last_credit_date"])).alias("last_credit_date"),
        F.when(F.regexp_like(credit_time, F.lit(_LOCAL_DT)), credit_time.try_cast("timestamp_ntz")).alias(
            "last_time_using_credit"
        ),
        _count(o.getItem(n["trx_count_since_last_credit"])).alias("trx_count_since_last_credit"),
        F.coalesce(o.getItem(n["total_amount"]).try_cast("double"), F.lit(0.0)).alias("total_amount"),
    )
