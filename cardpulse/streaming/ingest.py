"""Continuous ingest of uploaded files and requests.

Newly landed lines and request bodies are checked, set aside or published as keyed
messages.  Folders are read as streams, so files once read are not read again, and a
:class:`~cardpulse.sources.ledger.Ledger` remembers every line and request: one that
lands again in another file is not published again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardpulse.operators.ingest import check_requests, check_uploads, fan_out
from cardpulse.schemas import TX_FIELDS
from cardpulse.sources.ledger import Ledger
from cardpulse.sources.sinks import keyed_in_order, transaction_json, write_once
from cardpulse.streaming.jobs import Publish, batch_folder, start

MESSAGE_COLS = ["source", "origin", "position", "key", *TX_FIELDS]


def _start(
    landed: DataFrame, identity: list[str], check: Callable[[DataFrame], DataFrame], text: str,
    to_messages: Callable[[DataFrame], DataFrame], camel: bool, out: str, checkpoint: str, publish: Publish | None, trigger: dict,
) -> StreamingQuery:

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark, tag = batch.sparkSession, batch_folder(batch_id)
        ledger = Ledger(spark, f"{out}/handled", identity[:-1], identity[-1])
        if ledger.has_batch(batch_id):
            return
        new = ledger.new(batch).persist()
        try:
            checked = check(new)
            bad = checked.filter("reject_reason IS NOT NULL")
            write_once(bad.select(*[c for c in identity if c in bad.columns], text, "reject_reason"), f"{out}/quarantine/{tag}")
            messages = to_messages(checked.filter("reject_reason IS NULL")).select(*MESSAGE_COLS)
            write_once(keyed_in_order(messages, ["origin", "position"]), f"{out}/published/{tag}")
            messages = spark.read.parquet(f"{out}/published/{tag}").select("key", transaction_json(camel).alias("value"))
            write_once(messages, f"{out}/messages/{tag}", format="json")
            if publish:
                publish(messages)
            ledger.commit(new, batch_id)
        finally:
            new.unpersist()

    return start(landed, ingest, checkpoint, **trigger)


def start_upload_ingest(
    lines: DataFrame, out: str, checkpoint: str, publish: Publish | None = None, **trigger
) -> StreamingQuery:
    """Publish the transactions of landed CSV lines as camelCase JSON by customer.

    Under ``out``: ``messages`` holds them, ``published`` their fields and origin,
    and ``quarantine`` the rejected lines with their reason.  ``publish`` gets the
    messages of each batch, again if a stop came before the batch was done.
    """
    origin = {"source": F.lit("upload"), "origin": F.col("upload_name"), "position": F.col("line_no")}
    return _start(
        lines, ["upload_name", "line_no"], check_uploads, "line", lambda good: good.withColumns(origin), True,
        out, checkpoint, publish, trigger,
    )


def start_request_ingest(
    requests: DataFrame, out: str, checkpoint: str, publish: Publish | None = None, copies: int = 10, **trigger
) -> StreamingQuery:
    """Publish each accepted request as snake_case JSON under ``copies`` keys.

    Outputs as in :func:`start_upload_ingest`.
    """
    origin = {
        "source": F.lit("request"), "origin": F.col("request_id").cast("string"), "position": F.col("copy").cast("long"),
    }
    return _start(
        requests, ["request_id"], check_requests, "body", lambda good: fan_out(good, copies).withColumns(origin), False,
        out, checkpoint, publish, trigger,
    )


def published(spark: SparkSession, *outs: str) -> DataFrame:
    """Every message that ingests writing to ``outs`` have published."""
    return spark.read.parquet(*[f"{out}/published/batch=*" for out in outs]).select(*MESSAGE_COLS)
