"""CSV files landed by the ingest, read as one row per line.

Lines are parsed with built-in regular expressions rather than a file
reader so that each line keeps its file and line number, a bad line is set
aside with a reason instead of failing the load, and the header's fixed
column order -- never an inferred schema -- decides the fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.money import decimal_text_to_double
from cardpulse.schemas import TX_FIELDS

# A double-quoted string with doubled quotes inside.  The quantifiers never
# give back what they took, so long fields need no stack.
_QUOTED = r'"(?:[^"]++|"")*+"'
# One CSV field after its comma: a quoted string and whatever follows it, or
# plain text.  Lines get a comma in front, so an empty first field counts.
_FIELD = rf",((?:{_QUOTED})?[^,]*+)"


def _unquote(tok: F.Column) -> F.Column:
    quoted = F.regexp_like(tok, F.lit(rf"^{_QUOTED}\z"))
    inner = F.regexp_replace(F.substring(tok, F.lit(2), F.length(tok) - 2), '""', '"')
    text = F.when(quoted, inner).otherwise(tok)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def parse_upload_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Parse data lines of landed CSV uploads.

    The first line of a file is the header and yields nothing; a trailing
    carriage return is dropped and lines then empty yield nothing.  One row
    per remaining line: upload_name, line_no, the twelve fields (empty as
    null), amount as double, and reject_reason (wrong_field_count,
    bad_amount or null).  Rejected rows have all twelve fields null.  Text
    after a closing quote is kept, quotes and all.  ``keep_line`` adds the
    original ``line``.
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    staged = lines.filter(F.col("line_no") != 1).select(
        "upload_name", "line_no", "line", text.alias("_text")
    ).filter(F.col("_text") != "")
    staged = staged.withColumn("_tok", F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(_FIELD), 1))
    fields = [_unquote(F.col("_tok").getItem(i)) for i in range(len(TX_FIELDS))]
    amount_text = fields[TX_FIELDS.index("amount")]
    amount = decimal_text_to_double(amount_text)
    reason = (
        F.when(F.size("_tok") != len(TX_FIELDS), F.lit("wrong_field_count"))
        .when(amount.isNull(), F.lit("bad_amount"))
        .otherwise(F.lit(None).cast("string"))
    )
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    out = []
    for name, f in zip(TX_FIELDS, fields):
        v = amount if name == "amount" else f
        out.append(F.when(ok, v).alias(name))
    return staged.select("upload_name", "line_no", *out, "reject_reason", *["line"] * keep_line)


def read_upload_files(spark, path: str) -> DataFrame:
    """CSV files of a landing folder as upload lines: upload_name (the file
    path), line_no (1-based) and line.

    Files are read as text split across tasks like any large file.  A line's
    number is its position within its split plus the lines of the file's
    earlier splits, so no file is gathered into one task.  A byte-order mark
    on the header line is kept (the header yields no row).
    """
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("upload_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("upload_name", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos")
    )
    earlier = Window.partitionBy("upload_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # One summary row per file split: the join on (file, split) is uniform,
    # and AQE broadcasts the summaries when they are small.
    lines = raw.join(blocks.select("upload_name", "block", "first_pos", "before"), ["upload_name", "block"])
    return lines.select(
        "upload_name",
        (F.col("before") + F.col("pos") - F.col("first_pos") + 1).cast("long").alias("line_no"),
        "line",
    )
