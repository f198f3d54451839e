"""Parsing of the payer's ``transaction_date`` text and of window buckets.

The text is ISO-8601 in most rows.  Two readings are used:

* the calendar date in its first ten characters (last debit and credit use);
* its local date-time, any UTC offset or zone dropped rather than applied
  (time of the last credit card use), or the instant it names (record time
  of backfilled files).

Window buckets are computed on epoch microseconds, so they do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the ISO forms the profiler accepts: a local date-time with
# optional seconds and a 1-9 digit fraction, then optionally Z or +-HH:MM,
# then optionally a [zone id] after that offset.
DATE10_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
LOCAL_DATE_TIME_PATTERN = (
    r"\d{4}-\d{2}-\d{2}T(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?"
)
OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
ZONE_PATTERN = r"\[[A-Za-z][A-Za-z0-9~/._+-]*\]"
ISO_DATE_TIME_PATTERN = (
    rf"^{LOCAL_DATE_TIME_PATTERN}(?:{OFFSET_PATTERN}(?:{ZONE_PATTERN})?)?\z"
)
# Capture groups: local part truncated to microseconds, and the offset.
_LOCAL_PART = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)"
_PARTS = (
    r"^(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
    r"(Z|[+-]\d{2}:\d{2})?"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date10(col: Column | str = "transaction_date") -> Column:
    """The real calendar date in the first ten characters, else null."""
    head = F.substring(_c(col), 1, 10)
    return F.when(
        F.regexp_like(head, F.lit(DATE10_PATTERN)),
        F.try_to_date(head, "yyyy-MM-dd"),
    )


def is_iso_date_time(col: Column | str = "transaction_date") -> Column:
    """True when the text is an in-range ISO date-time (see module doc).

    The calendar date itself is checked by :func:`date10`.
    """
    c = _c(col)
    return F.coalesce(
        F.regexp_like(c, F.lit(ISO_DATE_TIME_PATTERN)) & date10(c).isNotNull(),
        F.lit(False),
    )


def local_date_time(col: Column | str = "transaction_date") -> Column:
    """The wall-clock date-time as ``timestamp_ntz``; offset and zone dropped.

    Fractions beyond microseconds are truncated.  Null unless the text is an
    ISO date-time.
    """
    c = _c(col)
    local = F.regexp_extract(c, _LOCAL_PART, 1)
    return F.when(is_iso_date_time(c), local.try_cast("timestamp_ntz"))


def instant(col: Column | str = "transaction_date") -> Column:
    """The instant the text names, as ``timestamp``.

    An offset is applied, text without one is UTC, a zone suffix after the
    offset is ignored, and text that is not an ISO date-time but starts with
    a real date is midnight UTC of that date.  Null when there is no date.
    """
    c = _c(col)
    day = date10(c)
    hh = F.regexp_extract(c, _PARTS, 2)
    mi = F.regexp_extract(c, _PARTS, 3)
    ss = F.regexp_extract(c, _PARTS, 4)
    frac = F.rpad(F.substring(F.regexp_extract(c, _PARTS, 5), 1, 6), 6, "0")
    off = F.regexp_extract(c, _PARTS, 6)
    off_sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_seconds = F.when(
        (off == "") | (off == "Z"), F.lit(0)
    ).otherwise(
        off_sign
        * (
            F.substring(off, 2, 2).cast("int") * 3600
            + F.substring(off, 5, 2).cast("int") * 60
        )
    )
    local_seconds = (
        F.unix_date(day).cast("long") * 86400
        + F.when(hh == "", 0).otherwise(hh.cast("long")) * 3600
        + F.when(mi == "", 0).otherwise(mi.cast("long")) * 60
        + F.when(ss == "", 0).otherwise(ss.cast("long"))
    )
    micros_in_iso = (local_seconds - off_seconds) * 1_000_000 + frac.cast("long")
    midnight = F.unix_date(day).cast("long") * 86_400_000_000
    return F.timestamp_micros(
        F.when(is_iso_date_time(c), micros_in_iso).otherwise(midnight)
    )


def bucket(ts: Column | str, size_seconds: int) -> Column:
    """Index of the epoch-aligned tumbling window of ``size_seconds``."""
    return floor_div(F.unix_micros(_c(ts)), size_seconds * 1_000_000)


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a long column by a positive constant."""
    d = F.lit(divisor).cast("long")
    return ((value - F.pmod(value, d)) / d).cast("long")


def format_local_date_time(col: Column | str) -> Column:
    """Render a ``timestamp_ntz`` like ``java.time.LocalDateTime.toString``.

    ``yyyy-MM-ddTHH:mm``, then ``:ss`` unless seconds and fraction are both
    zero, then a non-zero fraction in the shortest of 3 or 6 digits.
    """
    c = _c(col)
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm")
    sec = F.second(c)
    frac6 = F.date_format(c, "SSSSSS")
    frac_int = frac6.cast("int")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when((sec == 0) & (frac_int == 0), base)
        .when(frac_int == 0, F.concat(base, F.date_format(c, ":ss")))
        .when(frac_int % 1000 == 0, F.concat(base, F.date_format(c, ":ss.SSS")))
        .otherwise(F.concat(base, F.date_format(c, ":ss.SSSSSS")))
    )
