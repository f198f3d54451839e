"""JSON helpers shared by the decoders.

A value is parsed once as ``map<string,string>``: null for anything that is
not a JSON object (null, truncated, an array, a bare scalar), otherwise each
top-level field's text -- strings unquoted, numbers, booleans and nested
values as their JSON text, JSON null as null.  Fields are typed from there,
so a fault in one field can be told apart from an unreadable record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.functions.money import decimal_text_to_double

RAW_MAP = "map<string,string>"


def raw_object(text: Column) -> Column:
    """Fields of a JSON object as ``map<string,string>``; null when the text is
    null, not valid JSON or not an object.

    The parser stops after the first value, so the text is read as the first of
    two elements of an array.  The second is an object named by the text's hash,
    which the text itself cannot hold: unless it comes right after the first,
    something stood before or after the object.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    seal = F.sha2(text, 256)
    framed = F.concat(F.lit("["), text, F.lit(',{"'), seal, F.lit('":null}]'))
    read = F.from_json(framed, f"array<{RAW_MAP}>", strict)
    sealed = F.map_contains_key(F.get(read, F.lit(1)), seal)
    return F.when((F.size(read) == 2) & sealed, F.get(read, F.lit(0)))


def amount_and_fault(obj: Column, name: str = "amount") -> tuple[Column, Column]:
    """(amount as double, is_bad) for field ``name`` of a parsed object.

    A number, or a string holding a plain decimal number, parses; a missing
    or null field is 0.0; any other value (text, boolean, nested) is bad.
    """
    raw = obj.getItem(name)
    parsed = decimal_text_to_double(raw)
    value = F.when(raw.isNull(), F.lit(0.0)).otherwise(parsed)
    bad = raw.isNotNull() & parsed.isNull()
    return value, bad


def unknown_names(obj: Column, known: list[str]) -> Column:
    """Array of the object's field names outside ``known`` (case-sensitive)."""
    return F.array_except(F.map_keys(obj), F.array(*[F.lit(k) for k in known]))
