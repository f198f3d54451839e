"""Payment method classification.

A method is a credit card when its text equals ``credit card`` ignoring ASCII
letter case only; surrounding or doubled spaces make it another method.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(col: Column | str) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _UPPER, _LOWER)


def is_credit(method: Column | str = "payment_method") -> Column:
    """True for a credit card payment, false otherwise (null method included)."""
    return F.coalesce(ascii_lower(method) == F.lit("credit card"), F.lit(False))


def is_debit(method: Column | str = "payment_method") -> Column:
    """True for a debit card payment, false otherwise (null method included)."""
    return F.coalesce(ascii_lower(method) == F.lit("debit card"), F.lit(False))


def method_class(method: Column | str = "payment_method") -> Column:
    """'credit', 'debit' or 'other'."""
    return (
        F.when(is_credit(method), F.lit("credit"))
        .when(is_debit(method), F.lit("debit"))
        .otherwise(F.lit("other"))
    )
