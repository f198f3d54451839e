"""Exact money arithmetic and tolerant number parsing.

Amounts are doubles whose shortest decimal text is what the payer sent.  Sums
add that text's value in two columns: ``amt``, a decimal with ten places that is
exact for amounts below 10^17 and totals below 10^27, and ``beyond``, a double
for what no decimal column holds (greater amounts, NaN and infinities), so that
such a value shows in the total instead of stopping the job or counting as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.schemas import MONEY

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent, no thousands separator.
DECIMAL_TEXT_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"

_LIMIT = 1e17


def _column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str = "amount") -> Column:
    """Amount as an exact decimal; null, and what :func:`beyond_money` takes,
    counts as zero."""
    c = _column(col)
    return F.coalesce(F.when(F.abs(c) < _LIMIT, c).cast(MONEY), F.lit(0).cast(MONEY))


def beyond_money(col: Column | str = "amount") -> Column:
    """Amounts of 10^17 and more, NaN and infinities as double, else zero."""
    c = _column(col)
    return F.when(F.abs(c) >= _LIMIT, c).otherwise(F.lit(0.0))


def total_as_double(exact: Column | str, beyond: Column | str) -> Column:
    """The sum of both parts of a total, as double."""
    return _column(exact).cast("double") + _column(beyond)


def money_total(col: Column | str = "amount") -> Column:
    """Exact sum of amounts returned as double (aggregate expression)."""
    return total_as_double(F.sum(money(col)), F.sum(beyond_money(col)))


def decimal_text_to_double(text: Column) -> Column:
    """Parse a plain decimal number held in text; null when it is not one."""
    return F.when(
        F.regexp_like(text, F.lit(DECIMAL_TEXT_PATTERN)), text.try_cast("double")
    )
