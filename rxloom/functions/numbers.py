"""Numeric parsing of text feeds and exact weeks-of-supply arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A signed decimal number or exponent literal, e.g. '400123', '3E7', '-1.5'.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Weeks of supply per month: on hand / sold is scaled by this factor.
WEEKS_PER_MONTH = "4.40"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_text(col: Column | str) -> Column:
    """Trimmed text read as a whole number; NULL when absent or not an integer."""
    return F.trim(_c(col)).try_cast(T.LongType())


def decimal_text(col: Column | str, precision: int = 38, scale: int = 8) -> Column:
    """Trimmed text read as a decimal; NULL when it is not a number."""
    return F.trim(_c(col)).try_cast(T.DecimalType(precision, scale))


def is_numeric_text(col: Column | str) -> Column:
    """True when the trimmed text reads as a number; NULL stays NULL."""
    return F.trim(_c(col)).rlike(NUMERIC_TEXT)


def weeks_of_supply(on_hand: Column | str, sold: Column | str,
                    factor: str = WEEKS_PER_MONTH) -> Column:
    """on_hand / sold truncated to 6 decimals, times ``factor``, rounded half up to 6 decimals.

    Integer-exact for whole-number inputs: the quotient is scaled to millionths
    with integral division (truncating toward zero), multiplied by the factor in
    hundredths, and rounded once.  NULL when sold is 0 or NULL.  The result is
    ``decimal(38,6)``.
    """
    oh = _c(on_hand).cast(T.LongType())
    sd = _c(sold).cast(T.LongType())
    millionths = F.call_function("div", oh * 1000000, F.when(sd != 0, sd))
    hundredths = int(round(float(factor) * 100))
    scaled = (millionths * hundredths).cast(T.DecimalType(38, 0))      # value x 1e8
    return F.round(scaled / F.lit(100000000).cast(T.DecimalType(9, 0)), 6).cast(T.DecimalType(38, 6))
