"""Strict text-to-number rules.

Spark's own casts trim whitespace and its CSV reader accepts non-ASCII digits,
so these rules check the text with a pattern before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z, as $ also matches before a final line break.
# An optional sign followed by ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optional sign, digits with an optional fraction (or a bare fraction), and
# an optional exponent; no spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# ASCII digits only, no sign.
DIGITS_PATTERN = r"^[0-9]+\z"


def strict_int(c: Column) -> Column:
    """32-bit integer of ``c`` if it is an optional sign and ASCII digits in range, else null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def is_bigint_text(c: Column) -> Column:
    """True if ``c`` reads as a 64-bit integer under the strict rule."""
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def is_decimal_text(c: Column) -> Column:
    """True if ``c`` is a plain decimal number (sign, digits, fraction, exponent)."""
    return c.rlike(DECIMAL_PATTERN)


def is_boolean_text(c: Column) -> Column:
    """True if ``c`` is true or false in any case."""
    return F.lower(c).isin("true", "false")


def digits_in_range(c: Column, low: int, high: int) -> Column:
    """True if ``c`` is ASCII digits whose value lies in ``[low, high]``."""
    v = c.try_cast("bigint")
    return F.coalesce(c.rlike(DIGITS_PATTERN) & v.isNotNull() & v.between(low, high), F.lit(False))
