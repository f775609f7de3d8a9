"""Column expressions for numbers written as text.

Feed files carry numbers as text and some of it is junk (``NaN``, ``n/a``,
``inf``, ``9,99``). A field is a number only when it is a plain decimal
numeral: optional surrounding spaces, an optional sign, digits with at most
one decimal point and an optional exponent. Spark's own casts are more
lenient (they accept ``NaN``, ``Infinity`` and ``1d``), so validity is decided
by the pattern and the cast only runs on text that passed it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral with optional surrounding spaces, sign, one point and exponent.
# Only the very end of the text ends it, so a trailing carriage return is not skipped.
DECIMAL_NUMERAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Exact type used to add money and quantities: sums do not depend on the
# order in which rows meet, so every partitioning gives the same totals.
EXACT_DECIMAL = "decimal(38,18)"


def is_decimal_numeral(text: Column) -> Column:
    """True when the text is a plain decimal numeral, false otherwise (null stays null)."""
    return text.rlike(DECIMAL_NUMERAL)


def numeral_to_double(text: Column) -> Column:
    """The numeral's value as a double, or null when the text is not a numeral."""
    return F.when(is_decimal_numeral(text), F.trim(text).try_cast("double"))


def exact(value: Column) -> Column:
    """A number (double or numeral text) as an exact decimal, or null if it is too large for one.

    A double goes through the shortest text that reads back as the same
    double, so a value parsed from ``8.12`` becomes exactly 8.12.
    """
    return value.try_cast(EXACT_DECIMAL)


def exact_total(value: Column, decimal: Column | None = None) -> Column:
    """Exact decimal sum, or null if a value or the sum is too large for a decimal.

    `decimal` holds the exact values where they are at hand, else they are taken from `value`.
    """
    decimal = exact(value) if decimal is None else decimal
    return F.when(F.count(value) == F.count(decimal), F.try_sum(decimal))


def exact_sum(value: Column, decimal: Column | None = None) -> Column:
    """Sum as a double: computed exactly where decimals hold it, in floating point beyond them."""
    return F.coalesce(exact_total(value, decimal).cast("double"), F.sum(value))
