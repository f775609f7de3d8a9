"""Expressions that render report figures as fixed-layout text.

Figures are rounded half-to-even to two places from their exact decimal
value and written in plain notation with the fewest decimals that show the
value, at least one (``3.0``, ``15.25``, ``-1.0``). Keys are left-aligned and
padded, never truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_WIDTH = 5
MEASURE_WIDTH = 9


def plain_decimal_text(value: Column) -> Column:
    """Decimal value as text without exponent or trailing zeros, keeping one decimal."""
    text = value.cast("string")
    text = F.when(F.instr(text, ".") > 0, F.regexp_replace(text, r"0+$", "")).otherwise(
        F.concat(text, F.lit("."))
    )
    return F.regexp_replace(text, r"\.$", ".0")


def figure_text(exact_value: Column, value: Column) -> Column:
    """Text of an exact value, or of the double that stands in for one too large for a decimal."""
    return F.coalesce(plain_decimal_text(exact_value), F.format_string("%.1f", value))


def round_half_even(value: Column, scale: int = 2) -> Column:
    """Half-to-even rounding of an exact decimal value."""
    return F.bround(value, scale)


def round_measures(df, cols: list[str], scale: int = 2):
    """Half-to-even rounding of the given columns for display; stored results stay unrounded."""
    return df.withColumns({c: F.bround(F.col(c), scale) for c in cols})


def quotient_half_even(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half-to-even to two places, computed exactly.

    The numerator is an exact decimal and the denominator a positive count.
    Long division by remainders: the whole part first, then the hundredths of
    what is left. No step cuts digits, as a decimal division would.
    """
    count = denominator.cast("decimal(19,0)")
    size = F.abs(numerator)
    whole = F.floor(size)
    whole_rest = whole % count
    rest = (whole_rest + size % F.lit(1)).cast("decimal(32,18)") * F.lit(100)
    hundredths_rest = rest % count
    hundredths = ((rest - hundredths_rest) / count).cast("decimal(5,0)")
    twice = hundredths_rest * F.lit(2)
    up = (twice > count) | ((twice == count) & (hundredths % 2 == 1))
    hundredths = (hundredths + F.when(up, 1).otherwise(0)) / F.lit(100)
    quotient = ((whole - whole_rest) / count).cast("decimal(21,0)") + hundredths.cast("decimal(5,2)")
    return F.when(numerator < 0, -quotient).otherwise(quotient)


def padded(text: Column, width: int) -> Column:
    """Text left-aligned to at least `width` characters; longer text stays whole."""
    return F.when(F.char_length(text) < width, F.rpad(text, width, " ")).otherwise(text)


def report_line(key: Column, *measures: Column) -> Column:
    """'key | m1 | m2' with the key padded to 5 and each measure to 9 characters."""
    return F.concat_ws(" | ", padded(key, KEY_WIDTH), *[padded(m, MEASURE_WIDTH) for m in measures])
