"""Column expressions shared by the operators."""

from quarry.functions.formatting import plain_decimal_text, quotient_half_even, report_line
from quarry.functions.hashing import md5_below, seeded_md5, seeded_order_key
from quarry.functions.numbers import exact, exact_sum, exact_total, is_decimal_numeral, numeral_to_double

__all__ = [
    "exact",
    "exact_sum",
    "exact_total",
    "is_decimal_numeral",
    "md5_below",
    "numeral_to_double",
    "plain_decimal_text",
    "quotient_half_even",
    "report_line",
    "seeded_md5",
    "seeded_order_key",
]
