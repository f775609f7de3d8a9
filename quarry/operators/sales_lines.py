"""Parsing and validation of raw sales feed lines.

A feed line is comma-separated text with ten fields::

    product_id, store_id, date, sales, revenue, stock, price,
    promo_type_1, promo_code, promo_type_2

Quotes carry no meaning, so a line is split at every comma. Text fields are
kept verbatim (case, spaces and the empty string are values). The four
numbers must be plain decimal numerals. A line is *valid* when it parses and
has ``sales > 0`` and ``price > 0``; revenue and stock are not checked.
Every non-header line is either valid or rejected with exactly one reason.

All of this is column expressions over the line column: narrow,
code-generated projections with no shuffle. The header filter is pushed
into the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import exact, is_decimal_numeral

# The header line that opens feed files, compared byte for byte.
SALES_HEADER = "product_id,store_id,date,sales,revenue,stock,price,promo_type_1,promo_code,promo_type_2"

# Field positions (1-based) of the kept text fields and the four numbers.
TEXT_FIELDS = {"product_id": 1, "store_id": 2, "date": 3, "promo_type_1": 8, "promo_type_2": 10}
NUMBER_FIELDS = {"sales": 4, "revenue": 5, "stock": 6, "price": 7}
MIN_FIELDS = 10

# Output column order of a parsed line.
PARSED_COLUMNS = [
    "product_id",
    "store_id",
    "date",
    "sales",
    "revenue",
    "stock",
    "price",
    "promo_type_1",
    "promo_type_2",
]

# Reasons for rejecting a non-header line, in order of precedence.
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_NUMBER = "bad_number"
REASON_NOT_POSITIVE = "not_positive"


def is_header(line: Column, header: str = SALES_HEADER) -> Column:
    """True for a line that is exactly the feed header."""
    return line == F.lit(header)


def drop_header(lines: DataFrame, header: str | None = SALES_HEADER, line_col: str = "line") -> DataFrame:
    """Remove every line equal to the header, wherever it occurs in a file.

    With ``header=None`` the header is taken to be the first line of the
    input (one small job that stops after a row); with several files, pass
    the header explicitly, since which line comes first is not defined.
    """
    if header is None:
        first = lines.select(line_col).first()
        if first is None:
            return lines
        header = first[0]
    return lines.filter(~is_header(F.col(line_col), header))


def parse_delimited(
    lines: DataFrame,
    text_fields: dict[str, int],
    number_fields: dict[str, int],
    positive: tuple[str, ...] = (),
    min_fields: int | None = None,
    sep: str = ",",
    line_col: str = "line",
    decimals: bool = False,
) -> DataFrame:
    """Split delimited lines into typed fields with a parse verdict and a rejection reason.

    Fields are taken by 1-based position: ``text_fields`` verbatim,
    ``number_fields`` as doubles when they are plain decimal numerals. A
    line parses when it has at least ``min_fields`` fields (default: the
    highest position used) and every number field is a numeral. Adds the
    field columns in position order (null unless the line parses), ``parsed``
    and ``reason``: null for a valid line, else the first of
    'too_few_fields', 'bad_number' or 'not_positive' (a field of
    ``positive`` is not above zero). With ``decimals``, every number field also
    has its exact value in a column ``<name>_exact``, null beyond 20 digits.

    The work is staged in projections (split once, pick fields, validate each
    number once) so that no expression is evaluated more than once per line.
    """
    positions = {**text_fields, **number_fields}
    min_fields = min_fields if min_fields is not None else max(positions.values())
    split = lines.withColumn("_parts", F.split(F.col(line_col), re.escape(sep), -1))
    picked = split.withColumns(
        {
            "_n_fields": F.size("_parts"),
            **{f"_t_{name}": F.get(F.col("_parts"), pos - 1) for name, pos in text_fields.items()},
            **{f"_s_{name}": F.get(F.col("_parts"), pos - 1) for name, pos in number_fields.items()},
        }
    ).drop("_parts")
    valued = picked.withColumns(
        {
            f"_v_{name}": F.when(is_decimal_numeral(F.col(f"_s_{name}")), F.trim(F.col(f"_s_{name}")).try_cast("double"))
            for name in number_fields
        }
    )

    enough = F.col("_n_fields") >= min_fields
    numerals_ok = F.lit(True)
    for name in number_fields:
        numerals_ok = numerals_ok & F.col(f"_v_{name}").isNotNull()
    judged = valued.withColumn("_parsed", enough & numerals_ok)
    parsed = F.col("_parsed")
    is_positive = F.lit(True)
    for name in positive:
        is_positive = is_positive & (F.col(f"_v_{name}") > 0)
    reason = (
        F.when(~enough, F.lit(REASON_TOO_FEW_FIELDS))
        .when(~parsed, F.lit(REASON_BAD_NUMBER))
        .when(~is_positive, F.lit(REASON_NOT_POSITIVE))
    )
    fields = {name: F.when(parsed, F.col(f"_t_{name}")) for name in text_fields}
    fields.update({name: F.when(parsed, F.col(f"_v_{name}")) for name in number_fields})
    ordered = sorted(positions, key=positions.get)
    if decimals:
        fields.update({f"{name}_exact": F.when(parsed, exact(F.trim(f"_s_{name}"))) for name in number_fields})
        ordered += [f"{name}_exact" for name in number_fields]
    record = F.struct(*[fields[c].alias(c) for c in ordered], parsed.alias("parsed"), reason.alias("reason"))
    helpers = ["_n_fields", "_parsed", *[f"_t_{n}" for n in text_fields], *[f"_{kind}_{n}" for kind in "sv" for n in number_fields]]
    # The record leaves through a generator: a later filter on its fields
    # cannot be pushed below it, so the parse runs once per line instead of
    # being inlined into the filter condition.
    keep = [c for c in judged.columns if c not in helpers]
    return judged.select(*keep, F.inline(F.array(record)))


def with_line_fields(lines: DataFrame, line_col: str = "line", decimals: bool = False) -> DataFrame:
    """Sales feed lines with their typed fields, ``parsed`` and ``reason`` (see `parse_delimited`).

    Valid sales rows parse and have positive sales and price; revenue and
    stock are not checked.
    """
    return parse_delimited(
        lines, TEXT_FIELDS, NUMBER_FIELDS, positive=("sales", "price"), min_fields=MIN_FIELDS, line_col=line_col,
        decimals=decimals,
    )


def parse_sales_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed fields of every non-header line with a ``parsed`` flag.

    Lines that cannot be parsed keep their identity columns and have null
    fields. ``keep`` names the identity columns carried through.
    """
    keep = keep if keep is not None else ["feed_file", "line_no"]
    return with_line_fields(drop_header(lines)).select(*keep, *PARSED_COLUMNS, "parsed")


def valid_sales_rows(lines: DataFrame, keep: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Parsed lines with positive sales and price; no de-duplication.

    In strict mode a line that cannot be parsed fails the job instead of
    being dropped (lines that parse but are not positive are still dropped).
    """
    keep = keep if keep is not None else ["feed_file", "line_no"]
    classified = with_line_fields(drop_header(lines))
    if strict:
        failure = F.raise_error(F.concat(F.lit("unparseable feed line: "), F.col("line")))
        classified = classified.filter(F.when(F.col("parsed"), F.lit(True)).otherwise(failure.cast("boolean")))
    return classified.filter(F.col("reason").isNull() & F.col("parsed")).select(*keep, *PARSED_COLUMNS)


def exact_sales_rows(lines: DataFrame) -> DataFrame:
    """Valid sales rows with the exact decimals of their numbers in ``<name>_exact`` columns."""
    classified = with_line_fields(drop_header(lines), decimals=True)
    return classified.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS, *[f"{name}_exact" for name in NUMBER_FIELDS])


def quarantined_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Non-header lines that are not valid, with the raw text and the reason."""
    keep = keep if keep is not None else ["feed_file", "line_no", "line"]
    classified = with_line_fields(drop_header(lines))
    return classified.filter(F.col("reason").isNotNull()).select(*keep, "reason")
