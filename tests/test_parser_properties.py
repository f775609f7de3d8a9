"""Feed line classification against a direct Python implementation of the rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import sales_lines

NUMERAL = re.compile(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *")

numbers = st.one_of(
    st.integers(-5, 50).map(str),
    st.decimals(-100, 100, places=2, allow_nan=False).map(str),
    st.sampled_from(["NaN", "n/a", "inf", "", " 4.50 ", "1e0", "9,99", "+2", ".5", "3.", "1d", "-", "1_0", "0"]),
)
texts = st.sampled_from(["P1", "p1", " S2", "", "BOGO", "Bogo", "Réduction", "x" * 300])


@st.composite
def feed_line(draw):
    fields = [draw(texts), draw(texts), "2024-01-01", draw(numbers), draw(numbers), draw(numbers), draw(numbers),
              draw(texts), "", draw(texts)]
    cut = draw(st.integers(0, 12))
    extra = [draw(texts)] if cut > 10 else []
    return ",".join(fields[: min(cut, 10)] + extra) if cut < 10 else ",".join(fields + extra)


def expected(line: str):
    parts = line.split(",")
    if len(parts) < 10:
        return "too_few_fields", None
    nums = parts[3:7]
    if not all(NUMERAL.fullmatch(p) for p in nums):
        return "bad_number", None
    values = [float(p.strip()) for p in nums]
    if not (values[0] > 0 and values[3] > 0):
        return "not_positive", None
    return None, (parts[0], parts[1], parts[2], *values, parts[7], parts[9])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(feed_line(), min_size=1, max_size=40))
def test_classification_matches_rules(spark, lines):
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)], "feed_file string, line_no long, line string")
    got = {r.line_no: r for r in sales_lines.with_line_fields(df).collect()}
    for i, text in enumerate(lines):
        reason, fields = expected(text)
        row = got[i + 1]
        assert row.reason == reason, text
        if fields is not None:
            assert tuple(row[c] for c in sales_lines.PARSED_COLUMNS) == fields, text
