"""Column expressions: numerals, exact sums, rounding and text layout."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.formatting import plain_decimal_text, quotient_half_even, report_line
from quarry.functions.hashing import fraction_threshold, md5_below, seeded_md5
from quarry.functions.numbers import exact_sum, numeral_to_double


def test_numerals(spark):
    cases = {"1": 1.0, " 4.50 ": 4.5, "1e0": 1.0, "-2.5": -2.5, "+3": 3.0, "5.": 5.0, ".5": 0.5, "1E+2": 100.0,
             "NaN": None, "inf": None, "": None, "n/a": None, "1d": None, "9,99": None, "1_0": None, "--1": None, "5\r": None, "5\n": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", numeral_to_double(F.col("s")).alias("v")).collect()}
    assert got == cases


def test_plain_decimal_text(spark):
    values = ["3", "15.25", "-1", "2.50", "100.10", "0", "12345678.9", "-0.05"]
    df = spark.createDataFrame([(v,) for v in values], "s string").select(F.col("s").cast("decimal(38,18)").alias("d"))
    got = [r.t for r in df.select(plain_decimal_text(F.col("d")).alias("t")).collect()]
    assert got == ["3.0", "15.25", "-1.0", "2.5", "100.1", "0.0", "12345678.9", "-0.05"]


@settings(max_examples=40, deadline=None)
@given(st.integers(min_value=-10**9, max_value=10**9), st.integers(min_value=1, max_value=10**4))
def test_quotient_half_even_matches_decimal(spark, cents, count):
    numerator = Decimal(cents) / 1000
    expected = (numerator / Decimal(count)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    df = spark.createDataFrame([(str(numerator), count)], "n string, c long")
    got = df.select(quotient_half_even(F.col("n").cast("decimal(38,18)"), F.col("c")).alias("q")).first().q
    assert got == expected


def test_quotient_keeps_all_digits(spark):
    cases = [("0.005000000000000001", 1, "0.01"), ("0.005", 1, "0.00"), ("0.015", 1, "0.02"),
             ("12345678901234567.89", 1, "12345678901234567.89"), ("-0.045", 3, "-0.02"), ("99999999999999999999", 7, "14285714285714285714.14")]
    df = spark.createDataFrame(cases, "n string, c long, want string")
    quotient = quotient_half_even(F.col("n").cast("decimal(38,18)"), F.col("c"))
    for row in df.withColumn("got", quotient.cast("string")).collect():
        assert Decimal(row.got) == Decimal(row.want), row


def test_sums_survive_any_number(spark):
    rows = [("a", 0.1), ("a", 0.2), ("b", 1e25), ("b", 1.0), ("c", 9e19), ("c", 9e19), ("d", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(exact_sum(F.col("v")).alias("s")).collect()}
    assert got == {"a": 0.3, "b": 1e25, "c": 1.8e20, "d": None}


def test_report_line_pads_without_truncating(spark):
    df = spark.createDataFrame([("P1", "3.0", "15.25"), ("LONGKEY", "123456789012", "1.0"), ("\U0001F600", "1.0", "2.0")], "k string, a string, b string")
    got = [r.t for r in df.select(report_line(F.col("k"), F.col("a"), F.col("b")).alias("t")).collect()]
    assert got == ["P1    | 3.0       | 15.25    ", "LONGKEY | 123456789012 | 1.0      ",
                   "\U0001F600     | 1.0       | 2.0      "]


def test_seeded_md5_threshold(spark):
    import hashlib

    df = spark.createDataFrame([(i,) for i in range(200)], "k long")
    rows = df.select("k", seeded_md5(42, F.col("k")).alias("h"), md5_below(42, F.col("k"), 0.7).alias("t")).collect()
    for r in rows:
        h = hashlib.md5(f"42:{r.k}".encode()).hexdigest()
        assert r.h == h and r.t == (h[:8] < "b3333333")
    assert fraction_threshold(0.7) == "b3333333"


def test_round_measures_half_even_for_display(spark):
    from quarry.functions.formatting import round_measures

    df = spark.createDataFrame([("0.125", "2.675")], "a string, b string").select(
        F.col("a").cast("decimal(10,3)").alias("a"), F.col("b").cast("decimal(10,3)").alias("b"))
    row = round_measures(df, ["a", "b"]).first()
    assert (str(row.a), str(row.b)) == ("0.12", "2.68")
