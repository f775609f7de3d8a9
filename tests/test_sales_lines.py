"""Parsing, validation and the six reports on small hand-made feed lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import retail_reports, sales_lines
from quarry.operators.report_text import report_text_lines

HEADER = sales_lines.SALES_HEADER

# Made-up feed lines: two files, headers (one repeated mid-file), a duplicate
# line, an eleventh field, a long product id, junk numbers and short lines.
FILE_A = [
    HEADER,
    "P1,S1,2024-01-01,2,10.5,7,5.25,A,,X",
    "P1,S2,2024-01-02,1,4.75,3,4.75,B,,X,extra",
    "P2,S1,2024-01-01,4,8,0,2,A,,Y",
    "P2,S1,2024-01-01,4,8,0,2,A,,Y",
    "P100200,S2,2024-01-03,0.5,-1,-2,3,,,Y",
    "P3,S1,2024-01-01,0,0,9,1,A,,X",
    "P3,S2,2024-01-01,1,1,9,0,A,,X",
    "P3,S2,2024-01-02,NaN,1,9,1,A,,X",
    HEADER,
    "P4,S1,2024-01-01,1,1,1,,A,,X",
    "P4,S1",
]
FILE_B = [
    HEADER.upper(),
    "",
    "P5,S3,2024-02-01, 4.50 ,9,1,1e0,Bogo,,FLYER",
    'P6,S3,2024-02-01,1,2,3,"9,99",A,,X',
    "P7,S3,2024-02-01,inf,2,3,4,A,,X",
    "P8,S3,2024-02-01,+2,.5,3.,4,A,,X",
    "P9,S3,2024-02-01,1d,2,3,4,A,,X",
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("a.csv", i + 1, t) for i, t in enumerate(FILE_A)] + [("b.csv", i + 1, t) for i, t in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "feed_file string, line_no long, line string").withColumn(
        "received_at", F.to_timestamp(F.lit("2024-02-10 12:00:00"))
    )


def test_header_removal_keeps_variants(lines):
    kept = sales_lines.drop_header(lines).collect()
    assert len(kept) == len(FILE_A) - 2 + len(FILE_B)
    assert HEADER.upper() in {r.line for r in kept}
    assert "" in {r.line for r in kept}


def test_reasons(lines):
    q = {(r.feed_file, r.line_no): r.reason for r in sales_lines.quarantined_lines(lines).collect()}
    assert q[("a.csv", 7)] == "not_positive"  # sales 0
    assert q[("a.csv", 8)] == "not_positive"  # price 0
    assert q[("a.csv", 9)] == "bad_number"  # NaN
    assert q[("a.csv", 11)] == "bad_number"  # empty price
    assert q[("a.csv", 12)] == "too_few_fields"
    assert q[("b.csv", 1)] == "bad_number"  # upper-case header is an ordinary line
    assert q[("b.csv", 2)] == "too_few_fields"  # empty line
    assert q[("b.csv", 4)] == "bad_number"  # quoted comma shifts the fields
    assert q[("b.csv", 5)] == "bad_number"  # inf
    assert q[("b.csv", 7)] == "bad_number"  # 1d is not a decimal numeral


def test_valid_rows_and_numbers(lines):
    valid = {(r.feed_file, r.line_no): r for r in sales_lines.valid_sales_rows(lines).collect()}
    assert len(valid) == 7
    assert valid[("a.csv", 6)].product_id == "P100200"
    spaced = valid[("b.csv", 3)]
    assert (spaced.sales, spaced.price, spaced.promo_type_1) == (4.5, 1.0, "Bogo")
    signed = valid[("b.csv", 6)]
    assert (signed.sales, signed.revenue, signed.stock) == (2.0, 0.5, 3.0)


def test_every_line_is_valid_or_quarantined(lines):
    non_header = sales_lines.drop_header(lines).count()
    assert sales_lines.valid_sales_rows(lines).count() + sales_lines.quarantined_lines(lines).count() == non_header


def test_reports_on_small_feed(lines):
    valid = sales_lines.valid_sales_rows(lines).filter(F.col("feed_file") == "a.csv")
    by_product = {r.product_id: (r.total_sales, r.total_revenue) for r in retail_reports.sales_by_product(valid).collect()}
    assert by_product == {"P1": (3.0, 15.25), "P2": (8.0, 16.0), "P100200": (0.5, -1.0)}
    by_store = {r.store_id: (r.total_sales, r.total_revenue) for r in retail_reports.sales_by_store(valid).collect()}
    assert by_store == {"S1": (10.0, 26.5), "S2": (1.5, 3.75)}
    avg = {r.product_id: r.avg_price for r in retail_reports.avg_price_by_product(valid).collect()}
    assert avg == {"P1": 5.0, "P2": 2.0, "P100200": 3.0}
    promo1 = {r.promo_type_1: (r.total_sales, r.total_revenue) for r in retail_reports.sales_by_promo_type_1(valid).collect()}
    assert promo1 == {"A": (10.0, 26.5), "B": (1.0, 4.75), "": (0.5, -1.0)}
    promo2 = {r.promo_type_2: (r.total_sales, r.total_revenue) for r in retail_reports.sales_by_promo_type_2(valid).collect()}
    assert promo2 == {"X": (3.0, 15.25), "Y": (8.5, 15.0)}
    stock = {r.product_id: r.total_stock for r in retail_reports.stock_by_product(valid).collect()}
    assert stock == {"P1": 10.0, "P2": 0.0, "P100200": -2.0}


def test_one_pass_reports_agree_with_single_reports(lines):
    valid = sales_lines.valid_sales_rows(lines)
    combined = retail_reports.all_reports(valid)
    for report, key in retail_reports.TOTALS_REPORTS.items():
        single = {(r[key], r.total_sales, r.total_revenue) for r in retail_reports.sales_totals(valid, key).collect()}
        got = {(r.group_key, r.total_sales, r.total_revenue) for r in combined.filter(F.col("report") == report).collect()}
        assert got == single
    recon = retail_reports.report_reconciliation(valid).collect()
    assert len({(r.grand_sales, r.grand_revenue) for r in recon}) == 1


def test_text_lines(lines):
    valid = sales_lines.valid_sales_rows(lines).filter(F.col("feed_file") == "a.csv")
    text = {(r.report, r.group_key): r.text for r in report_text_lines(retail_reports.report_measures(valid)).collect()}
    assert text[("sales_by_product", "P1")] == "P1    | 3.0       | 15.25    "
    assert text[("sales_by_product", "P100200")] == "P100200 | 0.5       | -1.0     "
    assert text[("avg_price_by_product", "P2")] == "P2    | 2.0      "
    assert text[("stock_by_product", "P100200")] == "P100200 | -2.0     "


def test_strict_mode_raises_on_unparseable_line(lines):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    with pytest.raises((PySparkException, Py4JJavaError)):
        sales_lines.valid_sales_rows(lines, strict=True).collect()
    clean = lines.filter(F.col("line_no").isin(1, 2, 4))
    assert sales_lines.valid_sales_rows(clean.filter(F.col("feed_file") == "a.csv"), strict=True).count() == 2


def test_header_from_first_line(spark):
    df = spark.createDataFrame([("h1,h2",), ("a,b",), ("h1,h2",)], "line string")
    assert [r.line for r in sales_lines.drop_header(df.coalesce(1), header=None).collect()] == ["a,b"]


def test_report_text_round_trip(spark):
    import tempfile

    from quarry.sources.tables import read_lines, write_report_text

    report = spark.createDataFrame([("P1", 3.0, 15.25), ("it's", 0.5, -1.0)], "k string, s double, r double")
    path = tempfile.mkdtemp(prefix="quarry-report-") + "/sales"
    write_report_text(report, path, "k", ["s", "r"])
    assert sorted(r.line for r in read_lines(spark, path).collect()) == ["(\"it's\", (0.5, -1.0))", "('P1', (3.0, 15.25))"]
    with pytest.raises(Exception):
        write_report_text(report, path, "k", ["s"])


def test_parse_delimited_with_other_layouts(spark):
    df = spark.createDataFrame([("a|1.5|x",), ("b|-2|y",), ("c|n/a|z",), ("d",)], "line string")
    parsed = sales_lines.parse_delimited(df, {"name": 1, "tag": 3}, {"value": 2}, positive=("value",), sep="|")
    got = [(r.name, r.value, r.tag, r.reason) for r in parsed.orderBy("line").collect()]
    assert got == [("a", 1.5, "x", None), ("b", -2.0, "y", "not_positive"), (None, None, None, "bad_number"),
                   (None, None, None, "too_few_fields")]
