"""Feed jobs on lines that a feed may hold but rarely does. All lines are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.sales_lines import SALES_HEADER
from quarry.plans import retail

SCHEMA = "feed_file string, line_no long, received_at string, line string"


def feed(spark, lines: list[str], name: str = "f1", arrived: str = "2024-01-10 12:00:00"):
    rows = [(name, i + 1, arrived, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("received_at", F.to_timestamp("received_at"))


@pytest.fixture()
def stored(spark, tmp_path):
    def write(lines: list[str]) -> str:
        feed(spark, lines).write.parquet(f"{tmp_path}/shop_sales_lines.parquet")
        return str(tmp_path)

    return write


def test_reports_with_a_huge_number(spark, stored):
    root = stored([SALES_HEADER, "P1,S1,2024-01-10,2,1e25,7,5.25,A,,X", "P2,S1,2024-01-10,1,0.1,1e30,2,B,,Y", "P2,S1,2024-01-10,1,0.2,1,2,B,,Y"])
    assert {r.product_id: r.total_revenue for r in retail.sales_by_product(spark, root).collect()} == {"P1": 1e25, "P2": 0.3}
    reports = {(r.report, r.group_key): r for r in retail.retail_sales_reports(spark, root).collect()}
    assert reports["sales_by_store", "S1"].total_revenue == 1e25
    assert reports["stock_by_product", "P2"].total_stock == 1e30
    assert {r.report: r.grand_revenue for r in retail.sales_report_reconciliation(spark, root).collect()}["sales_by_store"] == 1e25
    assert {r.store_id: r.mismatched_rows for r in retail.revenue_mismatch_by_store(spark, root).collect()} == {"S1": 3}


def test_report_text_is_exact(spark, stored):
    root = stored(["P1,S1,2024-01-10,1,12345678901234567.89,7,0.005000000000000001,A,,X"])
    text = {(r.report, r.group_key): r.text for r in retail.sales_report_text_export(spark, root).collect()}
    assert text["sales_by_product", "P1"] == "P1    | 1.0       | 12345678901234567.89"
    assert text["avg_price_by_product", "P1"] == "P1    | 0.01     "


def test_feed_without_valid_lines(spark, stored):
    assert retail.valid_sales_rows(spark, stored([SALES_HEADER, "junk"])).collect() == []
