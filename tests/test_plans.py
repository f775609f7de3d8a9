"""Shapes of physical plans: no Python evaluation, pruned scans, pushed filters, few shuffles."""

from __future__ import annotations

import contextlib
import io
import re

from quarry.operators import retail_reports
from quarry.plans import airfoil, diabetes, mileage, retail

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def shuffles(text: str) -> int:
    header = text.split("\n\n")[0]
    return len(re.findall(r"Exchange \(", header)) - len(re.findall(r"BroadcastExchange \(", header))


def test_feed_queries_stay_in_the_jvm(spark, tiny_dir):
    jobs = [
        retail.sales_by_product, retail.sales_by_store, retail.avg_price_by_product, retail.stock_by_product,
        retail.sales_lines_parse, retail.sales_lines_quarantine, retail.feed_file_audit, retail.late_sales_lines,
        retail.top_products_by_revenue, retail.approx_median_price_by_product, retail.daily_store_sales,
        retail.returns_by_product, retail.revenue_mismatch_by_store, retail.feed_arrival_lag_profile,
        mileage.car_specs_distinct_rows, mileage.horsepower_mpg_scatter_bins, airfoil.airfoil_cleaning_audit,
        diabetes.patient_complete_rows,
    ]
    for job in jobs:
        assert not PYTHON_NODES.search(plan_text(job(spark, tiny_dir))), job.__name__


def test_report_scan_is_pruned_and_filtered(spark, tiny_dir):
    text = plan_text(retail_reports.report_measures(retail.valid_rows(spark, tiny_dir), with_partitions=True))
    assert "ReadSchema: struct<line:string>" in text
    assert "PushedFilters: [IsNotNull(line), Not(EqualTo(line,product_id,store_id" in text
    assert shuffles(text) == 1


def test_missing_values_are_filtered_in_the_scan(spark, tiny_dir):
    assert "IsNotNull(frequency)" in plan_text(airfoil.clean_runs(airfoil.raw_runs(spark, tiny_dir)))


def test_audit_is_one_grouping(spark, tiny_dir):
    text = plan_text(airfoil.airfoil_cleaning_audit(spark, tiny_dir))
    assert shuffles(text) == 2  # the grouping by all columns, then the single-row total


def test_sample_keeps_a_per_task_top_n(spark, tiny_dir):
    text = plan_text(retail.sample_sales_lines(spark, tiny_dir))
    assert "TakeOrderedAndProject" in text


def test_report_aggregation_combines_before_the_shuffle(spark, tiny_dir):
    text = plan_text(retail_reports.report_measures(retail.valid_rows(spark, tiny_dir)))
    header = text.split("\n\n")[0]
    # Final aggregate above the exchange, partial aggregate below it, in the same plan branch.
    assert re.search(r"HashAggregate \(\d+\)\n\s*\+- Exchange \(\d+\)\n\s*\+- HashAggregate \(\d+\)", header)
    assert "partial_sum" in text and "partial_count" in text
