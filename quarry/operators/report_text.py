"""Fixed-layout text rendering of the retail reports.

Lines read ``key | measure | measure``: the key left-aligned and padded to
five characters, each measure padded to nine, nothing truncated. Figures
are rounded half-to-even to two places from their exact decimal values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.formatting import figure_text, quotient_half_even, report_line, round_half_even

# Section titles of the written text report, in presentation order.
SECTION_TITLES = {
    "sales_by_product": "Sales and revenue per product",
    "sales_by_store": "Sales and revenue per store",
    "avg_price_by_product": "Average price per product",
    "sales_by_promo_type_1": "Sales and revenue per first promotion type",
    "sales_by_promo_type_2": "Sales and revenue per second promotion type",
    "stock_by_product": "Stock per product",
}


def _figure(name: str) -> Column:
    return figure_text(round_half_even(F.col(f"{name}_sum")), F.col(f"{name}_total"))


def report_text_lines(measures: DataFrame) -> DataFrame:
    """Formatted line of every report row, from exact per-key measures.

    `measures` is the output of ``retail_reports.report_measures``. Returns
    report, group_key and text.
    """
    sales = _figure("sales")
    revenue = _figure("revenue")
    avg = figure_text(
        quotient_half_even(F.col("price_sum"), F.col("row_count")), F.col("price_total") / F.col("row_count")
    )
    stock = _figure("stock")
    key = F.col("group_key")
    is_product = F.col("dimension") == F.lit("sales_by_product")
    variants = F.array(
        F.struct(F.col("dimension").alias("report"), report_line(key, sales, revenue).alias("text")),
        F.when(is_product, F.struct(F.lit("avg_price_by_product").alias("report"), report_line(key, avg).alias("text"))),
        F.when(is_product, F.struct(F.lit("stock_by_product").alias("report"), report_line(key, stock).alias("text"))),
    )
    return measures.select("group_key", F.explode(F.filter(variants, lambda v: v.isNotNull())).alias("v")).select(
        F.col("v.report").alias("report"), "group_key", F.col("v.text").alias("text")
    )


def titled_sections(text_lines: DataFrame) -> DataFrame:
    """Report lines preceded by a title and an underline, ordered for writing.

    Returns report, text and a sort key; ordering by (report, sort key)
    yields each section with its title first and rows by key.
    """
    spark = text_lines.sparkSession
    titles = spark.createDataFrame(
        [(r, 0, t) for r, t in SECTION_TITLES.items()] + [(r, 1, "=" * len(t)) for r, t in SECTION_TITLES.items()],
        "report string, part int, text string",
    ).withColumn("group_key", F.lit(None).cast("string"))
    body = text_lines.select("report", F.lit(2).alias("part"), "text", "group_key")
    return titles.unionByName(body)


def print_sections(text_lines: DataFrame, folder: str) -> None:
    """Print the title and number of lines of every report, and the folder that holds them in full."""
    counts = {row.report: row["count"] for row in text_lines.groupBy("report").count().collect()}
    print(f"Formatted reports in {folder}")
    for report, title in SECTION_TITLES.items():
        print(f"{title}: {counts.get(report, 0)} lines in report={report}")
