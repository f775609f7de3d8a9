"""Sales, revenue, price and stock reports over valid sales rows.

Each report groups valid rows by one key and sums measures. Sums are exact
(decimal) so totals do not depend on partitioning. Keys are verbatim text:
case, spaces and the empty string are distinct keys. A key without valid
rows is absent.

``all_reports`` computes the six reports in one pass: every valid row is
fanned out to its four grouping keys and one aggregation (partial per task,
then final after the shuffle) produces every report row. A hot key, such as
a product that holds a tenth of all lines, is combined inside each task
before the shuffle, so it never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import exact, exact_sum, exact_total
from quarry.operators.ranking import with_global_rank
from quarry.session import new_path
from quarry.sources.tables import write_parquet

# Report names, in the order they are presented.
REPORTS = [
    "sales_by_product",
    "sales_by_store",
    "avg_price_by_product",
    "sales_by_promo_type_1",
    "sales_by_promo_type_2",
    "stock_by_product",
]

# Reports that share the sales and revenue measures, with their key columns.
TOTALS_REPORTS = {
    "sales_by_product": "product_id",
    "sales_by_store": "store_id",
    "sales_by_promo_type_1": "promo_type_1",
    "sales_by_promo_type_2": "promo_type_2",
}


def sales_totals(valid: DataFrame, key: str) -> DataFrame:
    """Total sales and total revenue per value of `key`."""
    return valid.groupBy(key).agg(
        exact_sum(F.col("sales")).alias("total_sales"),
        exact_sum(F.col("revenue")).alias("total_revenue"),
    )


def sales_by_product(valid: DataFrame) -> DataFrame:
    return sales_totals(valid, "product_id")


def sales_by_store(valid: DataFrame) -> DataFrame:
    return sales_totals(valid, "store_id")


def sales_by_promo_type_1(valid: DataFrame) -> DataFrame:
    return sales_totals(valid, "promo_type_1")


def sales_by_promo_type_2(valid: DataFrame) -> DataFrame:
    return sales_totals(valid, "promo_type_2")


def avg_price_by_product(valid: DataFrame) -> DataFrame:
    """Plain mean of price per product: one vote per row, not weighted by sales."""
    return valid.groupBy("product_id").agg(
        (exact_sum(F.col("price")) / F.count("*")).alias("avg_price")
    )


def stock_by_product(valid: DataFrame) -> DataFrame:
    """Sum of reported stock per product across all dates and stores."""
    return valid.groupBy("product_id").agg(exact_sum(F.col("stock")).alias("total_stock"))


PARTITION_DIMENSION = "valid_rows_partition"


def report_measures(valid: DataFrame, with_partitions: bool = False) -> DataFrame:
    """Per-key measures of every report from one aggregation.

    Returns dimension, group_key and row_count, and for sales, revenue, price
    and stock the exact decimal sum ``<name>_sum`` (null if too large) and the
    floating-point sum ``<name>_total``, one row per key of the four grouping
    dimensions (product, store, promo_type_1, promo_type_2). Price and stock are
    summed for products only. Exact values come from ``<name>_exact`` columns
    where `valid` has them. With `with_partitions`, a fifth dimension counts rows
    per partition of `valid`, so the partition profile comes from the same scan.
    """
    keys = [
        F.struct(F.lit(report).alias("dimension"), F.col(key).alias("group_key"))
        for report, key in TOTALS_REPORTS.items()
    ]
    if with_partitions:
        keys.append(
            F.struct(
                F.lit(PARTITION_DIMENSION).alias("dimension"),
                F.spark_partition_id().cast("string").alias("group_key"),
            )
        )
    measures = ("sales", "revenue", "price", "stock")
    decimals = {
        f"{m}_exact": F.col(f"{m}_exact") if f"{m}_exact" in valid.columns else exact(F.col(m)) for m in measures
    }
    rows = valid.select(F.explode(F.array(*keys)).alias("k"), *measures, *[c.alias(n) for n, c in decimals.items()])
    of_product = F.col("k.dimension") == F.lit("sales_by_product")
    sums = []
    for m in measures:
        value, decimal = F.col(m), F.col(f"{m}_exact")
        if m in ("price", "stock"):
            value, decimal = F.when(of_product, value), F.when(of_product, decimal)
        sums += [exact_total(value, decimal).alias(f"{m}_sum"), F.sum(value).alias(f"{m}_total")]
    return rows.groupBy(F.col("k.dimension").alias("dimension"), F.col("k.group_key").alias("group_key")).agg(
        *sums, F.count("*").alias("row_count")
    )


def measure(name: str) -> Column:
    """A measure of `report_measures` as a double."""
    return F.coalesce(F.col(f"{name}_sum").cast("double"), F.col(f"{name}_total"))


def partition_profile_from_measures(measures: DataFrame, n_partitions: int) -> DataFrame:
    """Per-partition row counts from `report_measures(..., with_partitions=True)`, zero-filled.

    `n_partitions` is the planned number. The scan may have had more partitions;
    those with rows are all reported.
    """
    spark = measures.sparkSession
    counts = measures.filter(F.col("dimension") == PARTITION_DIMENSION).select(
        F.col("group_key").cast("int").alias("partition_id"), "row_count"
    )
    last = counts.agg(F.max("partition_id")).first()[0]
    n_partitions = max(n_partitions, 0 if last is None else last + 1)
    partitions = spark.range(n_partitions).select(F.col("id").cast("int").alias("partition_id"))
    return partitions.join(counts, "partition_id", "left").select(
        "partition_id",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.lit(n_partitions).cast("int").alias("partition_count"),
    )


def reports_from_measures(measures: DataFrame) -> DataFrame:
    """Long-form six-report table from `report_measures` output.

    Columns: report, group_key, total_sales, total_revenue, avg_price,
    total_stock; measures a report does not have are null.
    """
    null = F.lit(None).cast("double")
    sales, revenue, stock = measure("sales"), measure("revenue"), measure("stock")
    avg = measure("price") / F.col("row_count")
    is_product = F.col("dimension") == F.lit("sales_by_product")
    variants = F.array(
        F.struct(F.col("dimension").alias("report"), sales.alias("s"), revenue.alias("r"), null.alias("a"), null.alias("t")),
        F.when(is_product, F.struct(F.lit("avg_price_by_product").alias("report"), null.alias("s"), null.alias("r"), avg.alias("a"), null.alias("t"))),
        F.when(is_product, F.struct(F.lit("stock_by_product").alias("report"), null.alias("s"), null.alias("r"), null.alias("a"), stock.alias("t"))),
    )
    exploded = measures.select("group_key", F.explode(F.filter(variants, lambda v: v.isNotNull())).alias("v"))
    return exploded.select(
        F.col("v.report").alias("report"),
        "group_key",
        F.col("v.s").alias("total_sales"),
        F.col("v.r").alias("total_revenue"),
        F.col("v.a").alias("avg_price"),
        F.col("v.t").alias("total_stock"),
    )


def all_reports(valid: DataFrame) -> DataFrame:
    """The six reports as one long table (see `reports_from_measures`)."""
    return reports_from_measures(report_measures(valid))


def report_reconciliation(valid: DataFrame) -> DataFrame:
    """Group count and grand totals of each sales-and-revenue report.

    All four reports partition the same valid rows, so their grand totals
    must agree with each other and with the totals over all valid rows.
    """
    measures = report_measures(valid)
    return measures.groupBy(F.col("dimension").alias("report")).agg(
        F.count("*").alias("group_count"),
        exact_sum(F.col("sales_total"), F.col("sales_sum")).alias("grand_sales"),
        exact_sum(F.col("revenue_total"), F.col("revenue_sum")).alias("grand_revenue"),
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-null value of `col`, ranked by count descending, then value ascending.

    The ranking is computed by a distributed sort, so the number of distinct
    values may be large.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("row_count"))
    ranked = with_global_rank(counts, [F.col("row_count").desc(), F.col(col).asc()])
    return ranked.select(col, "row_count", F.col("rank").cast("int").alias("rank"))


def top_products_by_revenue(valid: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest total revenue, ties by product id ascending.

    Each task keeps only its best n candidates before they are merged, so the
    whole table is never sorted.
    """
    totals = sales_by_product(valid)
    top = totals.orderBy(F.col("total_revenue").desc(), F.col("product_id").asc()).limit(n)
    w = F.row_number().over(Window.orderBy(F.col("total_revenue").desc(), F.col("product_id").asc()))
    return top.select(w.cast("int").alias("rank"), "product_id", "total_revenue")


def approx_median_price_by_product(valid: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median price per product with a rank error of about n / accuracy.

    The quantile sketch is merged across tasks, so a product with very many
    rows is summarised per task before the shuffle.
    """
    return valid.groupBy("product_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


def approx_distinct_stores_by_product(valid: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate number of distinct stores per product (HyperLogLog sketch, about 1 % error).

    A sketch stays as small as the set it has seen, so products with few
    stores, which are most, take little memory.
    """
    return valid.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("store_id", precision)).alias("store_count")
    )


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows in each partition of `df`, empty partitions included.

    Every task reports its own partition, so one scan gives both the partitions
    and their counts. How a table is split can change from scan to scan; the
    counts are therefore stored, and the number of partitions comes from them.
    """

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sum(batch.num_rows for batch in batches)
        yield pa.RecordBatch.from_pydict(
            {"partition_id": pa.array([TaskContext.get().partitionId()], pa.int32()), "row_count": pa.array([rows], pa.int64())}
        )

    path = new_path(df.sparkSession, "partition_counts")
    counts = df.select(F.lit(True).alias("row")).mapInArrow(count_rows, "partition_id int, row_count long")
    write_parquet(counts, path)
    stored = df.sparkSession.read.schema(counts.schema).parquet(path)
    return stored.withColumn("partition_count", F.lit(stored.count()).cast("int"))
