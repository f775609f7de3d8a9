"""Jobs over the store sales feed (table ``shop_sales_lines``).

Every job reads the raw feed lines and parses them itself: header lines are
dropped, lines are split and validated, and reports are computed over the
valid rows. Repeated lines and re-sent files are kept: each line counts.

Each function takes a session and the folder holding the tables, and
returns a DataFrame. Jobs that must store results write them below the
session's shared checkpoint folder and return what they stored.

The ``*_SQL`` constants state the same results in plain SQL over the raw
table, for cross-checking with another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import feed_files, retail_reports, sales_lines
from quarry.operators.report_text import print_sections, report_text_lines, titled_sections
from quarry.operators.sampling import sample_rows
from quarry.session import join_path, new_path, read_table
from quarry.sources.feed_text import read_feed_folder, write_feed_files
from quarry.sources.tables import pair_line, write_parquet, write_text_folders

FEED_TABLE = "shop_sales_lines"


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed lines."""
    return read_table(spark, data_dir, FEED_TABLE)


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_lines.valid_sales_rows(feed_lines(spark, data_dir))


# --------------------------------------------------------------------------
# Cross-check SQL (standard SQL with list functions): valid rows of the feed.
# --------------------------------------------------------------------------

VALID_SALES_ROWS_SQL = r"""
WITH split AS (
  SELECT feed_file, line_no, received_at, string_split(line, ',') AS f
  FROM shop_sales_lines
  WHERE line <> 'product_id,store_id,date,sales,revenue,stock,price,promo_type_1,promo_code,promo_type_2'
), parsed AS (
  SELECT *, len(f) >= 10
     AND regexp_full_match(f[4], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     AND regexp_full_match(f[5], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     AND regexp_full_match(f[6], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     AND regexp_full_match(f[7], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS ok
  FROM split
)
SELECT feed_file, line_no, f[1] AS product_id, f[2] AS store_id, f[3] AS date,
       TRY_CAST(trim(f[4]) AS DOUBLE) AS sales, TRY_CAST(trim(f[5]) AS DOUBLE) AS revenue,
       TRY_CAST(trim(f[6]) AS DOUBLE) AS stock, TRY_CAST(trim(f[7]) AS DOUBLE) AS price,
       f[8] AS promo_type_1, f[10] AS promo_type_2,
       TRY_CAST(trim(f[4]) AS DECIMAL(38,18)) AS sales_d, TRY_CAST(trim(f[5]) AS DECIMAL(38,18)) AS revenue_d,
       TRY_CAST(trim(f[6]) AS DECIMAL(38,18)) AS stock_d, TRY_CAST(trim(f[7]) AS DECIMAL(38,18)) AS price_d,
       received_at
FROM parsed
WHERE ok AND TRY_CAST(trim(f[4]) AS DOUBLE) > 0 AND TRY_CAST(trim(f[7]) AS DOUBLE) > 0
"""

VALID_SALES_ROWS_COLUMNS_SQL = f"""
SELECT feed_file, line_no, product_id, store_id, date, sales, revenue, stock, price, promo_type_1, promo_type_2
FROM ({VALID_SALES_ROWS_SQL}) v
"""


def _totals_sql(key: str) -> str:
    return f"""
SELECT {key}, CAST(SUM(sales_d) AS DOUBLE) AS total_sales, CAST(SUM(revenue_d) AS DOUBLE) AS total_revenue
FROM ({VALID_SALES_ROWS_SQL}) v GROUP BY {key}
"""


SALES_BY_PRODUCT_SQL = _totals_sql("product_id")
SALES_BY_STORE_SQL = _totals_sql("store_id")
SALES_BY_PROMO_TYPE_1_SQL = _totals_sql("promo_type_1")
SALES_BY_PROMO_TYPE_2_SQL = _totals_sql("promo_type_2")

AVG_PRICE_BY_PRODUCT_SQL = f"""
SELECT product_id, CAST(SUM(price_d) AS DOUBLE) / COUNT(*) AS avg_price
FROM ({VALID_SALES_ROWS_SQL}) v GROUP BY product_id
"""

STOCK_BY_PRODUCT_SQL = f"""
SELECT product_id, CAST(SUM(stock_d) AS DOUBLE) AS total_stock
FROM ({VALID_SALES_ROWS_SQL}) v GROUP BY product_id
"""

RETAIL_SALES_REPORTS_SQL = f"""
SELECT 'sales_by_product' AS report, product_id AS group_key, total_sales, total_revenue,
       CAST(NULL AS DOUBLE) AS avg_price, CAST(NULL AS DOUBLE) AS total_stock FROM ({SALES_BY_PRODUCT_SQL}) a
UNION ALL
SELECT 'sales_by_store', store_id, total_sales, total_revenue, NULL, NULL FROM ({SALES_BY_STORE_SQL}) b
UNION ALL
SELECT 'avg_price_by_product', product_id, NULL, NULL, avg_price, NULL FROM ({AVG_PRICE_BY_PRODUCT_SQL}) c
UNION ALL
SELECT 'sales_by_promo_type_1', promo_type_1, total_sales, total_revenue, NULL, NULL FROM ({SALES_BY_PROMO_TYPE_1_SQL}) d
UNION ALL
SELECT 'sales_by_promo_type_2', promo_type_2, total_sales, total_revenue, NULL, NULL FROM ({SALES_BY_PROMO_TYPE_2_SQL}) e
UNION ALL
SELECT 'stock_by_product', product_id, NULL, NULL, NULL, total_stock FROM ({STOCK_BY_PRODUCT_SQL}) g
"""

SALES_REPORT_RECONCILIATION_SQL = f"""
SELECT 'sales_by_product' AS report, COUNT(DISTINCT product_id) AS group_count,
       CAST(SUM(sales_d) AS DOUBLE) AS grand_sales, CAST(SUM(revenue_d) AS DOUBLE) AS grand_revenue
FROM ({VALID_SALES_ROWS_SQL}) v
UNION ALL SELECT 'sales_by_store', COUNT(DISTINCT store_id), CAST(SUM(sales_d) AS DOUBLE), CAST(SUM(revenue_d) AS DOUBLE)
FROM ({VALID_SALES_ROWS_SQL}) v
UNION ALL SELECT 'sales_by_promo_type_1', COUNT(DISTINCT promo_type_1), CAST(SUM(sales_d) AS DOUBLE), CAST(SUM(revenue_d) AS DOUBLE)
FROM ({VALID_SALES_ROWS_SQL}) v
UNION ALL SELECT 'sales_by_promo_type_2', COUNT(DISTINCT promo_type_2), CAST(SUM(sales_d) AS DOUBLE), CAST(SUM(revenue_d) AS DOUBLE)
FROM ({VALID_SALES_ROWS_SQL}) v
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, product_id, total_revenue FROM (
  SELECT product_id, total_revenue,
         ROW_NUMBER() OVER (ORDER BY total_revenue DESC, product_id ASC) AS rank
  FROM ({SALES_BY_PRODUCT_SQL}) t
) r WHERE rank <= 10
"""

PROMO_TYPE_1_VALUE_COUNTS_SQL = f"""
SELECT promo_type_1, row_count,
       CAST(ROW_NUMBER() OVER (ORDER BY row_count DESC, promo_type_1 ASC) AS INTEGER) AS rank
FROM (SELECT promo_type_1, COUNT(*) AS row_count FROM ({VALID_SALES_ROWS_SQL}) v
      WHERE promo_type_1 IS NOT NULL GROUP BY promo_type_1) c
"""

SALES_HEADER_REMOVAL_SQL = """
SELECT feed_file, line_no, line FROM shop_sales_lines
WHERE line <> 'product_id,store_id,date,sales,revenue,stock,price,promo_type_1,promo_code,promo_type_2'
"""

SALES_LINES_PARSE_SQL = r"""
WITH split AS (
  SELECT feed_file, line_no, string_split(line, ',') AS f
  FROM shop_sales_lines
  WHERE line <> 'product_id,store_id,date,sales,revenue,stock,price,promo_type_1,promo_code,promo_type_2'
), parsed AS (
  SELECT *, len(f) >= 10
     AND regexp_full_match(f[4], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     AND regexp_full_match(f[5], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     AND regexp_full_match(f[6], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     AND regexp_full_match(f[7], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS ok
  FROM split
)
SELECT feed_file, line_no,
       CASE WHEN ok THEN f[1] END AS product_id, CASE WHEN ok THEN f[2] END AS store_id,
       CASE WHEN ok THEN f[3] END AS date,
       CASE WHEN ok THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS sales,
       CASE WHEN ok THEN TRY_CAST(trim(f[5]) AS DOUBLE) END AS revenue,
       CASE WHEN ok THEN TRY_CAST(trim(f[6]) AS DOUBLE) END AS stock,
       CASE WHEN ok THEN TRY_CAST(trim(f[7]) AS DOUBLE) END AS price,
       CASE WHEN ok THEN f[8] END AS promo_type_1, CASE WHEN ok THEN f[10] END AS promo_type_2,
       ok AS parsed
FROM parsed
"""

SALES_LINES_QUARANTINE_SQL = r"""
WITH split AS (
  SELECT feed_file, line_no, line, string_split(line, ',') AS f
  FROM shop_sales_lines
  WHERE line <> 'product_id,store_id,date,sales,revenue,stock,price,promo_type_1,promo_code,promo_type_2'
), judged AS (
  SELECT feed_file, line_no, line,
    CASE
      WHEN len(f) < 10 THEN 'too_few_fields'
      WHEN NOT (regexp_full_match(f[4], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND regexp_full_match(f[5], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND regexp_full_match(f[6], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND regexp_full_match(f[7], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')) THEN 'bad_number'
      WHEN TRY_CAST(trim(f[4]) AS DOUBLE) <= 0 OR TRY_CAST(trim(f[7]) AS DOUBLE) <= 0 THEN 'not_positive'
    END AS reason
  FROM split
)
SELECT feed_file, line_no, line, reason FROM judged WHERE reason IS NOT NULL
"""

FEED_FILE_AUDIT_SQL = f"""
WITH q AS ({SALES_LINES_QUARANTINE_SQL}),
     v AS ({VALID_SALES_ROWS_SQL})
SELECT s.feed_file, timezone('UTC', MIN(s.received_at)) AS received_at, COUNT(*) AS line_count,
       COUNT(*) FILTER (WHERE s.line = 'product_id,store_id,date,sales,revenue,stock,price,promo_type_1,promo_code,promo_type_2') AS header_lines,
       (SELECT COUNT(*) FROM q WHERE q.feed_file = s.feed_file) AS rejected_lines,
       (SELECT COUNT(*) FROM v WHERE v.feed_file = s.feed_file) AS valid_lines
FROM shop_sales_lines s GROUP BY s.feed_file
"""

LATE_SALES_LINES_SQL = f"""
SELECT feed_file, line_no, product_id, store_id, date, timezone('UTC', received_at) AS received_at, days_late FROM (
  SELECT *, CAST(CAST(timezone('UTC', received_at) AS DATE) - TRY_CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS INTEGER) AS days_late
  FROM ({VALID_SALES_ROWS_SQL}) v
  WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
) t WHERE days_late > 7
"""

DAILY_STORE_SALES_SQL = f"""
SELECT store_id, CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS sale_date,
       CAST(SUM(sales_d) AS DOUBLE) AS total_sales, CAST(SUM(revenue_d) AS DOUBLE) AS total_revenue,
       COUNT(*) AS line_count
FROM ({VALID_SALES_ROWS_SQL}) v
WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""

FEED_ARRIVAL_LAG_PROFILE_SQL = f"""
WITH v AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_date,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(timezone('UTC', received_at) AS DATE) - CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END AS lag
  FROM ({VALID_SALES_ROWS_SQL}) r
)
SELECT arrival_date, COUNT(*) AS valid_rows,
       COUNT(*) FILTER (WHERE lag <= 0) AS on_time,
       COUNT(*) FILTER (WHERE lag BETWEEN 1 AND 7) AS late_1_7,
       COUNT(*) FILTER (WHERE lag BETWEEN 8 AND 30) AS late_8_30,
       COUNT(*) FILTER (WHERE lag > 30) AS late_over_30,
       COUNT(*) FILTER (WHERE lag IS NULL) AS undated
FROM v GROUP BY arrival_date
"""

RETURNS_BY_PRODUCT_SQL = r"""
WITH split AS (
  SELECT string_split(line, ',') AS f FROM shop_sales_lines
  WHERE line <> 'product_id,store_id,date,sales,revenue,stock,price,promo_type_1,promo_code,promo_type_2'
), parsed AS (
  SELECT f FROM split WHERE len(f) >= 10
     AND regexp_full_match(f[4], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     AND regexp_full_match(f[5], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     AND regexp_full_match(f[6], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     AND regexp_full_match(f[7], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
)
SELECT f[1] AS product_id, COUNT(*) AS return_lines,
       CAST(-SUM(CAST(trim(f[4]) AS DECIMAL(38,18))) AS DOUBLE) AS units_returned,
       CAST(SUM(CAST(trim(f[5]) AS DECIMAL(38,18))) AS DOUBLE) AS total_revenue
FROM parsed WHERE CAST(trim(f[4]) AS DOUBLE) < 0
GROUP BY f[1]
"""

REVENUE_MISMATCH_BY_STORE_SQL = f"""
SELECT store_id, COUNT(*) AS valid_rows,
       COUNT(*) FILTER (WHERE abs(gap) > CAST(0.005 AS DECIMAL(18,6))) AS mismatched_rows,
       CAST(SUM(gap) AS DOUBLE) AS revenue_gap
FROM (
  SELECT store_id,
         CAST(revenue AS DECIMAL(18,6)) - CAST(sales AS DECIMAL(18,6)) * CAST(price AS DECIMAL(18,6)) AS gap
  FROM ({VALID_SALES_ROWS_SQL}) v
) g GROUP BY store_id
"""

RESENT_FEED_FILES_SQL = """
WITH files AS (
  SELECT feed_file, MIN(received_at) AS received_at, COUNT(*) AS line_count,
         string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS content
  FROM shop_sales_lines GROUP BY feed_file
), ranked AS (
  SELECT *, FIRST_VALUE(feed_file) OVER (PARTITION BY content ORDER BY received_at, feed_file) AS original_file
  FROM files
)
SELECT feed_file, original_file, line_count, timezone('UTC', received_at) AS received_at
FROM ranked WHERE feed_file <> original_file
"""


# --------------------------------------------------------------------------
# Queries
# --------------------------------------------------------------------------


def sales_header_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines without the header lines that open the files."""
    return sales_lines.drop_header(feed_lines(spark, data_dir)).select("feed_file", "line_no", "line")


def sales_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every non-header line, with a parse flag."""
    return sales_lines.parse_sales_lines(feed_lines(spark, data_dir))


def sales_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected non-header lines with the reason."""
    return sales_lines.quarantined_lines(feed_lines(spark, data_dir))


def ingest_valid_rows(lines: DataFrame, root: str) -> DataFrame:
    """Classify every line once, store valid rows and rejected lines, and return what was stored.

    One scan and one write: the classified lines are written partitioned by
    outcome, so ``<root>/outcome=valid`` is the typed valid-rows table and
    ``<root>/outcome=rejected`` the quarantine table with raw text and reason.
    The returned table has both, with the column ``outcome``; a feed without
    valid lines has no such rows.
    """
    classified = sales_lines.with_line_fields(sales_lines.drop_header(lines))
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    stored = classified.select(
        "feed_file",
        "line_no",
        *sales_lines.PARSED_COLUMNS,
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        outcome.alias("outcome"),
    )
    write_parquet(stored, root, partition_by=["outcome"])
    return lines.sparkSession.read.schema(stored.schema).parquet(root)


def valid_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed table of valid sales rows; rejected lines go to a quarantine table."""
    stored = ingest_valid_rows(feed_lines(spark, data_dir), new_path(spark, "sales_ingest"))
    return stored.filter("outcome = 'valid'").select("feed_file", "line_no", *sales_lines.PARSED_COLUMNS)


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_reports.sales_by_product(valid_rows(spark, data_dir))


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_reports.sales_by_store(valid_rows(spark, data_dir))


def avg_price_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_reports.avg_price_by_product(valid_rows(spark, data_dir))


def sales_by_promo_type_1(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_reports.sales_by_promo_type_1(valid_rows(spark, data_dir))


def sales_by_promo_type_2(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_reports.sales_by_promo_type_2(valid_rows(spark, data_dir))


def stock_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_reports.stock_by_product(valid_rows(spark, data_dir))


def sales_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_reports.report_reconciliation(valid_rows(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_reports.top_products_by_revenue(valid_rows(spark, data_dir), 10)


def promo_type_1_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_reports.value_counts(valid_rows(spark, data_dir), "promo_type_1")


def approx_median_price_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_reports.approx_median_price_by_product(valid_rows(spark, data_dir))


def approx_distinct_stores_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_reports.approx_distinct_stores_by_product(valid_rows(spark, data_dir))


def sales_lines_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition count of the valid rows and the rows in each partition."""
    return retail_reports.partition_profile(valid_rows(spark, data_dir))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_files.feed_file_audit(feed_lines(spark, data_dir))


def resent_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that repeat an earlier file under a new name."""
    return feed_files.resent_feed_files(feed_lines(spark, data_dir))


def late_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = sales_lines.valid_sales_rows(feed_lines(spark, data_dir), keep=["feed_file", "line_no", "received_at"])
    return feed_files.late_sales_lines(valid, allowed_days=7)


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and valid lines per store and sale date: the batch view of daily revenue."""
    return feed_files.daily_store_sales(valid_rows(spark, data_dir))


def feed_arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival date, valid rows by lateness: on time, 1-7, 8-30, over 30 days, undated."""
    valid = sales_lines.valid_sales_rows(feed_lines(spark, data_dir), keep=["feed_file", "line_no", "received_at"])
    return feed_files.arrival_lag_profile(valid)


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines (negative units) per product, which the validity rules keep out of the reports."""
    return feed_files.returns_by_product(sales_lines.with_line_fields(sales_lines.drop_header(feed_lines(spark, data_dir))))


def revenue_mismatch_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, valid rows whose reported revenue is not units times price (beyond half a cent)."""
    return feed_files.revenue_mismatch_by_store(valid_rows(spark, data_dir))


def sample_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five feed lines drawn at random with seed 42, the same for any partitioning."""
    lines = feed_lines(spark, data_dir).select("feed_file", "line_no", "received_at", "line")
    return sample_rows(lines, 5, seed=42, identity=["feed_file", "line_no"])


def sales_feed_text_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every feed file as a text file into one folder and read the folder back."""
    root = new_path(spark, "feed_text")
    write_feed_files(feed_lines(spark, data_dir), root)
    return read_feed_folder(spark, root)


def _store_report_measures(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Report measures and per-partition counts of the valid rows from one scan, stored once."""
    valid = sales_lines.exact_sales_rows(feed_lines(spark, data_dir))
    path = new_path(spark, "report_measures")
    measures = retail_reports.report_measures(valid, with_partitions=True)
    write_parquet(measures, path)
    stored = spark.read.parquet(path)
    n_partitions = valid.rdd.getNumPartitions()
    profile = retail_reports.partition_profile_from_measures(stored, n_partitions)
    return stored.filter(F.col("dimension") != retail_reports.PARTITION_DIMENSION), profile


def retail_sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole retail job: parse and validate the feed, build six reports, store them as text.

    One scan of the feed feeds one aggregation that yields every report and
    the per-partition row counts of the valid rows. The stored result is then
    written as ('key', (sales, revenue)) text folders, one per report, and as
    formatted text sections in the same write; existing output folders are
    never overwritten.
    """
    measures, profile = _store_report_measures(spark, data_dir)
    profile_path = new_path(spark, "partition_profile")
    write_parquet(profile, profile_path)
    sizes = spark.read.parquet(profile_path).agg(
        F.count("*").alias("n"), F.min("row_count").alias("least"), F.max("row_count").alias("most")
    ).first()
    print(f"Valid rows in {sizes.n} partitions of {sizes.least} to {sizes.most} rows; each one's count is in {profile_path}")

    reports = retail_reports.reports_from_measures(measures)
    pairs = reports.select(
        F.lit("pairs").alias("kind"),
        "report",
        F.lit(2).alias("part"),
        "group_key",
        F.when(F.col("total_sales").isNotNull(), pair_line(F.col("group_key"), F.col("total_sales"), F.col("total_revenue")))
        .when(F.col("avg_price").isNotNull(), pair_line(F.col("group_key"), F.col("avg_price")))
        .otherwise(pair_line(F.col("group_key"), F.col("total_stock")))
        .alias("text"),
    )
    text_lines = report_text_lines(measures)
    formatted = titled_sections(text_lines).select(F.lit("formatted").alias("kind"), "report", "part", "group_key", "text")
    # One sorted write produces both outputs: <out>/kind=pairs/report=<name>/ holds the
    # ('key', (sales, revenue)) lines, <out>/kind=formatted/report=<name>/ the titled section.
    out = new_path(spark, "retail_reports")
    (
        pairs.unionByName(formatted)
        .orderBy("kind", "report", "part", "group_key")
        .select("kind", "report", "text")
        .write.mode("errorifexists")
        .partitionBy("kind", "report")
        .text(out)
    )
    print_sections(text_lines, join_path(out, "kind=formatted"))
    return reports


def sales_report_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six reports as fixed-layout text lines, also written as titled sections."""
    measures = retail_reports.report_measures(sales_lines.exact_sales_rows(feed_lines(spark, data_dir)))
    path = new_path(spark, "report_measures")
    write_parquet(measures, path)
    text_lines = report_text_lines(spark.read.parquet(path))
    sections = titled_sections(text_lines).orderBy("report", "part", "group_key")
    write_text_folders(sections, new_path(spark, "report_text"), "report")
    return text_lines
