"""Jobs that plan stock, offers, prices and orders from the store sales feed (table ``shop_sales_lines``).

All work on the valid sales rows; repeated lines and re-sent files count, except
in the job that finds and removes them. Dates are real calendar dates written
YYYY-MM-DD; rows with another date are left out where a job needs one.

The ``*_SQL`` constants state the same results in plain SQL over the raw table,
for cross-checking with another engine.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import alerts, demand, feed_files, metrics, pricing, shelf
from quarry.operators.sales_lines import valid_sales_rows
from quarry.plans.retail import RESENT_FEED_FILES_SQL, VALID_SALES_ROWS_SQL, feed_lines, valid_rows
from quarry.session import new_path
from quarry.sources.tables import write_parquet

# The forecast looks back so many weeks and is tested on the last ones.
FORECAST_LAGS = 4
TEST_WEEKS = 8
RECENT_DAYS = 28
# Sales of the last days may still arrive, so alerts end so many days before the report day.
DAYS_TO_SETTLE = 8

DATED_SALES_SQL = f"""
SELECT *, CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS sale_date
FROM ({VALID_SALES_ROWS_SQL}) v
WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL
"""

STOCK_COVER_SQL = f"""
WITH day AS (SELECT CAST(timezone('UTC', MAX(received_at)) AS DATE) AS day FROM shop_sales_lines),
dated AS (SELECT d.*, day FROM ({DATED_SALES_SQL}) d, day WHERE sale_date <= day),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY product_id, store_id
           ORDER BY sale_date DESC, received_at DESC, feed_file DESC, line_no DESC) AS place
  FROM dated
), pairs AS (
  SELECT product_id, store_id, MAX(sale_date) AS stock_date, MAX(CASE WHEN place = 1 THEN stock END) AS stock,
         COALESCE(CAST(SUM(sales_d) FILTER (WHERE sale_date > day - {RECENT_DAYS}) AS DOUBLE), 0) AS recent_units
  FROM ranked GROUP BY product_id, store_id
)
SELECT *, CASE WHEN recent_units <> 0 THEN stock / (recent_units / {RECENT_DAYS}) END AS days_of_cover FROM pairs
"""

PROMOTION_UPLIFT_SQL = f"""
WITH rows AS (
  SELECT product_id, sales_d, NULLIF(NULLIF(lower(trim(promo_type_1)), ''), 'none') AS one,
         NULLIF(NULLIF(lower(trim(promo_type_2)), ''), 'none') AS two
  FROM ({VALID_SALES_ROWS_SQL}) v
), base AS (
  SELECT product_id, CAST(SUM(sales_d) AS DOUBLE) / COUNT(*) AS base
  FROM rows WHERE one IS NULL AND two IS NULL GROUP BY product_id
), promoted AS (
  SELECT 'promo_type_1' AS promo_field, one AS promotion, product_id, sales_d FROM rows WHERE one IS NOT NULL
  UNION ALL SELECT 'promo_type_2', two, product_id, sales_d FROM rows WHERE two IS NOT NULL
), totals AS (
  SELECT promo_field, promotion, COUNT(*) AS line_count, COUNT(base) AS compared_lines,
         CAST(SUM(sales_d) FILTER (WHERE base IS NOT NULL) AS DOUBLE) AS actual_units, SUM(base) AS expected_units
  FROM promoted LEFT JOIN base USING (product_id) GROUP BY promo_field, promotion
)
SELECT *, actual_units / expected_units AS uplift FROM totals
"""

RESENT_SALES_CORRECTION_SQL = f"""
WITH recurring AS (SELECT feed_file, line, MIN(line_no) AS first_line_no FROM shop_sales_lines GROUP BY feed_file, line),
later AS (SELECT DISTINCT feed_file, line_no FROM shop_sales_lines JOIN recurring USING (feed_file, line) WHERE line_no > first_line_no),
marked AS (
  SELECT v.*, later.line_no IS NOT NULL OR feed_file IN (SELECT feed_file FROM ({RESENT_FEED_FILES_SQL}) r) AS is_repeat
  FROM ({VALID_SALES_ROWS_SQL}) v LEFT JOIN later USING (feed_file, line_no)
)
SELECT store_id, COUNT(*) AS line_count, COUNT(*) FILTER (WHERE is_repeat) AS repeat_count,
       CAST(SUM(sales_d) AS DOUBLE) AS reported_sales, CAST(SUM(revenue_d) AS DOUBLE) AS reported_revenue,
       CAST(SUM(sales_d) FILTER (WHERE NOT is_repeat) AS DOUBLE) AS corrected_sales,
       CAST(SUM(revenue_d) FILTER (WHERE NOT is_repeat) AS DOUBLE) AS corrected_revenue
FROM marked GROUP BY store_id
"""

STORE_REVENUE_ALERTS_SQL = f"""
WITH last AS (SELECT CAST(timezone('UTC', MAX(received_at)) AS DATE) - {DAYS_TO_SETTLE} AS day FROM shop_sales_lines),
daily AS (
  SELECT store_id, sale_date, CAST(SUM(revenue_d) AS DOUBLE) AS revenue
  FROM ({DATED_SALES_SQL}) d, last WHERE sale_date <= day GROUP BY store_id, sale_date
), days AS (
  SELECT store_id, CAST(unnest(generate_series(MIN(sale_date), ANY_VALUE(day), INTERVAL 1 DAY)) AS DATE) AS sale_date
  FROM daily, last GROUP BY store_id
), judged AS (
  SELECT store_id, sale_date, COALESCE(revenue, 0) AS revenue, AVG(COALESCE(revenue, 0)) OVER w AS expected_revenue,
         STDDEV_SAMP(COALESCE(revenue, 0)) OVER w AS deviation, COUNT(*) OVER w AS n
  FROM days LEFT JOIN daily USING (store_id, sale_date)
  WINDOW w AS (PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN {RECENT_DAYS} PRECEDING AND 1 PRECEDING)
)
SELECT store_id, sale_date, revenue, expected_revenue, deviation,
       CASE WHEN revenue > expected_revenue THEN 'high' ELSE 'low' END AS direction
FROM judged WHERE n = {RECENT_DAYS} AND abs(revenue - expected_revenue) > 3 * deviation + 0.000001
"""

PRICE_ELASTICITY_SQL = f"""
SELECT product_id, COUNT(*) AS line_count, COUNT(DISTINCT price) AS price_count,
       CASE WHEN COUNT(DISTINCT price) > 1 THEN regr_slope(ln(sales), ln(price)) END AS elasticity,
       CASE WHEN COUNT(DISTINCT price) > 1 AND MIN(sales) < MAX(sales) THEN regr_r2(ln(sales), ln(price)) END AS r2
FROM ({VALID_SALES_ROWS_SQL}) v GROUP BY product_id
"""

PRODUCT_REVENUE_CLASSES_SQL = f"""
WITH totals AS (
  SELECT product_id, SUM(revenue_d) AS revenue, GREATEST(SUM(revenue_d), 0) AS gain
  FROM ({VALID_SALES_ROWS_SQL}) v GROUP BY product_id
), ranked AS (
  SELECT *, ROW_NUMBER() OVER w AS rank, CAST(SUM(gain) OVER w AS DOUBLE) AS so_far,
         CAST(SUM(gain) OVER w - gain AS DOUBLE) AS before, CAST(SUM(gain) OVER () AS DOUBLE) AS whole
  FROM totals WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT product_id, rank, CAST(revenue AS DOUBLE) AS total_revenue, CASE WHEN whole > 0 THEN so_far / whole END AS cumulative_share,
       CASE WHEN revenue <= 0 THEN 'C' WHEN before * 100 < whole * 80 THEN 'A' WHEN before * 100 < whole * 95 THEN 'B' ELSE 'C' END
       AS revenue_class
FROM ranked
"""


def stock_cover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days each product's latest stock lasts in each store, at the sales rate of four weeks."""
    lines = feed_lines(spark, data_dir)
    valid = valid_sales_rows(lines, keep=["feed_file", "line_no", "received_at"])
    return shelf.stock_cover(valid, demand.report_day(lines), RECENT_DAYS)


def promotion_uplift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold under each promotion, compared with the same products' sales without one."""
    return shelf.promotion_uplift(valid_rows(spark, data_dir))


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of every product's units next week by one linear model of the four weeks before.

    The model is fitted on all weeks but the last eight, which test it; its errors
    over all tested weeks are printed. The weekly table is stored once, since the
    fit, the test and the forecast each read it.
    """
    last_week = demand.last_full_week(demand.report_day(feed_lines(spark, data_dir)))
    weekly = demand.fill_weeks(demand.weekly_units(valid_rows(spark, data_dir), last_week), last_week)
    path = new_path(spark, "weekly_units")
    demand.with_lags(weekly, FORECAST_LAGS).write.parquet(path)
    history = spark.read.parquet(path)

    last_training_week = last_week - TEST_WEEKS * demand.WEEK
    model = demand.fit_forecast(history, FORECAST_LAGS, last_training_week)
    tested = history.filter(F.col("week") > F.lit(last_training_week)).withColumn("prediction", model.prediction()).dropna(subset="prediction")
    errors = metrics.regression_metrics(tested, "units").first()
    print(f"forecast over {errors.test_rows} product weeks: R2 {errors.r2}, RMSE {errors.rmse}, MAE {errors.mae}")
    return demand.next_week_forecast(history, model, FORECAST_LAGS, last_training_week, last_week)


def resent_sales_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far lines that were delivered again inflate each store's units and revenue.

    The valid rows are stored once in two folders: ``is_repeat=false`` is the corrected
    sales table, ``is_repeat=true`` holds the repeats.
    """
    lines = feed_files.mark_repeats(feed_lines(spark, data_dir))
    marked = valid_sales_rows(lines, keep=["feed_file", "line_no", "is_repeat"])
    path = new_path(spark, "corrected_sales")
    write_parquet(marked, path, partition_by=["is_repeat"])
    print(f"corrected sales rows: {path}/is_repeat=false")
    return feed_files.repeats_by_store(spark.read.schema(marked.schema).parquet(path))


def store_revenue_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a store's revenue is far above or below that of its four weeks before."""
    last_day = demand.report_day(feed_lines(spark, data_dir)) - datetime.timedelta(days=DAYS_TO_SETTLE)
    return alerts.revenue_alerts(valid_rows(spark, data_dir), last_day, RECENT_DAYS)


def price_elasticity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each product's units respond to its price."""
    return pricing.price_elasticity(valid_rows(spark, data_dir))


def product_revenue_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in classes A, B and C by the share of revenue that they and better-selling ones bring."""
    return pricing.revenue_classes(valid_rows(spark, data_dir))
