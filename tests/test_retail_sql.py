"""Retail jobs on the sample tables against their cross-check SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import retail
from tests.helpers import assert_same_rows

EXACT = [
    ("sales_by_product", retail.SALES_BY_PRODUCT_SQL),
    ("sales_by_store", retail.SALES_BY_STORE_SQL),
    ("avg_price_by_product", retail.AVG_PRICE_BY_PRODUCT_SQL),
    ("stock_by_product", retail.STOCK_BY_PRODUCT_SQL),
    ("sales_by_promo_type_1", retail.SALES_BY_PROMO_TYPE_1_SQL),
    ("sales_by_promo_type_2", retail.SALES_BY_PROMO_TYPE_2_SQL),
    ("sales_header_removal", retail.SALES_HEADER_REMOVAL_SQL),
    ("sales_lines_parse", retail.SALES_LINES_PARSE_SQL),
    ("sales_lines_quarantine", retail.SALES_LINES_QUARANTINE_SQL),
    ("valid_sales_rows", retail.VALID_SALES_ROWS_COLUMNS_SQL),
    ("top_products_by_revenue", retail.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("promo_type_1_value_counts", retail.PROMO_TYPE_1_VALUE_COUNTS_SQL),
    ("sales_report_reconciliation", retail.SALES_REPORT_RECONCILIATION_SQL),
    ("feed_file_audit", retail.FEED_FILE_AUDIT_SQL),
    ("late_sales_lines", retail.LATE_SALES_LINES_SQL),
    ("resent_feed_files", retail.RESENT_FEED_FILES_SQL),
    ("retail_sales_reports", retail.RETAIL_SALES_REPORTS_SQL),
    ("daily_store_sales", retail.DAILY_STORE_SALES_SQL),
    ("feed_arrival_lag_profile", retail.FEED_ARRIVAL_LAG_PROFILE_SQL),
    ("returns_by_product", retail.RETURNS_BY_PRODUCT_SQL),
    ("revenue_mismatch_by_store", retail.REVENUE_MISMATCH_BY_STORE_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_matches_sql(spark, small_dir, duck_small, name, sql):
    result = getattr(retail, name)(spark, small_dir).collect()
    assert_same_rows(result, duck_small.execute(sql).fetchall())


def test_approximate_median_within_rank_error(spark, small_dir, duck_small):
    got = {r.product_id: (r.n, r.median_price) for r in retail.approx_median_price_by_product(spark, small_dir).collect()}
    prices = {}
    for product_id, price in duck_small.execute(f"SELECT product_id, price FROM ({retail.VALID_SALES_ROWS_SQL}) v").fetchall():
        prices.setdefault(product_id, []).append(price)
    assert set(got) == set(prices)
    for product_id, values in prices.items():
        values.sort()
        n, median = got[product_id]
        assert n == len(values)
        target = -(-n // 2)
        tolerance = max(1, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(values) if v == median]
        assert positions and min(abs(p - target) for p in positions) <= tolerance


def test_approximate_distinct_stores(spark, small_dir, duck_small):
    got = {r.product_id: r.store_count for r in retail.approx_distinct_stores_by_product(spark, small_dir).collect()}
    exact = dict(duck_small.execute(
        f"SELECT product_id, COUNT(DISTINCT store_id) FROM ({retail.VALID_SALES_ROWS_SQL}) v GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert got[k] >= 1 and abs(got[k] - v) <= 0.05 * v + 1


def test_partition_profile_counts_every_valid_row(spark, tiny_dir, duck_tiny):
    profile = retail.sales_lines_partition_profile(spark, tiny_dir).collect()
    assert sum(r.row_count for r in profile) == duck_tiny.execute(
        f"SELECT COUNT(*) FROM ({retail.VALID_SALES_ROWS_SQL}) v").fetchall()[0][0]
    assert len(profile) == profile[0].partition_count


def test_sample_is_repeatable_and_partition_free(spark, tiny_dir):
    first = retail.sample_sales_lines(spark, tiny_dir).collect()
    assert len(first) == 5 and len({(r.feed_file, r.line_no) for r in first}) == 5
    lines = retail.feed_lines(spark, tiny_dir).repartition(7)
    from quarry.operators.sampling import sample_rows

    again = sample_rows(lines.select("feed_file", "line_no", "received_at", "line"), 5, 42, ["feed_file", "line_no"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))


def test_feed_text_round_trip(spark, tiny_dir, duck_tiny):
    result = retail.sales_feed_text_read(spark, tiny_dir).collect()
    expected = duck_tiny.execute(
        "SELECT feed_file, line_no, line FROM shop_sales_lines WHERE feed_file NOT IN "
        "(SELECT feed_file FROM shop_sales_lines WHERE line LIKE '%' || chr(13) || '%' OR line LIKE '%' || chr(10) || '%')"
    ).fetchall()
    assert_same_rows(result, expected)


def test_text_export_layout(spark, tiny_dir):
    rows = retail.sales_report_text_export(spark, tiny_dir).collect()
    assert {r.report for r in rows} == set(retail.retail_reports.REPORTS)
    for r in rows:
        key, *measures = r.text.split(" | ")
        assert key.startswith(r.group_key) and len(key) >= 5
        for m in measures:
            assert len(m) >= 9 and "E" not in m


def test_reports_job_matches_single_reports(spark, tiny_dir):
    reports = retail.retail_sales_reports(spark, tiny_dir)
    single = retail.sales_by_store(spark, tiny_dir)
    got = reports.filter(F.col("report") == "sales_by_store").select("group_key", "total_sales", "total_revenue")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, single.collect()))


def test_feed_text_names_with_spaces_and_plus(spark):
    import tempfile

    from quarry.sources.feed_text import read_feed_folder, write_feed_files

    # Made-up feed files whose names need escaping in URIs.
    rows = [("feed/a b/x+y.csv", 1, "first"), ("feed/a b/x+y.csv", 2, ""), ("feed/a b/x+y.csv", 3, "ü,ß"),
            ("feed/100%/z.csv", 1, "only")]
    df = spark.createDataFrame(rows, "feed_file string, line_no long, line string")
    root = tempfile.mkdtemp(prefix="quarry-feed-")
    assert write_feed_files(df, root) == 2
    assert sorted(map(tuple, read_feed_folder(spark, root).collect())) == sorted(rows)


def test_feed_folder_read_in_splits(spark):
    import os
    import tempfile

    from quarry.sources.feed_text import read_feed_folder, write_feed_files

    # Made-up feed files large enough to be cut into several splits, one of which starts
    # with a byte-order mark, plus an empty file.
    rows = [(f"feed/d{f}/file_{f}.csv", i, "" if i % 97 == 0 else f"line {i} of {f} " + "x" * (i % 13))
            for f in range(3) for i in range(1, 2001)]
    rows[0] = (rows[0][0], 1, "\ufefffirst")
    df = spark.createDataFrame(rows, "feed_file string, line_no long, line string")
    root = tempfile.mkdtemp(prefix="quarry-feed-")
    write_feed_files(df, root)
    open(os.path.join(root, "feed", "empty.csv"), "w").close()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = read_feed_folder(spark, root)
        assert split.rdd.getNumPartitions() > 3
        assert sorted(map(tuple, split.collect())) == sorted(rows)
        # Lines keep their numbers when files would now be split in another way.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        assert sorted(map(tuple, split.select("*").collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_arrival_lag_buckets_add_up(spark, tiny_dir):
    rows = retail.feed_arrival_lag_profile(spark, tiny_dir).collect()
    assert rows
    for r in rows:
        assert r.valid_rows == r.on_time + r.late_1_7 + r.late_8_30 + r.late_over_30 + r.undated
