"""Stock cover and promotion uplift: what the feed says about shelves and offers."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import exact_sum
from quarry.operators.feed_files import sale_date
from quarry.session import new_path

# Texts of a promotion field that mean no promotion, in lower case and without outer spaces.
NO_PROMOTION = ["", "none"]
PROMOTION_FIELDS = ["promo_type_1", "promo_type_2"]


def stock_cover(valid_with_arrival: DataFrame, day: datetime.date, recent_days: int = 28) -> DataFrame:
    """Per product and store: latest stock, recent units, and how many days the stock lasts at that rate.

    The latest row is the one of the latest sale date, then arrival, file name and
    line number. It is found like a maximum, in the same aggregation as the units of
    the days that end with `day`, so tasks combine their rows before any move. Rows
    without a real date, or dated after `day`, do not count.
    """
    dated = valid_with_arrival.withColumn("sale_date", sale_date()).filter(F.col("sale_date") <= F.lit(day))
    is_recent = F.col("sale_date") > F.lit(day - datetime.timedelta(days=recent_days))
    latest = F.max(F.struct("sale_date", "received_at", "feed_file", "line_no", "stock"))
    units = exact_sum(F.when(is_recent, F.col("sales")))
    pairs = dated.groupBy("product_id", "store_id").agg(latest.alias("latest"), F.coalesce(units, F.lit(0.0)).alias("recent_units"))
    return pairs.select(
        "product_id", "store_id", F.col("latest.sale_date").alias("stock_date"), F.col("latest.stock").alias("stock"), "recent_units",
        F.when(F.col("recent_units") != 0, F.col("latest.stock") / (F.col("recent_units") / recent_days)).alias("days_of_cover"),
    )


def promotion(field: str) -> Column:
    """A row's promotion without regard to case and outer spaces, or null if it has none."""
    name = F.lower(F.trim(field))
    return F.when(~name.isin(NO_PROMOTION), name)


def promotion_uplift(valid: DataFrame) -> DataFrame:
    """Units sold under each promotion against what the same products sell per line without one.

    Returns promo_field, promotion, line_count, compared_lines, actual_units,
    expected_units and uplift. Lines are first counted by product and promotions, so
    a product that holds most lines is a few rows when it meets its base. Lines of
    products that are never sold without a promotion are not compared.
    """
    first, second = PROMOTION_FIELDS
    counted = valid.groupBy("product_id", promotion(first).alias(first), promotion(second).alias(second)).agg(
        F.count("*").alias("lines"), exact_sum(F.col("sales")).alias("units")
    )
    path = new_path(valid.sparkSession, "promoted_units")  # read twice below, computed once
    counted.write.parquet(path)
    counted = valid.sparkSession.read.parquet(path)
    base = counted.filter(F.col(first).isNull() & F.col(second).isNull()).select("product_id", (F.col("units") / F.col("lines")).alias("base"))
    fields = F.array(*[F.struct(F.lit(f).alias("promo_field"), F.col(f).alias("promotion")) for f in PROMOTION_FIELDS])
    promoted = counted.select("product_id", "lines", "units", F.inline(fields)).filter("promotion is not null")
    compared = F.col("base").isNotNull()
    totals = promoted.join(base, "product_id", "left").groupBy("promo_field", "promotion").agg(
        F.sum("lines").alias("line_count"),
        F.coalesce(F.sum(F.when(compared, F.col("lines"))), F.lit(0)).alias("compared_lines"),
        exact_sum(F.when(compared, F.col("units"))).alias("actual_units"),
        exact_sum(F.col("lines") * F.col("base")).alias("expected_units"),
    )
    return totals.withColumn("uplift", F.col("actual_units") / F.col("expected_units"))
