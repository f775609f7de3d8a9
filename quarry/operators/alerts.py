"""Days on which a store's revenue leaves the range of the weeks before."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import exact_sum
from quarry.operators.feed_files import sale_date

# Revenue that differs by no more than this from a limit has not crossed it.
ROUNDING = 1e-6


def daily_revenue(valid: DataFrame, last_day: datetime.date, days: int) -> DataFrame:
    """Revenue per store and day, with 0 on up to `days` days without rows after each day with rows."""
    known = valid.withColumn("sale_date", sale_date()).filter(F.col("sale_date") <= F.lit(last_day))
    daily = known.groupBy("store_id", "sale_date").agg(exact_sum(F.col("revenue")).alias("revenue"))
    following = F.lead("sale_date").over(Window.partitionBy("store_id").orderBy("sale_date"))
    until = F.least(F.date_sub(following, 1), F.date_add("sale_date", days), F.lit(last_day))
    spans = daily.withColumn("until", until)
    every = F.explode(F.sequence("sale_date", "until")).alias("day")
    return spans.select("store_id", "sale_date", "revenue", every).select(
        "store_id", F.col("day").alias("sale_date"), F.when(F.col("day") == F.col("sale_date"), F.col("revenue")).otherwise(0.0).alias("revenue")
    )


def revenue_alerts(valid: DataFrame, last_day: datetime.date, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Days whose revenue is more than so many deviations from the mean of the store's `days` days before.

    Returns store_id, sale_date, revenue, expected_revenue, deviation and direction
    ('high' or 'low'). A store's days begin with its first sale; its first `days` days
    are not judged. Days without sales count with 0. Of a longer gap only the first
    `days` days are filled: later ones follow nothing but zeros, so none is an alert,
    and the day after the gap has the same zeros before it either way.
    """
    before = Window.partitionBy("store_id").orderBy("sale_date").rowsBetween(-days, -1)
    judged = daily_revenue(valid, last_day, days).select(
        "store_id", "sale_date", "revenue",
        F.avg("revenue").over(before).alias("expected_revenue"),
        F.stddev_samp("revenue").over(before).alias("deviation"),
        F.count("*").over(before).alias("days_before"),
    )
    gap = F.col("revenue") - F.col("expected_revenue")
    crossed = (F.col("days_before") == days) & (F.abs(gap) > deviations * F.col("deviation") + ROUNDING)
    return judged.filter(crossed).withColumn("direction", F.when(gap > 0, "high").otherwise("low")).drop("days_before")
