"""Weekly units per product, with the weeks before each as features of a forecast."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numbers import exact_sum
from quarry.operators import least_squares
from quarry.operators.feed_files import sale_date, utc_date

WEEK = datetime.timedelta(days=7)


def report_day(lines: DataFrame) -> datetime.date:
    """UTC date of the latest arrival of any feed line; an empty feed has no rows to report anyway."""
    return lines.agg(F.max("received_at").alias("latest")).select(utc_date("latest")).first()[0] or datetime.date(1970, 1, 1)


def last_full_week(day: datetime.date) -> datetime.date:
    """Monday of the latest week from Monday to Sunday that ended before the day."""
    return day - datetime.timedelta(days=day.weekday()) - WEEK


def weekly_units(valid: DataFrame, last_week: datetime.date) -> DataFrame:
    """product_id, week (its Monday) and units for every week up to the last that has valid dated rows."""
    weeks = valid.select("product_id", "sales", F.trunc(sale_date(), "week").alias("week"))
    return weeks.filter(F.col("week") <= F.lit(last_week)).groupBy("product_id", "week").agg(
        exact_sum(F.col("sales")).alias("units")
    )


def fill_weeks(weekly: DataFrame, last_week: datetime.date) -> DataFrame:
    """All weeks from a product's first to the last one, with 0 units where it has no row."""
    following = F.lead("week").over(Window.partitionBy("product_id").orderBy("week"))
    spans = weekly.withColumn("until", F.coalesce(F.date_sub(following, 7), F.lit(last_week)))
    every = F.explode(F.sequence("week", "until", F.expr("interval 7 days"))).alias("filled")
    return spans.select("product_id", "week", "units", every).select(
        "product_id", F.col("filled").alias("week"), F.when(F.col("filled") == F.col("week"), F.col("units")).otherwise(0.0).alias("units")
    )


def lag_names(n_lags: int) -> list[str]:
    return [f"lag_{i}" for i in range(1, n_lags + 1)]


def with_lags(filled: DataFrame, n_lags: int) -> DataFrame:
    """Adds lag_1 to lag_n: the units one to n weeks earlier, null before a product's first week."""
    earlier = Window.partitionBy("product_id").orderBy("week")
    return filled.withColumns({name: F.lag("units", i).over(earlier) for i, name in enumerate(lag_names(n_lags), 1)})


def fit_forecast(history: DataFrame, n_lags: int, last_training_week: datetime.date) -> least_squares.LinearModel:
    """One linear model for all products that predicts a week's units from those of the weeks before."""
    lags = lag_names(n_lags)
    training = history.filter(F.col(lags[-1]).isNotNull() & (F.col("week") <= F.lit(last_training_week)))
    found = least_squares.moments_by(training, [*lags, "units"], F.lit(0))
    return least_squares.fit(found.get(0, least_squares.no_moments([*lags, "units"])), lags, "units")


def next_week_forecast(history: DataFrame, model: least_squares.LinearModel, n_lags: int,
                       last_training_week: datetime.date, last_week: datetime.date) -> DataFrame:
    """Per product: forecast_week, last_week_units, forecast_units and test_mae.

    The forecast is null for products with fewer weeks than the model looks back, and
    the error null for those without a week after training that the model can predict.
    """
    lags = lag_names(n_lags)
    is_last = F.col("week") == F.lit(last_week)
    # Next week's lags are this week's units and the lags of this week but the oldest.
    shifted = dict(zip(lags, [F.col("units"), *map(F.col, lags[:-1])], strict=True))
    is_test = F.col("week") > F.lit(last_training_week)
    return history.groupBy("product_id").agg(
        F.lit(last_week + WEEK).alias("forecast_week"),
        F.max(F.when(is_last, F.col("units"))).alias("last_week_units"),
        F.max(F.when(is_last, model.prediction(shifted))).alias("forecast_units"),
        F.avg(F.when(is_test, F.abs(F.col("units") - model.prediction()))).alias("test_mae"),
    )
