"""Product ranges and prices: which products bring the revenue, and how sales respond to price."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import exact_sum, exact_total
from quarry.operators.ranking import with_global_rank


def price_elasticity(valid: DataFrame) -> DataFrame:
    """Per product: line_count, price_count, elasticity and r2.

    The elasticity is the least-squares slope of log sales over log price, every
    row weighing the same. A product with one price has none, and r2 is null too
    where all sales are equal. Rows of a product are combined by price before
    they move, so a product that holds most rows does not land in one task.
    """
    log_sales, log_price = F.ln("sales"), F.ln("price")
    fitted = valid.groupBy("product_id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("price").alias("price_count"),
        F.regr_slope(log_sales, log_price).alias("slope"),
        F.regr_r2(log_sales, log_price).alias("explained"),
        (F.min("sales") < F.max("sales")).alias("sales_vary"),
    )
    return fitted.select(
        "product_id", "line_count", "price_count",
        F.when(F.col("price_count") > 1, F.col("slope")).alias("elasticity"),
        F.when((F.col("price_count") > 1) & F.col("sales_vary"), F.col("explained")).alias("r2"),
    )


def revenue_classes(valid: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Products by falling revenue, with the share that each and those before it bring, and a class.

    Returns product_id, rank, total_revenue, cumulative_share and revenue_class.
    A product is in class A if those ranked before it bring less than `a_percent` of
    all revenue, else in B below `b_percent`, else in C. Products without positive
    revenue are in C and count as 0. Sums are compared as exact decimals, and in
    floating point only if they are too large for one.
    """
    revenue = F.col("revenue")
    totals = valid.groupBy("product_id").agg(exact_sum(revenue).alias("total_revenue"), exact_total(revenue).alias("exact"))
    totals = totals.withColumns({
        "gain": F.greatest("total_revenue", F.lit(0.0)),
        "exact_gain": F.when(F.col("exact") > 0, F.col("exact")).when(F.col("exact") <= 0, F.lit(0)).cast("decimal(38,18)"),
    })
    order = [F.col("total_revenue").desc(), F.col("exact").desc(), F.col("product_id").asc()]
    ranked = with_global_rank(totals, order, sums=["gain", "exact_gain"])

    def below(percent: int):
        exactly = F.col("exact_gain_before") * F.lit(Decimal(100)) < F.col("exact_gain_all") * F.lit(Decimal(percent))
        return F.coalesce(exactly, F.col("gain_before") * 100 < F.col("gain_all") * percent)

    exact_share = (F.col("exact_gain_before") + F.col("exact_gain")).cast("double") / F.col("exact_gain_all").cast("double")
    share = F.coalesce(exact_share, (F.col("gain_before") + F.col("gain")) / F.col("gain_all"))
    return ranked.select(
        "product_id", "rank", "total_revenue",
        F.when(F.col("gain_all") > 0, share).alias("cumulative_share"),
        F.when(F.col("total_revenue") <= 0, "C").when(below(a_percent), "A").when(below(b_percent), "B").otherwise("C").alias("revenue_class"),
    )
