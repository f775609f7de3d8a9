"""Global ranking without moving all rows to one task.

A window ordered over the whole table runs in a single task. Instead, the
rows are range-partitioned and sorted (Spark's distributed sort), each
row's position inside its sorted partition is recorded, and a table with
one row per partition supplies the number of rows before it. That table is
bounded by the number of shuffle partitions, so broadcasting it is safe.

The sorted rows are written once to the shared folder so that positions are
computed from one fixed sort, even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from quarry.session import new_path


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank", sums: list[str] | None = None) -> DataFrame:
    """Add a 1-based position of each row in the given total order.

    Rows that tie on every order column receive consecutive ranks in an
    unspecified order, which only matters when such rows differ elsewhere.
    For each column named in `sums`, ``<name>_before`` is its sum over all
    earlier rows and ``<name>_all`` that over all rows; both are null if the sum
    is too large for the column's type.
    """
    spark = df.sparkSession
    sums = sums or []
    path = new_path(spark, "ranked")
    (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    stored = spark.read.parquet(path)
    per_part = stored.groupBy("_part").agg(
        F.count("*").alias("_n"), F.min("_pos").alias("_first"), *[F.try_sum(c).alias(f"_sum_{c}") for c in sums]
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        *[_sum_so_far(f"_sum_{c}", before).alias(f"_before_{c}") for c in sums],
        *[_sum_so_far(f"_sum_{c}", whole).alias(f"{c}_all") for c in sums],
    )
    ranked = stored.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)
    )
    if sums:
        inside = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
        types = dict(df.dtypes)
        ranked = ranked.withColumns(
            {f"{c}_before": F.try_add(f"_before_{c}", _sum_so_far(c, inside)).try_cast(types[c]) for c in sums}
        )
    return ranked.drop("_part", "_pos", "_first", "_before", *[f"_before_{c}" for c in sums])


def _sum_so_far(name: str, window: WindowSpec) -> Column:
    """Sum over a window: 0 without rows, null if a value is missing or the sum is too large."""
    complete = F.count("*").over(window) == F.count(name).over(window)
    return F.when(F.count("*").over(window) == 0, F.lit(0)).when(complete, F.try_sum(name).over(window))
