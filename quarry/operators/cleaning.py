"""Cleaning and profiling of flat tables.

Duplicate rows are rows equal in every column, null equal to null and NaN
equal to NaN (Spark normalises NaN in grouping keys). A row is missing a
value when any column is null, or NaN for floating-point columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_complete(df: DataFrame) -> Column:
    """True when no column of the row is null or NaN."""
    checks = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        ok = c.isNotNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        checks.append(ok)
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once."""
    return df.dropDuplicates()


def drop_missing(df: DataFrame) -> DataFrame:
    """Rows with a value (not null, not NaN) in every column."""
    return df.filter(is_complete(df))


def distinct_complete_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with no missing value; filtering first shrinks the shuffle."""
    return drop_duplicates(drop_missing(df))


def select_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Project the named columns, in the given order."""
    return df.select(*[F.col(f"`{c}`") for c in cols])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns in place; names not present are ignored."""
    return df.withColumnsRenamed(mapping)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row_count (all rows) and column_count."""
    return df.agg(F.count("*").alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def distinct_row_counts(df: DataFrame) -> DataFrame:
    """One row per distinct row with its number of copies and completeness."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("_copies")).withColumn(
        "_complete", is_complete(df)
    )


def cleaning_audit(df: DataFrame, clean_name: str = "rows_clean") -> DataFrame:
    """Row counts raw, after removing duplicates, and of distinct complete rows.

    One shuffle: rows are grouped by all columns (combined within each task
    first, so heavily repeated rows are cheap), and the three counts are
    sums over the groups.
    """
    groups = distinct_row_counts(df)
    return groups.agg(
        F.sum("_copies").cast("long").alias("rows_raw"),
        F.count("*").alias("rows_deduplicated"),
        F.count_if(F.col("_complete")).alias(clean_name),
    ).select(
        F.coalesce("rows_raw", F.lit(0)).cast("long").alias("rows_raw"),
        "rows_deduplicated",
        clean_name,
    )


def scatter_bins(df: DataFrame, x: str, y: str, x_width: float, y_width: float,
                 x_bin: str = "x_bin", y_bin: str = "y_bin") -> DataFrame:
    """Rows per grid cell of two numeric columns: floor(x / x_width), floor(y / y_width)."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return rows.groupBy(
        F.floor(F.col(x) / F.lit(x_width)).cast("long").alias(x_bin),
        F.floor(F.col(y) / F.lit(y_width)).cast("long").alias(y_bin),
    ).agg(F.count("*").alias("row_count"))
