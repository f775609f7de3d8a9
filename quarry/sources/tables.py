"""Parquet tables and text report folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.formatting import figure_text
from quarry.functions.numbers import exact

# Files that a task keeps open in a partitioned write; it sorts its rows only if they go to more folders.
OPEN_FILES = 8
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Store a table as Parquet. By default an existing path is an error, never overwritten.

    A partitioned table is written with a file open for each of a few folders, so that
    no task has to hold and sort its rows by folder.
    """
    if not partition_by:
        df.write.mode(mode).parquet(path)
        return
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_KEY)
    conf.set(OPEN_FILES_KEY, str(max(int(before), OPEN_FILES)))
    try:
        df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(OPEN_FILES_KEY, before)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def python_text(value: Column) -> Column:
    """A string rendered the way Python prints a str inside a tuple: quoted and escaped."""
    escaped = F.regexp_replace(F.regexp_replace(value, r"\\", r"\\\\"), "\n", r"\\n")
    use_double = F.instr(value, "'") > 0
    single = F.concat(F.lit("'"), F.regexp_replace(escaped, "'", r"\\'"), F.lit("'"))
    double = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.when(use_double & (F.instr(value, '"') == 0), double).otherwise(single)


def python_number(value: Column) -> Column:
    """A double in plain decimal notation with at least one decimal, e.g. 3.0 or 15.25."""
    return F.when(value.isNull(), F.lit("None")).otherwise(figure_text(exact(value), value))


def pair_line(key: Column, *values: Column) -> Column:
    """('key', (a, b)) for two values, ('key', a) for one."""
    if len(values) == 1:
        inner = python_number(values[0])
    else:
        inner = F.concat(F.lit("("), F.concat_ws(", ", *[python_number(v) for v in values]), F.lit(")"))
    return F.concat(F.lit("("), python_text(key), F.lit(", "), inner, F.lit(")"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line (column ``line``) of the files below `path`; a line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_report_text(df: DataFrame, path: str, key: str, values: list[str]) -> None:
    """Store a report as lines ``('key', (a, b))`` or ``('key', a)``; fails if `path` exists."""
    df.select(pair_line(F.col(key), *[F.col(v) for v in values]).alias("text")).write.mode("errorifexists").text(path)


def write_text_folders(lines: DataFrame, root: str, folder_col: str, text_col: str = "text") -> None:
    """Write text lines into one sub-folder per value of `folder_col`; fails if `root` exists."""
    lines.select(folder_col, text_col).write.mode("errorifexists").partitionBy(folder_col).text(root)
