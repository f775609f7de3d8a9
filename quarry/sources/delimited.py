"""Headed CSV files: export, read with a declared schema, and type inference.

Exports write one header line of column names, nulls as empty fields and
NaN as ``NaN``; doubles are written by Spark in their shortest exact form, so
they read back to the same value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Spark type names reported by schema inference.
TYPE_NAMES = {
    T.IntegerType: "int",
    T.LongType: "bigint",
    T.DoubleType: "double",
    T.StringType: "string",
}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write `df` as headed CSV below `path`; fails if the path exists.

    Spaces around text are kept. Empty strings are quoted so that they stay distinct from nulls.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("nanValue", "NaN")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read headed CSV. With a schema there is no inference pass over the data."""
    reader = (
        spark.read.option("header", "true")
        .option("nullValue", "")
        .option("nanValue", "NaN")
        .option("mode", "FAILFAST")
    )
    if schema is None:
        reader = reader.option("inferSchema", "true").option("samplingRatio", "1.0")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as a table: column_name, position, data_type, nullable."""
    rows = [
        (field.name, i + 1, TYPE_NAMES.get(type(field.dataType), field.dataType.simpleString()), bool(field.nullable))
        for i, field in enumerate(schema.fields)
    ]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, nullable boolean")


def infer_csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """Infer column names and types of headed CSV from all its values."""
    return schema_rows(spark, read_csv(spark, path).schema)
