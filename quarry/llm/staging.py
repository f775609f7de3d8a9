"""Shared steps of the text operators: staged tables and Arrow row mapping.

A staged table is written once below the session's shared checkpoint folder
and read back. It cuts the lineage, so a lost executor costs a re-read and not
a recomputation, and it fixes row ids that were given out while writing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.llm.memo import begin_step
from quarry.session import new_path, read_table

# Rows of an Arrow batch that map_columns hands over at a time.
SLICE_ROWS = 1000
# Bytes of text in one slice of text_slices.
SLICE_BYTES = 8 << 20


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared folder and read it back with the same columns."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return read_table(spark, data_dir, "documents")


def map_columns(
    df: DataFrame,
    columns: list[str],
    function: Callable[..., dict[str, list]],
    schema: str,
    text: str | None = None,
) -> DataFrame:
    """Apply a function of column lists to every slice of rows.

    The function takes one Python list per named column and returns a dict of
    equally long lists, one per field of the schema; it may return more or
    fewer rows than it was given. With the name of a text column, a slice is also
    bounded by the bytes of its texts (see `text_slices`).
    """
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin_step(function.__qualname__)
        for batch in text_slices(batches, text) if text else batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                found = function(*(part.column(i).to_pylist() for i in range(part.num_columns)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[f.name], type=f.type) for f in arrow_schema], schema=arrow_schema
                )

    return df.select(*columns).mapInArrow(run, schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Batches cut so that the texts of a slice hold SLICE_BYTES at most, or are a single text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(False).astype(np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end


def _arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(StructType.fromDDL(schema))
