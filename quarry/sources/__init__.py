"""Readers and writers: CSV, feed text folders, Parquet and text reports."""

from quarry.sources.delimited import export_csv, infer_csv_schema, read_csv, schema_rows
from quarry.sources.feed_text import read_feed_folder, write_feed_files
from quarry.sources.tables import read_parquet, write_parquet, write_text_folders

__all__ = [
    "export_csv",
    "infer_csv_schema",
    "read_csv",
    "read_feed_folder",
    "read_parquet",
    "schema_rows",
    "write_feed_files",
    "write_parquet",
    "write_text_folders",
]
