"""The sales feed as a folder of CSV text files.

Writing: each feed file becomes one text file under a root folder, with its
lines in line order, each followed by a line feed, encoded as UTF-8. The
lines of one file are brought to one task by hashing the file name, sorted
there, and streamed to storage batch by batch, so memory use does not grow
with file size.

Reading: a line feed is the only line separator (a carriage return stays
part of its line). Large files are split across tasks; a line's number is its
position within its split plus the number of lines in the earlier splits of
the same file, taken from a small per-split table. How files are split can
change from one scan to the next, so the text is scanned once and stored with
each line's split; numbers come from that. The text reader takes a byte-order mark off the start of a file; a file whose lines are shorter than
the file itself gets it back.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import new_path
from quarry.sources.tables import write_parquet

BYTE_ORDER_MARK = "\ufeff"

FEED_TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


def write_feed_files(lines: DataFrame, root: str) -> int:
    """Write each feed_file's lines as a text file below `root`; return the file count.

    `lines` has columns feed_file, line_no and line. Files are written by the
    executors; a retried task rewrites its files from the start.
    """
    ordered = (
        lines.select("feed_file", "line_no", "line")
        .repartition("feed_file")
        .sortWithinPartitions("feed_file", "line_no")
    )

    def write_partition(batches):
        import pandas as pd
        import pyarrow.fs as pafs

        if "://" in root or root.startswith("file:"):
            fs, base = pafs.FileSystem.from_uri(root)
        else:
            fs, base = pafs.LocalFileSystem(), root
        current, stream, written = None, None, []
        try:
            for batch in batches:
                if batch.empty:
                    continue
                starts = batch["feed_file"].ne(batch["feed_file"].shift()).cumsum()
                for _, run in batch.groupby(starts, sort=False):
                    name = run["feed_file"].iloc[0]
                    if name != current:
                        if stream is not None:
                            stream.close()
                        path = f"{base.rstrip('/')}/{name.lstrip('/')}"
                        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                        stream = fs.open_output_stream(path)
                        current = name
                        written.append(name)
                    stream.write(("\n".join(run["line"].tolist()) + "\n").encode("utf-8"))
        finally:
            if stream is not None:
                stream.close()
        yield pd.DataFrame({"feed_file": written})

    result = ordered.mapInPandas(write_partition, "feed_file string")
    return result.count()


def _relative_path(file_path, root: str):
    marker = urlparse(root).path.rstrip("/") + "/"
    # File paths come as URIs (%-escaped); a literal '+' must not become a space.
    decoded = F.url_decode(F.regexp_replace(file_path, r"\+", "%2B"))
    return F.substring(decoded, F.instr(decoded, F.lit(marker)) + F.lit(len(marker)), 1 << 30)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_path(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_feed_folder(spark: SparkSession, root: str) -> DataFrame:
    """One row per text line of every file below `root`.

    Columns: feed_file (path relative to `root`), line_no (1-based position
    in its file) and line (text without the line feed, byte for byte).
    """
    raw = (
        spark.read.schema(FEED_TEXT_SCHEMA)
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(root)
        .select(
            F.col("value").alias("line"),
            F.octet_length("value").alias("line_bytes"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_size").alias("file_size"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    lines = _stored(raw, "feed_text_lines")
    splits = lines.groupBy("file_path", "block_start").agg(
        F.count("*").alias("split_lines"),
        F.min("row_id").alias("first_row_id"),
        F.sum(F.col("line_bytes") + 1).alias("split_bytes"),
        F.first("file_size").alias("file_size"),
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path",
        "block_start",
        "first_row_id",
        F.coalesce(F.sum("split_lines").over(earlier), F.lit(0)).alias("lines_before"),
        (F.sum("split_bytes").over(Window.partitionBy("file_path")) < F.col("file_size")).alias("lost_mark"),
    )
    # Stored too, so that Spark knows its size and broadcasts it only if it is small.
    offsets = _stored(offsets, "feed_text_splits")
    line_no = F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + F.lit(1)
    placed = lines.select("line", "file_path", "block_start", "row_id").join(offsets, ["file_path", "block_start"])
    numbered = placed.withColumn("line_no", line_no)
    marked = (F.col("line_no") == 1) & F.col("lost_mark")
    return numbered.select(
        _relative_path(F.col("file_path"), root).alias("feed_file"),
        "line_no",
        F.when(marked, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line")).alias("line"),
    )
