"""Tables that change by versions: each version writes its changed rows, and readers switch to it whole.

A version is a folder of its own and counts once it is complete, so a stop in
the middle of a write leaves the earlier table readable. Most versions hold
changed rows only. Every so often one holds the whole table, so a reader opens
a bounded number of folders however many versions there are.

Nothing is overwritten or removed. Folders older than the latest whole version
are no longer opened by new readers; whoever runs the job may archive them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import join_path

# A whole version follows after so many folders.
FOLDERS_READ = 20
WHOLE, CHANGES = "whole", "changes"


def folder_name(version: int, kind: str) -> str:
    """A new folder name; names sort by version, and a repeated version gets another name."""
    return f"{version:012d}-{kind}-{uuid.uuid4().hex[:12]}"


def current_folders(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """Complete folders that make up the table, newest first, or what it was before a version."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    names = sorted((status.getPath().getName() for status in files.listStatus(path)), reverse=True)
    found: dict[int, str] = {}
    for name in names:
        version, kind, _ = name.split("-")
        if before is not None and int(version) >= before or int(version) in found:
            continue
        if files.exists(hadoop.Path(join_path(root, name, "_SUCCESS"))):
            found[int(version)] = join_path(root, name)
            if kind == WHOLE:
                break
    return list(found.values())


def _latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest version for every key."""
    others = [c for c in rows.columns if c not in [*keys, "version"]]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("version", *others)).alias("latest"))
    return latest.select(*keys, "latest.*").select(*rows.columns)


def write_version(changes: DataFrame, root: str, version: int, keys: list[str]) -> None:
    """Add or replace the rows of the given keys; `changes` has one row per key and is read once.

    Only earlier versions are read, so a version that is written again after a
    failure gives the same table.
    """
    spark = changes.sparkSession
    earlier = current_folders(spark, root, before=version)
    rows = changes.withColumn("version", F.lit(version).cast("long"))
    if not earlier:
        kind = WHOLE
    elif len(earlier) < FOLDERS_READ:
        kind = CHANGES
    else:
        kind = WHOLE
        rows = _latest_rows(spark.read.schema(rows.schema).parquet(*earlier).unionByName(rows), keys)
    rows.write.parquet(join_path(root, folder_name(version, kind)))


def read_latest(spark: SparkSession, root: str, schema: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The current table, or what it was before a version; no rows if nothing has been written."""
    folders = current_folders(spark, root, before)
    if not folders:
        # The limit tells Spark that there are no rows, so that a join with them shuffles nothing.
        return spark.createDataFrame([], schema).limit(0)
    rows = spark.read.schema(f"{schema}, version long").parquet(*folders)
    return (rows if len(folders) == 1 else _latest_rows(rows, keys)).drop("version")
