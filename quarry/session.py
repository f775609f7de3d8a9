"""Session construction and shared working storage.

Jobs that must store intermediate or final tables (cleaned Parquet, saved
models, report folders) write below the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. That folder is read from the session; a private one
is created only when the session runs in local mode and none is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "quarry",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time, and splits skewed join partitions; the session time zone is
    pinned to UTC because feed arrival times are compared as UTC dates.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Writes into a few partition folders keep a file open for each instead of sorting all rows.
        "spark.sql.maxConcurrentOutputFileWriters": "8",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the session's checkpoint folder. In local mode without one, a
    private folder is created and registered as the checkpoint folder; on a
    cluster a missing setting is an error, since a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; jobs need a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(local)
    return local


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path below the shared folder for one output."""
    return f"{shared_dir(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', for local paths and URIs alike."""
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def table_path(data_dir: str, table: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet") if "://" not in data_dir else join_path(
        data_dir, f"{table}.parquet"
    )


def read_table(spark: SparkSession, data_dir: str, table: str):
    """Scan a named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, table))
