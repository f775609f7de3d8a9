"""Shared working storage, table paths and table writes."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from quarry.session import join_path, new_path, shared_dir, table_path
from quarry.sources import tables


def test_outputs_go_below_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    assert root == shared_dir(spark)
    first, second = new_path(spark, "out"), new_path(spark, "out")
    assert first != second
    assert first.startswith(root + "/quarry/out-") and second.startswith(root + "/quarry/out-")


def test_paths_for_local_folders_and_uris():
    assert join_path("s3a://bucket/root/", "a", "/b/") == "s3a://bucket/root/a/b"
    assert table_path("/data/sf1", "car_specs") == "/data/sf1/car_specs.parquet"
    assert table_path("s3a://bucket/data", "car_specs") == "s3a://bucket/data/car_specs.parquet"


def test_partitioned_write_sorts_nothing(spark, tmp_path, monkeypatch):
    seen, write = [], DataFrameWriter.parquet

    def write_and_note(self, path):
        seen.append(spark.conf.get(tables.OPEN_FILES_KEY))
        write(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_note)
    before = spark.conf.get(tables.OPEN_FILES_KEY)
    spark.conf.set(tables.OPEN_FILES_KEY, "0")  # Spark's default, by which each task sorts its rows by folder
    try:
        tables.write_parquet(spark.range(9).selectExpr("id", "id % 2 as part"), str(tmp_path / "t"), partition_by=["part"])
        assert (seen, spark.conf.get(tables.OPEN_FILES_KEY)) == ([str(tables.OPEN_FILES)], "0")
    finally:
        spark.conf.set(tables.OPEN_FILES_KEY, before)
    assert spark.read.parquet(str(tmp_path / "t")).filter("part = 1").count() == 4
