"""Streaming jobs on a landing folder built by the test, with stops and restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators import retail_reports, sales_lines
from quarry.streaming import versions

HEADER = sales_lines.SALES_HEADER

# Made-up feed files arriving in three drops; the third drop re-delivers f1
# under its old name and sends its content again under a new name.
DROPS = [
    {"f1": [HEADER, "P1,S1,2024-01-10,2,10.5,7,5.25,A,,X", "P2,S1,2024-01-10,1,2,1,2,B,,Y", "bad,line"]},
    {"f2": [HEADER, "P1,S2,2024-01-11,1,4.75,3,4.75,A,,X", "P3,S2,2024-01-02,1,1,1,1,A,,X", "P1,S2,2024-01-11,NaN,1,1,1,A,,X"]},
    {"f1": [HEADER, "P1,S1,2024-01-10,2,10.5,7,5.25,A,,X", "P2,S1,2024-01-10,1,2,1,2,B,,Y", "bad,line"],
     "f1_resend": [HEADER, "P1,S1,2024-01-10,2,10.5,7,5.25,A,,X", "P2,S1,2024-01-10,1,2,1,2,B,,Y", "bad,line"]},
]
ARRIVAL = ["2024-01-10 20:00:00", "2024-01-11 20:00:00", "2024-01-12 20:00:00"]


def _land(spark, landing, index):
    rows = [(name, i + 1, ARRIVAL[index], text) for name, lines in DROPS[index].items() for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "feed_file string, line_no long, received_at string, line string")
    df.withColumn("received_at", F.to_timestamp("received_at")).coalesce(1).write.parquet(f"{landing}/drop={index}")


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="quarry-stream-test-")
    return f"{root}/landing", f"{root}/out", f"{root}/checkpoint"


def test_versions_show_changed_rows_and_open_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "FOLDERS_READ", 3)
    root, expected = str(tmp_path / "table"), {}
    for version in range(9):
        changes = {None: version, f"k{version % 4}": -version, f"new{version}": version}
        expected |= changes
        rows = spark.createDataFrame(list(changes.items()), "key string, value long").coalesce(1)
        versions.write_version(rows, root, version, ["key"])
        assert len(versions.current_folders(spark, root)) <= 3
        found = versions.read_latest(spark, root, "key string, value long", ["key"])
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected.items(), key=str)
    before = versions.read_latest(spark, root, "key string, value long", ["key"], before=1)
    assert sorted(map(tuple, before.collect()), key=str) == [("k0", 0), ("new0", 0), (None, 0)]


def test_versions_without_an_end_do_not_count(spark, tmp_path):
    root = str(tmp_path / "table")
    schema = "key string, value long"
    assert versions.read_latest(spark, root, schema, ["key"]).count() == 0
    versions.write_version(spark.createDataFrame([("a", 1)], schema), root, 0, ["key"])
    # A write that was stopped: rows are there, the mark of a complete write is not.
    spark.createDataFrame([("a", 2, 1)], f"{schema}, version long").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{root}/{versions.folder_name(1, versions.CHANGES)}")
    assert [tuple(r) for r in versions.read_latest(spark, root, schema, ["key"]).collect()] == [("a", 1)]
    for _ in range(2):  # the batch is repeated, and once more after it was complete
        versions.write_version(spark.createDataFrame([("a", 3)], schema), root, 1, ["key"])
        assert [tuple(r) for r in versions.read_latest(spark, root, schema, ["key"]).collect()] == [("a", 3)]
