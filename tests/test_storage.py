"""Atomic table writes, CSV round trips and the shared work folder."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from countyscope.storage import tables
from countyscope.storage.files import Folder
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import resolve_output_folder, get_shared_root


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_reads_are_snapshot_isolated_and_failed_writes_are_not_visible(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(spark.range(3))
    table.replace(snapshot_df.withColumn("id", F.col("id") + 10))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(9).filter("assert_true(id < 8, 'made-up failure') IS NULL")
        )
    assert collect_sorted_ids(snapshot_df) == [0, 1, 2]
    assert collect_sorted_ids(StoredTable(spark, str(tmp_path)).read()) == [10, 11, 12]
    assert [Path(folder).name[:7] for folder in table.retired_folders()] == ["v000001"]


def test_append_is_idempotent_and_compaction_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    writer, reader = (StoredTable(spark, str(tmp_path)) for _ in range(2))
    assert not reader.exists()
    for batch in (0, 1, 1, 2, 2, 3, 4, 4):
        writer.append(spark.range(batch, batch + 1), f"batch-{batch}")
    assert collect_sorted_ids(reader.read()) == [0, 1, 2, 3, 4]
    assert (reader.writes, len(reader.folders()), reader.tag) == (5, 2, "batch-4")


def test_two_writers_cannot_commit_the_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


_TEXT_STRATEGY = (
    st.text(" ,\"\\\r\n\t#\0'a0é😀\N{BYTE ORDER MARK}", max_size=5) | st.none()
)


def test_output_folder_defaults_to_unique_path_under_shared_root(spark):
    assert resolve_output_folder(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert resolve_output_folder(spark, None, "job") != resolve_output_folder(
        spark, None, "job"
    )
    assert resolve_output_folder(spark, "hdfs:///marts/", "job") == "hdfs:///marts"


def test_shared_root_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    settings = {"spark.sql.warehouse.dir": "file:/one/machine"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf=settings))
