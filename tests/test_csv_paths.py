"""Tests for loading user-supplied CSV files by path. All test files are synthetic."""

import csv
import io
import random

import pytest

from countyscope.functions.documents import parse_csv_fields
from countyscope.sources.csv_paths import read_csv_records
from tests.support import assert_same_rows, session_settings


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_parses_records_across_partition_boundaries(spark, tmp_path, ending):
    rng = random.Random(4)
    fields = ["", "plain", '5" tall', '"a,b"', '"x\n\ny"', '"""\r\n"","', '""']
    fields.append('"' + "é\n" * 90 + '"')
    lines = [",".join(rng.choices(fields, k=rng.randint(0, 3))) for _ in range(70)]
    text = ending.join(["first", *lines, '"open\nto the end'])
    (tmp_path / "one.csv").write_bytes(f"\N{BYTE ORDER MARK}{text}".encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 120}):
        records = read_csv_records(spark, str(tmp_path))
    expected = enumerate(filter(None, csv.reader(io.StringIO(text, newline=""))))
    assert_same_rows(
        records.select("record_no", parse_csv_fields(records.record)), expected
    )


@pytest.fixture
def own_dir(tmp_path) -> str:
    (tmp_path / "places/2024").mkdir(parents=True)
    (tmp_path / "places/a.csv").write_text(
        'LocationID,Year,my.note\n01001, 2023 ,"é\n!"\n1,2\n'
    )
    reordered = "data_value,locationid,year\n1.5,007,2024\n,007,2024"
    (tmp_path / "places/2024/b.csv").write_text(reordered)
    return str(tmp_path)


def test_small_files_task_count_does_not_exceed_default_parallelism(spark, tmp_path):
    for i in range(60):
        (tmp_path / f"{i}.csv").write_text(f"id\n{i}\n")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
            records = read_csv_records(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(
        records.filter("record_no = 1").select("record"), zip(map(str, range(60)))
    )
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small files"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) <= sc.defaultParallelism
