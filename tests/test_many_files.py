"""Tests that heavily partitioned tables need few tasks and listing calls. Rows are synthetic."""

import uuid

import pytest
from pyspark.sql import functions as F

from halfhourly.session import scoped_setting
from halfhourly.storage.folder import Folder
from halfhourly.storage.segments import AppendOnlyTable
from halfhourly.storage.table import Table
from tests.samples import rows

N_DAYS = 100


@pytest.fixture(autouse=True)
def default_listing(spark):
    with scoped_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000"
    ):
        yield


def max_tasks_per_stage(spark, action) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_compaction_avoids_per_partition_tasks_and_listing_calls(
    spark, tmp_path, monkeypatch
):
    table = AppendOnlyTable(spark, str(tmp_path), "id long, day long", ("day",))
    for _ in range(2):
        table.append(spark.range(N_DAYS).withColumn("day", F.col("id")))
    original_names, calls = Folder.names, []
    monkeypatch.setattr(
        Folder, "names", lambda *args: calls.append(args) or original_names(*args)
    )
    assert max_tasks_per_stage(spark, table.compact) < N_DAYS
    assert len(calls) < 10
    assert len(table.read().inputFiles()) == N_DAYS
    assert rows(table.read(), "id", "day") == sorted(
        [(n, n) for n in range(N_DAYS)] * 2
    )


@pytest.mark.parametrize("missing", [[], ["top/gone"]])
def test_batched_listing_matches_per_folder_listing(spark, tmp_path, missing):
    folders = [f"top/day={n} %2F+é[*]" for n in range(20)]
    for n, folder in enumerate(folders):
        (tmp_path / folder).mkdir(parents=True)
        for file_index in range(n % 3):
            (tmp_path / folder / f"{n}-{file_index}").touch()
    root = Folder(spark, str(tmp_path))
    requested_folders = folders + missing
    assert root.names_in_each(requested_folders) == [
        root.names(folder) for folder in requested_folders
    ]


def test_table_read_avoids_per_partition_listing_tasks(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(
        spark.range(N_DAYS), F.col("id").cast("string")
    )
    assert max_tasks_per_stage(spark, table.read) < N_DAYS
    assert rows(table.read()) == list(zip(range(N_DAYS)))
