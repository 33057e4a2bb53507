"""Tests for concurrent appends and online compaction of the snapshot log."""

import threading
from pathlib import Path

import pytest

from halfhourly import feeds
from halfhourly.queries import raw
from halfhourly.queries.definitions import inline_dependencies
from halfhourly.session import run_concurrently, scoped_setting
from halfhourly.sources.raw import SNAPSHOT_COLUMNS
from halfhourly.storage import folder
from halfhourly.storage.folder import Folder
from halfhourly.storage.segments import AppendOnlyTable
from halfhourly.streaming.control import await_all, create_checkpointed_writer
from tests import samples
from tests.comparison import assert_same_rows, connect
from tests.samples import rows

TODAY = "2025-07-01T00:00Z"
TOMORROW = "2025-07-02T00:00Z"
ENDPOINTS = ["imbalance", "a b/50%+", "", "Tŵr"]


def append(log, ingested_at=TODAY, endpoints=ENDPOINTS, payload="{}"):
    responses = (
        (feeds.Feed("elexon", endpoint), ingested_at, payload) for endpoint in endpoints
    )
    log.append(samples.snapshots(log.spark, *responses), "test")


def contents(log):
    return rows(log.read(), *SNAPSHOT_COLUMNS)


def list_data_files(log) -> set[str]:
    return {
        str(path) for path in Path(log.path).glob("feeds/*/*/*/segment=*/*.parquet")
    }


@pytest.fixture
def log(lake):
    run_concurrently(lambda n: append(lake.log, payload=f"[{n}]"), range(3))
    append(lake.log, TOMORROW, ENDPOINTS[:1])
    return lake.log


def test_compaction_preserves_snapshots_and_skips_compact_partitions(log):
    before, (untouched_file,) = contents(log), (
        path for path in list_data_files(log) if TOMORROW[:10] in path
    )
    assert len(before) == 13
    n_files_to_compact = len(list_data_files(log)) - 1

    assert log.compact() == len(log.superseded()) == n_files_to_compact
    assert contents(log) == before
    assert log.read().select("endpoint", "ingest_date", "file").distinct().count() == 5

    assert log.expire() == []
    remaining_files = list_data_files(log)
    assert untouched_file in remaining_files and len(remaining_files) <= 5
    assert log.compact() == 0
    assert (list_data_files(log), contents(log)) == (remaining_files, before)


def test_compaction_skips_partitions_at_target_file_count(log):
    assert log.compact(target_bytes=3) == 0
    assert log.compact(target_bytes=5) > 0
    assert log.compact(target_bytes=5) == 0


def test_compaction_loses_no_data_on_interruption_or_concurrent_append(
    log, monkeypatch
):
    before = contents(log)
    original_publish = Folder.publish_folder
    first_call_lock = threading.Lock()

    def interrupt(*_):
        raise InterruptedError

    def append_then_publish(self, temp_dir, name):
        if first_call_lock.acquire(blocking=False):
            append(log)
        return original_publish(self, temp_dir, name)

    monkeypatch.setattr(Folder, "publish_folder", interrupt)
    with pytest.raises(InterruptedError):
        log.compact()
    assert (contents(log), log.superseded()) == (before, [])

    monkeypatch.setattr(Folder, "publish_folder", append_then_publish)
    assert log.compact() > 0
    assert len(contents(log)) == len(before) + len(ENDPOINTS)


def test_only_first_concurrent_compaction_commits(log, monkeypatch):
    before = contents(log)
    original_write = AppendOnlyTable._write

    def compact_then_write(table, *args):
        monkeypatch.setattr(AppendOnlyTable, "_write", original_write)
        assert log.compact() > 0
        return original_write(table, *args)

    monkeypatch.setattr(AppendOnlyTable, "_write", compact_then_write)
    assert log.compact() == 0
    assert contents(log) == before


def test_retrying_interrupted_named_append_is_idempotent_across_compactions(
    spark, log, monkeypatch
):
    responses = [
        (feeds.Feed("elexon", endpoint), TODAY, "[9]") for endpoint in ENDPOINTS
    ]
    original_publish = Folder.publish_folder
    first_call_lock = threading.Lock()

    def append_named_batch():
        log.append(samples.snapshots(spark, *responses), "named", "batch-7")

    def fail_after_first_publish(*args):
        if not first_call_lock.acquire(blocking=False):
            raise InterruptedError
        return original_publish(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_folder", fail_after_first_publish)
        append_named_batch()
    for _ in range(2):
        assert log.compact() > 0 and log.expire() == []
        append_named_batch()
    assert rows(log.read().where("origin = 'named'"), "endpoint") == sorted(
        zip(ENDPOINTS)
    )


def test_large_partition_compacts_to_target_file_count_regardless_of_cores(spark, lake):
    columns = [
        "id",
        "'elexon' AS source_name",
        "'imbalance' AS endpoint",
        "'[1234567]' AS payload",
    ]
    snapshots_df = spark.range(2000).selectExpr(
        *columns, "timestamp_seconds(0) AS ingested_at"
    )
    with scoped_setting(spark, "spark.sql.files.maxRecordsPerFile", "20"):
        lake.log.append(snapshots_df, "test")
    assert lake.log.compact(target_bytes=9 * 40) == 100
    assert len(lake.log.read().inputFiles()) == 50
    assert rows(lake.log.read(), "id") == list(zip(range(2000)))


def test_expire_lists_but_does_not_delete_files_from_other_processes(log, monkeypatch):
    monkeypatch.setattr(folder, "_OWN_PATHS", set())
    log.compact()
    all_files = list_data_files(log)
    assert set() < set(log.expire()) < {str(Path(file).parent) for file in all_files}
    assert list_data_files(log) == all_files


def test_resumed_and_new_streams_read_snapshots_exactly_once_after_compaction(
    spark, log, tmp_path
):
    def run_stream(name, **options):
        writer = create_checkpointed_writer(
            log.stream(**options), f"{tmp_path}/{name}-checkpoint", None
        )
        await_all([writer.start(f"{tmp_path}/{name}", "parquet")])
        return rows(spark.read.parquet(f"{tmp_path}/{name}"), *SNAPSHOT_COLUMNS)

    before = run_stream("early")
    log.compact()
    log.expire()
    assert (
        run_stream("early")
        == run_stream("late", with_merged=True)
        == before
        == contents(log)
    )


def test_raw_log_compaction_preserves_totals_with_one_file_per_partition(
    spark, small_tables
):
    totals_sql = """SELECT source_name, endpoint, utc_date(ingested_at) AS ingest_date,
        count(*) AS n_snapshots, sum(strlen(payload))::BIGINT AS payload_bytes,
        1::BIGINT AS files_after
    FROM raw_snapshots GROUP BY ALL"""
    actual = raw.raw_log_compaction(spark, small_tables).toArrow()
    with connect(small_tables) as database:
        expected = database.sql(inline_dependencies(totals_sql)).to_arrow_table()
    assert_same_rows(actual.drop_columns("files_before"), expected)
    assert max(actual["files_before"].to_pylist()) > 1
