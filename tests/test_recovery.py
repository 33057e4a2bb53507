"""Tests that interrupted appends are all-or-nothing after recovery. Responses are synthetic."""

import threading
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count

import pytest

from halfhourly.cli import main
from halfhourly.jobs.ingestion import Ingestion
from halfhourly.session import run_concurrently
from halfhourly.sources.inbox import Inbox
from halfhourly.storage import folder, segments
from halfhourly.storage.folder import Folder
from tests import samples
from tests.samples import at, launch, rows
from tests.test_compaction import ENDPOINTS, append
from tests.test_inbox import make_fake_transport
from tests.test_transports import request_table

ALL_ENDPOINT_ROWS = sorted(zip(ENDPOINTS))


@pytest.fixture
def dying(monkeypatch):
    """Simulate a crash after `n_moves` directory renames, discarding the job's ownership state."""

    @contextmanager
    def crash_after(n_moves: int):
        original_move, move_counter = Folder.move, count()

        def move_or_raise(*args):
            if next(move_counter) >= n_moves:
                raise InterruptedError
            return original_move(*args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(segments, "_FILE_SYSTEM_THREADS", 1)
            patch.setattr(folder, "_OWN_NAMES", set())
            patch.setattr(Folder, "move", move_or_raise)
            yield

    return crash_after


@pytest.mark.parametrize("n_moves", [0, 1, 2, 7])
def test_append_interrupted_between_renames_is_recovered_exactly_once(
    lake, dying, n_moves
):
    with dying(n_moves):
        append(lake.log)
    assert lake.log.read().count() == n_moves // 2
    assert lake.superseded() == []

    assert sum(run_concurrently(lambda _: lake.log.recover(), range(3))) > 0
    assert rows(lake.log.read(), "endpoint") == ALL_ENDPOINT_ROWS
    assert lake.log.recover() == 0
    assert len(lake.superseded()) == 1


def test_compaction_before_recovery_creates_no_duplicates(spark, lake, dying):
    append(lake.log)
    with dying(4):
        append(lake.log, payload="[1]")
    assert lake.log.compact() == 4 and lake.log.expire() == []
    assert main(["recover", "--lake", lake.path], spark) == 0
    assert (
        rows(lake.log.read().where("payload = '[1]'"), "endpoint") == ALL_ENDPOINT_ROWS
    )


def test_append_interrupted_before_commit_marker_is_never_visible(lake, monkeypatch):
    def failing_publish(*_):
        raise InterruptedError

    monkeypatch.setattr(Folder, "publish_text", failing_publish)
    with pytest.raises(InterruptedError):
        append(lake.log)
    assert lake.log.recover() == 0 and lake.log.read().isEmpty()
    assert len(lake.superseded()) == 1


def test_concurrent_recovery_does_not_break_active_writer(lake, monkeypatch):
    original_move = Folder.move
    once_lock = threading.Lock()

    def recover_then_move(*args):
        if once_lock.acquire(blocking=False):
            assert lake.log.recover() == 1
        return original_move(*args)

    monkeypatch.setattr(Folder, "move", recover_then_move)
    append(lake.log)
    assert (rows(lake.log.read(), "endpoint"), lake.superseded()) == (
        ALL_ENDPOINT_ROWS,
        [],
    )


def test_append_fails_when_temp_directory_is_missing(lake, monkeypatch):
    original_move = Folder.move
    monkeypatch.setattr(
        Folder, "move", lambda self, src, dst: original_move(self, f"{src}-gone", dst)
    )
    with pytest.raises(FileNotFoundError, match="lost its rows"):
        append(lake.log)


def test_inbox_stores_responses_exactly_once_after_publish_crash_and_further_fetch(
    spark, lake, dying, tmp_path
):
    inbox = Inbox.create(lake.log)
    transport = make_fake_transport(tmp_path / "sent").keeping_in(inbox.for_tasks)

    def fetch(n_requests: int) -> None:
        requests = request_table(
            spark, *((1, seq, f"url {seq}") for seq in range(1, n_requests + 1))
        )
        transport.fetch(
            requests.withColumn("endpoint", requests.url), stop_runs=True
        ).collect()

    fetch(2)
    with dying(2):
        inbox.publish()
    fetch(3)
    inbox.publish()
    lake.log.recover()
    assert rows(lake.log.read(), "seq") == [(1,), (2,), (3,)]


def test_rerun_skips_runs_with_recent_start_or_response(spark, lake, tmp_path):
    def start_two_day_run(run_id: int, started_at: str):
        date_range = "2024-01-01", "2024-01-02"
        run = launch(
            run_id, "elexon_range", *date_range, endpoint="imbalance", now=started_at
        )
        return ingestion.begin(samples.ingest_runs(spark, run))

    ingestion = Ingestion(
        lake, samples.catalog(spark), make_fake_transport(tmp_path / "sent"), n_slices=2
    )
    start_two_day_run(1, "2024-02-01T00:00Z")
    start_two_day_run(2, "2024-02-01T00:00Z").advance()
    start_two_day_run(3, "2024-02-02T00:00Z")
    restarted = Ingestion(lake, ingestion.catalog, ingestion.transport)
    retried_df = restarted.rerun_failed(quiet_since=at("2024-02-02T00:00Z"))
    assert rows(retried_df, "run_id", "seq") == [(1, 1), (1, 2)]
    resumed_df = restarted.resume(quiet_since=datetime.now(UTC))
    assert rows(resumed_df, "run_id", "seq") == [(2, 2), (3, 1), (3, 2)]
