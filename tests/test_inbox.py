"""Tests that live runs persist every response in a fixed number of Spark jobs, using a fake API."""

import os
from datetime import date, timedelta

import pytest

from halfhourly.jobs.ingestion import Ingestion
from halfhourly.sources.inbox import Inbox
from halfhourly.sources.live import LiveTransport
from halfhourly.storage.task_folder import TaskFolder
from tests import samples
from tests.samples import launch, rows
from tests.test_transports import request_table

FIRST_DAY = date(2024, 1, 1)
STARTED = "2024-02-01T00:00Z"


@pytest.fixture
def sent(tmp_path):
    """Return the path of a log with one line per request received by the fake API."""
    (tmp_path / "sent").touch()
    return tmp_path / "sent"


def make_fake_transport(request_log, dies_at="never"):
    def fake_get(url, _timeout):
        if dies_at in url:
            os._exit(1)
        with request_log.open("a") as file:
            print(url[-2:], file=file)
        return 200, f'"{url}"'.encode()

    return LiveTransport(1, get=fake_get)


def make_live_ingestion(lake, transport) -> Ingestion:
    return Ingestion(lake, samples.catalog(lake.spark), transport)


def test_spark_job_count_does_not_scale_with_request_count(spark, lake, sent):
    def count_backfill_jobs(n_days: int) -> int:
        sc = spark.sparkContext
        last_day = FIRST_DAY + timedelta(n_days - 1)
        sc.setJobGroup(f"backfill of {n_days}", "")
        try:
            make_live_ingestion(lake, make_fake_transport(sent)).elexon_range(
                "imbalance", FIRST_DAY, last_day
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"backfill of {n_days}"))

    # Adaptive query execution can change the job count by one or two between runs.
    assert count_backfill_jobs(300) <= count_backfill_jobs(2) + 2
    assert len(sent.read_text().split()) == lake.log.read().count() == 302
    assert len(lake.log.read().inputFiles()) <= 3
    assert Inbox.all_of(lake.log) == []


def test_killed_job_resumes_without_data_loss_or_duplicate_requests(
    spark, lake, sent, monkeypatch
):
    def make_range_launch(run_id, first_day, last_day):
        bounds = f"2024-01-{first_day}", f"2024-01-{last_day}"
        return launch(
            run_id, "elexon_range", *bounds, endpoint="imbalance", now=STARTED
        )

    launches_df = samples.ingest_runs(
        spark, make_range_launch(1, 11, 15), make_range_launch(2, 21, 22)
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="exited unexpectedly"
    ):
        patch.setattr(Inbox, "publish", lambda _: None)
        make_live_ingestion(lake, make_fake_transport(sent, dies_at="01-14")).run(
            launches_df
        )
    assert lake.log.read().isEmpty()

    restarted = make_live_ingestion(lake, make_fake_transport(sent))
    assert rows(restarted.resume(), "run_id", "seq") == [(1, 4), (1, 5)]
    restarted.recover()
    assert sorted(sent.read_text().split()) == [
        "11",
        "12",
        "13",
        "14",
        "15",
        "21",
        "22",
    ]
    assert rows(lake.log.read(), "run_id", "seq") == [
        *zip([1] * 5, range(1, 6)),
        (2, 1),
        (2, 2),
    ]
    assert rows(restarted.audit(), "run_id", "pass_no", "status", "n_planned") == [
        (1, 1, "interrupted", 5),
        (1, 2, "ok", 2),
        (2, 1, "ok", 2),
    ]
    assert lake.superseded() == [inbox.path for inbox in Inbox.all_of(lake.log)] != []


def test_fetch_and_publish_are_idempotent(spark, lake, sent):
    inbox = Inbox.create(lake.log)
    transport = make_fake_transport(sent).keeping_in(inbox.for_tasks)
    requests = [(1, seq, f"url {seq:02}") for seq in range(1, 5)]
    initial_responses = rows(
        transport.fetch(request_table(spark, *requests[:2]), stop_runs=True)
    )
    inbox.publish()
    assert (
        rows(transport.fetch(request_table(spark, *requests), stop_runs=True))[:2]
        == initial_responses
    )
    for _ in range(2):
        inbox.publish()
    assert sent.read_text().split() == ["01", "02", "03", "04"]
    assert rows(lake.log.read(), "seq", "payload") == [
        (seq, f'"{url}"') for _, seq, url in requests
    ]


def test_failed_responses_share_files_and_are_not_refetched(spark, lake, sent):
    inbox = Inbox.create(lake.log)
    failing_transport = LiveTransport(
        1, get=lambda url, _: (int(url), b""), sleep=lambda _: None
    )
    requests_df = request_table(
        spark, *((run_id, 1, url) for run_id, url in enumerate(["404", "503"] * 100))
    )
    failures = rows(
        failing_transport.keeping_in(inbox.for_tasks).fetch(requests_df, stop_runs=True)
    )
    assert len(inbox.replies().inputFiles()) == 2
    assert (
        rows(
            make_fake_transport(sent)
            .keeping_in(inbox.for_tasks)
            .fetch(requests_df, stop_runs=True)
        )
        == failures
    )
    assert (rows(inbox.replies()), len(failures), sent.read_text()) == (
        failures,
        200,
        "",
    )


def test_falls_back_to_per_request_writes_when_tasks_cannot_reach_lake(
    lake, sent, monkeypatch
):
    assert not TaskFolder("unknown://host/lake").is_reachable()
    monkeypatch.setattr(TaskFolder, "is_reachable", lambda _: False)
    with pytest.raises(Exception, match="exited unexpectedly"):
        make_live_ingestion(lake, make_fake_transport(sent, "01-02")).elexon_range(
            "imbalance", FIRST_DAY, date(2024, 1, 3)
        )
    assert rows(lake.log.read(), "seq") == [(1,)]
    assert Inbox.all_of(lake.log) == []
