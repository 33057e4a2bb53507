"""Tests for ingestion runs from launch to snapshot log, using recorded or fake APIs."""

import time
from datetime import date, datetime

import pytest

from halfhourly.jobs.elt import run_elt
from halfhourly.jobs.ingestion import Ingestion
from halfhourly.plans.requests import JOBS, RANGE_JOB
from halfhourly.sources.live import LiveTransport
from halfhourly.sources.recorded import RecordedTransport
from tests import samples
from tests.comparison import assert_same_rows
from tests.samples import at, launch, reply, rows

NOW = "2025-07-01T10:00Z"


def make_recorded_ingestion(lake, *responses) -> Ingestion:
    transport = RecordedTransport(samples.replies(lake.spark, *responses))
    return Ingestion(lake, samples.catalog(lake.spark), transport)


def test_failed_run_keeps_landed_responses_and_is_rerun_from_audit_log(lake):
    responses = (
        reply(1, "generation", body=" [1] "),
        reply(2, "national", [500]),
        reply(3, "national", since="2025-07-01T10:30Z"),
        reply(4, "regional"),
    )
    audit_df = make_recorded_ingestion(lake, *responses).carbon_latest(at(NOW))
    assert rows(
        audit_df, "status", "n_planned", "n_landed", "n_attempts", "failed_url"
    ) == [("failed", 3, 1, 5, "national")]
    assert rows(lake.log.read(), "endpoint", "ingested_at", "payload") == [
        ("generation", at(NOW), " [1] ")
    ]

    restarted = make_recorded_ingestion(lake, *responses)
    assert rows(restarted.rerun_failed(), "outcome") == 3 * [("landed",)]
    assert rows(lake.log.read(), "seq") == [(1,), (1,), (2,), (3,)]
    assert restarted.rerun_failed().isEmpty()
    assert rows(restarted.audit(), "pass_no", "status") == [(1, "failed"), (2, "ok")]


def test_rerun_failed_is_noop_on_empty_lake(lake):
    assert make_recorded_ingestion(lake).rerun_failed().isEmpty()


def test_each_entry_point_launches_matching_job(lake, monkeypatch):
    launched_jobs = []
    monkeypatch.setattr(
        Ingestion, "run", lambda _, df: launched_jobs.extend(rows(df, "job"))
    )
    job_names = [job.name for job in JOBS if job.name != RANGE_JOB]
    ingestion = make_recorded_ingestion(lake)
    for name in job_names:
        getattr(ingestion, name)()
    assert launched_jobs == list(zip(job_names))


def test_invalid_launch_raises_before_fetching(spark, lake):
    ingestion = Ingestion(lake, samples.catalog(spark), transport=None)
    with pytest.raises(ValueError, match="reversed_bounds"):
        ingestion.elexon_backfill(date(2024, 2, 1), date(2024, 1, 1))
    with pytest.raises(ValueError, match="unreadable_bound"):
        ingestion.carbon_backfill(datetime(2024, 1, 1))
    with pytest.raises(ValueError, match="time zone"):
        ingestion.neso_latest(datetime(2024, 1, 1))


def test_live_run_fetches_each_url_once(spark, lake, tmp_path):
    def fake_get(url, _timeout):
        (tmp_path / url.replace("/", "_")).touch(exist_ok=False)
        return 200, b"{}"

    ingestion = Ingestion(lake, samples.catalog(spark), LiveTransport(get=fake_get))
    audit_df = ingestion.elexon_range("imbalance", date(2024, 1, 1), date(2024, 1, 3))
    assert rows(audit_df, "status", "n_landed") == [("ok", 3)]
    assert lake.log.read().count() == 3


def test_crashed_live_run_keeps_responses_and_can_be_rerun(spark, lake):
    def crash_on_third_day(url, _timeout):
        if "01-03" in url:
            raise MemoryError
        return 200, b"{}"

    def make_ingestion(get):
        return Ingestion(lake, samples.catalog(spark), LiveTransport(get=get))

    with pytest.raises(Exception, match="MemoryError"):
        make_ingestion(crash_on_third_day).elexon_range(
            "imbalance", date(2024, 1, 1), date(2024, 1, 4)
        )
    assert rows(lake.log.read(), "seq") == [(1,), (2,)]

    restarted = make_ingestion(lambda url, _: (400 if "01-02" in url else 200, b"{}"))
    outcomes = [
        outcome for _, outcome in rows(restarted.rerun_failed(), "seq", "outcome")
    ]
    assert outcomes == ["landed", "failed", "skipped", "skipped"]
    assert rows(lake.log.read(), "seq") == [(1,), (1,), (2,)]
    assert rows(restarted.audit(), "pass_no", "status", "n_planned", "n_landed") == [
        (1, "interrupted", 4, None),
        (2, "failed", 4, 1),
    ]


def test_refresh_succeeds_when_concurrent_backfill_blocks_and_fails(spark, lake):
    recorded_transport = RecordedTransport(samples.replies(spark, reply(1, "demand")))

    class FailingBackfillTransport:
        is_repeatable = True

        def fetch(self, requests, stop_runs=False):
            if requests.where("url = 'demand/2024'").isEmpty():
                return recorded_transport.fetch(requests, stop_runs)
            deadline = time.monotonic() + 120
            while lake.log.read().isEmpty():
                assert time.monotonic() < deadline
                time.sleep(0.5)
            raise InterruptedError

    ingestion = Ingestion(lake, samples.catalog(spark), FailingBackfillTransport())
    launches_df = samples.ingest_runs(
        spark, launch(1, "neso_backfill"), launch(2, "neso_latest")
    )
    with pytest.raises(InterruptedError):
        ingestion.run_side_by_side(launches_df)
    assert rows(ingestion.audit(), "run_id", "status") == [
        (1, "interrupted"),
        (2, "ok"),
    ]


def test_rerunning_elt_produces_same_fact_table(spark, lake):
    body = samples.data(samples.intensity(NOW, 120, 114))
    ingestion = make_recorded_ingestion(
        lake, reply(1, "generation"), reply(2, "national", body=body)
    )
    launches_df = samples.ingest_runs(spark, launch(1, "carbon_latest", now=NOW))

    first_run, second_run = (run_elt(ingestion, launches_df) for _ in range(2))
    assert_same_rows(second_run.fact, first_run.fact)
    intensity_df = second_run.fact.select("start_time", "intensity_actual").dropna()
    assert rows(intensity_df) == [(at(NOW), 114)]
    assert lake.log.read().count() == 4
    assert second_run.checks.rows.count() == 126
