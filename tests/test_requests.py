"""Test request planning for each ingestion job."""

from collections import Counter

from halfhourly.plans import requests
from halfhourly.sources.live import public_catalog
from tests import samples
from tests.samples import launch, rows


def collect_request_urls(spark, ingest_run) -> list[str]:
    requests_df = requests.plan_requests(
        samples.ingest_runs(spark, ingest_run), samples.catalog(spark)
    )
    request_rows = rows(requests_df, "seq", "url")
    assert [seq for seq, _ in request_rows] == list(range(1, len(request_rows) + 1))
    return [url for _, url in request_rows]


def test_current_date_uses_london_time_zone(spark, any_zone):
    assert collect_request_urls(
        spark, launch(1, "elexon_latest", now="2026-07-14T23:30:45Z")
    ) == [
        "imbalance/2026-07-14/2026-07-14",
        "imbalance/2026-07-15/2026-07-15",
        "market-index/2026-07-14T21:30Z/2026-07-14T23:30Z",
        "demand-forecast/2026-07-14T21:30Z/2026-07-14T23:30Z",
        "demand-outturn/2026-07-14/2026-07-15",
    ]


def test_carbon_sweep_covers_48_hours_and_skips_regional_feed(spark):
    assert collect_request_urls(spark, launch(1, "carbon_sweep")) == [
        "generation/2026-07-13T10:00Z/2026-07-15T10:00Z",
        "national/2026-07-13T10:00Z/2026-07-15T10:00Z",
    ]


def test_imbalance_sweeps_end_today(spark):
    interim_urls = collect_request_urls(spark, launch(1, "elexon_sweep_interim"))
    initial_urls = collect_request_urls(spark, launch(1, "elexon_sweep_initial"))
    assert (len(set(interim_urls)), len(set(initial_urls))) == (8, 36)
    assert initial_urls[-8:] == interim_urls == sorted(interim_urls)
    assert interim_urls[-1] == "imbalance/2026-07-15/2026-07-15"


def test_carbon_backfill_is_chunked_by_per_feed_limit(spark):
    urls = collect_request_urls(
        spark, launch(1, "carbon_backfill", None, "2024-01-29T00:00Z")
    )
    feeds = [url.partition("/")[0] for url in urls]
    assert feeds == 2 * ["generation"] + 2 * ["national"] + 4 * ["regional"]
    assert urls[0] == "generation/2024-01-01T00:00Z/2024-01-15T00:00Z"


def test_week_with_autumn_dst_change_needs_extra_chunk(spark, any_zone):
    urls = collect_request_urls(
        spark, launch(1, "elexon_backfill", "2025-10-20", "2025-10-26")
    )
    assert Counter(url.partition("/")[0] for url in urls) == {
        "imbalance": 7,
        "market-index": 2,
        "demand-outturn": 1,
        "demand-forecast": 8,
    }
    assert urls[7:10] == [
        "market-index/2025-10-19T23:00Z/2025-10-26T23:00Z",
        "market-index/2025-10-26T23:00Z/2025-10-27T00:00Z",
        "demand-outturn/2025-10-19/2025-10-27",
    ]


def test_years_are_requested_in_order_and_unknown_years_have_null_url(spark):
    assert collect_request_urls(spark, launch(1, "neso_backfill")) == [
        "demand/2024",
        "demand/2025",
        "demand/2026",
    ]
    urls = collect_request_urls(
        spark, launch(1, "neso_backfill", years=[2025, 1999, None, 2025])
    )
    assert urls == ["demand/2025", None, None, "demand/2025"]


def test_invalid_launches_are_rejected_with_reason(spark):
    launches_df = samples.ingest_runs(
        spark,
        launch(1, "weather_latest"),
        launch(2, "elexon_range", "2024-01-01", "2024-01-01", endpoint="national"),
        launch(3, "elexon_range", "2024-01-01", endpoint="imbalance"),
        launch(4, "carbon_backfill", "2024-01-01T00:00"),
        launch(5, "elexon_backfill", "2024-01-02", "2024-01-01"),
        launch(6, "carbon_backfill", "2024-01-01T00:00Z", "2024-01-01T00:00Z"),
    )
    assert rows(requests.rejected_launches(launches_df), "run_id", "rejection") == [
        (1, "unknown_job"),
        (2, "unknown_endpoint"),
        (3, "missing_bound"),
        (4, "unreadable_bound"),
        (5, "reversed_bounds"),
    ]
    assert requests.plan_requests(launches_df, samples.catalog(spark)).isEmpty()


def test_public_catalog_has_route_for_every_job(spark):
    job_names = sorted({job.name for job in requests.JOBS} - {requests.RANGE_JOB})
    launches_df = samples.ingest_runs(
        spark, *(launch(*launch_args) for launch_args in enumerate(job_names))
    )
    request_rows = rows(
        requests.plan_requests(launches_df, public_catalog(spark)), "run_id", "url"
    )
    assert {run_id for run_id, _ in request_rows} == set(range(len(job_names)))
    assert all(url.startswith("https://") and "{" not in url for _, url in request_rows)
