"""Tests for the retry policy shared by both transports. Responses are mocked; no network is used."""

import io
import time
import urllib.error
import urllib.request
import urllib.response
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pytest

from halfhourly.operators.frames import literal_table
from halfhourly.operators.lookup import salted_lookup
from halfhourly.sources.live import LiveTransport, http_get
from halfhourly.sources.recorded import RecordedTransport
from tests import samples
from tests.samples import at, rows

# Each scenario: status per attempt, response body, then expected result, attempts and wait seconds.
RETRY_SCENARIOS = [
    ([200], " {} ", "ok", 1, 0),
    ([500, 500, 200], "[]", "ok", 3, 3),
    ([429, 200], "null", "ok", 2, 1),
    ([0, 503, 0, 302], "{}", "ok", 4, 7),
    ([400, 200], "{}", "refused", 1, 0),
    ([500, 404, 200], "{}", "refused", 2, 1),
    ([500, 500, 500, 500, 200], "{}", "exhausted", 4, 7),
    ([429], "{}", "exhausted", 4, 7),
    ([200, 200], "<html>", "not_json", 1, 0),
    ([200], "[NaN]", "not_json", 1, 0),
]
EXPECTED_OUTCOMES = [
    (*outcome, body if outcome[0] == "ok" else None)
    for _, body, *outcome in RETRY_SCENARIOS
]
EXPECTED_OUTCOMES.append(("no_route", 0, 0, None))


def request_table(spark, *requests, source="elexon"):
    due_at = at("2025-01-01T00:00Z")
    return literal_table(
        spark,
        [(run_id, seq, source, "feed", url, due_at) for run_id, seq, url in requests],
        "run_id bigint, seq int, source_name string, endpoint string, url string, due_at timestamp",
    )


def collect_scenario_outcomes(spark, transport):
    urls = [*map(str, range(len(RETRY_SCENARIOS))), None]
    fetched_df = transport.fetch(
        request_table(spark, *((1, *indexed_url) for indexed_url in enumerate(urls)))
    )
    outcomes = rows(fetched_df, "seq", "result", "attempts", "wait_seconds", "payload")
    return [row[1:] for row in outcomes]


def make_executor_logger(path: Path):
    """Return a function that executors can call to append log lines to a file the test reads."""

    def log(*args):
        with path.open("a") as file:
            print(*args, file=file)

    return log


def test_recorded_transport_follows_retry_policy(spark):
    recorded_replies = (
        samples.reply(n, str(n), *scenario[:2])
        for n, scenario in enumerate(RETRY_SCENARIOS)
    )
    assert (
        collect_scenario_outcomes(
            spark, RecordedTransport(samples.replies(spark, *recorded_replies))
        )
        == EXPECTED_OUTCOMES
    )


def test_replies_are_filtered_to_requested_urls_before_join(spark, monkeypatch):
    join_keys = []

    def spy_salted_lookup(matched_df, lookup_df, key):
        join_keys.extend(rows(lookup_df, key))
        return salted_lookup(matched_df, lookup_df, key)

    monkeypatch.setattr("halfhourly.sources.recorded.salted_lookup", spy_salted_lookup)
    replies_df = samples.replies(
        spark, *(samples.reply(n, str(n), body=[n]) for n in range(300))
    )
    fetched_df = RecordedTransport(replies_df).fetch(
        request_table(spark, (1, 1, "7"), (1, 2, "none"))
    )
    assert rows(fetched_df, "seq", "result", "payload") == [
        (1, "ok", "[7]"),
        (2, "refused", None),
    ]
    assert join_keys == [(7,)]


def test_live_transport_follows_retry_policy(spark, tmp_path):
    mock_responses = [
        (iter(statuses), body.encode()) for statuses, body, *_ in RETRY_SCENARIOS
    ]

    def mock_get(url, _timeout):
        statuses, body = mock_responses[int(url)]
        return next(statuses, 0), body

    wait_log = tmp_path / "waits"
    assert (
        collect_scenario_outcomes(
            spark, LiveTransport(get=mock_get, sleep=make_executor_logger(wait_log))
        )
        == EXPECTED_OUTCOMES
    )
    assert sum(map(int, wait_log.read_text().split())) == sum(
        scenario[-1] for scenario in RETRY_SCENARIOS
    )


def test_live_run_stops_sending_after_first_failure(spark, tmp_path):
    log = make_executor_logger(tmp_path / "sent")

    def mock_get(url, timeout):
        log(url, timeout)
        return 404 if url == "b" else 200, b"{}"

    requests = (
        (1, 1, "a"),
        (1, 2, "b"),
        (1, 3, "c"),
        (2, 1, "d"),
        (2, 2, "e"),
        (2, 3, "f"),
    )
    started_at = datetime.now(UTC)
    fetched_df = LiveTransport(1, get=mock_get).fetch(
        request_table(spark, *requests, source="neso"), True
    )
    _, results, timestamps = zip(*rows(fetched_df, "url", "result", "ingested_at"))

    assert results == ("ok", "refused", "not_sent", "ok", "ok", "ok")
    assert sorted((tmp_path / "sent").read_text().splitlines()) == [
        f"{url} 120" for url in "abdef"
    ]
    assert all(started_at <= timestamp <= datetime.now(UTC) for timestamp in timestamps)


def test_all_requests_succeed_after_transient_outage(spark):
    statuses = iter([0] * 12)
    transport = LiveTransport(
        1,
        get=lambda *_: (next(statuses, 200), b"{}"),
        sleep=lambda seconds: time.sleep(seconds / 4),
    )
    fetched_df = transport.fetch(
        request_table(spark, *((run_id, 1, "url") for run_id in range(200)))
    )
    results, attempts = zip(*rows(fetched_df, "result", "attempts"))
    assert results == ("ok",) * 200
    assert sum(attempts) == 212


def test_every_request_exhausts_retries_when_source_is_down(spark):
    transport = LiveTransport(1, get=lambda *_: (0, b""), sleep=lambda _: None)
    fetched_df = transport.fetch(
        request_table(spark, *((run_id, 1, "url") for run_id in range(30)))
    )
    assert rows(fetched_df, "result", "attempts") == [("exhausted", 4)] * 30


def test_outage_backoff_does_not_accumulate_across_runs(spark, tmp_path):
    transport = LiveTransport(
        1, get=lambda *_: (0, b""), sleep=make_executor_logger(tmp_path / "waits")
    )
    requests_df = request_table(
        spark, *((run_id, seq, "url") for run_id in range(500) for seq in (1, 2))
    )
    outcomes = rows(
        transport.fetch(requests_df, stop_runs=True),
        "result",
        "attempts",
        "wait_seconds",
    )
    assert outcomes == [("exhausted", 4, 7)] * 500 + [("not_sent", 0, 0)] * 500
    assert (tmp_path / "waits").read_text().split() == ["1", "2", "4"]


def test_live_json_validation_handles_bodies_exceeding_python_limits(spark):
    open_brackets = "[" * 200_000
    bodies = {
        "a": "7" * 5000,
        "b": open_brackets + "]" * len(open_brackets),
        "c": open_brackets,
    }
    transport = LiveTransport(1, get=lambda url, _: (200, bodies[url].encode()))
    fetched_df = transport.fetch(request_table(spark, *((1, 1, url) for url in bodies)))
    assert rows(fetched_df, "url", "result") == [
        ("a", "ok"),
        ("b", "ok"),
        ("c", "not_json"),
    ]


@pytest.mark.parametrize(
    "url", ["", "no scheme", "http://[open", "http://feed.example:port/"]
)
def test_http_get_returns_400_for_malformed_url(url):
    assert http_get(url, 30) == (400, b"")


def test_live_requests_stay_within_the_concurrency_limit(spark, tmp_path):
    log = make_executor_logger(tmp_path / "open")

    def mock_get(_url, _timeout):
        log(1)
        time.sleep(0.01)
        log(-1)
        return 200, b"{}"

    requests_df = request_table(spark, *((run_id, 1, "url") for run_id in range(60)))
    assert len(LiveTransport(2, get=mock_get).fetch(requests_df).collect()) == 60
    assert max(accumulate(map(int, (tmp_path / "open").read_text().split()))) <= 2


@pytest.mark.parametrize(
    "trouble, expected",
    [
        (None, (200, b"{}")),
        (urllib.error.HTTPError("", 503, "", None, io.BytesIO()), (503, b"")),
        (urllib.error.URLError("no route"), (0, b"")),
        (TimeoutError(), (0, b"")),
    ],
)
def test_http_get_maps_errors_to_status_codes(monkeypatch, trouble, expected):
    def mock_urlopen(request, timeout):
        assert (request.get_header("Accept"), timeout) == ("application/json", 30)
        if trouble:
            raise trouble
        return urllib.response.addinfourl(io.BytesIO(b"{}"), {}, request.full_url, 200)

    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    assert http_get("https://feed.example/latest", 30) == expected
