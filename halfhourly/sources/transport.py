"""Retry policy and result definitions shared by the recorded and live transports."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

OK = "ok"
NOT_JSON = "not_json"
REFUSED = "refused"
RETRIES_EXHAUSTED = "exhausted"
NO_ROUTE = "no_route"
NOT_SENT = "not_sent"

CONNECTION_FAILURE = 0
FIRST_CLIENT_ERROR = 400
TOO_MANY_REQUESTS = 429
FIRST_SERVER_ERROR = 500

REQUEST_COLUMNS = ("run_id", "seq", "source_name", "endpoint", "url")
FETCH_SCHEMA = (
    "run_id bigint, seq int, source_name string, endpoint string, url string, "
    "result string, attempts int, wait_seconds int, ingested_at timestamp, payload string"
)


@dataclass(frozen=True)
class RetryPolicy:
    """The backoff schedule for transient failures, in seconds to wait before each retry."""

    waits: tuple[int, ...] = (1, 2, 4)

    @property
    def max_attempts(self) -> int:
        return len(self.waits) + 1

    def waited(self, attempts: int) -> int:
        """Return the total backoff in seconds for the given number of attempts."""
        return sum(self.waits[: max(attempts - 1, 0)])

    @staticmethod
    def is_transient(status):
        """Return whether a status code, given as an int or a Column, is retryable."""
        return (
            (status == CONNECTION_FAILURE)
            | (status == TOO_MANY_REQUESTS)
            | (status >= FIRST_SERVER_ERROR)
        )


class Transport(Protocol):
    """An interface for fetching responses to requests.

    If ``is_repeatable`` is true, a response lost before it was stored can be fetched again.
    Otherwise, the transport must also implement ``keeping_in``, as ``LiveTransport`` does.
    """

    is_repeatable: bool

    def fetch(self, requests: DataFrame, stop_runs: bool = False) -> DataFrame:
        """Return one ``FETCH_SCHEMA`` row per input row of ``REQUEST_COLUMNS`` and ``due_at``.

        ``payload`` is the raw response body if the result is ``ok``. ``stop_runs`` indicates that
        results after a run's first failure are discarded, so those requests may be skipped.
        """
