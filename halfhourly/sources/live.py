"""HTTP transport that calls the publishers' APIs from Spark executors."""

import hashlib
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException, InvalidURL
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfhourly import feeds
from halfhourly.functions.exact_json import is_json
from halfhourly.operators.frames import literal_table
from halfhourly.sources.tables import SCHEMAS
from halfhourly.sources.transport import (
    CONNECTION_FAILURE,
    RETRIES_EXHAUSTED,
    FETCH_SCHEMA,
    FIRST_CLIENT_ERROR,
    NO_ROUTE,
    NOT_JSON,
    NOT_SENT,
    OK,
    REFUSED,
    REQUEST_COLUMNS,
    RetryPolicy,
)
from halfhourly.storage.task_folder import TaskFolder

# Pickle these modules by value so that they don't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[RetryPolicy.__module__])

HttpGet = Callable[[str, float], tuple[int, bytes]]

_TIMEOUT_SECONDS = 30
_SLOW_SOURCE_TIMEOUTS = {feeds.NESO: 120}
# A buffered request is little more than a URL, while a response can be several megabytes.
_MAX_BUFFERED_REQUESTS = 1 << 16
_MAX_BUFFERED_RESPONSES = 64

# Public URLs of the three APIs, and the portal's resource ids for its demand datasets.
_CARBON_API_URL = "https://api.carbonintensity.org.uk"
_ELEXON_API_URL = "https://data.elexon.co.uk/bmrs/api/v1"
_NESO_API_URL = "https://api.neso.energy/api/3/action/datastore_search_sql"
_NESO_RESOURCE_IDS = {
    "latest": "177f6fa4-ae49-4182-81ea-0c6b35f26ca6",
    "2024": "f6d02c0f-957b-48cb-82ee-09003f2ba759",
    "2025": "b2bde559-3455-4021-b179-dfe60c0337b0",
    "2026": "8a4a771c-3929-4e56-93ad-cdf13219dea5",
}
_PUBLIC_ROUTES = {
    (feeds.GENERATION, "latest"): _CARBON_API_URL + "/generation",
    (feeds.GENERATION, "range"): _CARBON_API_URL + "/generation/{from}/{to}",
    (feeds.NATIONAL, "latest"): _CARBON_API_URL + "/intensity",
    (feeds.NATIONAL, "range"): _CARBON_API_URL + "/intensity/{from}/{to}",
    (feeds.REGIONAL, "latest"): _CARBON_API_URL + "/regional",
    (feeds.REGIONAL, "range"): _CARBON_API_URL + "/regional/intensity/{from}/{to}",
    (feeds.IMBALANCE, "range"): _ELEXON_API_URL
    + "/balancing/settlement/system-prices/{from}",
    (feeds.MARKET_INDEX, "range"): _ELEXON_API_URL
    + "/balancing/pricing/market-index?from={from}&to={to}",
    (feeds.DEMAND_FORECAST, "range"): (
        _ELEXON_API_URL
        + "/datasets/NDF?publishDateTimeFrom={from}&publishDateTimeTo={to}"
    ),
    (feeds.DEMAND_OUTTURN, "range"): (
        _ELEXON_API_URL
        + "/demand/outturn?settlementDateFrom={from}&settlementDateTo={to}"
    ),
    **{
        (
            feeds.PORTAL_DEMAND,
            kind,
        ): f"{_NESO_API_URL}?sql=SELECT+%2A+FROM+%22{resource}%22"
        for kind, resource in _NESO_RESOURCE_IDS.items()
    },
}


def public_catalog(spark: SparkSession) -> DataFrame:
    """Build the feed catalog for the public APIs."""
    routes = [
        (f"{feed.endpoint}/{kind}", feed.source, feed.endpoint, kind, template)
        for (feed, kind), template in _PUBLIC_ROUTES.items()
    ]
    return literal_table(spark, routes, SCHEMAS["feed_catalog"])


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """Send one GET request and return its HTTP status (or ``CONNECTION_FAILURE``) and body.

    An invalid URL is reported as a bad request.
    """
    try:
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status or FIRST_CLIENT_ERROR, response.read()
    except urllib.error.HTTPError as exc:
        return exc.code, b""
    except OSError:
        return CONNECTION_FAILURE, b""
    except (ValueError, OverflowError, InvalidURL):
        return FIRST_CLIENT_ERROR, b""
    except HTTPException:
        return CONNECTION_FAILURE, b""


@dataclass(frozen=True)
class LiveTransport:
    """Sends requests from ``max_concurrent`` tasks, each with one connection at a time.

    Every request gets its full retry budget, regardless of other failures. Backoff waits are shared
    across requests, so an outage causes delays but no requests are skipped.

    The result is lazy. Without an ``inbox``, each recomputation resends the requests.
    """

    max_concurrent: int = 8
    policy: RetryPolicy = RetryPolicy()
    get: HttpGet = http_get
    sleep: Callable[[float], None] = time.sleep
    inbox: TaskFolder | None = None
    is_repeatable = False

    def keeping_in(self, inbox: TaskFolder) -> "LiveTransport":
        """Return a copy that persists results to ``inbox`` and never refetches stored ones.

        Successful responses are written as they arrive. Failures have no body to lose, so they are
        written in one batch per round of attempts to avoid many small files during an outage.
        """
        return replace(self, inbox=inbox)

    def fetch(self, requests: DataFrame, stop_runs: bool = False) -> DataFrame:
        """Fetch the requests live, timestamping each response on arrival."""
        partition_cols = ["run_id"] if stop_runs else ["run_id", "seq"]
        partitioned_df = requests.select(*REQUEST_COLUMNS).repartition(
            self.max_concurrent, *partition_cols
        )
        schema = StructType.fromDDL(FETCH_SCHEMA)
        fetcher = _PartitionFetcher(self.policy, self.get, self.sleep, self.inbox)
        fetch_partition = partial(
            fetcher.fetch, schema=to_arrow_schema(schema), stop_runs=stop_runs
        )
        return partitioned_df.sortWithinPartitions("seq", "run_id").mapInArrow(
            fetch_partition, schema
        )


@dataclass(frozen=True)
class _PartitionFetcher:
    """Sends the requests in a single partition."""

    policy: RetryPolicy
    get: HttpGet
    sleep: Callable[[float], None]
    inbox: TaskFolder | None

    def fetch(
        self, batches: Iterable[pa.RecordBatch], schema: pa.Schema, stop_runs: bool
    ) -> Iterator[pa.RecordBatch]:
        """Process the partition's runs in lockstep so that their backoff waits overlap."""
        requests = (request for batch in batches for request in batch.to_pylist())
        for responses in batched(
            self._replies(requests, schema, stop_runs), _MAX_BUFFERED_RESPONSES
        ):
            yield pa.RecordBatch.from_pylist(responses, schema)

    def _replies(
        self, requests: Iterable[dict], schema: pa.Schema, stop_runs: bool
    ) -> Iterator[dict]:
        stopped_runs = set()
        for _, seq_requests in groupby(requests, itemgetter("seq")):
            for batch in batched(seq_requests, _MAX_BUFFERED_REQUESTS):
                unsent_outcome = self._ending(NOT_SENT, 0)
                yield from (
                    request | unsent_outcome
                    for request in batch
                    if request["run_id"] in stopped_runs
                )
                to_send = [
                    request
                    for request in batch
                    if request["run_id"] not in stopped_runs
                ]
                for response in self._fetch_together(to_send, schema):
                    if stop_runs and response["result"] != OK:
                        stopped_runs.add(response["run_id"])
                    yield response

    def _fetch_together(
        self, requests: Sequence[dict], schema: pa.Schema
    ) -> Iterator[dict]:
        """Fetch a batch of requests, retrying in rounds with one shared backoff between rounds."""
        digest = hashlib.sha256(
            repr([*map(_request_key, requests)]).encode()
        ).hexdigest()
        file_names = (f"failed-{digest}-{index}.parquet" for index in count())
        file_name, cached_failures = next(file_names), {}
        while self.inbox and requests and (cached_table := self.inbox.get(file_name)):
            cached_failures |= {
                _request_key(response): response
                for response in cached_table.to_pylist()
            }
            file_name = next(file_names)
        yield from (
            cached_failures[key]
            for key in map(_request_key, requests)
            if key in cached_failures
        )

        pending = [
            request
            for request in requests
            if _request_key(request) not in cached_failures
        ]
        for attempt, backoff_seconds in enumerate((0, *self.policy.waits), start=1):
            if backoff_seconds and pending:
                self.sleep(backoff_seconds)
            to_send, pending, failures = pending, [], []
            for request in to_send:
                response = self._kept_or_attempted(request, attempt, schema)
                if response is None:
                    pending.append(request)
                elif response["result"] == OK:
                    yield response
                else:
                    failures.append(response)
            if self.inbox and failures:
                self.inbox.put(file_name, pa.Table.from_pylist(failures, schema))
                file_name = next(file_names)
            yield from failures

    def _kept_or_attempted(
        self, request: dict, attempt: int, schema: pa.Schema
    ) -> dict | None:
        """Return the cached or newly fetched response, or ``None`` if a retry is needed."""
        file_name = f"run-{request['run_id']}-{request['seq']}.parquet"
        if self.inbox and attempt == 1 and (cached_table := self.inbox.get(file_name)):
            return cached_table.to_pylist()[0]
        outcome = self._attempt(request, attempt)
        if outcome is None:
            return None
        if self.inbox and outcome["result"] == OK:
            self.inbox.put(file_name, pa.Table.from_pylist([request | outcome], schema))
        return request | outcome

    def _attempt(self, request: dict, attempt: int) -> dict | None:
        if request["url"] is None:
            return self._ending(NO_ROUTE, 0)
        timeout = _SLOW_SOURCE_TIMEOUTS.get(request["source_name"], _TIMEOUT_SECONDS)
        status, body = self.get(request["url"], timeout)
        if self.policy.is_transient(status):
            return (
                self._ending(RETRIES_EXHAUSTED, attempt)
                if attempt == self.policy.max_attempts
                else None
            )
        if status >= FIRST_CLIENT_ERROR:
            return self._ending(REFUSED, attempt)
        payload = _decode_json_body(body)
        return self._ending(NOT_JSON if payload is None else OK, attempt, payload)

    def _ending(self, result: str, attempts: int, payload: str | None = None) -> dict:
        return {
            "result": result,
            "attempts": attempts,
            "wait_seconds": self.policy.waited(attempts),
            "ingested_at": datetime.now(UTC),
            "payload": payload,
        }


def _request_key(request: dict) -> tuple:
    return tuple(request[column] for column in REQUEST_COLUMNS)


def _decode_json_body(body: bytes) -> str | None:
    """Return the decoded body if it is standard JSON, otherwise ``None``."""
    try:
        text = body.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
    return text if is_json(text) else None
