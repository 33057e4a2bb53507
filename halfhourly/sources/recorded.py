"""A transport backed by recorded responses, for replaying or simulating ingestion offline."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.functions.documents import DOCUMENT_COLUMN, with_parsed_document
from halfhourly.operators.as_of import as_of_match
from halfhourly.operators.bloom import BloomFilter
from halfhourly.operators.lookup import salted_lookup
from halfhourly.sources import transport
from halfhourly.sources.transport import RetryPolicy

_NOT_FOUND = 404
# A 4 MiB Bloom filter, giving a 1% false positive rate at 3 million requested URLs.
_URL_BUCKETS = 1 << 16


@dataclass(frozen=True)
class RecordedTransport:
    """Serves each request the response recorded for its URL as of ``due_at``.

    ``replies`` has ``reply_id``, ``url``, ``served_from``, one status per attempt in ``statuses``,
    and ``body``. A URL with no response yet returns 404. Backoff time is reported without sleeping.
    """

    replies: DataFrame
    policy: RetryPolicy = RetryPolicy()
    is_repeatable = True

    def fetch(self, requests: DataFrame, stop_runs: bool = False) -> DataFrame:
        """Return a result for every request. ``stop_runs`` is ignored because nothing is sent."""
        max_attempts = self.policy.max_attempts
        statuses = F.slice(F.coalesce("statuses", F.lit([_NOT_FOUND])), 1, max_attempts)
        is_terminal = F.transform(
            statuses, lambda status: ~self.policy.is_transient(status)
        )
        terminal_attempt = F.nullif(F.array_position(is_terminal, True), F.lit(0)).cast(
            "int"
        )
        final_status = F.try_element_at(statuses, F.col("decisive_attempt"))
        result = (
            F.when(F.isnull("url"), transport.NO_ROUTE)
            .when(F.isnull("decisive_attempt"), transport.RETRIES_EXHAUSTED)
            .when(final_status >= transport.FIRST_CLIENT_ERROR, transport.REFUSED)
            .when(F.isnotnull("json_body"), transport.OK)
            .otherwise(transport.NOT_JSON)
        )
        attempts = F.expr(f"IF(url IS NULL, 0, nvl(decisive_attempt, {max_attempts}))")
        cumulative_waits = F.lit(
            [self.policy.waited(n) for n in range(max_attempts + 1)]
        )
        return (
            self._with_replies(requests)
            .withColumn("decisive_attempt", terminal_attempt)
            .withColumns({"result": result, "attempts": attempts})
            .select(
                *transport.REQUEST_COLUMNS,
                "result",
                "attempts",
                F.get(cumulative_waits, "attempts").alias("wait_seconds"),
                F.col("due_at").alias("ingested_at"),
                F.when(F.col("result") == transport.OK, F.col("json_body")).alias(
                    "payload"
                ),
            )
        )

    def _with_replies(self, requests: DataFrame) -> DataFrame:
        responses = self._replies_at_urls_of(requests)
        matched_df = as_of_match(
            requests.select(*transport.REQUEST_COLUMNS, "due_at"),
            responses,
            key="url",
            asked_at="due_at",
            valid_from="served_from",
            version="reply_id",
        )
        # Parse before the join so that each response is parsed once, not once per matching request.
        json_body = F.when(F.isnotnull(DOCUMENT_COLUMN), F.col("body")).alias(
            "json_body"
        )
        parsed_df = with_parsed_document(responses, "body").select(
            "reply_id", "statuses", json_body
        )
        return salted_lookup(matched_df, parsed_df, "reply_id")

    def _replies_at_urls_of(self, requests: DataFrame) -> DataFrame:
        """Prefilter responses to the requested URLs with a Bloom filter, allowing false positives.

        Filtering during the scan stops each job from parsing and shuffling the whole shared table.
        """
        url_filter = BloomFilter.per_group(
            requests, "url", {"all": F.lit(True)}, _URL_BUCKETS
        )["all"]
        return (
            url_filter.mark(self.replies, "_is_asked")
            .where("_is_asked")
            .drop("_is_asked")
        )
