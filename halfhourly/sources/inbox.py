"""A durable buffer for live responses that have not yet been appended to the snapshot log.

Fetch tasks write each response to their pass's inbox before sending the run's next request. This
lets a whole backfill run as one fetch stage and one append without losing responses on failure: a
retried task reuses its earlier responses, and a restart publishes those left by a failed job.
"""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.sources.snapshot_log import Receipts, SnapshotLog
from halfhourly.sources.transport import FETCH_SCHEMA, OK
from halfhourly.storage.folder import Folder, generate_owned_name
from halfhourly.storage.task_folder import TaskFolder

FETCHED = "fetch"


@dataclass(frozen=True)
class Inbox:
    """Buffers the responses from one fetch pass over a set of launches, for appending to ``log``."""

    log: SnapshotLog
    name: str

    @classmethod
    def create(cls, log: SnapshotLog) -> "Inbox | None":
        """Create an inbox, or return ``None`` if tasks can't write to the log's file system."""
        inbox = cls(log, generate_owned_name("pass"))
        inbox._replies.create()
        if inbox.for_tasks.is_reachable():
            return inbox
        inbox.discard()
        return None

    @classmethod
    def all_of(cls, log: SnapshotLog) -> list["Inbox"]:
        """List the inboxes of failed and in-progress passes."""
        return [
            cls(log, name) for name in Folder(log.spark, f"{log.path}/inbox").names()
        ]

    @property
    def path(self) -> str:
        return f"{self.log.path}/inbox/{self.name}"

    @property
    def for_tasks(self) -> TaskFolder:
        return TaskFolder(self._replies.uri)

    def replies(self) -> DataFrame:
        """Read the request outcomes stored so far, including failures."""
        return self.log.spark.read.schema(FETCH_SCHEMA).parquet(self._replies.uri)

    def publish(self) -> None:
        """Append successful responses missing from the log. Idempotent and concurrency-safe.

        Response ids are derived from their requests, so they can be deduplicated against the log's
        partitions for the same dates. The append name identifies the responses stored so far, so
        concurrent calls result in a single append.
        """
        append_name = f"{self.name}-{self._n_replies()}"
        responses = self.replies().where(F.col("result") == OK)
        responses = responses.withColumn(
            "id", F.xxhash64(F.lit(self.name), "run_id", "seq")
        )
        time_bounds = responses.agg(
            F.min("ingested_at"), F.max("ingested_at")
        ).toArrow()
        min_ts, max_ts = (column[0].as_py() for column in time_bounds.columns)
        if min_ts:
            # Recover any incomplete append first, or its rows would be duplicated.
            self.log.recover()
            existing_df = self.log.read(
                Receipts(start=min_ts, end=max_ts + timedelta.resolution)
            )
            self.log.append(
                responses.join(existing_df, "id", "anti"), FETCHED, append_name
            )

    @contextmanager
    def settling(self) -> Iterator[DataFrame]:
        """Publish and yield the responses stored so far, then mark them as processed."""
        marker_name = f"_settled-{self._n_replies()}"
        responses = self.replies()
        self.publish()
        yield responses
        with suppress(FileExistsError):
            self._replies.publish_text(marker_name, "")

    def is_settled(self) -> bool:
        """Return true if no responses have arrived since the last completed ``settling``."""
        return self._replies.has(f"_settled-{self._n_replies()}")

    def discard(self) -> None:
        """Delete the inbox if this process created it. Otherwise, leave it to a retention job."""
        Folder(self.log.spark, f"{self.log.path}/inbox").remove_if_own(self.name)

    @property
    def _replies(self) -> Folder:
        return Folder(self.log.spark, f"{self.path}/replies")

    def _n_replies(self) -> int:
        """Count the response files. The inbox is append-only, so the count acts as its version."""
        return sum(name.endswith(".parquet") for name in self._replies.names())
