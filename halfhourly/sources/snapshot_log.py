"""Append-only log of raw responses, partitioned by source, endpoint and UTC ingestion date."""

import hashlib
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly.feeds import Feed
from halfhourly.functions import clock
from halfhourly.functions.values import is_full_match
from halfhourly.sources.raw import SNAPSHOT_COLUMNS
from halfhourly.storage.segments import TARGET_BYTES, AppendOnlyTable, PartitionFilters

BY_DATE = "ingest_date"
BY_MONTH = "ingest_month"

_OPTIONAL_COLUMNS = {"id": "bigint", "run_id": "bigint", "seq": "int"}

# An endpoint that isn't a safe directory name on every file system is partitioned by its hash.
# The original value is preserved in the odd_endpoint column.
_PARTITION_SAFE_PATTERN = r"[a-z][a-z0-9_-]{0,63}"
_FALLBACK_PARTITION_PREFIX = "0-"


def partition_start_date(partition_column: str) -> Column:
    """Return ``ingested_at`` truncated to its UTC date or the first day of its UTC month."""
    return {BY_DATE: clock.utc_date, BY_MONTH: clock.utc_month}[partition_column](
        "ingested_at"
    )


def build_date_glob_from(start_date: date) -> str:
    """Build a glob that matches ISO dates on or after ``start_date``.

    A later date has a greater digit at the first position where the two differ.
    """
    iso_date = start_date.strftime("%Y-%m-%d")
    later_globs = [
        f"{iso_date[:i]}[{int(c) + 1}-9]*"
        for i, c in enumerate(iso_date)
        if c not in "9-"
    ]
    return "{" + ",".join([iso_date, *later_globs]) + "}"


def _partition_values(feed: Feed) -> dict[str, str]:
    fallback = (
        _FALLBACK_PARTITION_PREFIX + hashlib.sha256(feed.endpoint.encode()).hexdigest()
    )
    endpoint = (
        feed.endpoint
        if re.fullmatch(_PARTITION_SAFE_PATTERN, feed.endpoint)
        else fallback
    )
    return {"source_name": feed.source, "endpoint": endpoint}


@dataclass(frozen=True)
class Receipts:
    """A filter on ``feed`` and the ingestion time range ``[start, end)``, each optional."""

    feed: Feed | None = None
    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self):
        if any(bound and bound.tzinfo is None for bound in (self.start, self.end)):
            raise ValueError("the bounds of a span of receipts need a time zone")
        if self.start and self.end and self.end < self.start:
            raise ValueError("a span of receipts must not end before it starts")

    @property
    def in_span(self) -> Column:
        """A predicate for rows whose ``ingested_at`` is in the time range, regardless of feed."""
        ingested_at = F.col("ingested_at")
        match_all = F.lit(True)
        start_condition = ingested_at >= self.start if self.start else match_all
        return start_condition & (ingested_at < self.end if self.end else match_all)

    def touches(self, day: str, partition_column: str) -> bool:
        """Return whether the time range may overlap the date or month partition of ISO ``day``."""
        prefix_len = len("2025-07-01" if partition_column == BY_DATE else "2025-07")
        lower = self.start and self.start.astimezone(UTC).isoformat()
        upper = (
            self.end and (self.end.astimezone(UTC) - timedelta.resolution).isoformat()
        )
        overlaps = (
            (lower or day)[:prefix_len]
            <= day[:prefix_len]
            <= (upper or day)[:prefix_len]
        )
        return overlaps or not day[0].isdigit()


@dataclass(frozen=True)
class SnapshotLog:
    """An append-only response log. Stored rows are immutable and duplicates are kept.

    Any number of jobs and streams may append concurrently, even during compaction. Methods that
    take a ``Receipts`` prune partitions, so their cost doesn't grow with the log's history.

    An append writes at least one file per affected partition, so set ``filed`` to ``BY_MONTH`` for
    a log that ingests years of data at once. The partitioning is fixed for the life of the log.
    """

    spark: SparkSession
    path: str
    filed: str = BY_DATE

    def append(
        self, snapshots: DataFrame, origin: str, idempotency_key: str | None = None
    ) -> None:
        """Append snapshots, tagged with their ``origin``.

        Rows without an ``id`` get a random one. A request's ``run_id`` and ``seq`` are preserved.
        An append with an ``idempotency_key`` takes effect only once, however often it is retried.
        """
        self._table.append(self._stored_form(snapshots, origin), idempotency_key)

    def recover(self) -> int:
        """Complete appends that reached only some of their partitions, and return their count."""
        return self._table.recover()

    def abandoned(self) -> list[str]:
        """Return the paths of orphaned staging directories. Call only when no writer is active."""
        return self._table.abandoned()

    def read(self, receipts: Receipts = Receipts()) -> DataFrame:
        """Read the snapshots matching the filter (all by default), with their source ``file``."""
        return self._as_snapshots(self._table.read(self._wanted(receipts))).where(
            receipts.in_span
        )

    def stream(
        self,
        with_merged: bool = False,
        feed: Feed | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Stream existing and future snapshots, each exactly once.

        The stream must read an append before it is expired. Jobs that tolerate duplicates can set
        ``with_merged`` to include compacted files, and may then start or fall behind at any time.

        ``feed`` and the UTC date ``since`` limit each trigger's listing to that feed's partitions
        and to those from the one containing that date onward. Other partitions stay unread until
        the stream is restarted without the filter.
        """
        globs = _partition_values(feed) if feed else {}
        if since:
            start_date = since if self.filed == BY_DATE else since.replace(day=1)
            globs[self.filed] = build_date_glob_from(start_date)
        return self._as_snapshots(self._table.stream(with_merged, globs))

    def compact(
        self, target_bytes: int = TARGET_BYTES, receipts: Receipts = Receipts()
    ) -> int:
        """Compact each partition to one file per ``target_bytes`` of payload, if it has more.

        Readers see each snapshot exactly once throughout, even if the job fails midway, and
        concurrent appends are unaffected. Returns the number of files replaced.
        """
        return self._table.compact(
            target_bytes, self._wanted(receipts), F.octet_length("payload")
        )

    def superseded(self, receipts: Receipts = Receipts()) -> list[str]:
        """Return the paths of segments replaced by compaction."""
        return self._table.superseded(self._wanted(receipts))

    def expire(self, receipts: Receipts = Receipts()) -> list[str]:
        """Delete superseded segments written by this process. Call only once no reader uses them.

        Returns the paths of the remaining superseded segments, which are left to a retention job.
        """
        return self._table.expire(self._wanted(receipts))

    @property
    def _table(self) -> AppendOnlyTable:
        schema = (
            "id bigint, ingested_at timestamp, payload string, origin string, run_id bigint, "
            f"seq int, odd_endpoint string, source_name string, endpoint string, {self.filed} date"
        )
        return AppendOnlyTable(self.spark, f"{self.path}/feeds", schema, self._folders)

    @property
    def _folders(self) -> tuple[str, ...]:
        return "source_name", "endpoint", self.filed

    @property
    def _stored_columns(self) -> tuple[str, ...]:
        return *SNAPSHOT_COLUMNS, self.filed, "origin", "run_id", "seq", "odd_endpoint"

    def _wanted(self, receipts: Receipts) -> PartitionFilters:
        filters = {self.filed: lambda day: receipts.touches(day, self.filed)}
        if receipts.feed:
            filters |= {
                column: value.__eq__
                for column, value in _partition_values(receipts.feed).items()
            }
        return filters

    def _as_snapshots(self, stored_df: DataFrame) -> DataFrame:
        stored_df = stored_df.select(
            *self._stored_columns, F.col("_metadata.file_path").alias("file")
        )
        # Union two branches, because a coalesce would prevent partition pruning.
        is_hashed = F.col("endpoint").startswith(_FALLBACK_PARTITION_PREFIX)
        restored_df = stored_df.where(is_hashed).withColumn(
            "endpoint", F.col("odd_endpoint")
        )
        return stored_df.where(~is_hashed).unionByName(restored_df).drop("odd_endpoint")

    def _stored_form(self, snapshots: DataFrame, origin: str) -> DataFrame:
        endpoint = F.col("endpoint")
        is_partition_safe = is_full_match(endpoint, _PARTITION_SAFE_PATTERN)
        hashed_endpoint = F.concat_ws(
            "", F.lit(_FALLBACK_PARTITION_PREFIX), F.sha2(endpoint, 256)
        )
        missing_columns = {
            name: F.lit(None).cast(data_type)
            for name, data_type in _OPTIONAL_COLUMNS.items()
            if name not in snapshots.columns
        }
        derived_columns = {
            "odd_endpoint": F.when(~is_partition_safe, endpoint),
            "endpoint": F.when(is_partition_safe, endpoint).otherwise(hashed_endpoint),
            self.filed: partition_start_date(self.filed),
            "origin": F.lit(origin),
        }
        enriched_df = snapshots.withColumns(
            missing_columns | derived_columns
        ).selectExpr(*self._stored_columns)
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        rebalanced_df = enriched_df.hint("rebalance", *self._folders)
        return rebalanced_df.withColumn("id", F.expr("nvl(id, xxhash64(uuid()))"))
