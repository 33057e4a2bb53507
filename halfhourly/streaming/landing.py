"""Raw layer streams: envelope ingestion, snapshot deduplication and feed health monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halfhourly.functions import clock
from halfhourly.jobs.landing import land_envelopes
from halfhourly.plans.audits.snapshots import FEED, feed_health
from halfhourly.session import scoped_setting
from halfhourly.sources.snapshot_log import SnapshotLog
from halfhourly.storage.seen_keys import DIGEST, SeenKeys, key_digest
from halfhourly.storage.segments import SEGMENT, AppendOnlyTable
from halfhourly.storage.table import Table
from halfhourly.storage.upsert import upsert
from halfhourly.streaming.control import (
    for_each_batch,
    for_each_named_batch,
    read_once,
    create_checkpointed_writer,
)

# Each state store commits on every batch, and a few are enough for centuries of feed health data.
_STATE_PARTITIONS = "8"

_DEDUP_KEY = [*FEED, "payload_sha256"]
_DISTINCT_SCHEMA = (
    "source_name string, endpoint string, payload_sha256 string, payload_bytes bigint, "
    "id bigint, ingested_at timestamp, payload string"
)


def start_landing(
    envelopes: DataFrame, snapshot_log: SnapshotLog, interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid envelopes to the snapshot log exactly once, and quarantine invalid ones."""

    def land_batch(batch: DataFrame, batch_name: str) -> None:
        land_envelopes(batch, snapshot_log, batch_name)

    return [
        for_each_named_batch(
            envelopes, f"{snapshot_log.path}/checkpoints/landing", interval, land_batch
        )
    ]


def start_distinct_snapshots(
    snapshots: DataFrame, path: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate payloads per feed, appending the first occurrence of each to a table.

    Seen keys are stored as digests next to the table. This detects arbitrarily late duplicates
    without an unbounded state store or reading earlier payload files. Digests are recorded only
    after their payloads are appended; a replayed batch completes the append under the same name.
    """

    def append_unseen(batch: DataFrame, batch_name: str) -> None:
        seen_keys = SeenKeys(batch.sparkSession, f"{path}/seen")
        hashed_df = batch.withColumn("payload_sha256", F.sha2("payload", 256))
        # Partial aggregation deduplicates before the shuffle, whereas streaming dropDuplicates
        # would send every duplicate of a hot key to a single task.
        first_record = F.min(
            F.struct("ingested_at", "id", *_DEDUP_KEY, "payload")
        ).alias("first")
        deduped_df = hashed_df.groupBy(key_digest(_DEDUP_KEY)).agg(first_record)
        with read_once(deduped_df):
            new_keys_df = seen_keys.unseen(deduped_df)
            if new_keys_df.isEmpty():
                return
            size_expr = "bigint(octet_length(first.payload)) AS payload_bytes"
            new_rows_df = deduped_df.join(new_keys_df, DIGEST, "semi").selectExpr(
                "first.*", size_expr
            )
            distinct_snapshots_table(batch.sparkSession, path).append(
                new_rows_df.hint("rebalance"), batch_name
            )
            seen_keys.add(new_keys_df)

    return [
        for_each_named_batch(snapshots, f"{path}/checkpoint", interval, append_unseen)
    ]


def distinct_snapshots_table(spark: SparkSession, path: str) -> AppendOnlyTable:
    """Return the ``start_distinct_snapshots`` table, safe to stream or compact concurrently."""
    return AppendOnlyTable(spark, f"{path}/table", _DISTINCT_SCHEMA)


def read_distinct_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows that ``start_distinct_snapshots`` has appended so far."""
    return distinct_snapshots_table(spark, path).read().drop(SEGMENT)


def start_feed_health(
    snapshots: DataFrame, path: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain a table of health metrics per feed and half-hour window.

    There is no watermark, so late snapshots are never dropped; the state is only a few counters per
    feed and window. Counts never decrease, so the upsert treats higher counts as the newer version.
    """
    key_cols = [*FEED, "window_start"]
    counter_cols = ["n_snapshots", "n_invalid", "n_records", "alert"]

    def upsert_batch(updates_df: DataFrame) -> None:
        table = Table(updates_df.sparkSession, f"{path}/table")
        upsert(
            table, updates_df, key_cols, counter_cols, clock.utc_date("window_start")
        )

    writer = create_checkpointed_writer(
        feed_health(snapshots), f"{path}/checkpoint", interval
    )
    with scoped_setting(
        snapshots.sparkSession, "spark.sql.shuffle.partitions", _STATE_PARTITIONS
    ):
        return [for_each_batch(writer.outputMode("update"), upsert_batch)]


def read_feed_health(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``start_feed_health``."""
    return Table(spark, f"{path}/table").read()
