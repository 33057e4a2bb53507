"""Queries that append to, read, migrate and audit the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly import feeds
from halfhourly.functions import clock
from halfhourly.jobs import landing, quality
from halfhourly.operators.frames import repartition_single_split
from halfhourly.plans import staging
from halfhourly.plans.audits import records
from halfhourly.plans.audits import snapshots as snapshot_audits
from halfhourly.queries.inputs import scratch_lake, scratch_table
from halfhourly.session import run_concurrently
from halfhourly.sources import dump
from halfhourly.sources.raw import read_feed_history, read_snapshots, scan_snapshots
from halfhourly.sources.snapshot_log import BY_DATE
from halfhourly.sources.tables import read_table
from halfhourly.storage.scratch import checkpointed, new_scratch_path
from halfhourly.storage.segments import TARGET_BYTES
from halfhourly.storage.small_files import packing_small_files


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a snapshot log from the raw tables, append the envelopes and return its inventory."""
    log = scratch_lake(spark, BY_DATE).log
    log.append(scan_snapshots(spark, data_dir), origin=landing.IMPORTED)
    landing.land_envelopes(
        repartition_single_split(read_table(spark, data_dir, "fetch_envelopes")), log
    )
    return landing.summarise_log(log)


def raw_log_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Load a log in four appends and summarise each partition before and after compaction."""
    log = scratch_lake(spark, BY_DATE).log
    snapshots = scan_snapshots(spark, data_dir)
    day_quarter = F.pmod(
        clock.slot_number("ingested_at", 6 * clock.SECONDS_PER_HOUR), 4
    )
    run_concurrently(
        lambda n: log.append(snapshots.where(day_quarter == n), landing.IMPORTED),
        range(4),
    )
    with packing_small_files(spark):
        files_before = checkpointed(landing.count_files_per_folder(log, "files_before"))
    log.compact(target_bytes)
    log.expire()
    partition_cols = ["source_name", "endpoint", BY_DATE]
    inventory = landing.summarise_log(log).drop("n_appended")
    files_after = landing.count_files_per_folder(log, "files_after")
    with packing_small_files(spark):
        return checkpointed(
            inventory.join(files_before, partition_cols).join(
                files_after, partition_cols
            )
        )


def raw_scan(
    spark: SparkSession,
    data_dir: str,
    source: str = feeds.IMBALANCE.source,
    endpoint: str = feeds.IMBALANCE.endpoint,
) -> DataFrame:
    """Return a feed's full response history for replay."""
    return read_feed_history(spark, data_dir, source, endpoint)


def raw_dump_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the raw tables to text, restore and verify them, and return their fingerprints."""
    base_dir = new_scratch_path(spark, "migration")
    dump_dir = f"{base_dir}/dump"
    restored_dir = f"{base_dir}/restored"
    dump.dump_raw(spark, data_dir, dump_dir)
    dump.restore_raw(spark, dump_dir, restored_dir)
    return dump.verify_restore(spark, data_dir, restored_dir)


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's status and record count, copying invalid ones to quarantine."""
    quarantine = scratch_table(spark, "invalid-snapshots")
    return quality.quarantine_invalid_snapshots(
        read_snapshots(spark, data_dir), quarantine
    )


def payload_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the record keys and payload shapes seen in each feed to detect schema drift."""
    return snapshot_audits.schema_drift(read_snapshots(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's last response time and how long its content has been unchanged."""
    return snapshot_audits.feed_freshness(read_snapshots(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each response has new content compared with the feed's previous response."""
    return snapshot_audits.content_changes(read_snapshots(spark, data_dir))


def json_explode(
    spark: SparkSession,
    data_dir: str,
    feed: feeds.Feed = feeds.IMBALANCE,
    verbatim: bool = False,
) -> DataFrame:
    """Return each record of a feed as a JSON string, exposing keys that staging doesn't read."""
    return records.feed_records(
        read_snapshots(spark, data_dir, feed.source), feed, verbatim
    )


def json_object_or_array(
    spark: SparkSession, data_dir: str, feed: feeds.Feed = feeds.GENERATION
) -> DataFrame:
    """Count a feed's records per day by payload shape: single object or array."""
    return records.shapes_per_day(read_snapshots(spark, data_dir, feed.source), feed)


def json_explode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regions and fuels in each regional fetch to detect incomplete responses."""
    snapshots = read_snapshots(spark, data_dir, feeds.CARBON)
    return records.regional_record_counts(staging.REGIONAL_GENERATION.stage(snapshots))


def json_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that fail to cast to their field's type, with the rejected row count for each."""
    return records.unreadable_values(read_snapshots(spark, data_dir))
