"""Ingestion of externally fetched responses delivered as envelopes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.plans.envelopes import (
    accepted_snapshots,
    rejected_envelopes,
    validate_envelopes,
)
from halfhourly.sources.snapshot_log import SnapshotLog
from halfhourly.sources.tables import SCHEMAS
from halfhourly.storage.scratch import checkpointed
from halfhourly.storage.segments import AppendOnlyTable

ENVELOPE = "envelope"
IMPORTED = "import"


def get_quarantine_table(log: SnapshotLog) -> AppendOnlyTable:
    """Return the table of a log's rejected envelopes, with the reason in ``refusal``."""
    schema = f"{SCHEMAS['fetch_envelopes']}, refusal string"
    return AppendOnlyTable(log.spark, f"{log.path}/refused", schema)


def land_envelopes(
    envelopes: DataFrame, log: SnapshotLog, name: str | None = None
) -> DataFrame:
    """Append valid envelopes to the log, quarantine the rest, and return the new snapshots.

    Passing a ``name`` makes the write idempotent, so it can be retried after an interruption.
    """
    validated = checkpointed(validate_envelopes(envelopes))
    get_quarantine_table(log).append(rejected_envelopes(validated), name)
    accepted = accepted_snapshots(validated)
    log.append(accepted, ENVELOPE, name)
    return accepted


def summarise_log(log: SnapshotLog) -> DataFrame:
    """Return the snapshot count, envelope count and total payload size per log partition."""
    return (
        log.read()
        .groupBy("source_name", "endpoint", log.filed)
        .agg(
            F.count("*").alias("n_snapshots"),
            F.count_if(F.col("origin") == ENVELOPE).alias("n_appended"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
        )
    )


def count_files_per_folder(log: SnapshotLog, output_column: str) -> DataFrame:
    """Count the active data files in each log partition, without reading payloads."""
    by_partition = log.read().groupBy("source_name", "endpoint", log.filed)
    return by_partition.agg(F.count_distinct("file").alias(output_column))
