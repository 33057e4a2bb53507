"""Validate fetched responses before they are written to the snapshot log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly import feeds
from halfhourly.functions.documents import DOCUMENT_COLUMN, with_parsed_document
from halfhourly.functions.values import read_instant

_ENVELOPE_COLUMNS = ("ingested_utc", "source_name", "endpoint", "payload")


def validate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add ``ingested_at`` and a rejection reason (``refusal``), which is null for valid envelopes.

    Unknown endpoints are accepted so that their data is available to future models.
    """
    source = F.col("source_name")
    rejection_reason = (
        F.when(F.isnull("ingested_at"), "unreadable_time")
        .when(source.isNull() | ~source.isin(*feeds.SOURCES), "unknown_source")
        .when(F.isnull("endpoint") & (source != feeds.NESO), "missing_endpoint")
        .when(F.isnull(DOCUMENT_COLUMN), "not_json")
    )
    timestamped = envelopes.withColumn(
        "ingested_at", read_instant(F.col("ingested_utc"))
    )
    return (
        with_parsed_document(timestamped)
        .withColumn("refusal", rejection_reason)
        .drop(DOCUMENT_COLUMN)
    )


def accepted_snapshots(validated: DataFrame) -> DataFrame:
    """Convert valid envelopes to snapshot rows, leaving ``id`` null."""
    portal_endpoint = feeds.PORTAL_DEMAND.endpoint
    return validated.where("refusal IS NULL").selectExpr(
        "source_name",
        "bigint(NULL) AS id",
        f"IF(source_name = '{feeds.NESO}', '{portal_endpoint}', endpoint) AS endpoint",
        "ingested_at",
        "payload",
    )


def rejected_envelopes(validated: DataFrame) -> DataFrame:
    """Return rejected envelopes unchanged, with the rejection reason in ``refusal``."""
    return validated.where("refusal IS NOT NULL").select(*_ENVELOPE_COLUMNS, "refusal")
