"""Record-level audits of response payloads: contents, nesting and unparseable values."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly import feeds
from halfhourly.functions import clock, documents, exact_json
from halfhourly.functions.documents import DOCUMENT_COLUMN
from halfhourly.operators.flatten import LAYOUT
from halfhourly.operators.frames import union_all
from halfhourly.plans import staging
from halfhourly.session import run_concurrently


def feed_records(
    snapshots: DataFrame, feed: feeds.Feed, verbatim: bool = False
) -> DataFrame:
    """Return each of a feed's records as a JSON string, including keys that no model reads.

    Nested content and numeric precision are preserved. Keys are sorted and whitespace is removed
    so that equal records serialise identically. With ``verbatim``, which is slower, each record is
    instead sliced from its payload by offset, preserving the original text.
    """
    path = feed.records_path
    allow_single = feed.sends_lone_record
    records = documents.extract_records(DOCUMENT_COLUMN, path, "variant", allow_single)
    native_json = F.transform(records, lambda record: F.to_json(record))
    needs_fallback = (
        F.lit(verbatim) | documents.may_lose_digits() | documents.may_lose_characters()
    )
    fallback = partial(
        exact_json.record_texts, path=path, lone_record=allow_single, verbatim=verbatim
    )
    with_texts = documents.with_lossless_column(
        snapshots.where(feed.selector), "texts", native_json, needs_fallback, fallback
    )
    exploded = with_texts.select("id", "ingested_at", F.posexplode("texts"))
    return exploded.selectExpr(
        "id", "ingested_at", "pos + 1 AS record_no", "col AS record"
    )


def shapes_per_day(snapshots: DataFrame, feed: feeds.Feed) -> DataFrame:
    """Count a feed's records sent as single objects and in arrays, per ingestion date."""
    records_array = documents.extract(
        DOCUMENT_COLUMN, feed.records_path, f"array<{documents.ANY_OBJECT}>"
    )
    shapes = _parse_feed_snapshots(snapshots, feed).select(
        clock.utc_date("ingested_at").alias("ingest_date"),
        documents.has_object_at(DOCUMENT_COLUMN, feed.records_path).alias("is_alone"),
        F.array_size(records_array).alias("array_length"),
    )
    return shapes.groupBy("ingest_date").agg(
        F.expr("count(*) AS n_snapshots"),
        F.expr("count_if(is_alone) AS n_lone_records"),
        F.expr("count(array_length) AS n_arrays"),
        F.expr("nvl(sum(array_length), 0) AS n_array_records"),
    )


def regional_record_counts(regional_mix: DataFrame) -> DataFrame:
    """Count the regions and fuel shares in the nested arrays, per fetch and half hour."""
    regions = regional_mix.groupBy("ingested_at", "start_time", "region_id").count()
    return regions.groupBy("ingested_at", "start_time").agg(
        F.count("region_id").alias("n_regions"),
        F.sum("count").alias("n_fuel_shares"),
        F.min("count").alias("fewest_fuels"),
    )


def unreadable_values(snapshots: DataFrame) -> DataFrame:
    """Count rejected rows by model, key and unparseable value, with first and last seen times."""

    def get_rejected_rows(feed: feeds.Feed) -> DataFrame:
        rejected = staging.flatten_feed(snapshots, feed, keep=()).where("rejected")
        return rejected.selectExpr(f"{LAYOUT} AS model", "ingested_at", "unreadable")

    parse_errors = union_all(
        run_concurrently(get_rejected_rows, staging.STAGED_FEEDS)
    ).selectExpr(
        "*",
        "explode(from_json(unreadable, 'map<string, string>')) AS (record_key, bad_value)",
    )
    return parse_errors.groupBy("model", "record_key", "bad_value").agg(
        F.count("*").alias("n_rows"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )


def _parse_feed_snapshots(snapshots: DataFrame, feed: feeds.Feed) -> DataFrame:
    return documents.with_parsed_document(snapshots.where(feed.selector))
