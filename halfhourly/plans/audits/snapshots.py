"""Audits of raw snapshots: validity, freshness, schema drift, content changes and rejected rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhourly import feeds
from halfhourly.functions import clock, documents, exact_json
from halfhourly.functions.documents import DOCUMENT_COLUMN
from halfhourly.operators.flatten import LAYOUT
from halfhourly.operators.frames import union_all
from halfhourly.operators.series import OrderedSeries, max_before
from halfhourly.plans import staging
from halfhourly.session import run_concurrently
from halfhourly.sources.raw import SNAPSHOT_COLUMNS
from halfhourly.storage.scratch import checkpointed

VALID = "valid"
FEED = ("source_name", "endpoint")


def label_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``status`` and ``n_records`` from each payload's structure, ignoring field values."""
    allow_single = feeds.matches_any_feed(
        feed for feed in feeds.FEEDS if feed.sends_lone_record
    )
    array_length = F.array_size(_extract_records(f"array<{documents.ANY_OBJECT}>"))
    with_counts = documents.with_parsed_document(snapshots).withColumn(
        "n_records",
        F.when(allow_single & _is_single_record(), 1).otherwise(array_length),
    )
    status = (
        F.when(F.col("n_records") > 0, VALID)
        .when(F.col("n_records") == 0, "empty")
        .when(F.isnull(DOCUMENT_COLUMN), "malformed")
        .when(F.isnull(_extract_records("string")), "missing_records")
        .otherwise("wrong_shape")
    )
    return with_counts.select(*snapshots.columns, status.alias("status"), "n_records")


def feed_health(snapshots: DataFrame) -> DataFrame:
    """Count snapshots, invalid snapshots and records per feed and half-hour ingestion window.

    ``alert`` is true when every snapshot in the window is invalid.
    """
    window_start = clock.half_hour_start("ingested_at").alias("window_start")
    return (
        label_snapshots(snapshots)
        .groupBy(*FEED, window_start)
        .agg(
            F.expr("count(*) AS n_snapshots"),
            F.expr(f"count_if(status != '{VALID}') AS n_invalid"),
            F.expr("sum(nvl(n_records, 0)) AS n_records"),
        )
        .selectExpr("*", "n_invalid = n_snapshots AS alert")
    )


def feed_freshness(snapshots: DataFrame) -> DataFrame:
    """Report when each feed last returned any payload, a valid payload and a new valid payload.

    A stalled source keeps returning valid duplicates, which only ``stale_seconds`` detects.
    """
    valid_filter = f"FILTER (WHERE status = '{VALID}')"
    times = (
        label_snapshots(snapshots)
        .groupBy(*FEED, "status", F.unhex(F.sha2("payload", 256)))
        .agg(
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("ingested_at"),
        )
        .groupBy(*FEED)
        .agg(
            F.expr("max(ingested_at) AS last_received"),
            F.expr(f"max(ingested_at) {valid_filter} AS last_valid"),
            F.expr(f"max(first_seen) {valid_filter} AS last_new"),
        )
    )
    return times.withColumn(
        "stale_seconds", clock.seconds_between("last_new", "last_received")
    )


def schema_drift(snapshots: DataFrame) -> DataFrame:
    """Report counts and first and last seen times of top-level record keys, by feed and container.

    Each payload's distinct keys are prepended to its full key list before exploding. One
    aggregation can then count both records and snapshots, and its number of groups does not grow
    with data volume.
    """
    keys_only_type = f"map<string, {documents.ANY_OBJECT}>"
    records = _by_source(
        lambda path: documents.extract_records(
            DOCUMENT_COLUMN, path, keys_only_type, True
        )
    )
    keys = F.flatten(F.transform(F.array_compact(records), F.map_keys))
    shape = F.struct(_is_single_record().alias("is_alone"), keys.alias("keys"))
    needs_fallback = documents.may_lose_characters()
    path = _by_source(F.lit)
    exploded = (
        documents.with_lossless_column(
            snapshots, "shape", shape, needs_fallback, exact_json.record_keys, path
        )
        .selectExpr(
            "*", "IF(shape.is_alone, 'object', 'array') AS container", "shape.keys"
        )
        .withColumn("distinct_keys", F.array_distinct("keys"))
        .withColumn("n_distinct", F.array_size("distinct_keys"))
        .selectExpr(
            "*", "posexplode(concat(distinct_keys, keys)) AS (position, record_key)"
        )
    )
    return exploded.groupBy(*FEED, "container", "record_key").agg(
        F.expr("count_if(position >= n_distinct) AS n_records"),
        F.expr("count_if(position < n_distinct) AS n_snapshots"),
        F.expr("min(ingested_at) AS first_seen"),
        F.expr("max(ingested_at) AS last_seen"),
    )


def content_changes(snapshots: DataFrame) -> DataFrame:
    """Flag snapshots that differ from the feed's previous one, ignoring whitespace and key order.

    JSON is compared by value at any depth, and numbers exactly, so ``1.0`` equals ``1e0`` but not
    ``"1"``. Other payloads are compared as text. Each payload is hashed once, before the shuffle,
    so only hashes and metadata are sorted.
    """
    native_hash = F.sha2(
        F.to_json(F.try_variant_get(DOCUMENT_COLUMN, "$[0]", "variant")), 256
    )
    needs_fallback = documents.may_lose_digits() | documents.may_lose_characters()
    hashed = documents.with_lossless_column(
        snapshots.select(*SNAPSHOT_COLUMNS),
        "content_hash",
        native_hash,
        needs_fallback,
        exact_json.content_hash,
    )
    hashed = checkpointed(hashed)
    with_previous = OrderedSeries.of(hashed, FEED, ["ingested_at", "id"]).scan(
        previous=max_before(F.struct("ingested_at", "id", "content_hash"))
    )
    return with_previous.rows.selectExpr(
        *hashed.columns,
        "content_hash IS DISTINCT FROM previous.content_hash AS changed",
    )


def staging_outcomes(snapshots: DataFrame) -> DataFrame:
    """Count accepted and rejected rows (``n_rows``) per snapshot and staging model.

    Accepted rows are grouped into one output row with null ``unreadable`` and ``readable``. Each
    distinct rejected row gets its own output row, with the raw text that failed to parse in
    ``unreadable`` and the parsed values as JSON in ``readable``.
    """

    def serialise_parsed_values(model: staging.StagingModel) -> Column:
        values = F.struct(
            *(column for column in model.columns if column != "ingested_at")
        )
        is_rejected_by_model = F.col("rejected") & (F.col(LAYOUT) == model.name)
        return F.when(is_rejected_by_model, F.to_json(values, {"timeZone": "UTC"}))

    def get_feed_outcomes(feed: feeds.Feed) -> DataFrame:
        values = F.coalesce(
            *map(serialise_parsed_values, staging.models_for_feed(feed))
        ).alias("readable")
        df = staging.flatten_feed(snapshots, feed)
        return df.select(
            F.col(LAYOUT).alias("model"), "id", "ingested_at", "unreadable", values
        )

    outcomes = union_all(run_concurrently(get_feed_outcomes, staging.STAGED_FEEDS))
    return outcomes.groupBy(*outcomes.columns).agg(F.count("*").alias("n_rows"))


def reject_summary(outcomes: DataFrame) -> DataFrame:
    """Sum rejected and accepted ``staging_outcomes`` for each model and snapshot with rejects."""
    totals = outcomes.groupBy("model", "id", "ingested_at").agg(
        F.expr("sum(IF(unreadable IS NULL, 0, n_rows)) AS n_rejected"),
        F.expr("sum(IF(unreadable IS NULL, n_rows, 0)) AS n_kept"),
    )
    return totals.where("n_rejected > 0")


def _by_source(build_expr: Callable[[str], Column]) -> Column:
    """Return a column that applies ``build_expr`` to the records path of each row's source."""
    branches = []
    for path in dict.fromkeys(feeds.RECORDS_PATH.values()):
        sources = [
            source
            for source, source_path in feeds.RECORDS_PATH.items()
            if source_path == path
        ]
        branches.append(F.when(F.col("source_name").isin(*sources), build_expr(path)))
    return F.coalesce(*branches)


def _extract_records(data_type: str) -> Column:
    return _by_source(lambda path: documents.extract(DOCUMENT_COLUMN, path, data_type))


def _is_single_record() -> Column:
    return _by_source(lambda path: documents.has_object_at(DOCUMENT_COLUMN, path))
