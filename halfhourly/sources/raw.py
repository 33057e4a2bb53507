"""Readers that normalise the three raw tables to the common snapshot schema."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly import feeds
from halfhourly.functions import clock
from halfhourly.operators.frames import repartition_single_split, union_all
from halfhourly.sources.tables import read_table, stream_table

SNAPSHOT_COLUMNS = ("source_name", "id", "endpoint", "ingested_at", "payload")
SNAPSHOT_SCHEMA = "source_name string, id bigint, endpoint string, ingested_at timestamp, payload string"


def raw_table_name(source: str) -> str:
    if source not in feeds.SOURCES:
        raise ValueError(f"unknown source {source!r}; expected one of {feeds.SOURCES}")
    return f"{source}_raw"


def scan_snapshots(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    """Scan snapshots from the given sources (all three by default) without repartitioning."""
    return union_all(
        _as_snapshots(read_table(spark, data_dir, raw_table_name(source)), source)
        for source in sources or feeds.SOURCES
    )


def read_snapshots(spark: SparkSession, data_dir: str, *sources: str) -> DataFrame:
    """Like ``scan_snapshots``, but repartition single-split tables to parallelise parsing."""
    return union_all(
        repartition_single_split(scan_snapshots(spark, data_dir, source), "id")
        for source in sources or feeds.SOURCES
    )


def read_feeds(
    spark: SparkSession, data_dir: str, selected_feeds: Collection[feeds.Feed]
) -> DataFrame:
    """Read all snapshots from the sources that the given feeds belong to."""
    return read_snapshots(
        spark, data_dir, *dict.fromkeys(feed.source for feed in selected_feeds)
    )


def stream_snapshots(
    spark: SparkSession,
    data_dir: str,
    *sources: str,
    files_per_batch: int | None = None,
    spread_out: bool = False,
) -> DataFrame:
    """Stream snapshots from the given sources (all three by default).

    With ``spread_out``, single-split tables are repartitioned as in ``read_snapshots``.
    """

    def stream_source(source: str) -> DataFrame:
        name = raw_table_name(source)
        stream_df = stream_table(spark, data_dir, name, files_per_batch)
        if spread_out:
            stream_df = repartition_single_split(
                stream_df, "id", sized_like=read_table(spark, data_dir, name)
            )
        return _as_snapshots(stream_df, source)

    return union_all(map(stream_source, sources or feeds.SOURCES))


def read_feed_history(
    spark: SparkSession, data_dir: str, source: str, endpoint: str
) -> DataFrame:
    """Return all of a feed's stored responses, unmodified, with their UTC ingestion date."""
    snapshots = scan_snapshots(spark, data_dir, source).where(
        F.col("endpoint") == endpoint
    )
    ingest_date = clock.utc_date("ingested_at").alias("ingest_date")
    return snapshots.select("id", "ingested_at", ingest_date, "payload")


def _as_snapshots(raw_df: DataFrame, source: str) -> DataFrame:
    literal_cols = {"source_name": F.lit(source)}
    if source == feeds.NESO:
        literal_cols["endpoint"] = F.lit(feeds.PORTAL_DEMAND.endpoint)
    return raw_df.withColumns(literal_cols).selectExpr(*SNAPSHOT_COLUMNS)
