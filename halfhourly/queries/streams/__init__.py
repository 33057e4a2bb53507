"""Queries that run each streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from halfhourly import feeds
from halfhourly.plans import latest, marts
from halfhourly.plans.audits.refetching import fetches_per_day
from halfhourly.queries.inputs import scratch_lake
from halfhourly.sources.raw import stream_snapshots
from halfhourly.sources.snapshot_log import BY_DATE
from halfhourly.sources.tables import stream_table
from halfhourly.storage.scratch import new_scratch_path
from halfhourly.streaming import landing
from halfhourly.streaming.control import await_all
from halfhourly.streaming.marts import start_latest, start_marts
from halfhourly.streaming.staging import read_staged, start_staging


def stream_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream accepted envelopes into a snapshot log exactly once and return its contents."""
    log = scratch_lake(spark, BY_DATE).log
    await_all(
        landing.start_landing(stream_table(spark, data_dir, "fetch_envelopes"), log)
    )
    return log.read().select(
        "source_name", "endpoint", "ingested_at", "ingest_date", "payload"
    )


def stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots into the nine staging tables and summarise them by model and date."""
    path = new_scratch_path(spark, "staging")
    streams = {
        source: stream_snapshots(spark, data_dir, source, spread_out=True)
        for source in feeds.SOURCES
    }
    await_all(start_staging(streams, path))
    return fetches_per_day(read_staged(spark, path))


def stream_distinct_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the snapshot stream and return each feed's distinct responses."""
    path = new_scratch_path(spark, "distinct-snapshots")
    await_all(landing.start_distinct_snapshots(stream_snapshots(spark, data_dir), path))
    return landing.read_distinct_snapshots(spark, path).drop("payload")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's volume and invalid responses in half-hour ingestion-time windows."""
    path = new_scratch_path(spark, "feed-health")
    await_all(
        landing.start_feed_health(
            stream_snapshots(spark, data_dir, spread_out=True), path
        )
    )
    return landing.read_feed_health(spark, path)


def stream_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert imbalance snapshots as they arrive and return the latest values."""
    store = scratch_lake(spark).marts
    snapshots = stream_snapshots(spark, data_dir, feeds.ELEXON, spread_out=True)
    await_all(start_latest(snapshots, store.path, latest.IMBALANCE))
    return store.latest(latest.IMBALANCE)


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour-ahead demand forecast's error once both forecast and outturn arrive."""
    return _run_mart_stream(spark, data_dir, marts.FORECAST_ERRORS)


def stream_greenest_vs_cheapest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's greenest and cheapest half hour, updated incrementally from two streams."""
    return _run_mart_stream(spark, data_dir, marts.GREENEST_VS_CHEAPEST)


def _run_mart_stream(spark: SparkSession, data_dir: str, mart: marts.Mart) -> DataFrame:
    store = scratch_lake(spark).marts
    sources = dict.fromkeys(resolution.model.feed.source for resolution in mart.inputs)
    snapshots = stream_snapshots(spark, data_dir, *sources, spread_out=True)
    await_all(start_marts(snapshots, store.path, [mart]))
    return store.read(mart)
