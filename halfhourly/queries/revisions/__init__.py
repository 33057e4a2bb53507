"""Queries for each feed's latest values, point-in-time values and revision history."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from halfhourly import feeds
from halfhourly.operators.revisions import merge_actions
from halfhourly.plans import latest
from halfhourly.plans.envelopes import accepted_snapshots, validate_envelopes
from halfhourly.queries.inputs import imbalance_revisions, latest_values, scratch_lake
from halfhourly.queries.staging import stg_elexon_imbalance
from halfhourly.sources.raw import read_snapshots
from halfhourly.sources.tables import read_table

# Shortly after each DST transition, while the surrounding days were still being revised.
POST_DST_TIMESTAMPS = (
    datetime(2024, 10, 30, tzinfo=UTC),
    datetime(2025, 3, 31, tzinfo=UTC),
)


def latest_ci_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched national carbon intensity per half hour."""
    return _resolve_latest_values(spark, data_dir, latest.NATIONAL)


def latest_national_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched national fuel mix per half hour and fuel."""
    return _resolve_latest_values(spark, data_dir, latest.NATIONAL_GENERATION)


def latest_ci_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched regional carbon intensity per half hour and region."""
    return _resolve_latest_values(spark, data_dir, latest.REGIONAL)


def latest_regional_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched regional fuel mix per half hour, region and fuel."""
    return _resolve_latest_values(spark, data_dir, latest.REGIONAL_GENERATION)


def latest_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest imbalance publication per half hour, regardless of fetch order."""
    return _resolve_latest_values(spark, data_dir, latest.IMBALANCE)


def latest_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched wholesale price and volume per half hour and provider."""
    return _resolve_latest_values(spark, data_dir, latest.MARKET_INDEX)


def latest_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every demand forecast publication, deduplicated across fetches."""
    return _resolve_latest_values(spark, data_dir, latest.DEMAND_FORECAST)


def latest_demand_outturn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest publication of measured demand per half hour."""
    return _resolve_latest_values(spark, data_dir, latest.DEMAND_OUTTURN)


def settled_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one portal row per half hour, preferring settled data and excluding placeholders."""
    demand_df = latest.settled_demand(
        _resolve_latest_values(spark, data_dir, latest.PORTAL_DEMAND)
    )
    return demand_df.selectExpr(
        "start_time", "ingested_at", "is_settled", *latest.PORTAL_DEMAND.values
    )


def latest_value_as_of(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = POST_DST_TIMESTAMPS,
) -> DataFrame:
    """Return the imbalance prices known as of each timestamp in ``moments``."""
    return latest.IMBALANCE.resolve_as_of(
        stg_elexon_imbalance(spark, data_dir), moments
    )


def revision_history(
    spark: SparkSession,
    data_dir: str,
    resolution: latest.Resolution = latest.MARKET_INDEX,
) -> DataFrame:
    """Return a feed's revision history; by default, market index zeros being revised to prices."""
    model = resolution.model
    staged_df = model.stage(read_snapshots(spark, data_dir, model.feed.source))
    return resolution.history(staged_df).drop("replaced")


def imbalance_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revision that changed a half hour's imbalance values, by publication time."""
    return imbalance_revisions(spark, data_dir).drop("replaced")


def carbon_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national intensity revisions by ingestion time, as there is no publication time."""
    return revision_history(spark, data_dir, latest.NATIONAL)


def merge_latest_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the envelopes into the latest imbalance table and return it with the merge actions."""
    store = scratch_lake(spark).marts
    store.merge(latest.IMBALANCE, read_snapshots(spark, data_dir, feeds.ELEXON))
    pre_merge_df = store.latest(latest.IMBALANCE)
    envelopes = read_table(spark, data_dir, "fetch_envelopes").where(
        feeds.IMBALANCE.selector
    )
    store.merge(latest.IMBALANCE, accepted_snapshots(validate_envelopes(envelopes)))
    return merge_actions(
        pre_merge_df, store.latest(latest.IMBALANCE), latest.IMBALANCE.key
    )


def _resolve_latest_values(
    spark: SparkSession, data_dir: str, resolution: latest.Resolution
) -> DataFrame:
    return latest_values(spark, data_dir, resolution)(resolution)
