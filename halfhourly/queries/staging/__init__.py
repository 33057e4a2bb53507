"""Queries that build the staging models directly from the raw tables.

With ``strict``, an unparseable value fails the query instead of causing its row to be dropped.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from halfhourly import feeds
from halfhourly.jobs import landing, quality
from halfhourly.operators.frames import repartition_single_split, union_all
from halfhourly.plans import crosswalk, staging
from halfhourly.plans.audits.coverage import portal_periods
from halfhourly.queries.inputs import scratch_lake, scratch_table
from halfhourly.sources.raw import read_snapshots, scan_snapshots
from halfhourly.sources.snapshot_log import BY_DATE, Receipts
from halfhourly.sources.tables import read_table
from halfhourly.storage.scratch import checkpointed
from halfhourly.storage.small_files import packing_small_files


def stg_ci_national(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage forecast and actual national carbon intensity per snapshot and half hour."""
    return _build_staging_model(spark, data_dir, staging.NATIONAL, strict)


def stg_ci_national_generation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage the national fuel mix per snapshot, half hour and fuel, from either payload shape."""
    return _build_staging_model(spark, data_dir, staging.NATIONAL_GENERATION, strict)


def stg_ci_regional(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage forecast carbon intensity per snapshot, half hour and region."""
    return _build_staging_model(spark, data_dir, staging.REGIONAL, strict)


def stg_ci_regional_generation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage the fuel mix per snapshot, half hour, region and fuel."""
    return _build_staging_model(spark, data_dir, staging.REGIONAL_GENERATION, strict)


def stg_elexon_imbalance(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage imbalance prices and volume per snapshot and half hour."""
    return _build_staging_model(spark, data_dir, staging.IMBALANCE, strict)


def stg_elexon_market_index(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage wholesale price and volume per snapshot, half hour and provider, including zeros."""
    return _build_staging_model(spark, data_dir, staging.MARKET_INDEX, strict)


def stg_elexon_demand_forecast(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage demand forecasts and their lead times per snapshot, half hour and publication."""
    return _build_staging_model(spark, data_dir, staging.DEMAND_FORECAST, strict)


def stg_elexon_demand_outturn(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Stage measured demand per snapshot and half hour."""
    return _build_staging_model(spark, data_dir, staging.DEMAND_OUTTURN, strict)


def stg_neso(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Stage portal demand, embedded generation and flows, converted from London time to UTC."""
    return _build_staging_model(spark, data_dir, staging.PORTAL_DEMAND, strict)


def utc_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct start time in the seven UTC feeds to its UTC and London periods."""
    # Use one model per feed: the regional mix has the same timestamps as the regional forecast.
    excluded_models = (staging.PORTAL_DEMAND, staging.REGIONAL_GENERATION)
    models = [model for model in staging.MODELS if model not in excluded_models]
    staged = staging.stage_all(
        read_snapshots(spark, data_dir, feeds.CARBON, feeds.ELEXON), models
    )
    return crosswalk.from_instants(
        union_all(df.select("start_time") for df in staged.values())
    )


def local_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each London settlement date and period in the portal data to UTC."""
    snapshots = read_snapshots(spark, data_dir, feeds.NESO)
    return crosswalk.from_local_periods(portal_periods(snapshots))


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows and return their counts per model and snapshot."""
    quarantine = scratch_table(spark, "rejected-rows")
    return quality.quarantine_rejected_rows(read_snapshots(spark, data_dir), quarantine)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, validate and summarise all staging models and the calendar."""
    warehouse = scratch_lake(spark).warehouse
    warehouse.build(read_snapshots(spark, data_dir))
    return warehouse.summary()


def staging_replay(
    spark: SparkSession,
    data_dir: str,
    replayed: Sequence[feeds.Feed] = (feeds.REGIONAL, feeds.IMBALANCE),
    start: datetime = datetime(2024, 10, 27, 12, tzinfo=UTC),
    end: datetime = datetime(2025, 3, 30, 12, tzinfo=UTC),
) -> DataFrame:
    """Replay late-arriving envelopes for selected feeds and return the staging inventory.

    The tables are built before the envelopes are appended to the log. Snapshots of the ``replayed``
    feeds ingested between ``start`` and ``end`` (by default, two feeds over one winter) are then
    restaged. All other data is left unchanged.
    """
    lake = scratch_lake(spark, BY_DATE)
    log = lake.log
    warehouse = lake.warehouse
    join_keys = ["model", BY_DATE]
    log.append(scan_snapshots(spark, data_dir), landing.IMPORTED)
    with packing_small_files(spark):
        warehouse.stage(log.read())
        before_df = checkpointed(
            warehouse.inventory().selectExpr(*join_keys, "n_rows AS n_before")
        )

    landing.land_envelopes(
        repartition_single_split(read_table(spark, data_dir, "fetch_envelopes")), log
    )
    with packing_small_files(spark):
        for feed in replayed:
            warehouse.replay(log, Receipts(feed, start, end))
        after_df = checkpointed(
            warehouse.inventory().join(before_df, join_keys, "left").fillna(0)
        )
    return after_df.select(*join_keys, "n_rows", "n_periods", "n_before", "n_replayed")


def _build_staging_model(
    spark: SparkSession, data_dir: str, model: staging.StagingModel, strict: bool
) -> DataFrame:
    return model.stage(read_snapshots(spark, data_dir, model.feed.source), strict)
