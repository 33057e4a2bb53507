"""Queries for the star schema and the reports built on it."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from halfhourly import feeds
from halfhourly.jobs.landing import land_envelopes
from halfhourly.operators.frames import repartition_single_split
from halfhourly.plans import as_known, facts, latest, marts
from halfhourly.plans.reports import accuracy, imports, prices, timing
from halfhourly.queries import revisions
from halfhourly.queries.inputs import (
    latest_tables,
    latest_values,
    measures,
    scratch_lake,
    scratch_table,
)
from halfhourly.sources.raw import read_snapshots
from halfhourly.sources.tables import read_table


def half_hour_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the half-hourly fact table of intensity, fuel mix, prices, demand and flows."""
    return _publish(spark, data_dir, marts.HALF_HOUR_FACT)


def half_hour_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after landing the envelopes and rewriting the affected months."""
    lake = scratch_lake(spark)
    lake.marts.refresh(read_snapshots(spark, data_dir), [marts.HALF_HOUR_FACT])
    envelopes = repartition_single_split(read_table(spark, data_dir, "fetch_envelopes"))
    lake.marts.refresh(land_envelopes(envelopes, lake.log), [marts.HALF_HOUR_FACT])
    return lake.marts.read(marts.HALF_HOUR_FACT)


def regional_half_hour_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table comparing each region with national values and other regions."""
    return _publish(spark, data_dir, marts.REGIONAL_FACT)


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the region dimension, with each region's current names."""
    return _publish(spark, data_dir, marts.REGION_DIMENSION)


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily, monthly and yearly rollups."""
    return _publish(spark, data_dir, marts.DASHBOARD)


def forecast_inputs_as_known(
    spark: SparkSession, data_dir: str, lead: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Write and return point-in-time backtest inputs, as of ``lead`` before each half hour."""
    snapshots = read_snapshots(spark, data_dir, feeds.CARBON, feeds.ELEXON)
    inputs = as_known.forecast_inputs(snapshots, lead)
    return scratch_table(spark, "forecast-inputs").replace(inputs).read()


def renewables_share(
    spark: SparkSession, data_dir: str, fuels: Collection[str] = facts.RENEWABLE_FUELS
) -> DataFrame:
    """Compute the renewable percentage of national generation per half hour."""
    return facts.renewables_share(
        revisions.latest_national_generation(spark, data_dir), fuels
    )


def weighted_market_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume-weighted wholesale price across providers per half hour."""
    return facts.weighted_market_price(revisions.latest_market_index(spark, data_dir))


def greenest_vs_cheapest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's greenest and cheapest half hours, and whether they coincide."""
    return timing.greenest_vs_cheapest(measures(spark, data_dir, timing.MEASURES))


def regional_greenest_vs_cheapest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price of each region's greenest half hour with the day's cheapest price."""
    regional_intensity = revisions.latest_ci_regional(spark, data_dir)
    market_prices = measures(spark, data_dir, ["market_price"])
    return timing.regional_greenest_vs_cheapest(regional_intensity, market_prices)


def greenest_window(spark: SparkSession, data_dir: str, periods: int = 6) -> DataFrame:
    """Find each day's greenest and cheapest start for a load lasting ``periods`` half hours."""
    return timing.best_windows(measures(spark, data_dir, timing.MEASURES), periods)


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile typical carbon intensity and price by month and time of day."""
    return timing.time_of_day_profile(measures(spark, data_dir, timing.MEASURES))


def carbon_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the carbon intensity forecast error by month."""
    return accuracy.carbon_forecast_accuracy(
        revisions.latest_ci_national(spark, data_dir)
    )


def demand_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand forecast error by lead time in hours."""
    return accuracy.demand_forecast_accuracy(*_forecasts_and_outturn(spark, data_dir))


def forecast_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the horizon of each demand forecast publication, to detect truncated ones."""
    return accuracy.publication_horizons(
        revisions.latest_demand_forecast(spark, data_dir)
    )


def approx_forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate error quantiles over all demand forecast publications, by lead time."""
    return accuracy.error_quantiles_by_lead(*_forecasts_and_outturn(spark, data_dir))


def imbalance_price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly sensitivity of the imbalance price to demand and renewable share."""
    return prices.price_sensitivity(measures(spark, data_dir, prices.MEASURES))


def imbalance_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate imbalance prices and their premium over wholesale by demand and renewables band."""
    return prices.price_bands(
        measures(spark, data_dir, [*prices.MEASURES, "market_price"])
    )


def import_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's demand met by imports rather than domestic supply."""
    return imports.import_share(revisions.settled_demand(spark, data_dir))


def interconnector_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate imports and exports by interconnector and month."""
    return imports.interconnector_flows(revisions.settled_demand(spark, data_dir))


def _forecasts_and_outturn(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return latest_tables(spark, data_dir, latest.DEMAND_FORECAST, latest.DEMAND_OUTTURN)


def _publish(spark: SparkSession, data_dir: str, mart: marts.Mart) -> DataFrame:
    store = scratch_lake(spark).marts
    return store.publish(mart, latest_values(spark, data_dir, *mart.inputs)).read()
