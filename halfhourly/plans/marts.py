"""Materialized data marts and their input dependencies."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhourly.functions import clock
from halfhourly.plans import facts, latest
from halfhourly.plans.latest import LatestResolver, Resolution
from halfhourly.plans.reports import accuracy, dashboard, timing


@dataclass(frozen=True)
class Mart:
    """A table derived from the latest values of its input feeds.

    ``day`` returns a row's UTC date, and must only be set if no row depends on data from another
    date. Marts that set it are partitioned by month and can be refreshed incrementally.
    """

    name: str
    inputs: tuple[Resolution, ...]
    derive: Callable[[LatestResolver], DataFrame]
    day: Callable[[], Column] | None = None


def inputs_for_marts(marts: Iterable[Mart]) -> list[Resolution]:
    """Return the distinct inputs of the given marts."""
    return list(
        dict.fromkeys(resolution for mart in marts for resolution in mart.inputs)
    )


def day_of_start() -> Column:
    """Return the UTC date of ``start_time``."""
    return clock.utc_date("start_time")


def _settlement_date() -> Column:
    return F.col("settlement_date")


def _region_dimension(resolved: LatestResolver) -> DataFrame:
    return facts.region_dimension(resolved(latest.REGIONAL))


def _dashboard(resolved: LatestResolver) -> DataFrame:
    return dashboard.rollup(facts.measured_half_hours(resolved, dashboard.MEASURES))


def _greenest_vs_cheapest(resolved: LatestResolver) -> DataFrame:
    return timing.greenest_vs_cheapest(
        facts.measured_half_hours(resolved, timing.MEASURES)
    )


def _forecast_errors(resolved: LatestResolver) -> DataFrame:
    forecasts_df = resolved(latest.DEMAND_FORECAST)
    outturn_df = resolved(latest.DEMAND_OUTTURN)
    return accuracy.forecast_errors(forecasts_df, outturn_df)


HALF_HOUR_FACT = Mart(
    "half_hour_fact",
    facts.inputs_for_measures(facts.MEASURES),
    facts.half_hour_fact,
    _settlement_date,
)
REGIONAL_FACT = Mart(
    "regional_half_hour_fact",
    (latest.REGIONAL, latest.REGIONAL_GENERATION, latest.NATIONAL),
    facts.regional_fact,
    day_of_start,
)
REGION_DIMENSION = Mart("dim_region", (latest.REGIONAL,), _region_dimension)
DASHBOARD = Mart(
    "dashboard_rollup", facts.inputs_for_measures(dashboard.MEASURES), _dashboard
)
GREENEST_VS_CHEAPEST = Mart(
    "greenest_vs_cheapest",
    facts.inputs_for_measures(timing.MEASURES),
    _greenest_vs_cheapest,
    _settlement_date,
)
FORECAST_ERRORS = Mart(
    "hour_ahead_forecast_errors",
    (latest.DEMAND_FORECAST, latest.DEMAND_OUTTURN),
    _forecast_errors,
    day_of_start,
)

MARTS = (
    HALF_HOUR_FACT,
    REGIONAL_FACT,
    REGION_DIMENSION,
    DASHBOARD,
    GREENEST_VS_CHEAPEST,
    FORECAST_ERRORS,
)
