"""Star schema combining all sources at UTC half-hour grain, nationally and by region.

Each input is deduplicated to its latest values before it is joined, so join sizes are bounded by
the calendar and don't grow when the same half hours are fetched more often.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.functions import clock
from halfhourly.functions.values import DECIMAL_TYPE, as_decimal
from halfhourly.operators.frames import union_all
from halfhourly.plans import latest, staging
from halfhourly.plans.calendar import CALENDAR, Calendar
from halfhourly.plans.latest import LatestResolver, Resolution

RENEWABLE_FUELS = ("wind", "solar", "hydro")


def renewables_share(
    fuel_mix: DataFrame,
    fuels: Collection[str] = RENEWABLE_FUELS,
    by: Sequence[str] = ("start_time",),
) -> DataFrame:
    """Sum the percentage of the given fuels, plus an overall total for detecting incomplete mixes.

    A sum that overflows the decimal type becomes null without affecting other values.
    """
    share = F.zeroifnull("fuel_perc")
    renewable_perc = F.when(F.col("fuel").isin(*fuels), share).otherwise(0)
    return fuel_mix.groupBy(*by).agg(
        F.sum(renewable_perc).try_cast(DECIMAL_TYPE).alias("renewable_perc"),
        F.sum(share).try_cast(DECIMAL_TYPE).alias("total_perc"),
    )


def weighted_market_price(market_index: DataFrame) -> DataFrame:
    """Compute the volume-weighted price per half hour, so a provider's zeros don't skew it."""
    totals_df = market_index.groupBy("start_time").agg(
        F.expr("sum(price * volume) AS turnover"),
        F.expr("nvl(sum(volume) FILTER (WHERE price IS NOT NULL), 0) AS volume"),
    )
    return totals_df.select(
        "start_time",
        F.expr("try_divide(double(turnover), double(volume)) AS market_price"),
        as_decimal(F.col("volume")).alias("total_volume"),
    )


def with_net_import(portal_demand: DataFrame) -> DataFrame:
    """Add ``net_import``, the sum of the interconnector flows, or null for unsettled rows."""
    total_flow_sql = " + ".join(f"nvl({flow}, 0)" for flow in staging.FLOWS)
    net_import = as_decimal(F.expr(f"IF(is_settled, {total_flow_sql}, NULL)"))
    return portal_demand.withColumn("net_import", net_import)


@dataclass(frozen=True)
class Contribution:
    """A feed's fact table measures, and the transform from its latest rows to half-hour grain."""

    resolution: Resolution
    measures: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame] = lambda df: df

    def rows(self, resolved: LatestResolver) -> DataFrame:
        return self.derive(resolved(self.resolution)).selectExpr(
            "start_time", *self.measures
        )


CONTRIBUTIONS = (
    Contribution(latest.NATIONAL, ("intensity_forecast", "intensity_actual")),
    Contribution(latest.NATIONAL_GENERATION, ("renewable_perc",), renewables_share),
    Contribution(latest.MARKET_INDEX, ("market_price",), weighted_market_price),
    Contribution(latest.IMBALANCE, latest.IMBALANCE.values),
    Contribution(latest.DEMAND_OUTTURN, latest.DEMAND_OUTTURN.values),
    Contribution(
        latest.PORTAL_DEMAND, (*staging.EMBEDDED, "net_import"), with_net_import
    ),
)
MEASURES = tuple(
    measure for contribution in CONTRIBUTIONS for measure in contribution.measures
)


def inputs_for_measures(measures: Collection[str]) -> tuple[Resolution, ...]:
    """Return the feed resolutions needed to compute the given measures."""
    return tuple(
        contribution.resolution
        for contribution in _contributions_for_measures(measures)
    )


def measured_half_hours(
    resolved: LatestResolver,
    measures: Sequence[str] = MEASURES,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Build the fact table for the given measures, omitting half hours absent from their feeds.

    The feeds are unioned and aggregated, which needs one small shuffle instead of a join per feed.
    """
    unioned_df = union_all(
        c.rows(resolved) for c in _contributions_for_measures(measures)
    )
    merged_df = (
        unioned_df.where(calendar.has())
        .groupBy("start_time")
        .agg(*(F.expr(f"max({measure}) AS {measure}") for measure in measures))
    )
    return merged_df.select("start_time", *clock.settlement_columns(), *measures)


def half_hour_fact(
    resolved: LatestResolver, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Left join all measures onto the calendar spine, leaving missing values null."""
    measures_df = measured_half_hours(resolved, MEASURES, calendar).selectExpr(
        "start_time", *MEASURES
    )
    spine_df = calendar.spine(measures_df.sparkSession).drop("end_time")
    return spine_df.join(measures_df, "start_time", "left")


def region_dimension(regional_df: DataFrame) -> DataFrame:
    """Return each region's latest non-null names, distinct name count and time range."""
    latest_names = (
        F.expr(
            f"max_by({column}, start_time) FILTER (WHERE {column} IS NOT NULL) AS {column}"
        )
        for column in ("region_name", "region_shortname")
    )
    return regional_df.groupBy("region_id").agg(
        *latest_names,
        F.count_distinct("region_name").alias("n_names"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def regional_fact(resolved: LatestResolver) -> DataFrame:
    """Join regional intensity, renewable share and the national forecast; rank by intensity."""
    join_keys = list(latest.REGIONAL.key)
    shares_df = renewables_share(resolved(latest.REGIONAL_GENERATION), by=join_keys)
    national_df = resolved(latest.NATIONAL).selectExpr(
        "start_time", "intensity_forecast AS national_forecast"
    )
    forecast = F.col("intensity_forecast")
    rank_window = Window.partitionBy("start_time").orderBy(forecast.asc_nulls_last())
    green_rank = F.when(forecast.isNotNull(), F.rank().over(rank_window))
    return (
        resolved(latest.REGIONAL)
        .join(shares_df, join_keys, "left")
        .join(national_df, "start_time", "left")
        .select(*join_keys, "intensity_forecast", "renewable_perc", "national_forecast")
        .withColumn("green_rank", green_rank)
    )


def _contributions_for_measures(measures: Collection[str]) -> list[Contribution]:
    if unknown := set(measures) - set(MEASURES):
        raise ValueError(f"the fact table has no measure {sorted(unknown)}")
    return [c for c in CONTRIBUTIONS if set(c.measures) & set(measures)]
