"""Point-in-time forecast inputs for each half hour, for backtesting without look-ahead bias."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.functions import clock
from halfhourly.operators.frames import union_all
from halfhourly.plans import latest
from halfhourly.plans.calendar import CALENDAR, Calendar
from halfhourly.plans.latest import Resolution

_HALF_HOUR_MICROS = clock.SECONDS_PER_HALF_HOUR * clock.MICROS_PER_SECOND


@dataclass(frozen=True)
class _Series:
    """A series whose last known value is an input and whose final value may be an outcome."""

    name: str
    resolution: Resolution
    value: str
    is_outcome: bool


_SERIES = (
    _Series("last_price", latest.IMBALANCE, "system_buy_price", is_outcome=True),
    _Series("last_demand", latest.DEMAND_OUTTURN, "national_demand", is_outcome=True),
    _Series("last_intensity", latest.NATIONAL, "intensity_actual", is_outcome=False),
)


def forecast_inputs(
    snapshots: DataFrame,
    lead_time: timedelta = timedelta(hours=1),
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return each half hour's final price and demand, with the inputs known ``lead_time`` earlier.

    The inputs are the latest demand forecast for the half hour and, for each series, the value and
    start time of the most recent completed half hour. Nulls never overwrite a known input.

    Staged rows are aggregated under the first half hour that could use them. The forward fill
    therefore processes at most one row per calendar half hour, regardless of fetch frequency.
    """
    lead_micros = lead_time // timedelta(microseconds=1)
    candidates = [
        _input_and_outcome_candidates(series, snapshots, lead_micros, calendar)
        for series in _SERIES
    ]
    combined = union_all([_known_forecasts(snapshots, lead_micros), *candidates]).where(
        calendar.has()
    )
    latest_per_period = combined.groupBy("start_time").agg(
        *(F.max(column).alias(column) for column in combined.columns[1:])
    )
    outcome_cols = [series.value for series in _SERIES if series.is_outcome]
    columns = [f"{outcome}.{outcome}" for outcome in outcome_cols]
    columns.append(F.col("forecast.national_demand_forecast").alias("demand_forecast"))
    for series in _SERIES:
        last_known = F.max(series.name).over(Window.orderBy("start_time"))
        columns.append(last_known[series.value].alias(series.name))
        columns.append(last_known["start_time"].alias(f"{series.name}_start"))
    return latest_per_period.select("start_time", *columns).dropna(
        "all", subset=outcome_cols
    )


def _known_forecasts(snapshots: DataFrame, lead_micros: int) -> DataFrame:
    resolution = latest.DEMAND_FORECAST
    ingested_by_cutoff = F.unix_micros("ingested_at") + lead_micros <= F.unix_micros(
        "start_time"
    )
    staged = resolution.model.stage(snapshots).where(ingested_by_cutoff)
    valid = staged.dropna(subset=["publish_time", "national_demand_forecast"])
    return valid.select(
        "start_time", F.struct("publish_time", *resolution.rank).alias("forecast")
    )


def _input_and_outcome_candidates(
    series: _Series, snapshots: DataFrame, lead_micros: int, calendar: Calendar
) -> DataFrame:
    """Emit each row as an input candidate for the first half hour that can use it.

    For an outcome series, also emit the row as an outcome candidate for its own half hour.
    """
    staged = series.resolution.model.stage(snapshots).where("start_time IS NOT NULL")
    exploded = staged.withColumn(
        "is_input", F.explode(F.lit([True, False][: 1 + series.is_outcome]))
    )
    is_input = F.col("is_input")
    row = F.struct("start_time", *series.resolution.rank)
    available_from = F.unix_micros(
        F.greatest("ingested_at", clock.period_end("start_time"))
    )
    first_eligible_start = _ceil_to_half_hour(available_from + lead_micros, calendar)
    return exploded.select(
        F.when(is_input, first_eligible_start)
        .otherwise(F.col("start_time"))
        .alias("start_time"),
        F.when(is_input & F.isnotnull(series.value), row).alias(series.name),
        F.when(~is_input, row).alias(series.value),
    )


def _ceil_to_half_hour(micros: Column, calendar: Calendar) -> Column:
    rounded_up = micros + F.pmod(-micros, _HALF_HOUR_MICROS)
    return F.timestamp_micros(
        F.greatest(rounded_up, F.lit(calendar.slots[0] * _HALF_HOUR_MICROS))
    )
