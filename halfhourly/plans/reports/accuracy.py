"""Accuracy reports comparing published forecasts with actuals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.functions import clock
from halfhourly.functions.values import as_decimal
from halfhourly.operators.revisions import latest

_PUBLICATION = ("publish_time", "national_demand_forecast")


def error_metrics(
    df: DataFrame,
    forecast_col: str,
    actual_col: str,
    group_cols: Sequence[Column | str],
) -> DataFrame:
    """Compute count, bias, MAE, RMSE and MAPE of forecast minus actual. MAPE skips zero actuals."""
    error_sql = f"(double({forecast_col}) - double({actual_col}))"
    non_null_df = df.where(f"{forecast_col} IS NOT NULL AND {actual_col} IS NOT NULL")
    return non_null_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n"),
        F.expr(f"avg({error_sql}) AS bias"),
        F.expr(f"avg(abs({error_sql})) AS mae"),
        F.expr(f"sqrt(avg({error_sql} * {error_sql})) AS rmse"),
        F.expr(
            f"100 * avg(abs(try_divide({error_sql}, double({actual_col})))) AS mape"
        ),
    )


def carbon_forecast_accuracy(national_df: DataFrame) -> DataFrame:
    """Compute carbon intensity forecast error metrics per UTC month from the latest values."""
    month_start = clock.utc_month("start_time").alias("month_start")
    return error_metrics(
        national_df, "intensity_forecast", "intensity_actual", [month_start]
    )


def demand_forecast_accuracy(
    forecasts_df: DataFrame, outturn_df: DataFrame, max_horizon_hours: int = 24
) -> DataFrame:
    """Compute error metrics per hourly horizon, using the latest forecast at least that far ahead.

    Forecasts are first deduplicated to the latest per half hour and hour of lead time. Each is then
    exploded to the horizons between the next newer forecast's lead time and its own, which avoids
    a range join.
    """
    capped_lead = F.least(_lead_hours(), F.lit(max_horizon_hours))
    eligible_df = (
        _drop_null_forecasts(forecasts_df)
        .withColumn("lead", capped_lead)
        .where("lead >= 0")
    )
    hourly_df = latest(eligible_df, ["start_time", "lead"], _PUBLICATION)
    newer_lead = F.lag("lead", default=-1).over(
        Window.partitionBy("start_time").orderBy("lead")
    )
    horizons_df = (
        _with_actual(hourly_df, outturn_df)
        .withColumn("newer_lead", newer_lead)
        .withColumn("horizon_hours", F.expr("explode(sequence(newer_lead + 1, lead))"))
    )
    return error_metrics(
        horizons_df, "national_demand_forecast", "national_demand", ["horizon_hours"]
    )


def latest_forecast_at_lead(forecasts_df: DataFrame, hours_ahead: int) -> DataFrame:
    """Return each half hour's latest demand forecast with a lead of at least ``hours_ahead``."""
    eligible_df = _drop_null_forecasts(forecasts_df).where(_lead_hours() >= hours_ahead)
    return latest(eligible_df, ["start_time"], _PUBLICATION)


def forecast_errors(
    forecasts_df: DataFrame, outturn_df: DataFrame, hours_ahead: int = 1
) -> DataFrame:
    """Compute the forecast error in MW at the given horizon for each half hour with an actual."""
    error = as_decimal(F.expr("national_demand_forecast - national_demand"))
    joined_df = _with_actual(
        latest_forecast_at_lead(forecasts_df, hours_ahead), outturn_df
    )
    return joined_df.withColumn("error_mw", error)


def error_quantiles_by_lead(
    forecasts_df: DataFrame, outturn_df: DataFrame
) -> DataFrame:
    """Compute p50, p90 and p99 absolute errors across all publications, per hour of lead time.

    The quantiles are approximated with mergeable sketches and are within 0.01% of the true rank.
    """
    joined_df = _with_actual(_drop_null_forecasts(forecasts_df), outturn_df)
    abs_error = F.expr("double(abs(national_demand_forecast - national_demand))")
    quantiles_df = joined_df.groupBy(_lead_hours().alias("lead_hours")).agg(
        F.count("*").alias("n"),
        F.percentile_approx(abs_error, [0.5, 0.9, 0.99], accuracy=10_000).alias("q"),
    )
    return quantiles_df.selectExpr(
        "lead_hours", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def publication_horizons(forecasts_df: DataFrame) -> DataFrame:
    """Return the period count and the min and max lead time of each demand forecast publication."""
    lead_seconds = clock.seconds_between("publish_time", "start_time")
    return forecasts_df.groupBy("publish_time").agg(
        F.count("*").alias("n_periods"),
        F.min(lead_seconds).alias("shortest_lead_seconds"),
        F.max(lead_seconds).alias("longest_lead_seconds"),
    )


def _drop_null_forecasts(forecasts_df: DataFrame) -> DataFrame:
    return forecasts_df.where("national_demand_forecast IS NOT NULL")


def _lead_hours() -> Column:
    return F.floor(
        clock.seconds_between("publish_time", "start_time") / clock.SECONDS_PER_HOUR
    ).cast("int")


def _with_actual(forecasts_df: DataFrame, outturn_df: DataFrame) -> DataFrame:
    return forecasts_df.join(
        outturn_df.select("start_time", "national_demand").dropna(), "start_time"
    )
