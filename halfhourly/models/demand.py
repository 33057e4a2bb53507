"""Forecast day-ahead demand by learning the systematic error of the published forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.models import training
from halfhourly.plans.reports.accuracy import latest_forecast_at_lead
from halfhourly.storage.table import Table

MEASURES = ("national_demand",)
HOURS_AHEAD = 24

# The published forecast's error varies with time of day, weekends and demand level.
_FEATURES = {
    "daily_sin": "sin(2 * pi() * settlement_period / 48)",
    "daily_cos": "cos(2 * pi() * settlement_period / 48)",
    "twice_daily_sin": "sin(2 * pi() * settlement_period / 24)",
    "twice_daily_cos": "cos(2 * pi() * settlement_period / 24)",
    "is_weekend": "int(weekday(settlement_date) >= 5)",
    "level": "published_forecast",
}
_LEARNER = training.Learner(
    tuple(_FEATURES), target="shortfall", outlier_threshold=1000
)


def demand_features(fact_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Build point-in-time features for the half hours that have a published day-ahead forecast."""
    return (
        fact_df.join(latest_forecast_at_lead(forecasts_df, HOURS_AHEAD), "start_time")
        .withColumnsRenamed(
            {
                "national_demand": "actual",
                "national_demand_forecast": "published_forecast",
            }
        )
        .selectExpr(
            "*",
            "actual - published_forecast AS shortfall",
            *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
        )
    )


def train_and_test(fact_df: DataFrame, forecasts_df: DataFrame, path: str) -> DataFrame:
    """Train, write ``model`` and ``test_error`` under ``path``, and return the test predictions."""
    model_table, error_table = (
        Table(fact_df.sparkSession, f"{path}/{name}")
        for name in ("model", "test_error")
    )
    split_df = training.split_by_date(demand_features(fact_df, forecasts_df), "actual")
    _LEARNER.train(split_df, model_table)

    baseline = F.col("published_forecast")
    scored_df = split_df.withColumn(
        "predicted", baseline + training.predict_with(model_table)
    )
    training.report_test_error(scored_df, "actual", baseline, error_table)
    test_df = training.rows_of_kind(scored_df, training.TEST)
    return test_df.select("start_time", "actual", "published_forecast", "predicted")
