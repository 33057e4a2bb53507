"""Imbalance price models: a regression on price drivers and an hour-ahead forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.functions import clock
from halfhourly.models import training
from halfhourly.models.regression import fit_huber
from halfhourly.operators.frames import literal_table
from halfhourly.plans.reports import prices
from halfhourly.plans.reports.accuracy import latest_forecast_at_lead
from halfhourly.storage.scratch import checkpointed
from halfhourly.storage.table import Table

# In GBP/MWh: a price whose absolute residual exceeds this is treated as a spike.
SPIKE_THRESHOLD = 20

_CARRIED_FORWARD = (
    "market_price",
    "net_imbalance_volume",
    "national_demand",
    "renewable_perc",
)
MEASURES = ("system_buy_price", *_CARRIED_FORWARD)

# Lag features use the half hours that started 1 to 3.5 hours before the target period.
_MIN_LAG = 2
_MAX_LAG = 7

_LEARNER = training.Learner(
    features=(
        "recent_price",
        "demand_ramp",
        *(f"last_{name}" for name in _CARRIED_FORWARD),
    ),
    target="actual",
    outlier_threshold=SPIKE_THRESHOLD,
)


def robust_price_fit(fact_df: DataFrame) -> DataFrame:
    """Regress price jointly on demand (GW) and renewable percentage, returning one summary row.

    All columns except the count are null if the slopes and intercept are not identifiable.
    """
    train_df = fact_df.dropna(subset=prices.MEASURES).selectExpr(
        "system_buy_price",
        "double(national_demand) / 1000 AS demand_gw",
        "renewable_perc",
    )
    features = ["demand_gw", "renewable_perc"]
    fit = fit_huber(
        checkpointed(train_df), features, "system_buy_price", SPIKE_THRESHOLD
    )
    estimates = [fit.model.intercept, *fit.model.slopes.values(), fit.mean_loss]
    return literal_table(
        fact_df.sparkSession,
        [(fit.n, *(estimate if fit.determined else None for estimate in estimates))],
        "n bigint, intercept double, demand_slope double, renewable_slope double, mean_loss double",
    )


def price_features(fact_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
    """Build features for each priced half hour as of one hour earlier; null where unavailable.

    Each row is exploded onto the later periods that use it, which avoids an ordered window.
    """
    lagged_df = fact_df.withColumn(
        "lag", F.expr(f"explode(sequence({_MIN_LAG}, {_MAX_LAG}))")
    )
    target_time = clock.add_seconds(
        "start_time", F.col("lag") * clock.SECONDS_PER_HALF_HOUR
    ).alias("start_time")
    lag_features_df = lagged_df.groupBy(target_time).agg(
        F.median("system_buy_price").alias("recent_price"),
        *(
            F.expr(
                f"min_by({name}, lag) FILTER (WHERE {name} IS NOT NULL) AS last_{name}"
            )
            for name in _CARRIED_FORWARD
        ),
    )
    return (
        fact_df.selectExpr(
            "start_time", "settlement_date", "system_buy_price AS actual"
        )
        .dropna()
        .join(lag_features_df, "start_time", "left")
        .join(
            latest_forecast_at_lead(forecasts_df, hours_ahead=1), "start_time", "left"
        )
        .selectExpr(
            "*", "national_demand_forecast - last_national_demand AS demand_ramp"
        )
    )


def train_and_test(fact_df: DataFrame, forecasts_df: DataFrame, path: str) -> DataFrame:
    """Train, write ``model`` and ``test_error`` under ``path``, and return the test predictions.

    The baseline always predicts the median training price.
    """
    model_table, error_table = (
        Table(fact_df.sparkSession, f"{path}/{name}")
        for name in ("model", "test_error")
    )
    split_df = training.split_by_date(
        price_features(checkpointed(fact_df), forecasts_df), "actual"
    )
    _LEARNER.train(split_df, model_table)

    baseline = (
        training.rows_of_kind(split_df, training.TRAIN).agg(F.median("actual")).scalar()
    )
    scored_df = split_df.withColumn("predicted", training.predict_with(model_table))
    training.report_test_error(scored_df, "actual", baseline, error_table)
    return training.rows_of_kind(scored_df, training.TEST).select(
        "start_time", "actual", "predicted"
    )
