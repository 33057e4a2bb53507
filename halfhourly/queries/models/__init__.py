"""Statistical model queries. Each call retrains its model from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from halfhourly.models import day_types, demand, price
from halfhourly.plans.reports import prices
from halfhourly.queries import revisions
from halfhourly.queries.inputs import measures, scratch_table
from halfhourly.storage.scratch import new_scratch_path


def imbalance_price_robust_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust regression of the imbalance price on demand and renewable share."""
    return price.robust_price_fit(measures(spark, data_dir, prices.MEASURES))


def demand_day_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster days into four typical demand profiles."""
    centroids_table = scratch_table(spark, "day-types")
    return day_types.cluster_days(
        measures(spark, data_dir, day_types.MEASURES), centroids_table
    )


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a day-ahead demand model and return holdout predictions with the published forecast."""
    return demand.train_and_test(
        measures(spark, data_dir, demand.MEASURES),
        revisions.latest_demand_forecast(spark, data_dir),
        new_scratch_path(spark, "demand-model"),
    )


def price_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an hour-ahead imbalance price model and return its holdout predictions."""
    return price.train_and_test(
        measures(spark, data_dir, price.MEASURES),
        revisions.latest_demand_forecast(spark, data_dir),
        new_scratch_path(spark, "price-model"),
    )
