"""Cluster days by the shape and level of their demand profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.functions.clock import PERIODS_PER_DAY
from halfhourly.storage.scratch import checkpointed
from halfhourly.storage.table import Table

MEASURES = ("national_demand",)

_MAX_ITERATIONS = 500
_MAX_STARTS = 10


def daily_profiles(fact_df: DataFrame) -> DataFrame:
    """Return the time-ordered demand values of each UTC date that has no missing half hours."""
    sorted_sql = "array_sort(collect_list(struct(settlement_period, double(national_demand) AS mw)))"
    demand_df = fact_df.where("national_demand IS NOT NULL")
    days_df = demand_df.groupBy("settlement_date").agg(
        F.expr(f"{sorted_sql}.mw AS profile")
    )
    return days_df.where(F.size("profile") == PERIODS_PER_DAY)


def cluster_days(fact_df: DataFrame, centroid_table: Table, k: int = 4) -> DataFrame:
    """Return each complete date's cluster and its distance from the centroid.

    There are ``k`` clusters, or one per distinct profile if that is fewer, numbered by ascending
    demand. Centroids are written to ``centroid_table``. Raises ``ArithmeticError`` if k-means
    doesn't converge.
    """
    clustered_df = _assign_clusters(checkpointed(daily_profiles(fact_df)), k)
    centroid = vector_to_array(Summarizer.mean(array_to_vector("profile")))
    # An unpartitioned window is safe here: there is only one row per cluster.
    demand_window = Window.orderBy(F.expr(_array_mean_sql("centre")), "centre")
    centroid_table.replace(
        clustered_df.groupBy("label")
        .agg(centroid.alias("centre"), F.count("*").alias("n_days"))
        .withColumn("cluster_id", F.row_number().over(demand_window))
    )
    squared_diffs_sql = (
        "zip_with(profile, centre, (own, typical) -> pow(own - typical, 2))"
    )
    return clustered_df.join(centroid_table.read(), "label").selectExpr(
        "settlement_date",
        f"{_array_mean_sql('profile')} AS mean_demand",
        "cluster_id",
        f"sqrt({_array_sum_sql(squared_diffs_sql)}) AS distance",
    )


def _assign_clusters(profiles_df: DataFrame, k: int) -> DataFrame:
    """Add a ``label`` column that identifies each row's cluster."""
    if profiles_df.select("profile").distinct().count() <= k:
        return profiles_df.withColumn("label", F.xxhash64("profile"))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    # A poor initialization can leave a cluster empty, so each retry samples more candidates.
    for attempt in range(_MAX_STARTS):
        k_means = KMeans(
            k=k, seed=attempt, initSteps=2 + attempt, maxIter=_MAX_ITERATIONS, tol=0
        )
        model = k_means.setPredictionCol("label").fit(features_df)
        if all(model.summary.clusterSizes) and model.summary.numIter < _MAX_ITERATIONS:
            return model.transform(features_df).drop("features")
    raise ArithmeticError(
        f"none of {_MAX_STARTS} starts has converged on {k} non-empty clusters"
    )


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0D, (total, value) -> total + value)"


def _array_mean_sql(array: str) -> str:
    return f"{_array_sum_sql(array)} / size({array})"
