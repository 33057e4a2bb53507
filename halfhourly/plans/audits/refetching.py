"""Audits of refetch frequency and duplicate data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.feeds import Feed
from halfhourly.functions import clock
from halfhourly.operators.flatten import LAYOUT
from halfhourly.operators.frames import union_all
from halfhourly.plans import staging
from halfhourly.session import run_concurrently

# A HyperLogLog sketch with 2**16 buckets has a standard error of 0.4%.
_SKETCH_BITS = 16


def fetches_per_day(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct half hours and fetches per model and settlement date."""
    times = union_all(
        df.selectExpr(f"'{name}' AS model", "start_time", "ingested_at")
        for name, df in staged.items()
    )
    # Aggregate fetches and periods separately so both are reduced map-side. Grouping by both
    # together would shuffle nearly every row.
    day = clock.utc_date("start_time").alias("settlement_date")
    fetches = times.groupBy("model", day, "ingested_at").agg(
        F.count("*").alias("n_rows")
    )
    periods = times.select("model", "start_time").distinct().select("*", day)
    return (
        union_all([fetches, periods])
        .groupBy("model", "settlement_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("start_time").alias("n_periods"),
            F.count("ingested_at").alias("n_fetches"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def most_refetched(snapshots: DataFrame, top: int = 10) -> DataFrame:
    """Return each model's ``top`` half hours by number of distinct ingestion times.

    Ties are broken by earliest ``start_time``.
    """
    periods = (
        _fetches(staging.staged_times(snapshots))
        .where("start_time IS NOT NULL")
        .groupBy("model", "start_time")
        .agg(
            F.count("*").alias("n_fetches"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    rank_window = Window.partitionBy("model").orderBy(F.desc("n_fetches"), "start_time")
    rank = F.row_number().over(rank_window).alias("place")
    return periods.select("model", rank, *periods.columns[1:]).where(
        F.col("place") <= top
    )


def redundancy(snapshots: DataFrame) -> DataFrame:
    """Estimate the fraction of duplicate rows per model, ignoring ingestion time.

    Each task emits one small HyperLogLog sketch per model, so no staged rows are shuffled.
    """

    def hash_rows(feed: Feed) -> DataFrame:
        valid = staging.flatten_feed(snapshots, feed, keep=()).where("NOT rejected")
        content_cols = valid.drop(
            "ingested_at", "rejected", "unreadable", LAYOUT
        ).columns
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_inputs = ", ".join(
            f"{column}, {column} IS NULL" for column in content_cols
        )
        return valid.selectExpr(
            f"{LAYOUT} AS model", f"xxhash64({hash_inputs}) AS content"
        )

    estimates = (
        union_all(run_concurrently(hash_rows, staging.STAGED_FEEDS))
        .groupBy("model")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg("content", _SKETCH_BITS)).alias(
                "estimate"
            ),
        )
    )
    return estimates.selectExpr(
        "model", "n_rows", "least(greatest(estimate, 1), n_rows) AS distinct_rows"
    ).selectExpr("*", "1 - distinct_rows / n_rows AS redundancy")


def _fetches(times: DataFrame) -> DataFrame:
    """Count rows per model, half hour and ingestion time."""
    return times.groupBy(*times.columns).agg(F.count("*").alias("n_rows"))
