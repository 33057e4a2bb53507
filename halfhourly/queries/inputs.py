"""Shared query helpers for creating scratch storage and loading resolved feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfhourly import feeds
from halfhourly.jobs.lake import Lake
from halfhourly.plans.facts import inputs_for_measures, measured_half_hours
from halfhourly.plans.latest import (
    IMBALANCE,
    LatestResolver,
    Resolution,
    make_latest_resolver,
)
from halfhourly.session import run_concurrently
from halfhourly.sources.raw import read_feeds
from halfhourly.sources.snapshot_log import BY_MONTH
from halfhourly.storage.scratch import new_scratch_path
from halfhourly.storage.table import Table


def scratch_lake(spark: SparkSession, partitioning: str = BY_MONTH) -> Lake:
    """Create an empty lake, partitioned by month by default as queries load years at once."""
    return Lake(spark, new_scratch_path(spark, "lake"), partitioning)


def scratch_table(spark: SparkSession, purpose: str) -> Table:
    """Return a new, unwritten scratch table for a single query's output."""
    return Table(spark, new_scratch_path(spark, purpose))


def latest_values(
    spark: SparkSession, data_dir: str, *resolutions: Resolution
) -> LatestResolver:
    """Return a resolver for the feeds' latest values, each parsed and reduced in its scan stage."""
    snapshots = read_feeds(
        spark, data_dir, [resolution.model.feed for resolution in resolutions]
    )
    resolved = dict(
        zip(
            resolutions,
            run_concurrently(make_latest_resolver(snapshots), resolutions),
            strict=True,
        )
    )
    return lambda resolution: resolved[resolution]


def latest_tables(
    spark: SparkSession, data_dir: str, *resolutions: Resolution
) -> list[DataFrame]:
    """Return a DataFrame of latest values for each resolution, in argument order."""
    return list(map(latest_values(spark, data_dir, *resolutions), resolutions))


def measures(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Return the given fact table columns for the half hours that their source feeds cover."""
    return measured_half_hours(
        latest_values(spark, data_dir, *inputs_for_measures(columns)), columns
    )


def imbalance_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imbalance revision history by publication time, ignoring refetched duplicates."""
    staged = IMBALANCE.model.stage(read_feeds(spark, data_dir, [feeds.IMBALANCE]))
    return IMBALANCE.history(staged, version="created_datetime")
