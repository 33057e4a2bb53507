"""Audit queries for ingestion completeness, timeliness and redundancy."""

from pyspark.sql import DataFrame, SparkSession

from halfhourly import feeds
from halfhourly.plans import facts, latest
from halfhourly.plans.audits import coverage, refetching, timeliness
from halfhourly.queries import revisions
from halfhourly.queries.inputs import imbalance_revisions, latest_values, measures
from halfhourly.sources.raw import read_snapshots, scan_snapshots
from halfhourly.sources.tables import read_table


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive half hours where a measure or a regional forecast is missing or null."""
    measure_columns = coverage.MONITORED_MEASURES
    resolve_latest = latest_values(
        spark, data_dir, *facts.inputs_for_measures(measure_columns), latest.REGIONAL
    )
    national = coverage.measure_series(
        facts.measured_half_hours(resolve_latest, measure_columns), measure_columns
    )
    regional = coverage.region_series(resolve_latest(latest.REGIONAL))
    return coverage.gap_runs(national.unionByName(regional))


def gap_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the range requests needed to backfill the gaps, within each API's range limit."""
    measure_columns = tuple(coverage.REFETCH_FEEDS)
    gaps = coverage.gap_runs(
        coverage.measure_series(
            measures(spark, data_dir, measure_columns), measure_columns
        )
    )
    return coverage.refetch_plan(gaps, read_table(spark, data_dir, "feed_catalog"))


def off_calendar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged times that the facts exclude as not half-hour aligned or outside the calendar."""
    return coverage.off_calendar(read_snapshots(spark, data_dir))


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a feed's scheduled polls landed no snapshots."""
    return coverage.missed_polls(scan_snapshots(spark, data_dir))


def local_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each London day in the portal data has all of its 46, 48 or 50 periods."""
    snapshots = read_snapshots(spark, data_dir, feeds.NESO)
    return coverage.local_day_completeness(coverage.portal_periods(snapshots))


def demand_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Elexon and NESO national demand by day, reporting coverage and discrepancies."""
    return coverage.reconcile_demand(
        revisions.latest_demand_outturn(spark, data_dir),
        revisions.settled_demand(spark, data_dir),
    )


def publication_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's latency from the end of a half hour to its first ingested value."""
    return timeliness.publication_latency(read_snapshots(spark, data_dir))


def snapshot_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settled data cutoff of each portal snapshot, to detect stale responses."""
    return timeliness.settlement_cutoffs(read_snapshots(spark, data_dir, feeds.NESO))


def revision_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the age and size of imbalance revisions, to evaluate the sweep windows."""
    return timeliness.revision_ages(imbalance_revisions(spark, data_dir))


def sweep_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates whose imbalance prices left the sweep window without a final refetch."""
    return timeliness.sweep_coverage(read_snapshots(spark, data_dir, feeds.ELEXON))


def most_refetched_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's ten most fetched half hours, to detect a stalled source or collector."""
    return refetching.most_refetched(read_snapshots(spark, data_dir))


def approx_refetch_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of each model's data is redundant refetches, to help tune polling."""
    return refetching.redundancy(read_snapshots(spark, data_dir))
