"""Data quality queries: the full report and detailed results for each check type."""

from pyspark.sql import DataFrame, SparkSession

from halfhourly import feeds
from halfhourly.jobs.quality import summarise_failures_by_receipt, run_checks
from halfhourly.operators import checks
from halfhourly.plans import expectations
from halfhourly.plans.calendar import CALENDAR, SPINE
from halfhourly.queries.inputs import scratch_lake, scratch_table
from halfhourly.sources.raw import raw_table_name, read_snapshots
from halfhourly.sources.tables import read_table


def check_suite(
    spark: SparkSession,
    data_dir: str,
    severities: expectations.Severities | None = None,
    warn_limit: int | None = None,
) -> DataFrame:
    """Write and return a report of all 126 assertions, with their failure counts and statuses."""
    report_table = scratch_table(spark, "check-report")
    return run_checks(
        _load_models_with_duplicate_candidates(spark, data_dir),
        report_table,
        severities,
        warn_limit,
    ).rows


def check_failing_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each check's failing rows to their source fetches and the half hours to refetch."""
    warehouse = scratch_lake(spark).warehouse
    warehouse.stage(
        expectations.flag_possible_duplicates(read_snapshots(spark, data_dir))
    )
    return summarise_failures_by_receipt(warehouse.offenders())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column."""
    assertions = expectations.checks_of_type(checks.NotNull)
    results = checks.evaluate(_load_checked_models(spark, data_dir), assertions)
    return results.select("model", "column_name", "severity", "failures")


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staging model has rows, since a response schema change can leave it empty."""
    assertions = expectations.checks_of_type(checks.AtLeastOne)
    results = checks.evaluate(_load_checked_models(spark, data_dir), assertions)
    return results.selectExpr("model", "n_rows AS n_values", "failures = 0 AS passed")


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values below and above each column's physically plausible range."""
    assertions = expectations.checks_of_type(checks.AcceptedRange)
    return checks.evaluate(
        _load_checked_models(spark, data_dir), assertions
    ).selectExpr(
        "model", "column_name", "n_below", "failures - n_below AS n_above", "failures"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value outside its column's accepted set, with its row count."""
    assertions = expectations.checks_of_type(checks.AcceptedValues)
    invalid_values = checks.compute_findings(
        _load_checked_models(spark, data_dir), assertions
    )
    return invalid_values.select("model", "column_name", "bad_value", "n_rows")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys at each staging model's grain."""
    assertions = expectations.checks_of_type(checks.UniqueCombination)
    grain = (
        "ingested_at",
        "start_time",
        "region_id",
        "fuel",
        "data_provider",
        "publish_time",
    )
    duplicates = checks.compute_findings(
        _load_models_with_duplicate_candidates(spark, data_dir), assertions
    ).where("n_rows > 1")
    return duplicates.select("model", *grain, "n_rows")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates in the calendar bounds and the ingestion times that every grain relies on."""
    raw_tables = {
        name: read_table(spark, data_dir, name)
        for name in map(raw_table_name, feeds.SOURCES)
    }
    assertions = expectations.checks_of_type(checks.Unique)
    assertions += [checks.Unique(name, "ingested_at") for name in raw_tables]
    duplicates = checks.compute_findings(
        raw_tables | {SPINE: CALENDAR.spine(spark)}, assertions
    ).where("n_rows > 1")
    value_expr = "coalesce(start_time, end_time, ingested_at) AS repeated_value"
    return duplicates.selectExpr("model", "column_name", value_expr, "n_rows")


def _load_checked_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return expectations.build_models_to_check(read_snapshots(spark, data_dir))


def _load_models_with_duplicate_candidates(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Load the models for the grain checks, flagging the few rows that could be duplicates."""
    snapshots = expectations.flag_possible_duplicates(read_snapshots(spark, data_dir))
    return expectations.build_models_to_check(snapshots)
