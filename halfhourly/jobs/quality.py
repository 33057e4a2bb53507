"""Data quality checks and audits that persist their results for investigation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.operators import checks
from halfhourly.operators.frames import union_all
from halfhourly.plans import expectations
from halfhourly.plans.audits import snapshots as snapshot_audits
from halfhourly.storage.scratch import checkpointed
from halfhourly.storage.table import Table


@dataclass(frozen=True)
class CheckReport:
    """The stored result of each data quality check."""

    rows: DataFrame

    def has_errors(self) -> bool:
        """Return whether any check has error status."""
        return not self.rows.where(F.col("status") == checks.ERROR).isEmpty()


def run_checks(
    models: Mapping[str, DataFrame],
    report: Table,
    severities: expectations.Severities | None = None,
    warn_limit: int | None = None,
) -> CheckReport:
    """Run the models' checks and store the report. A failed check does not stop the others.

    ``severities`` overrides the severity of individual checks. A warning with more than
    ``warn_limit`` failures becomes an error, as a spike suggests a fault rather than a known gap.
    """
    model_checks = [
        check for check in expectations.all_checks(severities) if check.model in models
    ]
    results = checks.evaluate(models, model_checks, warn_limit)
    report.replace(
        results.select("model", "check_name", "column_name", "failures", "status")
    )
    return CheckReport(report.read())


def summarise_failures_by_receipt(
    failures_by_model: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the failing row count and ``start_time`` range per check and ingestion time."""
    key = "model", "check_name", "column_name", "severity", "ingested_at"
    failures = union_all(
        df.select(*key, "start_time") for df in failures_by_model.values()
    )
    return failures.groupBy(*key).agg(
        F.count("*").alias("n_rows"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def quarantine_invalid_snapshots(snapshots: DataFrame, quarantine: Table) -> DataFrame:
    """Copy invalid snapshots to the quarantine table and return the labels of all snapshots."""
    is_invalid = F.col("status") != snapshot_audits.VALID
    labelled = snapshot_audits.label_snapshots(snapshots)
    labelled = checkpointed(
        labelled.withColumn("payload", F.when(is_invalid, F.col("payload")))
    )
    quarantine.replace(labelled.where(is_invalid))
    return labelled.drop("payload")


def quarantine_rejected_rows(snapshots: DataFrame, quarantine: Table) -> DataFrame:
    """Quarantine rows that staging cannot parse and return their count per model and snapshot."""
    outcomes = checkpointed(snapshot_audits.staging_outcomes(snapshots))
    quarantine.replace(outcomes.where("unreadable IS NOT NULL"))
    return snapshot_audits.reject_summary(outcomes)
