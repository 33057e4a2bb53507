"""Derive the status and audit records of ingestion runs from their request results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.plans.requests import LAUNCH_COLUMNS, resolve_windows
from halfhourly.sources.tables import SCHEMAS
from halfhourly.sources.transport import OK

INTERRUPTED = "interrupted"

AUDIT_SCHEMA = (
    f"{SCHEMAS['ingest_runs']}, pass_no int, status string, rejection string, "
    "n_planned bigint, n_landed bigint, n_attempts bigint, failed_url string, failure string"
)


def with_slices(planned: DataFrame, n_slices: int | None) -> DataFrame:
    """Add a zero-based ``slice`` index and an ``is_last`` flag marking each run's final request.

    Each run is split into ``n_slices`` near-equal slices, or one slice per request if it is None.
    """
    request_counts = planned.groupBy("run_id").agg(F.max("seq").alias("n_planned"))
    slice_expr = f"(seq - 1L) * {n_slices:d} div n_planned" if n_slices else "seq - 1"
    return planned.join(request_counts, "run_id").selectExpr(
        *planned.columns, f"{slice_expr} AS slice", "seq = n_planned AS is_last"
    )


def stop_at_first_failure(fetched: DataFrame) -> DataFrame:
    """Add each request's ``outcome``: landed, failed, or skipped after its run's first failure.

    Only landed requests keep a payload. First failures are found by aggregation, so a long run is
    never shuffled to a single task, but ``fetched`` is read twice and should be materialized.
    """
    first_failures = (
        fetched.where(F.col("result") != OK)
        .groupBy("run_id")
        .agg(F.min("seq").alias("stop"))
    )
    outcome_expr = "CASE WHEN seq = stop THEN 'failed' WHEN seq > stop THEN 'skipped' ELSE 'landed' END"
    return (
        fetched.join(first_failures, "run_id", "left")
        .withColumn("outcome", F.expr(outcome_expr))
        .withColumn("payload", F.expr("IF(outcome = 'landed', payload, NULL)"))
        .drop("stop")
    )


def build_run_start_records(launches: DataFrame, planned: DataFrame) -> DataFrame:
    """Build each launch's audit record before its first request, in the ``audit_runs`` format.

    A run with planned requests is marked as interrupted until an end record supersedes it.
    """
    request_counts = planned.groupBy("run_id").agg(F.count("*").alias("n_planned"))
    status_expr = f"""CASE
        WHEN rejection IS NOT NULL THEN 'rejected' WHEN n_planned > 0 THEN '{INTERRUPTED}' ELSE 'ok'
    END"""
    return (
        resolve_windows(launches)
        .join(request_counts, "run_id", "left")
        .selectExpr(
            *launches.columns,
            f"{status_expr} AS status",
            "rejection",
            "nvl(n_planned, 0) AS n_planned",
            *(
                f"IF(n_planned > 0, NULL, 0L) AS {column}"
                for column in ("n_landed", "n_attempts")
            ),
        )
    )


def audit_runs(launches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each launch with its ``status``, request counts and failure details."""
    totals = outcomes.groupBy("run_id").agg(
        F.expr("count(*) AS n_planned"),
        F.expr("count_if(outcome = 'landed') AS n_landed"),
        F.expr("sum(attempts) FILTER (WHERE outcome != 'skipped') AS n_attempts"),
        F.expr("max(url) FILTER (WHERE outcome = 'failed') AS failed_url"),
        F.expr("max(result) FILTER (WHERE outcome = 'failed') AS failure"),
    )
    status_expr = """CASE
        WHEN rejection IS NOT NULL THEN 'rejected' WHEN failure IS NOT NULL THEN 'failed' ELSE 'ok'
    END"""
    return (
        resolve_windows(launches)
        .join(totals, "run_id", "left")
        .selectExpr(
            *launches.columns,
            f"{status_expr} AS status",
            "rejection",
            *(
                f"nvl({column}, 0) AS {column}"
                for column in ("n_planned", "n_landed", "n_attempts")
            ),
            "failed_url",
            "failure",
        )
    )


def recover_run_end_records(start_records: DataFrame, fetched: DataFrame) -> DataFrame:
    """Rebuild the end records of finished runs from an interrupted pass's completed requests."""
    launches = start_records.where(F.col("status") == INTERRUPTED)
    launches = launches.selectExpr(*LAUNCH_COLUMNS, "pass_no", "n_planned AS n_due")
    audit_records = audit_runs(launches, stop_at_first_failure(fetched))
    finished_runs = audit_records.where("failure IS NOT NULL OR n_landed = n_due")
    return finished_runs.drop("n_planned").withColumnRenamed("n_due", "n_planned")
