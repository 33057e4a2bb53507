"""Ingestion queries that replay the launches in ``ingest_runs`` against ``source_replies``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhourly.jobs.elt import run_elt
from halfhourly.jobs.ingestion import Ingestion
from halfhourly.operators.frames import union_all
from halfhourly.plans import requests, runs
from halfhourly.queries.inputs import scratch_lake, scratch_table
from halfhourly.sources.live import LiveTransport
from halfhourly.sources.raw import read_snapshots
from halfhourly.sources.recorded import RecordedTransport
from halfhourly.sources.tables import read_table
from halfhourly.sources.transport import Transport
from halfhourly.storage.scratch import checkpointed, materialize_to_parquet

_BACKFILLS = ("carbon_backfill", "elexon_backfill", "demand_backfill", "neso_backfill")


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all planned requests as a dry run. Invalid launches are quarantined."""
    launches = _launches(spark, data_dir)
    quarantine_table = scratch_table(spark, "rejected-launches")
    quarantine_table.replace(requests.rejected_launches(launches))
    return requests.plan_requests(launches, _read_catalog(spark, data_dir)).drop(
        "due_at"
    )


def local_day_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC range and duration in hours of each launch bounded by London dates."""
    return requests.dated_spans(_launches(spark, data_dir))


def chunk_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact chunks that each backfill's time range is split into, per feed."""
    return requests.planned_chunks(_launches(spark, data_dir))


def expand_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the London dates that each launch requests individually."""
    return requests.planned_dates(_launches(spark, data_dir))


def fetch_snapshots(
    spark: SparkSession, data_dir: str, transport: Transport | None = None
) -> DataFrame:
    """Return each planned request's result after retries, regardless of the rest of its run."""
    planned = requests.plan_requests(
        _launches(spark, data_dir), _read_catalog(spark, data_dir)
    )
    fetched = (transport or _recorded_transport(spark, data_dir)).fetch(planned)
    return fetched.select(
        "run_id", "seq", "url", "result", "attempts", "wait_seconds", "payload"
    )


def fetch_live_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the launches against the live URLs in the catalog and return the outcomes."""
    ingestion = Ingestion(
        scratch_lake(spark), _read_catalog(spark, data_dir), LiveTransport()
    )
    return ingestion.run(_launches(spark, data_dir))


def ingest_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled refreshes, which ingest the most recent window of every feed."""
    return _land(spark, data_dir, "carbon_latest", "elexon_latest", "neso_latest")


def ingest_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sweeps, which re-ingest trailing windows to capture revised values."""
    return _land(
        spark, data_dir, "carbon_sweep", "elexon_sweep_interim", "elexon_sweep_initial"
    )


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full initial load, backfilling all three sources in one job."""
    return _land(spark, data_dir, *_BACKFILLS)


def ingest_backfill_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate interrupting the backfills halfway, then resume with only the missing requests."""
    ingestion = _replay_ingestion(spark, data_dir)
    launches = _launches(spark, data_dir).where(F.col("job").isin(*_BACKFILLS))
    replace(ingestion, n_slices=2).begin(launches).advance()

    ingestion.resume()
    passes_by_run = ingestion.audit().groupBy("run_id", "job")
    run_summaries = passes_by_run.agg(
        F.expr("min_by(n_planned, pass_no) AS n_planned"),
        F.expr("min_by(status, pass_no) AS first_status"),
        F.expr("sum(IF(pass_no > 1, n_planned, 0)) AS n_missing"),
        F.expr("max_by(status, pass_no) AS final_status"),
    )
    return run_summaries.join(ingestion.stored_per_run(), "run_id", "left").fillna(0)


def ingest_backfill_carbon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill carbon intensity and fuel mix, in chunks within the API's range limit."""
    return _land(spark, data_dir, "carbon_backfill")


def ingest_backfill_elexon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill prices and demand for ranges of London dates."""
    return _land(spark, data_dir, "elexon_backfill")


def ingest_backfill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the demand forecast and outturn."""
    return _land(spark, data_dir, "demand_backfill")


def ingest_backfill_neso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill settled demand and flows from the NESO portal, one response per year."""
    return _land(spark, data_dir, "neso_backfill")


def ingest_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ad hoc ranges for individual feeds. The ranges are validated but not chunked."""
    return _land(spark, data_dir, requests.RANGE_JOB)


def ingest_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit table of each launch's status, request counts and failure."""
    launches = _launches(spark, data_dir)
    planned = requests.plan_requests(launches, _read_catalog(spark, data_dir))
    results = (
        _recorded_transport(spark, data_dir)
        .fetch(planned)
        .withColumn("payload", F.lit(""))
    )
    outcomes = runs.stop_at_first_failure(materialize_to_parquet(results, "fetched"))
    audit_table = scratch_table(spark, "run-audit")
    audit_table.replace(runs.audit_runs(launches, outcomes))
    return audit_table.read().drop(
        "endpoint", "range_from", "range_to", "year_list", "rejection"
    )


def ingest_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all launches, rerun failures, and return each request's outcomes and snapshot count."""
    ingestion = _replay_ingestion(spark, data_dir)
    first_outcomes = ingestion.run(_launches(spark, data_dir))
    rerun_outcomes = ingestion.rerun_failed()
    request_records = union_all(
        [
            first_outcomes.selectExpr(
                "run_id", "seq", "endpoint", "url", "outcome AS first_outcome"
            ),
            rerun_outcomes.selectExpr("run_id", "seq", "outcome AS second_outcome"),
            ingestion.lake.log.read().selectExpr("run_id", "seq", "true AS is_stored"),
        ]
    )
    single_value_columns = ("endpoint", "url", "first_outcome", "second_outcome")
    return request_records.groupBy("run_id", "seq").agg(
        *(F.max(column).alias(column) for column in single_value_columns),
        F.count("is_stored").alias("n_snapshots"),
    )


def ingest_overlapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all jobs concurrently on one lake and return each run's status and snapshot count."""
    ingestion = _replay_ingestion(spark, data_dir)
    ingestion.run_side_by_side(_launches(spark, data_dir))
    run_statuses = ingestion.audit().select("run_id", "job", "status")
    return run_statuses.join(ingestion.stored_per_run(), "run_id", "left").fillna(0)


def ingest_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash three quarters of the way through all runs, then restart and rerun them."""
    initial_ingestion = replace(_replay_ingestion(spark, data_dir), n_slices=4)
    interrupted_pass = initial_ingestion.begin(_launches(spark, data_dir))
    for _ in range(3):
        interrupted_pass.advance()

    restarted = replace(initial_ingestion, n_slices=None)
    first_statuses = restarted.last_passes().selectExpr(
        "run_id", "status AS first_status"
    )
    snapshot_counts = restarted.stored_per_run().selectExpr(
        "run_id", "n_snapshots AS n_kept"
    )
    state_at_crash = checkpointed(
        first_statuses.join(snapshot_counts, "run_id", "left")
    )
    restarted.rerun_failed()
    final_statuses = restarted.last_passes().selectExpr(
        "run_id", "status AS final_status"
    )
    run_summaries = state_at_crash.join(final_statuses, "run_id")
    return run_summaries.join(restarted.stored_per_run(), "run_id", "left").fillna(0)


def elt_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, land, stage and validate the data for all launches, and return the fact table."""
    history = read_snapshots(spark, data_dir)
    return run_elt(
        _replay_ingestion(spark, data_dir), _launches(spark, data_dir), history
    ).fact


def _launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_runs")


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_catalog")


def _recorded_transport(spark: SparkSession, data_dir: str) -> RecordedTransport:
    return RecordedTransport(read_table(spark, data_dir, "source_replies"))


def _replay_ingestion(spark: SparkSession, data_dir: str) -> Ingestion:
    return Ingestion(
        scratch_lake(spark),
        _read_catalog(spark, data_dir),
        _recorded_transport(spark, data_dir),
    )


def _land(spark: SparkSession, data_dir: str, *jobs: str) -> DataFrame:
    launches = _launches(spark, data_dir).where(F.col("job").isin(*jobs))
    outcomes = _replay_ingestion(spark, data_dir).land(launches)
    return outcomes.select("run_id", "seq", "endpoint", "url", "outcome", "payload")
