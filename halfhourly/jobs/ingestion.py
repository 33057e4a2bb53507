"""Ingestion run orchestration: plan requests, fetch and store responses, and audit each run."""

import secrets
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.functions import clock
from halfhourly.jobs.lake import Lake
from halfhourly.operators.frames import literal_table
from halfhourly.operators.revisions import latest
from halfhourly.plans import requests, runs
from halfhourly.plans.requests import LAUNCH_COLUMNS
from halfhourly.session import run_concurrently
from halfhourly.sources.inbox import FETCHED, Inbox
from halfhourly.sources.snapshot_log import Receipts
from halfhourly.sources.tables import SCHEMAS
from halfhourly.sources.transport import (
    FETCH_SCHEMA,
    NOT_SENT,
    REQUEST_COLUMNS,
    Transport,
)
from halfhourly.storage.scratch import checkpointed, new_scratch_path
from halfhourly.storage.segments import SEGMENT, AppendOnlyTable

TimeBound = date | datetime | str | None

_RERUN_DELAY = timedelta(minutes=30)
_UNSENT_REQUEST_EXPRS = (
    *REQUEST_COLUMNS,
    f"'{NOT_SENT}' AS result",
    "0 AS attempts",
    "0 AS wait_seconds",
)


@dataclass(frozen=True)
class Ingestion:
    """Writes responses to a lake's snapshot log and maintains the run audit table.

    ``run`` takes a DataFrame of launches. The methods named after jobs are entry points for a
    scheduler or an operator: each launches one run and returns its audit record. Multiple
    instances can share a lake.

    By default, all requests use a single fetch stage and a single append. Live responses are
    buffered in an ``Inbox`` until then, so they survive a crash. With ``n_slices``, each run is
    appended in that many batches instead, so readers see a long backfill incrementally.
    """

    lake: Lake
    catalog: DataFrame
    transport: Transport
    n_slices: int | None = None

    def land(self, launches: DataFrame, delay: timedelta = timedelta()) -> DataFrame:
        """Fetch and append the responses for the launches, and return each request's outcome.

        A run stops at its first failure and keeps earlier responses. Invalid launches send no
        requests.
        """
        return Pass(self, launches, delay, is_recorded=False).finish()

    def begin(self, launches: DataFrame) -> "Pass":
        """Write the launches' start records and return a ``Pass`` for the caller to advance."""
        return Pass(self, launches.withColumn("pass_no", F.lit(1)), timedelta())

    def run(self, launches: DataFrame) -> DataFrame:
        """Like ``land``, but write audit records before each run's first request and at its end."""
        return self.begin(launches).finish()

    def run_side_by_side(self, launches: DataFrame) -> None:
        """Call ``run`` concurrently for each job's launches, with one independent writer per job.

        A failed writer does not stop the others; its error is raised once all have finished.
        """
        job, known_jobs = F.col("job"), sorted({job.name for job in requests.JOBS})
        is_unknown = ~F.coalesce(job.isin(known_jobs), F.lit(False))
        run_concurrently(
            self.run,
            map(launches.where, [*(job == name for name in known_jobs), is_unknown]),
        )

    def rerun_failed(
        self, delay: timedelta = _RERUN_DELAY, quiet_since: datetime | None = None
    ) -> DataFrame:
        """Retry in full, with the same URLs, each run whose last attempt failed or never finished.

        A recorded transport replays it ``delay`` after the run's start; a live one fetches now.

        An unfinished run may still be in progress, and retrying it adds duplicates to the log. With
        ``quiet_since``, it is skipped if it started or received a response at or after that time.
        """
        return Pass(self, self._unfinished(quiet_since), delay).finish()

    def resume(
        self, delay: timedelta = _RERUN_DELAY, quiet_since: datetime | None = None
    ) -> DataFrame:
        """Like ``rerun_failed``, but fetch only the responses that are missing from the log.

        A backfill that crashed at request 900 of 1,000 then needs only 100 more. The new attempt's
        audit record counts only those. The log is scanned from the earliest run start onwards.
        """
        retries = self._unfinished(quiet_since)
        since = retries.agg(F.min("started_at")).toArrow()[0][
            0
        ].as_py() or datetime.now(UTC)
        logged_keys = self.lake.log.read(Receipts(start=since)).select("run_id", "seq")
        landed = checkpointed(logged_keys.join(retries, "run_id", "semi"))
        return Pass(self, retries, delay, landed=landed).finish()

    def recover(self) -> None:
        """Recover responses left by the lake's crashed jobs. Every retry does this first."""
        recover(self.lake)

    def audit(self) -> DataFrame:
        """Return the end record of each run attempt, or its start record if it has not ended."""
        records = self.records.read().drop(SEGMENT)
        key = ["run_id", "pass_no"]
        order_by = [
            "has_ended",
            *(column for column in records.columns if column not in key),
        ]
        flagged = records.withColumn("has_ended", F.col("status") != runs.INTERRUPTED)
        return latest(flagged, key, order_by).select(*records.columns)

    def last_passes(self) -> DataFrame:
        """Return each run's launch with the number and ``status`` of its latest attempt."""
        return latest(
            self.audit(), ["run_id"], ["pass_no", "status", *LAUNCH_COLUMNS[1:]]
        )

    def stored_per_run(self) -> DataFrame:
        """Return the snapshot count and total payload size for each run in the log."""
        return (
            self.lake.log.read()
            .groupBy("run_id")
            .agg(
                F.count("*").alias("n_snapshots"),
                F.sum(F.octet_length("payload")).alias("payload_bytes"),
            )
        )

    @property
    def records(self) -> AppendOnlyTable:
        """The table of start and end records that ``audit`` reads."""
        return self.lake.run_audit

    def launch(
        self,
        job: str,
        as_of: datetime | None = None,
        *,
        endpoint: str | None = None,
        start: TimeBound = None,
        end: TimeBound = None,
        years: Sequence[int] = (),
    ) -> DataFrame:
        """Run one job as of a time (default: now). An invalid launch raises before any fetch."""
        as_of = as_of or datetime.now(UTC)
        if as_of.tzinfo is None:
            raise ValueError("the as-of time needs a time zone")
        run_id = secrets.randbits(63)
        bounds = [
            bound.isoformat() if isinstance(bound, date) else bound
            for bound in (start, end)
        ]
        row = (run_id, job, as_of, endpoint, *bounds, list(years))
        launches = literal_table(self.lake.spark, [row], SCHEMAS["ingest_runs"])
        if rejected := requests.rejected_launches(launches).first():
            raise ValueError(f"{job} was not started: {rejected.rejection}")
        self.run(launches)
        return self.audit().where(F.col("run_id") == run_id)

    def carbon_latest(self, as_of: datetime | None = None) -> DataFrame:
        """Ingest the current fuel mix and national and regional intensity. Run every half hour."""
        return self.launch("carbon_latest", as_of)

    def elexon_latest(self, as_of: datetime | None = None) -> DataFrame:
        """Ingest recent prices, demand forecasts and measured demand. Run every half hour."""
        return self.launch("elexon_latest", as_of)

    def neso_latest(self, as_of: datetime | None = None) -> DataFrame:
        """Ingest the portal's rolling window of demand and flows. Run at 10:00 and 22:00 UTC."""
        return self.launch("neso_latest", as_of)

    def carbon_sweep(self, as_of: datetime | None = None) -> DataFrame:
        """Refetch the last 48 hours to pick up late-arriving actuals. Run daily."""
        return self.launch("carbon_sweep", as_of)

    def elexon_sweep_interim(self, as_of: datetime | None = None) -> DataFrame:
        """Refetch the last week of imbalance prices. Run daily."""
        return self.launch("elexon_sweep_interim", as_of)

    def elexon_sweep_initial(self, as_of: datetime | None = None) -> DataFrame:
        """Refetch the last five weeks of imbalance prices. Run weekly."""
        return self.launch("elexon_sweep_initial", as_of)

    def carbon_backfill(
        self, start: TimeBound = None, end: TimeBound = None
    ) -> DataFrame:
        """Backfill intensity and fuel mix between two timestamps (default: all history)."""
        return self.launch("carbon_backfill", start=start, end=end)

    def elexon_backfill(
        self, first_day: TimeBound = None, last_day: TimeBound = None
    ) -> DataFrame:
        """Backfill prices and demand for a range of London dates (default: all history)."""
        return self.launch("elexon_backfill", start=first_day, end=last_day)

    def demand_backfill(
        self, first_day: TimeBound = None, last_day: TimeBound = None
    ) -> DataFrame:
        """Like ``elexon_backfill``, but only for the two demand feeds."""
        return self.launch("demand_backfill", start=first_day, end=last_day)

    def neso_backfill(self, years: Sequence[int] = ()) -> DataFrame:
        """Backfill the portal's settled history by year, failing on reaching an unknown year."""
        return self.launch("neso_backfill", years=years)

    def elexon_range(
        self, endpoint: str, start: TimeBound, end: TimeBound
    ) -> DataFrame:
        """Ingest one feed between two bounds, without splitting the range into chunks."""
        return self.launch(requests.RANGE_JOB, endpoint=endpoint, start=start, end=end)

    def _unfinished(self, quiet_since: datetime | None) -> DataFrame:
        """Return launches whose last attempt failed or never ended, with the next ``pass_no``."""
        self.recover()
        unfinished = self.last_passes().where(
            F.col("status").isin("failed", runs.INTERRUPTED)
        )
        if quiet_since:
            recent_snapshots = self.lake.log.read(Receipts(start=quiet_since))
            active_runs = recent_snapshots.selectExpr(
                "run_id", "true AS is_heard"
            ).distinct()
            is_idle = F.isnull("is_heard") & (F.col("started_at") < quiet_since)
            has_failed = F.col("status") == "failed"
            unfinished = unfinished.join(active_runs, "run_id", "left").where(
                has_failed | is_idle
            )
        return checkpointed(
            unfinished.selectExpr(*LAUNCH_COLUMNS, "pass_no + 1 AS pass_no")
        )


def recover(lake: Lake) -> None:
    """Commit responses buffered by crashed jobs and write end records for their finished runs.

    Recovery is idempotent and safe to run while other jobs are in progress.
    """
    lake.log.recover()
    for inbox in Inbox.all_of(lake.log):
        if not inbox.is_settled():
            with inbox.settling() as responses:
                lake.run_audit.append(
                    runs.recover_run_end_records(
                        _run_starts_table(inbox).read(), responses
                    )
                )


def _run_starts_table(inbox: Inbox) -> AppendOnlyTable:
    """Return the inbox's copy of the start records, which recovery uses to identify its runs."""
    return AppendOnlyTable(inbox.log.spark, f"{inbox.path}/openings", runs.AUDIT_SCHEMA)


class Pass:
    """One attempt at a set of launches, skipping the requests already in ``landed``.

    It can be abandoned between slices, as in a crash. If tasks cannot write to the lake's file
    system, a live run uses one slice per request, which is as durable as an inbox but slow.
    """

    def __init__(
        self,
        ingestion: Ingestion,
        launches: DataFrame,
        delay: timedelta,
        is_recorded: bool = True,
        landed: DataFrame | None = None,
    ):
        self._ingestion = ingestion
        self._launches = launches
        self._is_recorded = is_recorded
        planned = requests.plan_requests(launches, ingestion.catalog)
        if landed is not None:
            planned = planned.join(landed, ["run_id", "seq"], "anti")
        due_at = clock.add_seconds("due_at", int(delay.total_seconds()))
        self._planned = planned.withColumn("due_at", due_at)
        # Persist fetch results so the log and the audit see the same data despite recomputation.
        self._fetches = new_scratch_path(ingestion.lake.spark, "fetched")
        self._lots: list[str] = []

        transport = ingestion.transport
        self._inbox = (
            None if transport.is_repeatable else Inbox.create(ingestion.lake.log)
        )
        self._transport = (
            transport.keeping_in(self._inbox.for_tasks) if self._inbox else transport
        )
        if is_recorded:
            self._open(runs.build_run_start_records(launches, planned))
        is_single_batch = (
            transport.is_repeatable or self._inbox
        ) and ingestion.n_slices is None
        self._steps = self._then_tidy(
            self._at_once() if is_single_batch else self._slice_by_slice()
        )

    def advance(self) -> bool:
        """Fetch and store the next slice of each active run. Return False if none remained."""
        return next(self._steps, False)

    def finish(self) -> DataFrame:
        """Process all remaining slices and return each request's outcome."""
        while self.advance():
            pass
        return self._outcomes(self._lots)

    def _open(self, start_records: DataFrame) -> None:
        if self._inbox:
            _run_starts_table(self._inbox).append(start_records)
            start_records = _run_starts_table(self._inbox).read().drop(SEGMENT)
        self._ingestion.records.append(start_records)

    def _then_tidy(self, steps: Iterator[bool]) -> Iterator[bool]:
        """Yield each step, then discard the inbox only if all of them succeeded."""
        yield from steps
        if self._inbox:
            self._inbox.discard()

    def _at_once(self) -> Iterator[bool]:
        self._land(self._planned)
        self._close(self._planned)
        yield True

    def _slice_by_slice(self) -> Iterator[bool]:
        pending = checkpointed(
            runs.with_slices(self._planned, self._ingestion.n_slices)
        )
        for slice_index in count():
            if pending.isEmpty():
                return
            batch = pending.where(F.col("slice") == slice_index)
            failed = self._land(batch).where("outcome = 'failed'")
            ended_runs = failed.select("run_id").union(
                batch.where("is_last").select("run_id")
            )
            if not ended_runs.isEmpty():
                remaining = pending.where(F.col("slice") > slice_index)
                self._keep(
                    remaining.join(ended_runs, "run_id", "semi").selectExpr(
                        *_UNSENT_REQUEST_EXPRS
                    )
                )
                self._close(ended_runs)
                pending = checkpointed(remaining.join(ended_runs, "run_id", "anti"))
            yield True

    def _land(self, batch: DataFrame) -> DataFrame:
        try:
            self._keep(self._transport.fetch(batch, stop_runs=True))
        finally:
            if self._inbox:
                self._inbox.publish()
        outcomes = self._outcomes(self._lots[-1:])
        if not self._inbox:
            self._ingestion.lake.log.append(
                outcomes.where("outcome = 'landed'"), origin=FETCHED
            )
        return outcomes

    def _close(self, ended_runs: DataFrame) -> None:
        if self._is_recorded:
            launches = self._launches.join(
                ended_runs.select("run_id").distinct(), "run_id", "semi"
            )
            self._ingestion.records.append(
                runs.audit_runs(launches, self._outcomes(self._lots))
            )

    def _keep(self, fetched: DataFrame) -> None:
        self._lots.append(f"{self._fetches}/{len(self._lots)}")
        fetched.write.parquet(self._lots[-1])

    def _outcomes(self, batch_paths: list[str]) -> DataFrame:
        fetched = self._ingestion.lake.spark.read.schema(FETCH_SCHEMA).parquet(
            *batch_paths
        )
        return runs.stop_at_first_failure(fetched)
