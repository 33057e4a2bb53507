"""Expand ingestion job launches into API requests."""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfhourly import feeds
from halfhourly.functions import clock
from halfhourly.functions.values import parse_iso_date, read_instant
from halfhourly.operators import ranges
from halfhourly.operators.frames import literal_table
from halfhourly.session import built_once

LAUNCH_COLUMNS = (
    "run_id",
    "job",
    "started_at",
    "endpoint",
    "range_from",
    "range_to",
    "year_list",
)

# The default backfill start date, and the years of history available from the portal.
HISTORY_START = "2024-01-01"
HISTORY_YEARS = (2024, 2025, 2026)

# Lookback windows for imbalance price revisions from the interim and initial settlement runs.
INTERIM_SWEEP_DAYS = 7
INITIAL_SWEEP_DAYS = 35

# The maximum range, in days, that each API accepts in one request.
MAX_RANGE_DAYS = {
    feeds.GENERATION: 14,
    feeds.NATIONAL: 14,
    feeds.REGIONAL: 7,
    feeds.MARKET_INDEX: 7,
    feeds.DEMAND_OUTTURN: 28,
    feeds.DEMAND_FORECAST: 1,
}
_DATE_BOUNDED_FEEDS = (feeds.IMBALANCE, feeds.DEMAND_OUTTURN)

# Strategies a step can use to split its run's time window into requests.
UNBOUNDED = "unbounded"
WHOLE = "whole"
PER_DATE = "per_date"
PER_CHUNK = "per_chunk"
PER_YEAR = "per_year"

# How a job interprets range_from and range_to.
IGNORED = "ignored"
INSTANTS = "instants"
DATES = "dates"

RANGE_JOB = "elexon_range"


@dataclass(frozen=True)
class JobWindow:
    """A job's time window, defined by the launch's bounds or a lookback from its start time."""

    bounds: str = IGNORED
    bounds_required: bool = False
    trailing_hours: int = 0
    trailing_days: int = 0


@dataclass(frozen=True)
class Job:
    """An ingestion job: a time window and the feeds to fetch for it, in order."""

    name: str
    reach: JobWindow
    steps: dict[feeds.Feed, str]


_CARBON_FEEDS = (feeds.GENERATION, feeds.NATIONAL, feeds.REGIONAL)
_IMBALANCE_DAYS = {feeds.IMBALANCE: PER_DATE}
_DEMAND_HISTORY = {feeds.DEMAND_OUTTURN: PER_CHUNK, feeds.DEMAND_FORECAST: PER_CHUNK}

JOBS = (
    Job("carbon_latest", JobWindow(), dict.fromkeys(_CARBON_FEEDS, UNBOUNDED)),
    Job("neso_latest", JobWindow(), {feeds.PORTAL_DEMAND: UNBOUNDED}),
    Job(
        "elexon_latest",
        JobWindow(trailing_hours=2, trailing_days=1),
        {
            feeds.IMBALANCE: PER_DATE,
            feeds.MARKET_INDEX: WHOLE,
            feeds.DEMAND_FORECAST: WHOLE,
            feeds.DEMAND_OUTTURN: WHOLE,
        },
    ),
    Job(
        "carbon_sweep",
        JobWindow(trailing_hours=48),
        {feeds.GENERATION: WHOLE, feeds.NATIONAL: WHOLE},
    ),
    Job(
        "elexon_sweep_interim",
        JobWindow(trailing_days=INTERIM_SWEEP_DAYS),
        _IMBALANCE_DAYS,
    ),
    Job(
        "elexon_sweep_initial",
        JobWindow(trailing_days=INITIAL_SWEEP_DAYS),
        _IMBALANCE_DAYS,
    ),
    Job(
        "carbon_backfill", JobWindow(INSTANTS), dict.fromkeys(_CARBON_FEEDS, PER_CHUNK)
    ),
    Job(
        "elexon_backfill",
        JobWindow(DATES),
        {**_IMBALANCE_DAYS, feeds.MARKET_INDEX: PER_CHUNK, **_DEMAND_HISTORY},
    ),
    Job("demand_backfill", JobWindow(DATES), _DEMAND_HISTORY),
    Job("neso_backfill", JobWindow(), {feeds.PORTAL_DEMAND: PER_YEAR}),
    # The launch's endpoint selects which of these definitions applies.
    Job(RANGE_JOB, JobWindow(DATES, bounds_required=True), _IMBALANCE_DAYS),
    Job(
        RANGE_JOB, JobWindow(DATES, bounds_required=True), {feeds.DEMAND_OUTTURN: WHOLE}
    ),
    Job(
        RANGE_JOB,
        JobWindow(INSTANTS, bounds_required=True),
        {feeds.MARKET_INDEX: WHOLE},
    ),
    Job(
        RANGE_JOB,
        JobWindow(INSTANTS, bounds_required=True),
        {feeds.DEMAND_FORECAST: WHOLE},
    ),
)


def resolve_windows(launches_df: DataFrame) -> DataFrame:
    """Add each launch's time window, and a ``rejection`` reason if the launch is invalid.

    The window is given both as London dates (``first_day`` to ``last_day``, inclusive) and as
    timestamps (``span_start`` to ``span_end``), since a job's feeds may be queried by either.
    """
    chosen_endpoint = F.expr(f"IF(job = '{RANGE_JOB}', endpoint, '')")
    runs_df = launches_df.withColumn("chosen_endpoint", chosen_endpoint).join(
        F.broadcast(_job_table(launches_df.sparkSession)),
        ["job", "chosen_endpoint"],
        "left",
    )
    date_cols, timestamp_cols = _window_columns()
    rejection_sql = f"""CASE
        WHEN steps IS NULL THEN IF(job = '{RANGE_JOB}', 'unknown_endpoint', 'unknown_job')
        WHEN bounds_required AND (range_from IS NULL OR range_to IS NULL) THEN 'missing_bound'
        WHEN span_start IS NULL OR span_end IS NULL THEN 'unreadable_bound'
        WHEN first_day > last_day OR span_start > span_end THEN 'reversed_bounds'
    END"""
    return (
        runs_df.withColumns(date_cols)
        .withColumns(timestamp_cols)
        .selectExpr(
            *launches_df.columns,
            *date_cols,
            *timestamp_cols,
            "bounds",
            "steps",
            f"{rejection_sql} AS rejection",
        )
    )


def rejected_launches(launches_df: DataFrame) -> DataFrame:
    """Return the invalid launches with their ``rejection`` reasons."""
    rejected_df = resolve_windows(launches_df).where("rejection IS NOT NULL")
    return rejected_df.selectExpr(*launches_df.columns, "rejection")


def plan_requests(launches_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Build each valid launch's requests, numbered by ``seq`` and due at the run's start time.

    ``url`` is null if the catalog has no matching route, e.g. for a year the portal doesn't offer.
    """
    requests_df = _explode_requests(_steps(resolve_windows(launches_df)))
    bound_from, bound_to = _request_bounds()
    kind_sql = f"""CASE cut
        WHEN '{UNBOUNDED}' THEN 'latest'
        WHEN '{PER_YEAR}' THEN string(element_at(years, piece))
        ELSE 'range'
    END"""
    bounded_df = requests_df.withColumns(
        {"kind": F.expr(kind_sql), "bound_from": bound_from, "bound_to": bound_to}
    )
    return with_url(bounded_df, catalog_df).selectExpr(
        "run_id",
        "int(requests_before + piece) AS seq",
        "source_name",
        "endpoint",
        "bound_from",
        "bound_to",
        "url",
        "started_at AS due_at",
    )


def dated_spans(launches_df: DataFrame) -> DataFrame:
    """Return each valid date-bounded launch's time range. DST changes add or remove an hour."""
    hours = (
        clock.seconds_between("span_start", "span_end") / clock.SECONDS_PER_HOUR
    ).alias("hours")
    windows_df = resolve_windows(launches_df).where(
        f"rejection IS NULL AND bounds = '{DATES}'"
    )
    return windows_df.select(
        "run_id", "first_day", "last_day", "span_start", "span_end", hours
    )


def planned_chunks(launches_df: DataFrame) -> DataFrame:
    """Return the chunks of each ``PER_CHUNK`` step, before their bounds are truncated for URLs."""
    steps_df = _steps(resolve_windows(launches_df)).where(F.col("cut") == PER_CHUNK)
    chunks_df = ranges.chunk_ranges(steps_df, "span_start", "span_end", F.col("days"))
    return chunks_df.select(
        "run_id", "endpoint", "chunk_no", "chunk_start", "chunk_end"
    )


def planned_dates(launches_df: DataFrame) -> DataFrame:
    """Return the dates requested by each ``PER_DATE`` step."""
    steps_df = _steps(resolve_windows(launches_df)).where(F.col("cut") == PER_DATE)
    dates_df = ranges.expand_dates(steps_df, "first_day", "last_day")
    return dates_df.select("run_id", "endpoint", "day_no", "day")


def with_url(requests_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add ``url`` by filling the bounds into the catalog template for ``endpoint`` and ``kind``."""
    routes_df = catalog_df.select("endpoint", "kind", "url_template")
    url = F.expr(
        "replace(replace(url_template, '{from}', nvl(bound_from, '')), '{to}', nvl(bound_to, ''))"
    )
    joined_df = requests_df.join(routes_df, ["endpoint", "kind"], "left")
    return joined_df.withColumn("url", url).drop("url_template")


def _job_table(spark: SparkSession) -> DataFrame:
    def to_row(job: Job) -> tuple:
        chosen_endpoint = (
            next(iter(job.steps)).endpoint if job.name == RANGE_JOB else ""
        )
        steps = [
            (
                step_index,
                feed.source,
                feed.endpoint,
                split_mode,
                MAX_RANGE_DAYS.get(feed),
            )
            for step_index, (feed, split_mode) in enumerate(job.steps.items())
        ]
        return (job.name, chosen_endpoint, *astuple(job.reach), steps)

    return literal_table(
        spark,
        map(to_row, JOBS),
        "job string, chosen_endpoint string, "
        "bounds string, bounds_required boolean, trailing_hours int, trailing_days int, "
        "steps array<struct<step int, source_name string, endpoint string, cut string, days int>>",
    )


@built_once
def _window_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the date and timestamp columns for a run's window. Unparseable bounds become null."""
    uses_dates = F.col("bounds") == DATES
    uses_timestamps = F.col("bounds") == INSTANTS
    started_at = F.col("started_at")
    run_date = clock.local_date("started_at")
    range_to = F.col("range_to")
    is_open_ended = F.isnull("range_to")

    first_day = parse_iso_date(F.coalesce("range_from", F.lit(HISTORY_START)))
    date_cols = {
        "first_day": F.when(uses_dates, first_day).otherwise(
            F.date_sub(run_date, "trailing_days")
        ),
        "last_day": F.when(
            uses_dates & ~is_open_ended, parse_iso_date(range_to)
        ).otherwise(run_date),
    }
    start_timestamp = read_instant(
        F.coalesce("range_from", F.lit(f"{HISTORY_START}T00:00Z"))
    )
    start_midnight, end_midnight = clock.local_day_span("first_day", "last_day")
    timestamp_cols = {
        "span_start": F.when(uses_dates, start_midnight)
        .when(uses_timestamps, start_timestamp)
        .otherwise(
            clock.add_seconds(
                started_at, F.col("trailing_hours") * -clock.SECONDS_PER_HOUR
            )
        ),
        "span_end": F.when(uses_dates, end_midnight)
        .when(uses_timestamps & ~is_open_ended, read_instant(range_to))
        .otherwise(started_at),
    }
    return date_cols, timestamp_cols


def _steps(windows_df: DataFrame) -> DataFrame:
    """Explode each valid run into one row per step."""
    return windows_df.selectExpr(
        "run_id",
        "started_at",
        "first_day",
        "last_day",
        "span_start",
        "span_end",
        f"IF(size(year_list) > 0, year_list, array{HISTORY_YEARS}) AS years",
        "inline(IF(rejection IS NULL, steps, NULL))",
    )


def _explode_requests(steps_df: DataFrame) -> DataFrame:
    """Explode each step into one row per request, with ``piece`` as its 1-based index."""
    split_mode = F.col("cut")
    request_count = (
        F.when(split_mode == PER_DATE, ranges.date_count("first_day", "last_day"))
        .when(
            split_mode == PER_CHUNK,
            ranges.chunk_count("span_start", "span_end", F.col("days")),
        )
        .when(split_mode == PER_YEAR, F.size("years"))
        .otherwise(1)
    )
    # Apply the window before exploding, so each partition holds only a run's few steps.
    running_total = F.sum("pieces").over(Window.partitionBy("run_id").orderBy("step"))
    return (
        steps_df.withColumn("pieces", request_count)
        .withColumn("requests_before", running_total - F.col("pieces"))
        .withColumn("piece", ranges.explode_sequence(F.col("pieces")))
    )


@built_once
def _request_bounds() -> list[Column]:
    """Return a request's start and end bounds formatted for its URL, or nulls if unbounded."""
    split_mode = F.col("cut")
    request_index = F.col("piece")
    uses_dates = F.col("endpoint").isin(
        *(feed.endpoint for feed in _DATE_BOUNDED_FEEDS)
    )

    def format_bound(date_col: str, timestamp_col: str, chunk_bound: Column) -> Column:
        date = (
            F.when(split_mode == WHOLE, F.col(date_col))
            .when(split_mode == PER_DATE, ranges.nth_date("first_day", request_index))
            .when(split_mode == PER_CHUNK, clock.utc_date(chunk_bound))
        )
        timestamp = F.when(split_mode == WHOLE, F.col(timestamp_col)).when(
            split_mode == PER_CHUNK, chunk_bound
        )
        return F.when(uses_dates, date.cast("string")).otherwise(
            clock.format_minute(timestamp)
        )

    chunk_start, chunk_end = ranges.chunk_bounds(
        "span_start", "span_end", F.col("days"), request_index
    )
    return [
        format_bound("first_day", "span_start", chunk_start),
        format_bound("last_day", "span_end", chunk_end),
    ]
