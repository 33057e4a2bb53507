"""Completeness audits and backfill requests for missing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly import feeds
from halfhourly.functions import clock
from halfhourly.functions.values import as_decimal
from halfhourly.operators.flatten import Records, flatten
from halfhourly.operators.frames import literal_table
from halfhourly.operators.gaps import missing_runs
from halfhourly.operators.ranges import chunk_ranges
from halfhourly.plans import requests, staging
from halfhourly.plans.calendar import CALENDAR, Calendar

MONITORED_MEASURES = (
    "intensity_forecast",
    "intensity_actual",
    "renewable_perc",
    "market_price",
    "system_buy_price",
    "national_demand",
    "net_import",
)

# Measures that can be backfilled by timestamp range, mapped to their source feed.
REFETCH_FEEDS = {
    "intensity_actual": feeds.NATIONAL,
    "renewable_perc": feeds.GENERATION,
    "market_price": feeds.MARKET_INDEX,
}

# The portal is polled at 10:00 and 22:00 UTC, the other sources every half hour.
_PORTAL_POLL_INTERVAL = 12 * clock.SECONDS_PER_HOUR
_PORTAL_FIRST_POLL = 10 * clock.SECONDS_PER_HOUR


def measure_series(fact: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Unpivot non-null measures into rows of ``series`` (the column name) and ``start_time``."""
    series_exprs = ", ".join(
        f"IF({measure} IS NULL, NULL, '{measure}')" for measure in measures
    )
    return fact.selectExpr(
        f"explode(array({series_exprs})) AS series", "start_time"
    ).dropna()


def region_series(regional: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return the ``series`` (e.g. ``region_7``) and ``start_time`` of each regional forecast."""
    forecasts = regional.where(calendar.has()).where("intensity_forecast IS NOT NULL")
    return forecasts.selectExpr("concat('region_', region_id) AS series", "start_time")


def gap_runs(observations: DataFrame) -> DataFrame:
    """Find runs of missing half hours between the first and last observation of each series."""
    slots = observations.withColumn(
        "slot", clock.slot_number("start_time", clock.SECONDS_PER_HALF_HOUR)
    )
    return missing_runs(slots, ["series"], "slot").select(
        "series",
        clock.slot_start(F.col("first_missing"), clock.SECONDS_PER_HALF_HOUR).alias(
            "gap_start"
        ),
        clock.slot_start(F.col("next_present"), clock.SECONDS_PER_HALF_HOUR).alias(
            "gap_end"
        ),
        F.col("n_missing").alias("n_periods"),
    )


def refetch_plan(gaps: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build backfill requests for each refetchable gap, chunked to the API's maximum range."""
    limits = literal_table(
        gaps.sparkSession,
        [
            (series, feed.endpoint, "range", requests.MAX_RANGE_DAYS[feed])
            for series, feed in REFETCH_FEEDS.items()
        ],
        "series string, endpoint string, kind string, max_days int",
    )
    refetchable = gaps.join(F.broadcast(limits), "series")
    chunks = chunk_ranges(
        refetchable, "gap_start", "gap_end", F.col("max_days")
    ).withColumns(
        {
            "bound_from": clock.format_minute("chunk_start"),
            "bound_to": clock.format_minute("chunk_end"),
        }
    )
    return requests.with_url(chunks, catalog).select(
        "endpoint", "chunk_start", "chunk_end", "gap_start", "chunk_no", "url"
    )


def off_calendar(snapshots: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Count rows the calendar excludes from fact tables, by model, ``start_time`` and reason."""
    start_times = staging.staged_times(snapshots)
    is_aligned = F.col("start_time") == clock.half_hour_start("start_time")
    reason = F.when(is_aligned, "outside_calendar").otherwise("off_half_hour")
    return (
        start_times.where(~calendar.has())
        .groupBy("model", "start_time", reason.alias("reason"))
        .agg(F.count("*").alias("n_rows"))
    )


def missed_polls(snapshots: DataFrame) -> DataFrame:
    """Find runs of scheduled polls with no snapshot for each feed, without reading payloads."""
    is_portal = F.col("source_name") == feeds.NESO
    interval = F.when(is_portal, _PORTAL_POLL_INTERVAL).otherwise(
        clock.SECONDS_PER_HALF_HOUR
    )
    offset = F.when(is_portal, _PORTAL_FIRST_POLL).otherwise(0)
    polls = snapshots.withColumn(
        "slot", clock.slot_number("ingested_at", interval, offset)
    )
    return missing_runs(polls, ["source_name", "endpoint"], "slot").select(
        "source_name",
        "endpoint",
        clock.slot_start(F.col("first_missing"), interval, offset).alias(
            "outage_start"
        ),
        clock.slot_start(F.col("next_present"), interval, offset).alias("outage_end"),
        F.col("n_missing").alias("n_missed"),
    )


def portal_periods(snapshots: DataFrame) -> DataFrame:
    """Count portal records by London date and period number."""
    feed = feeds.PORTAL_DEMAND
    layout = Records(feed.records_path, staging.LOCAL_PERIOD)
    records = flatten(snapshots.where(feed.selector), layout, keep=())
    key_cols = ["local_date", "local_period"]
    return (
        records.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("n_records"))
    )


def local_day_completeness(periods: DataFrame) -> DataFrame:
    """Count in-range and out-of-range periods per London day from ``portal_periods`` output.

    A day has 48 periods, or 46 or 50 on a DST transition.
    """
    day_start, day_end = clock.local_day_span("local_date", "local_date")
    expected = (
        clock.seconds_between("day_start", "day_end") / clock.SECONDS_PER_HALF_HOUR
    ).cast("int")
    return (
        periods.withColumns({"day_start": day_start, "day_end": day_end})
        .withColumn("expected_periods", expected)
        .groupBy("local_date", "day_start", "day_end", "expected_periods")
        .agg(
            F.expr(
                "count_if(local_period BETWEEN 1 AND expected_periods) AS n_present"
            ),
            F.expr(
                "count_if(local_period NOT BETWEEN 1 AND expected_periods) AS n_outside"
            ),
            F.expr("sum(n_records) AS n_records"),
        )
    )


def reconcile_demand(outturn: DataFrame, settled_demand: DataFrame) -> DataFrame:
    """Compare Elexon and NESO national demand per UTC day, reporting overlap and differences."""
    elexon = outturn.selectExpr("start_time", "national_demand AS elexon").dropna()
    neso = settled_demand.selectExpr("start_time", "national_demand AS neso").dropna()
    return (
        elexon.join(neso, "start_time", "full")
        .groupBy(clock.utc_date("start_time").alias("settlement_date"))
        .agg(
            F.expr("count(elexon, neso) AS n_both"),
            F.expr("count_if(neso IS NULL) AS n_elexon_only"),
            F.expr("count_if(elexon IS NULL) AS n_neso_only"),
            F.expr("avg(double(elexon - neso)) AS mean_difference"),
            as_decimal(F.expr("max(abs(elexon - neso))")).alias("max_abs_difference"),
        )
    )
