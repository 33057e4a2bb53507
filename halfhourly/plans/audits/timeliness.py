"""Audits of publication latency, late revisions and collector run metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfhourly import feeds
from halfhourly.functions import clock
from halfhourly.operators.frames import union_all
from halfhourly.operators.percentiles import exact_percentiles
from halfhourly.operators.series import OrderedSeries, max_before
from halfhourly.plans import staging
from halfhourly.plans.latest import IS_SETTLED
from halfhourly.plans.requests import INITIAL_SWEEP_DAYS, INTERIM_SWEEP_DAYS

# Per-model predicates that exclude placeholder rows sent before the real value is published.
HAS_VALUE_FILTERS = {
    staging.NATIONAL: "intensity_actual IS NOT NULL",
    staging.NATIONAL_GENERATION: "fuel_perc IS NOT NULL",
    staging.REGIONAL: "intensity_forecast IS NOT NULL",
    staging.IMBALANCE: "system_buy_price IS NOT NULL",
    staging.DEMAND_OUTTURN: "national_demand IS NOT NULL",
    staging.MARKET_INDEX: "volume > 0",
    staging.PORTAL_DEMAND: IS_SETTLED,
}


def publication_latency(snapshots: DataFrame) -> DataFrame:
    """Compute the latency from the end of each half hour to its first ingested value, per model."""
    staged = staging.stage_all(snapshots, HAS_VALUE_FILTERS)
    observations = union_all(
        staged[model.name]
        .where(f"start_time IS NOT NULL AND {has_value}")
        .selectExpr(f"'{model.name}' AS model", "start_time", "ingested_at")
        for model, has_value in HAS_VALUE_FILTERS.items()
    )
    first_seen = observations.groupBy("model", "start_time").agg(
        F.min("ingested_at").alias("first_seen")
    )
    latency = clock.seconds_between(clock.period_end("start_time"), "first_seen")
    return first_seen.withColumn("latency_seconds", latency)


def settlement_cutoffs(snapshots: DataFrame) -> DataFrame:
    """Report each portal snapshot's latest settled period and whether it is a new high-water mark."""
    portal = snapshots.where(feeds.PORTAL_DEMAND.selector)
    records = (
        staging.PORTAL_DEMAND.flatten(portal)
        .where("NOT rejected")
        .selectExpr("id", "ingested_at", "start_time", f"{IS_SETTLED} AS is_settled")
    )
    cutoffs = (
        union_all([records, portal.select("id", "ingested_at")])
        .groupBy("id", "ingested_at")
        .agg(
            F.expr("max(start_time) AS newest_start"),
            F.expr("max(start_time) FILTER (WHERE is_settled) AS settled_cutoff"),
        )
    )
    with_previous_max = OrderedSeries.of(cutoffs, [], ["ingested_at", "id"]).scan(
        best=max_before(F.col("settled_cutoff"))
    )
    return with_previous_max.rows.select(
        *cutoffs.columns,
        clock.seconds_between("settled_cutoff", "ingested_at").alias("lag_seconds"),
        F.expr("nvl(settled_cutoff > best, settled_cutoff IS NOT NULL) AS advanced"),
    )


def revision_ages(imbalance_history: DataFrame) -> DataFrame:
    """Count imbalance revisions by age in London days, with the sweep that covers each age."""
    age_days = F.datediff(
        clock.local_date("valid_from"), clock.local_date("start_time")
    )
    abs_change = F.expr("double(abs(system_buy_price - replaced.system_buy_price))")
    histogram = (
        imbalance_history.where("revision > 1")
        .groupBy(age_days.alias("age_days"))
        .agg(
            F.count("*").alias("n_revisions"),
            F.avg(abs_change).alias("mean_abs_change"),
        )
    )
    sweep = (
        F.when(F.col("age_days") <= INTERIM_SWEEP_DAYS, "interim")
        .when(F.col("age_days") <= INITIAL_SWEEP_DAYS, "initial")
        .otherwise("beyond")
    )
    # Unpartitioned windows are safe here because the histogram has only one row per day of age.
    running_total = F.sum("n_revisions").over(Window.orderBy("age_days"))
    total = F.sum("n_revisions").over(Window.partitionBy())
    return histogram.select(
        "age_days",
        sweep.alias("sweep"),
        "n_revisions",
        "mean_abs_change",
        (running_total / total).alias("cumulative_share"),
    )


def sweep_coverage(snapshots: DataFrame, days_between_sweeps: int = 7) -> DataFrame:
    """Report whether each London date's imbalance prices were fetched by its final sweep.

    The final sweep runs in the last ``days_between_sweeps`` days of the lookback window. A date is
    ``swept`` if all its priced half hours were fetched then or later. Otherwise it is ``open``
    while still inside the window, as of the source's latest snapshot, and ``missed`` afterwards.
    """
    is_aligned = F.col("start_time") == clock.half_hour_start("start_time")
    prices = staging.IMBALANCE.stage(snapshots).where("system_buy_price IS NOT NULL")
    prices = prices.where(is_aligned)
    periods = prices.groupBy("start_time").agg(F.max("ingested_at").alias("fetched_at"))
    age_days = F.datediff(
        clock.local_date("fetched_at"), clock.local_date("start_time")
    )
    dates = periods.groupBy(clock.local_date("start_time").alias("local_date")).agg(
        F.count("*").alias("n_periods"),
        F.count_if(age_days > INITIAL_SWEEP_DAYS - days_between_sweeps).alias(
            "n_swept"
        ),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    elexon_snapshots = snapshots.where(F.col("source_name") == feeds.ELEXON)
    as_of_date = elexon_snapshots.agg(clock.local_date(F.max("ingested_at"))).scalar()
    status = (
        F.when(F.col("n_swept") == F.col("n_periods"), "swept")
        .when(F.datediff(as_of_date, "local_date") <= INITIAL_SWEEP_DAYS, "open")
        .otherwise("missed")
    )
    return dates.withColumn("status", status)


def summarise_runs(valid_runs: DataFrame) -> DataFrame:
    """Summarise run counts, errors, successful run durations and missed half hours per source."""
    runs = valid_runs.select(
        "source_name",
        "status",
        F.expr("IF(status = 'ok', duration_seconds, NULL) AS seconds"),
        clock.slot_number("finished_at", clock.SECONDS_PER_HALF_HOUR).alias("slot"),
    )
    totals = runs.groupBy("source_name").agg(
        F.expr("count(*) AS n_runs"),
        F.expr("count_if(status = 'error') AS n_errors"),
        F.expr("avg(seconds) AS mean_seconds"),
        F.expr("max(seconds) AS max_seconds"),
        F.expr("max(slot) - min(slot) + 1 - count(DISTINCT slot) AS missed_half_hours"),
    )
    quantiles = {"median_seconds": 0.5, "p95_seconds": 0.95}
    percentiles = exact_percentiles(runs, ["source_name"], "seconds", quantiles)
    return totals.join(percentiles, "source_name", "left").select(
        "source_name",
        "n_runs",
        "n_errors",
        "mean_seconds",
        *quantiles,
        "max_seconds",
        "missed_half_hours",
    )
