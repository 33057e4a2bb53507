"""The 126 data quality checks for the staging models and the calendar.

Known gaps in source data are warnings. Any other failure suggests a bug in this pipeline and is
an error.
"""

from collections.abc import Iterator, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly import feeds
from halfhourly.functions.clock import PERIODS_PER_DAY
from halfhourly.operators.bloom import N_BLOCKS, BloomFilter
from halfhourly.operators.checks import (
    ERROR,
    WARN,
    AcceptedRange,
    AcceptedValues,
    AtLeastOne,
    Check,
    NotNull,
    Unique,
    UniqueCombination,
)
from halfhourly.operators.flatten import MAY_REPEAT
from halfhourly.operators.frames import union_all
from halfhourly.plans import staging
from halfhourly.plans.calendar import CALENDAR, SPINE, SPINE_COLUMNS

# Valid ranges and accepted values, applied to every staging model that has the column.
_RANGES = {
    "settlement_period": (1, PERIODS_PER_DAY),
    "intensity_forecast": (0, 937),
    "intensity_actual": (0, 937),
    "fuel_perc": (0, 100),
}
_ACCEPTED_VALUES = {
    "intensity_index": ("very low", "low", "moderate", "high", "very high"),
    "data_provider": ("APXMIDP", "N2EXMIDP"),
    "forecast_actual_indicator": ("A", "F"),
}

_KNOWN_GAPS = {
    staging.NATIONAL.name: {"intensity_forecast"},
    staging.REGIONAL.name: {"region_name", "region_shortname"},
    staging.PORTAL_DEMAND.name: {*staging.FLOWS, "scottish_transfer"},
}
# Actuals are null until their half hour ends. The other columns are derived from checked columns.
_NULLABLE_COLUMNS = {
    staging.NATIONAL.name: {"intensity_actual"},
    staging.IMBALANCE.name: {"end_time"},
    staging.MARKET_INDEX.name: {"end_time"},
    staging.DEMAND_FORECAST.name: {"end_time", "forecast_lead_seconds"},
    staging.DEMAND_OUTTURN.name: {"end_time"},
}

Severities = Mapping[tuple[str, str, str], str]


def all_checks(severity_overrides: Severities | None = None) -> list[Check]:
    """Return all checks, applying severity overrides keyed by (model, check name, column)."""
    checks = [check for model in staging.MODELS for check in _staging_checks(model)]
    checks += _calendar_checks()
    severity_overrides = severity_overrides or {}
    if unknown := set(severity_overrides) - {check.identity for check in checks}:
        raise ValueError(f"no such checks: {sorted(unknown)}")
    return [
        replace(c, severity=severity_overrides.get(c.identity, c.severity))
        for c in checks
    ]


def checks_of_type(check_type: type[Check]) -> list[Check]:
    """Return the checks of the given type."""
    return [check for check in all_checks() if isinstance(check, check_type)]


def build_models_to_check(snapshots: DataFrame) -> dict[str, DataFrame]:
    """Build the ten models to validate, parsing each raw snapshot once.

    Passing the output of ``flag_possible_duplicates`` lets the grain checks skip most rows.
    """
    staged_dfs = staging.stage_by_feed(
        snapshots, [MAY_REPEAT] * (MAY_REPEAT in snapshots.columns)
    )
    return staged_dfs | {SPINE: CALENDAR.spine(snapshots.sparkSession)}


def flag_possible_duplicates(
    snapshots: DataFrame, n_blocks: int = N_BLOCKS
) -> DataFrame:
    """Add ``MAY_REPEAT`` to flag snapshots that may share an ``ingested_at`` within their feed.

    Every grain includes ``ingested_at``, so rows from an unflagged snapshot can only have
    duplicates within that snapshot, which flattening detects without a shuffle. Duplicate
    timestamps are found without reading payloads and applied to the scan as one Bloom filter per
    feed. The plan is therefore independent of data volume, and a false positive only costs an
    unnecessary comparison. Snapshots from unknown feeds are dropped, since no model reads them.
    """
    duplicates_df = (
        snapshots.groupBy("source_name", "endpoint", "ingested_at")
        .count()
        .where("count > 1")
    )
    selectors = {feed: feed.selector for feed in feeds.FEEDS}
    bloom_filters = BloomFilter.per_group(
        duplicates_df, "ingested_at", selectors, n_blocks
    )

    def flag_feed_snapshots(feed: feeds.Feed) -> DataFrame:
        # Using literals lets Spark prune the other feeds' union branches from a model's plan.
        feed_literals = {
            "source_name": F.lit(feed.source),
            "endpoint": F.lit(feed.endpoint),
        }
        return (
            bloom_filters[feed]
            .mark(snapshots.where(selectors[feed]), MAY_REPEAT)
            .withColumns(feed_literals)
        )

    return union_all(map(flag_feed_snapshots, feeds.FEEDS))


def _staging_checks(model: staging.StagingModel) -> Iterator[Check]:
    model_name = model.name
    yield AtLeastOne(model_name, "ingested_at")
    yield UniqueCombination(model_name, "grain", ("ingested_at", *model.key))
    for column in model.columns:
        if column not in _NULLABLE_COLUMNS.get(model_name, ()):
            severity = WARN if column in _KNOWN_GAPS.get(model_name, ()) else ERROR
            yield NotNull(model_name, column, severity=severity)
        if column in _RANGES:
            yield AcceptedRange(model_name, column, *_RANGES[column])
        if column in _ACCEPTED_VALUES:
            yield AcceptedValues(model_name, column, _ACCEPTED_VALUES[column])


def _calendar_checks() -> list[Check]:
    return [
        *(NotNull(SPINE, column) for column in SPINE_COLUMNS),
        Unique(SPINE, "start_time"),
        Unique(SPINE, "end_time"),
        AcceptedValues(
            SPINE, "settlement_period", tuple(range(1, PERIODS_PER_DAY + 1))
        ),
    ]
