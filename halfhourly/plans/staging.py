"""The nine staging models, each flattening one feed's snapshots into typed rows with UTC times.

Staging never joins, shuffles or deduplicates. Every fetch of every half hour is retained, so the
same plans work for batch and streaming, and revisions are resolved downstream.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhourly import feeds
from halfhourly.functions import clock
from halfhourly.operators.flatten import (
    INSTANT,
    INTEGER,
    LAYOUT,
    NUMBER,
    PORTAL_DATE,
    TEXT,
    Field,
    Records,
    flatten,
    flatten_stacked,
    flatten_together,
)
from halfhourly.operators.frames import union_all
from halfhourly.session import run_concurrently

# The ten interconnectors, in MW with imports positive. The Scottish transfer is internal.
FLOWS = (
    "ifa_flow",
    "ifa2_flow",
    "eleclink_flow",
    "nsl_flow",
    "viking_flow",
    "britned_flow",
    "nemo_flow",
    "moyle_flow",
    "east_west_flow",
    "greenlink_flow",
)
EMBEDDED = ("embedded_wind_generation", "embedded_solar_generation")
PORTAL_MEASURES = (
    "national_demand",
    "transmission_system_demand",
    "england_wales_demand",
    *EMBEDDED,
    *FLOWS,
    "scottish_transfer",
)


@dataclass(frozen=True)
class StagingModel:
    """A staging model's source feed, record schema, derived columns and output columns."""

    name: str
    feed: feeds.Feed
    fields: tuple[Field, ...]
    columns: tuple[str, ...]
    nested: Records | None = None
    dimensions: tuple[str, ...] = ()
    derivations: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        """The natural key columns. Each key should be unique within a snapshot."""
        return ("start_time", *self.dimensions)

    @property
    def records(self) -> Records:
        return Records(
            self.feed.records_path,
            self.fields,
            self.nested,
            self.feed.sends_lone_record,
        )

    def flatten(self, snapshots: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
        """Return all rows, including rejected ones, with the ``keep`` snapshot columns first."""
        feed_snapshots = snapshots.where(self.feed.selector)
        rows = flatten(
            feed_snapshots, self.records, (*keep, "ingested_at"), self.key_parts
        )
        return _add_derived_columns(rows, [self]).selectExpr(
            *keep, *self.columns, "rejected", "unreadable"
        )

    def stage(
        self, snapshots: DataFrame, strict: bool = False, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the valid rows. Unparseable rows are dropped, or fail the job if ``strict``."""
        is_valid = F.expr("NOT rejected")
        if strict:
            error_message = F.format_string(
                f"{self.name}: snapshot %d has unreadable values %s", "id", "unreadable"
            )
            is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
        rows = self.flatten(snapshots, ("id", *keep))
        return rows.where(is_valid).selectExpr(*keep, *self.columns)

    def rejects(self, snapshots: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
        """Return the rows that ``stage`` rejects, with their ``unreadable`` keys and raw values."""
        return self.flatten(snapshots, keep).where("rejected").drop("rejected")

    def key_parts(self, values: Mapping[str, Column]) -> list[Column]:
        """Return the key columns that can be derived from one nesting level of the records."""
        if "local_date" in values:
            return [
                clock.local_period_start(values["local_date"], values["local_period"])
            ]
        return [values[column] for column in self.key if column in values]


def _add_derived_columns(rows: DataFrame, models: Sequence[StagingModel]) -> DataFrame:
    for derive in dict.fromkeys(
        derivation for model in models for derivation in model.derivations
    ):
        rows = derive(rows)
    return rows.select("*", *clock.settlement_columns())


def _add_end_time(rows: DataFrame) -> DataFrame:
    return rows.withColumn("end_time", clock.period_end("start_time"))


def _add_forecast_lead(rows: DataFrame) -> DataFrame:
    lead_seconds = clock.seconds_between("publish_time", "start_time")
    return rows.withColumn("forecast_lead_seconds", lead_seconds)


def _add_start_of_local_period(rows: DataFrame) -> DataFrame:
    start_time = clock.local_period_start("local_date", F.col("local_period"))
    return rows.withColumn("start_time", start_time)


_TIME_COLUMNS = ("ingested_at", "start_time")
_PERIOD_COLUMNS = ("end_time", "settlement_date", "settlement_period")

_FROM_TO = (Field("start_time", "from", INSTANT), Field("end_time", "to", INSTANT))
_START_TIME = Field("start_time", "startTime", INSTANT)
_PUBLISH_TIME = Field("publish_time", "publishTime", INSTANT)
_REGION_ID = Field("region_id", "regionid", INTEGER)
_INTENSITY = (
    Field("intensity_index", "intensity.index", TEXT),
    Field("intensity_forecast", "intensity.forecast", INTEGER),
)
_FUEL_MIX = Records(
    "generationmix", (Field("fuel", "fuel", TEXT), Field("fuel_perc", "perc", NUMBER))
)
_PORTAL_ABBREVIATIONS = {"national_demand": "ND", "transmission_system_demand": "TSD"}

LOCAL_PERIOD = (
    Field("local_date", "SETTLEMENT_DATE", PORTAL_DATE),
    Field("local_period", "SETTLEMENT_PERIOD", INTEGER),
)

NATIONAL = StagingModel(
    name="stg_ci_national",
    feed=feeds.NATIONAL,
    fields=(
        *_FROM_TO,
        *_INTENSITY,
        Field("intensity_actual", "intensity.actual", INTEGER),
    ),
    columns=(
        *_TIME_COLUMNS,
        *_PERIOD_COLUMNS,
        "intensity_index",
        "intensity_forecast",
        "intensity_actual",
    ),
)

NATIONAL_GENERATION = StagingModel(
    name="stg_ci_national_generation",
    feed=feeds.GENERATION,
    fields=_FROM_TO,
    nested=_FUEL_MIX,
    dimensions=("fuel",),
    columns=(*_TIME_COLUMNS, *_PERIOD_COLUMNS, "fuel", "fuel_perc"),
)

REGIONAL = StagingModel(
    name="stg_ci_regional",
    feed=feeds.REGIONAL,
    fields=_FROM_TO,
    nested=Records(
        "regions",
        (
            _REGION_ID,
            Field("region_name", "dnoregion", TEXT),
            Field("region_shortname", "shortname", TEXT),
            *_INTENSITY,
        ),
    ),
    dimensions=("region_id",),
    columns=(
        *_TIME_COLUMNS,
        *_PERIOD_COLUMNS,
        "region_id",
        "region_name",
        "region_shortname",
        "intensity_index",
        "intensity_forecast",
    ),
)

REGIONAL_GENERATION = StagingModel(
    name="stg_ci_regional_generation",
    feed=feeds.REGIONAL,
    fields=_FROM_TO,
    nested=Records("regions", (_REGION_ID,), _FUEL_MIX),
    dimensions=("region_id", "fuel"),
    columns=(*_TIME_COLUMNS, *_PERIOD_COLUMNS, "region_id", "fuel", "fuel_perc"),
)

IMBALANCE = StagingModel(
    name="stg_elexon_imbalance",
    feed=feeds.IMBALANCE,
    fields=(
        _START_TIME,
        Field("created_datetime", "createdDateTime", INSTANT),
        Field("system_buy_price", "systemBuyPrice", NUMBER),
        Field("system_sell_price", "systemSellPrice", NUMBER),
        Field("net_imbalance_volume", "netImbalanceVolume", NUMBER),
    ),
    derivations=(_add_end_time,),
    columns=(
        *_TIME_COLUMNS,
        *_PERIOD_COLUMNS,
        "created_datetime",
        "system_buy_price",
        "system_sell_price",
        "net_imbalance_volume",
    ),
)

MARKET_INDEX = StagingModel(
    name="stg_elexon_market_index",
    feed=feeds.MARKET_INDEX,
    fields=(
        _START_TIME,
        Field("data_provider", "dataProvider", TEXT),
        Field("price", "price", NUMBER),
        Field("volume", "volume", NUMBER),
    ),
    dimensions=("data_provider",),
    derivations=(_add_end_time,),
    columns=(*_TIME_COLUMNS, *_PERIOD_COLUMNS, "data_provider", "price", "volume"),
)

DEMAND_FORECAST = StagingModel(
    name="stg_elexon_demand_forecast",
    feed=feeds.DEMAND_FORECAST,
    fields=(
        _START_TIME,
        _PUBLISH_TIME,
        Field("boundary", "boundary", TEXT),
        Field("national_demand_forecast", "demand", NUMBER),
    ),
    dimensions=("publish_time",),
    derivations=(_add_end_time, _add_forecast_lead),
    columns=(
        *_TIME_COLUMNS,
        "publish_time",
        "forecast_lead_seconds",
        *_PERIOD_COLUMNS,
        "boundary",
        "national_demand_forecast",
    ),
)

DEMAND_OUTTURN = StagingModel(
    name="stg_elexon_demand_outturn",
    feed=feeds.DEMAND_OUTTURN,
    fields=(
        _START_TIME,
        _PUBLISH_TIME,
        Field("national_demand", "initialDemandOutturn", NUMBER),
        Field(
            "transmission_system_demand",
            "initialTransmissionSystemDemandOutturn",
            NUMBER,
        ),
    ),
    derivations=(_add_end_time,),
    columns=(
        *_TIME_COLUMNS,
        "publish_time",
        *_PERIOD_COLUMNS,
        "national_demand",
        "transmission_system_demand",
    ),
)

PORTAL_DEMAND = StagingModel(
    name="stg_neso",
    feed=feeds.PORTAL_DEMAND,
    fields=(
        *LOCAL_PERIOD,
        Field("forecast_actual_indicator", "FORECAST_ACTUAL_INDICATOR", TEXT),
        *(
            Field(column, _PORTAL_ABBREVIATIONS.get(column, column.upper()), NUMBER)
            for column in PORTAL_MEASURES
        ),
    ),
    derivations=(_add_start_of_local_period, _add_end_time),
    columns=(
        *_TIME_COLUMNS,
        *_PERIOD_COLUMNS,
        "forecast_actual_indicator",
        *PORTAL_MEASURES,
    ),
)

MODELS = (
    NATIONAL,
    NATIONAL_GENERATION,
    REGIONAL,
    REGIONAL_GENERATION,
    IMBALANCE,
    MARKET_INDEX,
    DEMAND_FORECAST,
    DEMAND_OUTTURN,
    PORTAL_DEMAND,
)
STAGED_FEEDS = tuple(dict.fromkeys(model.feed for model in MODELS))


def models_for_feed(feed: feeds.Feed) -> list[StagingModel]:
    """Return the models that read a feed, sorted by increasing nesting depth."""
    models = (model for model in MODELS if model.feed == feed)
    return sorted(models, key=lambda model: len(model.records.levels))


def flatten_feed(
    snapshots: DataFrame, feed: feeds.Feed, keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the union of ``flatten`` over a feed's models, parsing each payload only once.

    The ``LAYOUT`` column holds each row's model name. Columns not in that model are null.
    """
    models = models_for_feed(feed)
    if len(models) == 1:
        return (
            models[0].flatten(snapshots, keep).withColumn(LAYOUT, F.lit(models[0].name))
        )

    def nullify_for_other_models(column: str) -> Column:
        model_names = [model.name for model in models if column in model.columns]
        return F.when(F.col(LAYOUT).isin(model_names), F.col(column)).alias(column)

    feed_snapshots = snapshots.where(feed.selector)
    layouts = {model.name: model.records for model in models}
    rows = flatten_stacked(
        feed_snapshots, layouts, (*keep, "ingested_at"), models[-1].key_parts
    )
    columns = map(
        nullify_for_other_models,
        dict.fromkeys(name for model in models for name in model.columns),
    )
    return _add_derived_columns(rows, models).select(
        *keep, *columns, "rejected", "unreadable", LAYOUT
    )


def staged_times(snapshots: DataFrame) -> DataFrame:
    """Return each staged row's ``model``, ``start_time`` and ``ingested_at``, parsing only once."""

    def get_feed_times(feed: feeds.Feed) -> DataFrame:
        rows = flatten_feed(snapshots, feed, keep=()).where("NOT rejected")
        return rows.selectExpr(f"{LAYOUT} AS model", "start_time", "ingested_at")

    return union_all(run_concurrently(get_feed_times, STAGED_FEEDS))


def stage_all(
    snapshots: DataFrame,
    models: Collection[StagingModel] = MODELS,
    keep: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Stage the given models and return their DataFrames keyed by model name."""
    return dict(
        run_concurrently(
            lambda model: (model.name, model.stage(snapshots, keep=keep)), models
        )
    )


def stage_by_feed(
    snapshots: DataFrame, keep: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Like ``stage_all``, but let a single job over all models parse each payload only once.

    Models of the same feed share one DataFrame, with all their columns plus a flag column named
    after each model that marks its rows. Their keys must match at the nesting levels they share.
    """

    def stage_feed(feed: feeds.Feed) -> dict[str, DataFrame]:
        models = models_for_feed(feed)
        deepest_model = models[-1]
        if len(models) == 1:
            return {deepest_model.name: deepest_model.stage(snapshots, keep=keep)}
        feed_snapshots = snapshots.where(feed.selector)
        layouts = {model.name: model.records for model in models}
        rows = flatten_together(
            feed_snapshots, layouts, (*keep, "ingested_at"), deepest_model.key_parts
        )
        return dict.fromkeys(layouts, _add_derived_columns(rows, models))

    staged = run_concurrently(stage_feed, STAGED_FEEDS)
    return {
        name: rows for rows_by_model in staged for name, rows in rows_by_model.items()
    }
