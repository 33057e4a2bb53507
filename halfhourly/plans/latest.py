"""Per-feed deduplication rules that select the latest version of each record.

Where a source provides a publication time, it takes precedence over ingestion time, because a
backfill or a stale cache can deliver publications out of order.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from halfhourly import feeds
from halfhourly.operators import revisions
from halfhourly.plans import staging

# Settled historical rows have no indicator, so null is treated as settled.
IS_SETTLED = "nvl(forecast_actual_indicator, 'A') = 'A'"


@dataclass(frozen=True)
class Resolution:
    """A rule for deduplicating a staging model to one row per key.

    Rows are ranked by ``precedence``, then ``ingested_at``, then ``values``. The values serve only
    as a deterministic tiebreaker, so the result doesn't depend on row order.
    """

    name: str
    model: staging.StagingModel
    values: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    derived: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, ...]:
        return self.model.key

    @property
    def rank(self) -> tuple[str, ...]:
        return (*self.precedence, "ingested_at", *self.values)

    def resolve(self, staged_df: DataFrame) -> DataFrame:
        """Return the latest row for each key."""
        return revisions.latest(self._candidates(staged_df), self.key, self.rank)

    def resolve_as_of(
        self, staged_df: DataFrame, as_of_times: Sequence[datetime]
    ) -> DataFrame:
        """Return the latest row per key as of each timestamp, using only rows ingested by then."""
        return revisions.latest_as_of(
            self._candidates(staged_df), self.key, self.rank, as_of_times
        )

    def history(self, staged_df: DataFrame, version: str = "ingested_at") -> DataFrame:
        """Return each key's change history by the ``version`` column, skipping unchanged rows."""
        versioned_df = self._candidates(staged_df).where(f"{version} IS NOT NULL")
        tiebreakers = [column for column in self.rank if column != version]
        deduplicated_df = revisions.latest(
            versioned_df, [*self.key, version], tiebreakers
        )
        return revisions.revisions(deduplicated_df, self.key, version, self.values)

    def _candidates(self, staged_df: DataFrame) -> DataFrame:
        valid_df = staged_df.where(
            " AND ".join(f"{column} IS NOT NULL" for column in self.key)
        )
        return valid_df.selectExpr("*", *self.derived)


NATIONAL = Resolution(
    "latest_ci_national",
    staging.NATIONAL,
    values=("intensity_index", "intensity_forecast", "intensity_actual"),
)
NATIONAL_GENERATION = Resolution(
    "latest_national_generation", staging.NATIONAL_GENERATION, values=("fuel_perc",)
)
REGIONAL = Resolution(
    "latest_ci_regional",
    staging.REGIONAL,
    values=("region_name", "region_shortname", "intensity_index", "intensity_forecast"),
)
REGIONAL_GENERATION = Resolution(
    "latest_regional_generation", staging.REGIONAL_GENERATION, values=("fuel_perc",)
)
IMBALANCE = Resolution(
    "latest_imbalance",
    staging.IMBALANCE,
    precedence=("created_datetime",),
    values=("system_buy_price", "system_sell_price", "net_imbalance_volume"),
)
MARKET_INDEX = Resolution(
    "latest_market_index", staging.MARKET_INDEX, values=("price", "volume")
)
DEMAND_FORECAST = Resolution(
    "latest_demand_forecast",
    staging.DEMAND_FORECAST,
    values=("boundary", "national_demand_forecast"),
)
DEMAND_OUTTURN = Resolution(
    "latest_demand_outturn",
    staging.DEMAND_OUTTURN,
    precedence=("publish_time",),
    values=("national_demand", "transmission_system_demand"),
)
PORTAL_DEMAND = Resolution(
    "latest_portal_demand",
    staging.PORTAL_DEMAND,
    derived=(f"{IS_SETTLED} AS is_settled",),
    precedence=("is_settled",),
    values=("forecast_actual_indicator", *staging.PORTAL_MEASURES),
)

RESOLUTIONS = (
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

# Returns a feed's deduplicated rows, whether read from raw snapshots, staged or stored tables.
LatestResolver = Callable[[Resolution], DataFrame]


def make_latest_resolver(snapshots: DataFrame) -> LatestResolver:
    """Create a resolver that stages and deduplicates only the requested feed's raw snapshots."""
    return lambda resolution: resolution.resolve(resolution.model.stage(snapshots))


def snapshots_for(resolutions: Iterable[Resolution], snapshots: DataFrame) -> DataFrame:
    """Filter snapshots to the feeds used by the given resolutions."""
    return snapshots.where(
        feeds.matches_any_feed(resolution.model.feed for resolution in resolutions)
    )


def settled_demand(portal_demand_df: DataFrame) -> DataFrame:
    """Null out the placeholder zeros for unsettled demand and flows in deduplicated portal rows.

    Embedded wind and solar values are real forecasts, so they are preserved.
    """
    placeholder_cols = set(staging.PORTAL_MEASURES) - set(staging.EMBEDDED)
    return portal_demand_df.selectExpr(
        *(
            (
                f"IF(is_settled, {column}, NULL) AS {column}"
                if column in placeholder_cols
                else column
            )
            for column in portal_demand_df.columns
        )
    )
