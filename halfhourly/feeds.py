"""Definitions of the three data sources and the eight feeds ingested from them."""

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

CARBON = "carbon_intensity"
ELEXON = "elexon"
NESO = "neso"

# JSON path to the records array in each source's responses.
RECORDS_PATH = {CARBON: "data", ELEXON: "data", NESO: "result.records"}
SOURCES = tuple(RECORDS_PATH)


@dataclass(frozen=True)
class Feed:
    """A source endpoint. ``sends_lone_record`` feeds omit the array around a single record."""

    source: str
    endpoint: str
    sends_lone_record: bool = field(default=False, compare=False)

    @property
    def records_path(self) -> str:
        return RECORDS_PATH[self.source]

    @property
    def selector(self) -> Column:
        """Predicate matching this feed's snapshots. Case- and whitespace-sensitive."""
        return matches_any_feed([self])


def matches_any_feed(feeds: Iterable[Feed]) -> Column:
    """Return a predicate matching snapshots from any of the given feeds."""
    predicates = (
        f"(source_name = '{feed.source}' AND endpoint = '{feed.endpoint}')"
        for feed in feeds
    )
    return F.expr(" OR ".join(predicates))


NATIONAL = Feed(CARBON, "national")
GENERATION = Feed(CARBON, "generation", sends_lone_record=True)
REGIONAL = Feed(CARBON, "regional")
IMBALANCE = Feed(ELEXON, "imbalance")
MARKET_INDEX = Feed(ELEXON, "market-index")
DEMAND_FORECAST = Feed(ELEXON, "demand-forecast")
DEMAND_OUTTURN = Feed(ELEXON, "demand-outturn")
PORTAL_DEMAND = Feed(NESO, "demand")

FEEDS = (
    NATIONAL,
    GENERATION,
    REGIONAL,
    IMBALANCE,
    MARKET_INDEX,
    DEMAND_FORECAST,
    DEMAND_OUTTURN,
    PORTAL_DEMAND,
)
