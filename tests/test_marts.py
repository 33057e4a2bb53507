"""Tests for derived metrics and incremental mart refreshes."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from halfhourly import feeds
from halfhourly.jobs.marts import MartStore
from halfhourly.operators.frames import literal_table
from halfhourly.plans import facts, latest, marts
from halfhourly.plans.latest import make_latest_resolver
from halfhourly.plans.reports import imports, prices
from halfhourly.sources.raw import scan_snapshots
from tests import samples
from tests.comparison import assert_same_rows
from tests.samples import (
    at,
    data,
    imbalance,
    intensity,
    portal_record,
    rows,
    snapshots,
    trade,
)

JUNE = "2025-06-10T00:00Z"
JULY = "2025-07-01T00:00Z"
EARLY = "2025-07-02T00:00Z"
LATE = "2025-07-03T00:00Z"


def test_weighted_price_ignores_zero_volume_providers(spark):
    payload = data(
        trade(JULY, 70.25, 1500.5), trade(JULY, 0, 0, "N2EXMIDP"), trade(JUNE, 0, 0)
    )
    resolver = make_latest_resolver(
        snapshots(spark, (feeds.MARKET_INDEX, EARLY, payload))
    )
    assert rows(facts.weighted_market_price(resolver(latest.MARKET_INDEX))) == [
        (at(JUNE), None, 0),
        (at(JULY), 70.25, Decimal("1500.5")),
    ]


def test_renewable_fuels_are_configurable(spark):
    payload = {
        "data": samples.span(JULY) | samples.generation_mix(wind=30, biomass=5, gas=60)
    }
    fuel_mix = make_latest_resolver(
        snapshots(spark, (feeds.GENERATION, EARLY, payload))
    )(latest.NATIONAL_GENERATION)
    assert rows(facts.renewables_share(fuel_mix)) == [(at(JULY), 30, 95)]
    assert rows(facts.renewables_share(fuel_mix, ["wind", "biomass"])) == [
        (at(JULY), 35, 95)
    ]


def test_settled_rows_override_later_forecasts_and_imports_exclude_forecasts(spark):
    settled = portal_record("2025-07-01", 3, IFA_FLOW=5000, MOYLE_FLOW=-1000)
    forecasts = (
        portal_record("2025-07-01", period, "F", ND=0, TSD=0) for period in (3, 4)
    )
    snapshots_df = snapshots(
        spark,
        (feeds.PORTAL_DEMAND, EARLY, samples.portal_data(settled)),
        (feeds.PORTAL_DEMAND, LATE, samples.portal_data(*forecasts)),
    )
    demand = latest.settled_demand(
        make_latest_resolver(snapshots_df)(latest.PORTAL_DEMAND)
    )
    assert rows(
        demand, "is_settled", "national_demand", "embedded_wind_generation"
    ) == [
        (False, None, 900),
        (True, 20000, 900),
    ]
    assert rows(imports.import_share(demand)) == [
        (date(2025, 7, 1), 1, 2500, 500, 2000, 10000, 8000, 0.2, 0.2)
    ]


def test_correlation_is_null_for_constant_columns(spark):
    fact_df = literal_table(
        spark,
        [(date(2025, 7, 1), 0.1, demand, 0.3) for demand in (1.0, 2.0, 4.0)],
        "settlement_date date, system_buy_price double, national_demand double, "
        "renewable_perc double",
    )
    assert rows(
        prices.price_sensitivity(fact_df), "driver", "n", "correlation", "slope"
    ) == [
        ("national_demand", 3, None, 0),
        ("renewable_perc", 3, None, None),
    ]


def test_merge_ignores_late_arriving_older_publication(spark, lake):
    newer = snapshots(spark, (feeds.IMBALANCE, EARLY, data(imbalance(JUNE, EARLY, 2))))
    older = snapshots(spark, (feeds.IMBALANCE, LATE, data(imbalance(JUNE, JULY, 1))))
    for batch in (newer, older, older):
        assert lake.marts.merge(latest.IMBALANCE, batch) == {"2025-06"}
        assert rows(lake.marts.latest(latest.IMBALANCE), "system_buy_price") == [(2,)]


def test_incremental_refresh_matches_full_build(spark, lake, awkward_tables):
    snapshots_df = scan_snapshots(spark, awkward_tables)
    for batch_filter in ("ingested_at >= '2024-10-30'", "ingested_at <= '2024-10-30'"):
        lake.marts.refresh(snapshots_df.where(batch_filter))
    for mart in marts.MARTS:
        assert_same_rows(
            lake.marts.read(mart), mart.derive(make_latest_resolver(snapshots_df))
        )


@pytest.fixture
def two_months(spark, lake) -> MartStore:
    initial_load = snapshots(
        spark,
        (feeds.NATIONAL, EARLY, data(intensity(JUNE), intensity(JULY))),
        (feeds.MARKET_INDEX, EARLY, data(trade(JUNE, 1), trade(JULY, 1))),
    )
    lake.marts.refresh(initial_load, [marts.GREENEST_VS_CHEAPEST])
    return lake.marts


def test_refresh_rewrites_only_affected_month_partitions(spark, two_months):
    mart = marts.GREENEST_VS_CHEAPEST
    partitions_before = two_months.table(mart).parts()
    two_months.refresh(
        snapshots(spark, (feeds.MARKET_INDEX, LATE, data(trade(JULY, 2)))), [mart]
    )

    assert rows(two_months.read(mart), "price") == [(1,), (2,)]
    assert two_months.table(mart).parts()["2025-06"] == partitions_before["2025-06"]
    july_df = two_months.read_dates(mart, date(2025, 7, 1), date(2025, 7, 9))
    assert rows(july_df, "price") == [(2,)]
    assert len(july_df.inputFiles()) == 1


def test_refresh_interrupted_after_merge_completes_on_retry(spark, two_months):
    def failing_derive(_resolver):
        raise InterruptedError

    mart = marts.GREENEST_VS_CHEAPEST
    retraction_df = snapshots(
        spark, (feeds.NATIONAL, LATE, data(intensity(JULY, None, None)))
    )
    with pytest.raises(InterruptedError):
        two_months.refresh(retraction_df, [replace(mart, derive=failing_derive)])
    assert two_months.read(mart).count() == 2

    two_months.refresh(retraction_df, [mart])
    assert rows(two_months.read(mart), "settlement_date") == [(date(2025, 6, 10),)]
