"""Test the predefined queries on small synthetic responses against hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from halfhourly import feeds
from halfhourly.queries import audits, marts, raw, revisions, staging
from tests import samples
from tests.samples import (
    at,
    data,
    forecast,
    imbalance,
    intensity,
    outturn,
    portal_record,
    rows,
    trade,
)

RECEIVED = "2025-12-01T00:00Z"


@pytest.fixture
def folder(tmp_path):
    """Return a factory that writes responses to a data directory and returns its path."""

    def write_responses(*responses) -> str:
        samples.add_responses(tmp_path, responses)
        return str(tmp_path)

    return write_responses


def make_intensity_and_price_responses(readings: dict[str, tuple]) -> list:
    """Build responses with an actual carbon intensity and a market price for each half hour."""
    intensities = data(
        *(intensity(start, 999, actual) for start, (actual, _) in readings.items())
    )
    trades = data(*(trade(start, price) for start, (_, price) in readings.items()))
    return [
        (feeds.NATIONAL, RECEIVED, intensities),
        (feeds.MARKET_INDEX, RECEIVED, trades),
    ]


def test_greenest_window_spans_midnight_excludes_gaps_and_picks_earliest_on_tie(
    spark, folder
):
    readings = {
        "2024-10-26T23:00Z": (50, 10),
        "2024-10-26T23:30Z": (10, 30),
        "2024-10-27T00:00Z": (20, 20),
        "2024-10-27T00:30Z": (40, 4),
        "2024-10-27T01:00Z": (20, 2),
        "2024-10-27T02:00Z": (1, 1),
    }
    result_df = marts.greenest_window(
        spark, folder(*make_intensity_and_price_responses(readings)), periods=2
    )
    assert rows(result_df) == [
        (date(2024, 10, 26), 2, 48, 15, 47, 25, 20, False),
        (date(2024, 10, 27), 2, 1, 30, 2, 12, 3, False),
    ]


def test_time_of_day_profile_uses_utc_across_spring_dst_change(spark, folder, any_zone):
    readings = {
        "2025-03-29T01:00Z": (10, 8),
        "2025-03-29T01:30Z": (10, 6),
        "2025-03-30T02:00+01:00": (50, 2),
        "2025-03-30T01:30Z": (30, 2),
    }
    assert rows(
        marts.time_of_day_profile(
            spark, folder(*make_intensity_and_price_responses(readings))
        )
    ) == [
        (date(2025, 3, 1), 3, 2, 30, 5, 1, 1),
        (date(2025, 3, 1), 4, 2, 20, 4, 1, 1),
    ]


def test_forecast_horizon_boundary_is_inclusive(spark, folder):
    start = "2024-10-27T02:00Z"
    mw_by_publish_time = {
        "00:00:00": 90,
        "00:00:01": 120,
        "02:00:00": 101,
        "02:00:01": 500,
    }
    forecasts = (
        forecast(start, f"2024-10-27T{time}Z", mw)
        for time, mw in mw_by_publish_time.items()
    )
    data_dir = folder(
        (feeds.DEMAND_FORECAST, RECEIVED, data(*forecasts)),
        (feeds.DEMAND_OUTTURN, RECEIVED, data(outturn(start, RECEIVED, 100))),
    )
    result_df = marts.demand_forecast_accuracy(spark, data_dir)
    assert rows(result_df, "horizon_hours", "bias", "mae") == [
        (0, 1, 1),
        (1, 20, 20),
        (2, -10, 10),
    ]


def test_tied_regions_share_rank_and_missing_forecast_has_null_rank(spark, folder):
    start = "2025-07-01T00:00Z"
    region_records = (
        samples.region(1, 50, wind=30, solar=5, gas=65),
        samples.region(2, 50, gas=100),
        samples.region(3, 70),
        samples.region(4, None, hydro=1),
    )
    data_dir = folder(
        (feeds.REGIONAL, RECEIVED, data(samples.regions(start, *region_records))),
        (feeds.NATIONAL, RECEIVED, data(intensity(start, 60))),
    )
    assert [
        row[1:] for row in rows(marts.regional_half_hour_fact(spark, data_dir))
    ] == [
        (1, 50, 35, 60, 1),
        (2, 50, 0, 60, 1),
        (3, 70, None, 60, 3),
        (4, None, 1, 60, None),
    ]


def test_imbalance_price_bands_include_lower_bound(spark, folder):
    # Each tuple is (demand, wind share, imbalance price). The market price is always 10.
    readings = [(20000, 10, -5), (24999.5, 19.9, 20), (22000, 15, 45), (25000, 20, 70)]
    responses = []
    for hour, (demand, wind, price) in enumerate(readings):
        start = f"2025-07-01T0{hour}:00Z"
        responses += [
            (feeds.DEMAND_OUTTURN, RECEIVED, data(outturn(start, RECEIVED, demand))),
            (
                feeds.GENERATION,
                RECEIVED,
                data(samples.span(start) | samples.generation_mix(wind=wind)),
            ),
            (feeds.IMBALANCE, RECEIVED, data(imbalance(start, RECEIVED, price))),
            (feeds.MARKET_INDEX, RECEIVED, data(trade(start, 10))),
        ]
    assert rows(marts.imbalance_price_bands(spark, folder(*responses))) == [
        (20000, 10, 3, 20, 20, 1, 10),
        (25000, 20, 1, 70, 70, 0, 60),
    ]


def test_sum_overflow_raises_instead_of_returning_null(spark, folder):
    overflow_payload = data(
        *(
            trade(RECEIVED, 1, 9 * 10**11, provider)
            for provider in ("APXMIDP", "N2EXMIDP")
        )
    )
    with pytest.raises(SparkRuntimeException, match="too large for decimal"):
        marts.weighted_market_price(
            spark, folder((feeds.MARKET_INDEX, RECEIVED, overflow_payload))
        ).collect()


def test_fuel_share_is_null_only_when_its_final_sum_overflows(spark, folder):
    large_value = 9 * 10**11
    mixes = [
        samples.generation_mix(wind=large_value, solar=large_value, gas=-large_value),
        samples.generation_mix(wind=large_value, gas=large_value),
        samples.generation_mix(wind=large_value, solar=large_value, hydro=-large_value),
    ]
    records = (
        samples.span(f"2025-12-01T0{hour}:00Z") | mix for hour, mix in enumerate(mixes)
    )
    shares_df = marts.renewables_share(
        spark, folder((feeds.GENERATION, RECEIVED, data(*records)))
    )
    assert [row[1:] for row in rows(shares_df)] == [
        (None, large_value),
        (large_value, None),
        (large_value, large_value),
    ]


def test_feed_is_stale_when_responses_have_no_new_content(spark, folder):
    old_payload = data(intensity(RECEIVED, 1))
    new_payload = data(intensity(RECEIVED, 2))
    hourly_payloads = enumerate([old_payload, new_payload, old_payload, "{"])
    data_dir = folder(
        *(
            (feeds.NATIONAL, f"2025-12-01T0{hour}:00Z", payload)
            for hour, payload in hourly_payloads
        ),
        (feeds.IMBALANCE, RECEIVED, "{}"),
    )
    one_am, two_am, three_am = (at(f"2025-12-01T0{hour}:00Z") for hour in (1, 2, 3))
    assert rows(raw.feed_freshness(spark, data_dir)) == [
        ("carbon_intensity", "national", three_am, two_am, one_am, 7200),
        ("elexon", "imbalance", at(RECEIVED), None, None, None),
    ]


def test_off_calendar_rows_flags_out_of_range_and_misaligned_timestamps(spark, folder):
    starts = [
        "2023-12-31T23:30Z",
        "2024-01-01T00:00Z",
        "2027-12-31T23:30Z",
        "2028-01-01T00:00Z",
    ]
    starts += 2 * ["2025-07-01T00:30:00.000001Z"]
    data_dir = folder(
        (feeds.MARKET_INDEX, RECEIVED, data(*(trade(start, 1) for start in starts)))
    )
    assert rows(
        audits.off_calendar_rows(spark, data_dir), "start_time", "reason", "n_rows"
    ) == [
        (at(starts[0]), "outside_calendar", 1),
        (at(starts[4]), "off_half_hour", 2),
        (at(starts[3]), "outside_calendar", 1),
    ]


def test_utc_feeds_get_both_utc_and_local_settlement_periods(spark, folder):
    data_dir = folder(
        (feeds.NATIONAL, RECEIVED, data(intensity("2024-10-27T23:30Z"))),
        (
            feeds.DEMAND_OUTTURN,
            RECEIVED,
            data(outturn("2025-03-30T23:00Z", RECEIVED, 1)),
        ),
    )
    assert [row[2:] for row in rows(staging.utc_settlement(spark, data_dir))] == [
        (date(2024, 10, 27), 48, date(2024, 10, 27), 50),
        (date(2025, 3, 30), 47, date(2025, 3, 31), 1),
    ]


def test_snapshot_cutoffs_at_end_of_dst_change_days(spark, folder):
    autumn_payload = samples.portal_data(
        portal_record("2024-10-27", 50), portal_record("2024-10-28", 1, "F")
    )
    spring_payload = samples.portal_data(portal_record("2025-03-30", 46))
    data_dir = folder(
        (feeds.PORTAL_DEMAND, "2024-10-28T00:30Z", autumn_payload),
        (feeds.PORTAL_DEMAND, "2024-10-28T00:30Z", autumn_payload),
        (feeds.PORTAL_DEMAND, "2025-03-30T23:00Z", spring_payload),
        (feeds.PORTAL_DEMAND, RECEIVED, "{}"),
    )
    assert [row[2:] for row in rows(audits.snapshot_cutoffs(spark, data_dir))] == [
        (at("2024-10-28T00:00Z"), at("2024-10-27T23:30Z"), 3600, True),
        (at("2024-10-28T00:00Z"), at("2024-10-27T23:30Z"), 3600, False),
        (at("2025-03-30T22:30Z"), at("2025-03-30T22:30Z"), 1800, True),
        (None, None, None, False),
    ]


def test_revision_age_is_bucketed_by_sweep_window_in_london_days(spark, folder):
    # The period falls on 1 July in London time. The third publication leaves the price unchanged.
    price_by_publish_time = {
        "07-01T01": 10,
        "07-08T22": 14,
        "07-08T23": 14,
        "08-05T22": 8,
        "08-05T23": 9,
    }
    versions = (
        imbalance("2025-06-30T23:00Z", f"2025-{time}:00Z", price)
        for time, price in price_by_publish_time.items()
    )
    data_dir = folder((feeds.IMBALANCE, RECEIVED, data(*versions)))
    assert rows(audits.revision_age_profile(spark, data_dir)) == [
        (7, "interim", 1, 4, 1 / 3),
        (35, "initial", 1, 6, 2 / 3),
        (36, "beyond", 1, 1, 1),
    ]


def test_merge_inserts_updates_and_keeps_rows(spark, folder):
    starts = [f"2025-07-01T0{hour}:00Z" for hour in range(4)]
    older_time, stored_time, newer_time = (
        f"2025-07-0{day}T00:00Z" for day in (2, 3, 4)
    )
    existing_payload = data(*(imbalance(start, stored_time, 1) for start in starts[:3]))
    data_dir = folder((feeds.IMBALANCE, RECEIVED, existing_payload))
    incoming_payload = data(
        *map(imbalance, starts[1:], (older_time, newer_time, older_time), (2, 3, 4))
    )
    envelope = (
        "2025-12-02T00:00Z",
        "elexon",
        "imbalance",
        samples.text_of(incoming_payload),
    )
    samples.add_file(data_dir, "fetch_envelopes", [envelope])
    merged_df = revisions.merge_latest_imbalance(spark, data_dir)
    assert [
        row[1:] for row in rows(merged_df, "start_time", "system_buy_price", "action")
    ] == [
        (1, "kept"),
        (1, "kept"),
        (3, "updated"),
        (4, "inserted"),
    ]


def test_sweep_coverage_marks_date_swept_from_day_29_and_missed_after_day_35(
    spark, folder, any_zone
):
    def make_response(received_at, *starts):
        return (
            feeds.IMBALANCE,
            received_at,
            data(*(imbalance(start, received_at, 1) for start in starts)),
        )

    data_dir = folder(
        make_response("2025-07-29T23:00Z", "2025-06-30T23:00Z"),
        make_response("2025-07-30T22:59Z", "2025-07-02T00:00Z", "2025-07-03T00:00Z"),
        make_response("2025-08-01T00:00Z", "2025-07-02T00:30Z", "2025-07-02T00:45Z"),
        (feeds.MARKET_INDEX, "2025-08-06T23:00Z", "{}"),
    )
    result_df = audits.sweep_coverage(spark, data_dir)
    assert rows(result_df, "local_date", "n_periods", "n_swept", "status") == [
        (date(2025, 7, 1), 1, 1, "swept"),
        (date(2025, 7, 2), 2, 1, "missed"),
        (date(2025, 7, 3), 1, 0, "open"),
    ]


def test_forecast_inputs_only_include_data_received_by_cutoff(spark, folder):
    def make_timestamp(time):
        return f"2025-07-01T{time}Z"

    data_dir = folder(
        (
            feeds.DEMAND_OUTTURN,
            RECEIVED,
            data(outturn(make_timestamp("12:00"), RECEIVED, 300)),
        ),
        (
            feeds.DEMAND_FORECAST,
            make_timestamp("11:00"),
            data(forecast(make_timestamp("12:00"), make_timestamp("10:00"), 280)),
        ),
        (
            feeds.DEMAND_FORECAST,
            make_timestamp("11:00:01"),
            data(forecast(make_timestamp("12:00"), make_timestamp("10:30"), 290)),
        ),
        (
            feeds.IMBALANCE,
            make_timestamp("10:00"),
            data(imbalance(make_timestamp("09:10"), make_timestamp("09:50"), 5.5)),
        ),
        (
            feeds.IMBALANCE,
            make_timestamp("10:40"),
            data(imbalance(make_timestamp("09:10"), make_timestamp("10:20"), None)),
        ),
        (
            feeds.IMBALANCE,
            make_timestamp("11:30"),
            data(imbalance(make_timestamp("09:10"), make_timestamp("10:30"), 7)),
        ),
        (
            feeds.NATIONAL,
            make_timestamp("10:00"),
            data(
                intensity(make_timestamp("10:30"), 1, 80),
                intensity(make_timestamp("10:31")),
            ),
        ),
    )
    outcomes = (at(make_timestamp("12:00")), None, 300)
    assert rows(marts.forecast_inputs_as_known(spark, data_dir)) == [
        (
            *outcomes,
            280,
            Decimal("5.5"),
            at(make_timestamp("09:10")),
            None,
            None,
            80,
            at(make_timestamp("10:30")),
        )
    ]
    early_cutoff_df = marts.forecast_inputs_as_known(
        spark, data_dir, timedelta(hours=3)
    )
    assert rows(early_cutoff_df) == [(*outcomes, *[None] * 7)]
