"""Test the staging models and quarantine tables. The malformed payloads are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from halfhourly import feeds
from halfhourly.jobs import quality
from halfhourly.plans import staging
from halfhourly.plans.audits import records
from halfhourly.plans.audits.snapshots import content_changes, label_snapshots
from halfhourly.plans.envelopes import validate_envelopes
from halfhourly.storage.table import Table
from tests import samples
from tests.samples import (
    at,
    data,
    generation_mix,
    region,
    regions,
    rows,
    snapshots,
    span,
)

START = "2025-07-01T00:00Z"
NEXT = "2025-07-01T00:30Z"
RECEIVED = "2025-07-01T09:00Z"


def stage(spark, model, payload, strict=False):
    return model.stage(snapshots(spark, (model.feed, RECEIVED, payload)), strict)


def test_stages_national_intensity_rows(spark, any_zone):
    payload = data(
        samples.intensity(START, 120, "114"), samples.intensity(NEXT, 80, None)
    )
    settlement_date = date(2025, 7, 1)
    assert rows(stage(spark, staging.NATIONAL, payload)) == [
        (at(RECEIVED), at(START), at(NEXT), settlement_date, 1, "low", 120, 114),
        (
            at(RECEIVED),
            at(NEXT),
            at("2025-07-01T01:00Z"),
            settlement_date,
            2,
            "low",
            80,
            None,
        ),
    ]


def test_generation_mix_object_is_staged_like_single_element_array(spark):
    record = span(START) | generation_mix(wind=62.5, gas=37.5)
    single_object_df = stage(spark, staging.NATIONAL_GENERATION, {"data": record})
    assert rows(single_object_df) == rows(
        stage(spark, staging.NATIONAL_GENERATION, data(record))
    )
    assert rows(single_object_df, "fuel", "fuel_perc") == [
        ("gas", Decimal("37.5")),
        ("wind", Decimal("62.5")),
    ]


def test_portal_day_starts_on_previous_utc_date_during_dst(spark, any_zone):
    payload = samples.portal_data(samples.portal_record("01-JUL-2025", 1))
    staged_df = stage(spark, staging.PORTAL_DEMAND, payload)
    assert rows(
        staged_df, "start_time", "end_time", "settlement_date", "settlement_period"
    ) == [(at("2025-06-30T23:00Z"), at("2025-06-30T23:30Z"), date(2025, 6, 30), 47)]


def test_forecast_lead_time_is_negative_after_period_start(spark):
    publish_times = ("2025-06-30T20:00Z", "2025-07-01T00:17:00.5Z", None)
    payload = data(*(samples.forecast(START, time, 24500) for time in publish_times))
    lead_times = rows(
        stage(spark, staging.DEMAND_FORECAST, payload), "forecast_lead_seconds"
    )
    assert lead_times == [(-1021,), (14400,), (None,)]


def test_malformed_records_become_null_rows_without_affecting_valid_records(spark):
    payload = data(
        5, samples.trade(START, 1), None, {"STARTTIME": START}, samples.trade(NEXT, 2)
    )
    prices = rows(stage(spark, staging.MARKET_INDEX, payload), "price")
    assert prices == [(1,), (2,), (None,), (None,), (None,)]


def test_strict_staging_raises_only_on_unparseable_values(spark):
    assert (
        stage(
            spark, staging.MARKET_INDEX, data(samples.trade(START, None)), True
        ).count()
        == 1
    )
    invalid_payload = data(samples.trade(START, "n/a"))
    assert stage(spark, staging.MARKET_INDEX, invalid_payload).count() == 0
    with pytest.raises(SparkRuntimeException, match='snapshot 1 .* {"price":"n/a"}'):
        stage(spark, staging.MARKET_INDEX, invalid_payload, strict=True).count()


@pytest.fixture
def damaged_regions(spark):
    region_records = (
        region("one", wind=1, gas="?"),
        region(2, "?", wind=3),
        region(3, wind=4),
    )
    return snapshots(
        spark, (feeds.REGIONAL, RECEIVED, data(regions(START, *region_records)))
    )


def test_rejected_rows_are_quarantined_with_raw_invalid_values(
    spark, tmp_path, damaged_regions
):
    quarantine = Table(spark, str(tmp_path))
    summary_df = quality.quarantine_rejected_rows(damaged_regions, quarantine)
    assert rows(summary_df, "model", "id", "n_rejected", "n_kept") == [
        ("stg_ci_regional", 1, 2, 1),
        ("stg_ci_regional_generation", 1, 2, 2),
    ]
    quarantined_rows = rows(quarantine.read(), "model", "unreadable", "readable")
    assert [
        json.loads(invalid_values) for _, invalid_values, _ in quarantined_rows
    ] == [
        {"intensity.forecast": "?"},
        {"regionid": "one"},
        {"regionid": "one", "perc": "?"},
        {"regionid": "one"},
    ]
    assert json.loads(quarantined_rows[-1][2])["fuel"] == "wind"


def test_unparseable_values_are_counted_by_key_and_raw_value(damaged_regions):
    result_df = records.unreadable_values(damaged_regions.union(damaged_regions))
    assert rows(result_df, "model", "record_key", "bad_value", "n_rows") == [
        ("stg_ci_regional", "intensity.forecast", "?", 2),
        ("stg_ci_regional", "regionid", "one", 2),
        ("stg_ci_regional_generation", "perc", "?", 2),
        ("stg_ci_regional_generation", "regionid", "one", 4),
    ]


def test_invalid_snapshots_are_quarantined_with_full_payload(spark, tmp_path):
    expected_by_payload = {
        '{"data": [null, {}]}': ("valid", 2),
        '{"data": []}': ("empty", 0),
        '{"data": {}}': ("wrong_shape", None),
        '{"data": null}': ("missing_records", None),
        '{"data": [': ("malformed", None),
    }
    snapshots_df = snapshots(
        spark, *((feeds.NATIONAL, RECEIVED, payload) for payload in expected_by_payload)
    )
    quarantine = Table(spark, str(tmp_path))
    labels_df = quality.quarantine_invalid_snapshots(snapshots_df, quarantine)
    assert [row[1:] for row in rows(labels_df, "id", "status", "n_records")] == [
        *expected_by_payload.values()
    ]
    assert [payload for _, payload in rows(quarantine.read(), "id", "payload")] == [
        *expected_by_payload
    ][1:]


def test_content_hash_ignores_only_whitespace_and_key_order(spark, any_size):
    payloads = ['{"a":[1,2],"b":{"x":1,"y":2}}', '{ "b": {"y":2, "x":1}, "a": [1, 2] }']
    payloads += ["[1,2]", "[2,1]", '["2",1]', "1", '"1"', "{", "{ ", "{ "]
    result_df = content_changes(
        snapshots(spark, *((feeds.NATIONAL, RECEIVED, payload) for payload in payloads))
    )
    _, hashes, changed = zip(*rows(result_df, "id", "content_hash", "changed"))
    assert changed == (True, False, *[True] * 7, False)
    assert len(set(hashes)) == len(payloads) - 2


def test_json_exceeding_default_parser_limits_is_staged_in_new_session(spark):
    oversized_fields_and_duplicates = [
        '"meta": {"a": 1, "a": 2}',
        '"meta": ' + "7" * 5000,
        '"meta": ' + "[" * 1000 + "]" * 1000,
        '"meta": ' + '[{"]": ' * 50_000 + "0" + "}]" * 50_000,
        '"meta": "' + "x" * 20_100_000 + '"',
        '"' + "k\\u00e9" * 30_000 + '": 1',
    ]
    record_prefix = json.dumps(samples.trade(START, 7))[:-1]
    payloads = [
        f'{{"data": [{record_prefix}, {field}}}]}}'
        for field in oversized_fields_and_duplicates
    ]
    malformed_payloads = [
        payloads[3].replace(": 0}", ": 0,}"),
        payloads[2] + ', "more": 1',
        payloads[5][:-1],
    ]
    new_session = spark.newSession()
    snapshots_df = snapshots(
        new_session,
        *(
            (feeds.MARKET_INDEX, RECEIVED, payload)
            for payload in payloads + malformed_payloads
        ),
    )

    validated_df = validate_envelopes(
        label_snapshots(snapshots_df).withColumn("ingested_utc", F.lit(START))
    )
    validation_results = [
        row[1:] for row in rows(validated_df, "id", "status", "refusal")
    ]
    assert validation_results == 6 * [("valid", None)] + 3 * [("malformed", "not_json")]
    assert rows(staging.MARKET_INDEX.stage(snapshots_df), "price") == 6 * [(7,)]


def test_number_in_string_field_preserves_original_text(spark):
    literals = ["-0", "1.5", "1.50", "10.0", "1e2", "1e999", "9" * 1100, "true"]
    payloads = (
        f'{{"data": [{{"dataProvider": {literal}, "price": 2}}]}}'
        for literal in literals
    )
    snapshots_df = snapshots(
        spark, *((feeds.MARKET_INDEX, RECEIVED, payload) for payload in payloads)
    )
    staged_rows = rows(
        staging.MARKET_INDEX.stage(snapshots_df), "data_provider", "price"
    )
    assert staged_rows == [(literal, 2) for literal in literals]


def test_quoted_and_unquoted_scientific_notation_match_to_six_decimal_places(spark):
    expected_by_literal = {
        "1.00000049999999999999e0": "1",
        "1.0000005e0": "1.000001",
        "1.23456789012345678e11": "123456789012.345678",
    }
    payloads = (
        f'{{"data": [{{"price": {literal}, "volume": "{literal}", "x": "\\"1"}}]}}'
        for literal in expected_by_literal
    )
    snapshots_df = snapshots(
        spark, *((feeds.MARKET_INDEX, RECEIVED, payload) for payload in payloads)
    )
    staged_rows = rows(staging.MARKET_INDEX.stage(snapshots_df), "price", "volume")
    assert staged_rows == [
        (Decimal(expected),) * 2 for expected in expected_by_literal.values()
    ]
