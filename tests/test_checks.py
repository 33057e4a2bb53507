"""Tests for data quality checks and the warehouse build, using synthetic invalid rows."""

from collections import Counter

import pytest

from halfhourly import feeds
from halfhourly.operators import checks
from halfhourly.operators.bloom import N_BLOCKS, BloomFilter
from halfhourly.operators.frames import literal_table
from halfhourly.plans import expectations, staging
from tests import awkward, samples
from tests.comparison import assert_same_rows
from tests.samples import at, data, generation_mix, rows, span

SCHEMA = "amount int, label string"
ASSERTIONS = [
    checks.AcceptedRange("model", "amount", 0, 937),
    checks.AcceptedValues("model", "label", ("A", "F")),
    checks.AtLeastOne("model", "amount"),
    checks.NotNull("model", "amount", severity=checks.WARN),
    checks.Unique("model", "amount"),
    checks.UniqueCombination("model", "grain", ("amount", "label")),
]
INVALID_ROWS = [
    (0, "A"),
    (937, None),
    (938, "a"),
    (938, "a"),
    (-1, "A "),
    (None, None),
    (None, None),
]


def collect_check_results(spark, records, **options):
    report_df = checks.evaluate(
        {"model": literal_table(spark, records, SCHEMA)}, ASSERTIONS, **options
    )
    return {
        name: result
        for name, *result in rows(report_df, "check_name", "failures", "status")
    }


def test_each_check_type_reports_failure_count_and_status(spark):
    assert collect_check_results(spark, INVALID_ROWS) == {
        "accepted_range": [3, "error"],
        "accepted_values": [2, "error"],
        "at_least_one": [0, "pass"],
        "not_null": [2, "warn"],
        "unique": [1, "error"],
        "unique_combination": [2, "error"],
    }


def test_empty_model_fails_only_at_least_one_check(spark):
    all_passing = {check.name: [0, "pass"] for check in ASSERTIONS}
    assert collect_check_results(spark, []) == all_passing | {
        "at_least_one": [1, "error"]
    }


@pytest.mark.parametrize("limit, status", [(2, "warn"), (1, "error")])
def test_warning_escalates_to_error_above_warn_limit(spark, limit, status):
    assert collect_check_results(spark, INVALID_ROWS, warn_limit=limit)["not_null"] == [
        2,
        status,
    ]


def test_warehouse_defines_126_checks():
    all_checks = expectations.all_checks()
    assert Counter(check.name for check in all_checks) == {
        "not_null": 87,
        "accepted_range": 14,
        "unique_combination": 9,
        "at_least_one": 9,
        "accepted_values": 5,
        "unique": 2,
    }
    assert sum(check.severity == checks.WARN for check in all_checks) == 14


def test_overrides_reject_unknown_check_or_severity():
    with pytest.raises(ValueError, match="no such checks"):
        expectations.all_checks({("stg_neso", "not_null", "nothing"): "warn"})
    with pytest.raises(ValueError, match="severity"):
        expectations.all_checks({("stg_neso", "not_null", "ifa_flow"): "ignore"})


@pytest.mark.parametrize("n_blocks", [None, 1, N_BLOCKS])
def test_detects_duplicates_within_and_across_snapshots(spark, n_blocks):
    first = "2025-07-01T00:00Z"
    second = "2025-07-01T00:30Z"
    ingest_times = [f"2025-07-02T0{hour}:00Z" for hour in range(4)]
    duplicate_fuel = samples.region(1) | {
        "generationmix": 2 * generation_mix(wind=1)["generationmix"]
    }
    overlapping_periods = (
        samples.portal_record("2025-06-30", 51),
        samples.portal_record("01-JUL-2025", 3),
    )

    def make_record(start, *region_ids):
        return samples.regions(
            start, *(samples.region(region_id, wind=1) for region_id in region_ids)
        )

    snapshots_df = samples.snapshots(
        spark,
        (
            feeds.REGIONAL,
            ingest_times[0],
            data(make_record(first, 1, 2), make_record(second, 1)),
        ),
        (
            feeds.REGIONAL,
            ingest_times[1],
            data(samples.regions(first, duplicate_fuel), make_record(second, 2, "2")),
        ),
        (
            feeds.REGIONAL,
            ingest_times[2],
            data(make_record(first, 3), make_record("2025-07-01T01:00+01:00", 3, 4)),
        ),
        (feeds.REGIONAL, ingest_times[3], data(make_record(first, 5, None))),
        (feeds.REGIONAL, ingest_times[3], data(make_record(first, None))),
        (
            feeds.PORTAL_DEMAND,
            ingest_times[0],
            samples.portal_data(*overlapping_periods),
        ),
    )
    input_df = (
        expectations.flag_possible_duplicates(snapshots_df, n_blocks)
        if n_blocks
        else snapshots_df
    )
    models = expectations.build_models_to_check(input_df)
    findings_df = checks.compute_findings(
        models, expectations.checks_of_type(checks.UniqueCombination)
    )
    # A duplicate region is reported by both regional models, a duplicate fuel by only one.
    assert rows(
        findings_df.where("n_rows > 1"),
        "ingested_at",
        "start_time",
        "region_id",
        "n_rows",
    ) == [
        (at(ingest_times[0]), at(first), None, 2),
        (at(ingest_times[1]), at(first), 1, 2),
        *2 * [(at(ingest_times[1]), at(second), 2, 2)],
        *2 * [(at(ingest_times[2]), at(first), 3, 2)],
        *2 * [(at(ingest_times[3]), at(first), None, 2)],
    ]
    if n_blocks:
        assert (
            models[staging.REGIONAL_GENERATION.name].where("NOT may_repeat").count()
            == 3
        )


@pytest.mark.parametrize("n_keys, most_strangers", [(0, 0), (3400, 0.02), (100_000, 1)])
def test_bloom_filter_has_bounded_size_and_no_false_negatives(
    spark, n_keys, most_strangers
):
    keys_df = spark.range(n_keys + 20_000)
    groups = {"first": keys_df.id < n_keys, "others": keys_df.id >= n_keys}
    bloom = BloomFilter.per_group(keys_df, "id", groups, n_blocks=64)["first"]
    assert bloom.blocks.count() == min(n_keys, 64)
    matched_df = bloom.mark(keys_df, "is_known").where("is_known")
    count_exprs = [f"count_if(id < {n_keys})", f"count_if(id >= {n_keys})"]
    n_true_positives, n_false_positives = matched_df.selectExpr(*count_exprs).first()
    assert n_true_positives == n_keys
    assert n_false_positives <= most_strangers * 20_000


def test_shared_parsing_matches_staging_each_model_separately(spark):
    now = "2025-07-01T00:00Z"
    region = samples.region
    regions = [region(1), region(2, "?", wind=1), region(3, wind="?", gas=1)]
    regions += [
        None,
        {"regionid": 4, "generationmix": [None, None]},
        {"generationmix": 7},
    ]
    malformed_response = (
        feeds.REGIONAL,
        now,
        data(samples.regions(now, *regions), samples.regions(now)),
    )
    snapshots_df = samples.snapshots(spark, malformed_response, *awkward.RESPONSES)
    staged = staging.stage_by_feed(snapshots_df)
    assert staged[staging.REGIONAL.name] is staged[staging.REGIONAL_GENERATION.name]
    for model in (staging.REGIONAL, staging.REGIONAL_GENERATION):
        model_df = staged[model.name].where(model.name).select(*model.columns)
        assert_same_rows(model_df, model.stage(snapshots_df))


def test_build_reports_errors_and_rebuild_overwrites_results(spark, lake):
    now = "2025-07-01T00:00Z"
    base_responses = [
        (
            feeds.NATIONAL,
            now,
            data(samples.intensity(now), samples.intensity(now, "n/a")),
        ),
        (feeds.GENERATION, now, {"data": span(now) | generation_mix(wind=100)}),
        (feeds.REGIONAL, now, data(samples.regions(now, samples.region(1, wind=100)))),
        (feeds.IMBALANCE, now, data(samples.imbalance(now, now, 1))),
        (feeds.MARKET_INDEX, now, data(samples.trade(now, 1))),
        (feeds.DEMAND_FORECAST, now, data(samples.forecast(now, now, 1))),
        (feeds.DEMAND_OUTTURN, now, data(samples.outturn(now, now, 1))),
    ]
    neso_response = (
        feeds.PORTAL_DEMAND,
        now,
        samples.portal_data(samples.portal_record("2025-07-01", 1, None)),
    )
    warehouse = lake.warehouse

    assert warehouse.build(samples.snapshots(spark, *base_responses)).has_errors()
    failed_df = warehouse.summary().where("status != 'pass'")
    assert rows(failed_df, "model", "n_rows", "first_start", "n_failed") == [
        ("stg_neso", 0, None, 1)
    ]

    overrides = {("stg_neso", "not_null", "forecast_actual_indicator"): checks.WARN}
    assert not warehouse.build(
        samples.snapshots(spark, *base_responses, neso_response), overrides
    ).has_errors()
    assert spark.sql("SELECT * FROM stg_ci_national").count() == 1
    assert (
        spark.sql(
            "SELECT * FROM stg_neso JOIN settlement_spine USING (start_time)"
        ).count()
        == 1
    )
    assert rows(warehouse.rejected(staging.NATIONAL), "id", "unreadable") == [
        (1, '{"intensity.forecast":"n/a"}')
    ]
