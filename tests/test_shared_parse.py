"""Test that a feed's models share one payload parse and match their individually staged output."""

from pathlib import Path

import pytest

from halfhourly import feeds
from halfhourly.plans import staging
from halfhourly.plans.audits import coverage, records, refetching
from halfhourly.storage.scratch import materialize_to_parquet
from halfhourly.storage.segments import AppendOnlyTable
from halfhourly.storage.table import Table
from halfhourly.streaming.control import await_all
from halfhourly.streaming.staging import read_rejected, read_staged, start_staging
from tests import awkward, samples
from tests.comparison import assert_same_rows
from tests.samples import data, region, regions
from tests.test_plans import count_payload_parses

REGIONAL_MODELS = staging.models_for_feed(feeds.REGIONAL)


def make_regional_response(*periods):
    return feeds.REGIONAL, awkward.LATE, data(*periods)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def snapshots(spark):
    # Synthetic records with values that fail to parse in each regional model alone and in both.
    edge_case_regions = [
        region(1, wind=1, gas=2),
        region(2),
        region(3, forecast="?", wind=3),
        region(4, wind="?", gas=4),
        region("?", wind=5, gas=6),
        {"regionid": 6},
        {"regionid": 7, "generationmix": [None, {"fuel": "gas"}]},
        None,
    ]
    periods = (
        regions(awkward.T0, *edge_case_regions),
        regions(awkward.T1),
        {"from": "?", "regions": edge_case_regions},
    )
    return materialize_to_parquet(
        samples.snapshots(spark, make_regional_response(*periods), *awkward.RESPONSES),
        "raw",
    )


def test_shared_parse_writes_staged_and_rejected_rows_per_model(
    lake, snapshots, monkeypatch
):
    plans = []
    original_replace_together = Table.replace_together

    def spy_replace_together(targets, df, *args):
        plans.append(get_executed_plan(df))
        original_replace_together(targets, df, *args)

    monkeypatch.setattr(Table, "replace_together", spy_replace_together)
    lake.warehouse.stage(snapshots)
    assert [count_payload_parses(plan) for plan in plans] == [1] * len(feeds.FEEDS)
    assert not any("Exchange" in plan for plan in plans)
    for model in REGIONAL_MODELS:
        assert_same_rows(lake.warehouse.staged(model), model.stage(snapshots))
        assert_same_rows(lake.warehouse.rejected(model), model.rejects(snapshots))
    assert lake.superseded() == []


def test_partition_date_is_computed_per_snapshot_before_explode(
    lake, snapshots, monkeypatch
):
    plans = []

    def capture_partition_plan(_targets, df, partition_expr, _is_replaced):
        plans.append(get_executed_plan(df.select(partition_expr.alias("part"))))

    monkeypatch.setattr(Table, "replace_together", capture_partition_plan)
    lake.warehouse.stage(snapshots)
    assert len(plans) == len(feeds.FEEDS)
    assert all(plan.index("undated") > plan.rindex("Generate") for plan in plans)


def test_restaging_clears_empty_model_when_other_model_has_rows(spark, lake):
    for region_record in (region(1, wind=1), region(2)):
        lake.warehouse.stage(
            samples.snapshots(
                spark, make_regional_response(regions(awkward.T0, region_record))
            )
        )
    staged_rows = [
        samples.rows(lake.warehouse.staged(model), "region_id")
        for model in REGIONAL_MODELS
    ]
    assert staged_rows == [[(2,)], []]
    replaced_tables = [Path(path).parent.name for path in lake.superseded()]
    assert replaced_tables == [model.name for model in REGIONAL_MODELS]


def test_staging_stream_parses_each_feed_once_for_all_models(
    spark, snapshots, tmp_path, monkeypatch
):
    parse_counts = []
    original_append = AppendOnlyTable.append
    path = f"{tmp_path}/staged"

    def spy_append(table, df, name):
        parse_counts.append(count_payload_parses(get_executed_plan(df)))
        original_append(table, df, name)

    monkeypatch.setattr(AppendOnlyTable, "append", spy_append)
    snapshots.write.parquet(f"{tmp_path}/raw")
    stream_df = spark.readStream.schema(snapshots.schema).parquet(f"{tmp_path}/raw")
    await_all(start_staging(dict.fromkeys(feeds.SOURCES, stream_df), path))
    assert parse_counts == [1] * len(feeds.FEEDS)
    staged_by_model = read_staged(spark, path)
    for model in REGIONAL_MODELS:
        assert_same_rows(staged_by_model[model.name], model.stage(snapshots))
        assert_same_rows(read_rejected(spark, path, model), model.rejects(snapshots))


@pytest.mark.parametrize(
    "audit",
    [
        coverage.off_calendar,
        records.unreadable_values,
        refetching.most_refetched,
        refetching.redundancy,
    ],
)
def test_audit_of_all_models_parses_each_feed_once(snapshots, audit):
    assert count_payload_parses(get_executed_plan(audit(snapshots))) == len(feeds.FEEDS)
