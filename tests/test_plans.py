"""Tests for the physical plan properties that determine scalability."""

import re
import threading

import pytest

from halfhourly import feeds
from halfhourly.cli import get_named_queries
from halfhourly.plans import expectations, staging
from halfhourly.queries import audits, marts, revisions
from halfhourly.session import scoped_setting
from halfhourly.sources.raw import read_snapshots, scan_snapshots
from halfhourly.streaming.control import await_all, create_checkpointed_writer
from tests import awkward, samples


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def count_payload_parses(plan: str) -> int:
    """Count the plan's parses of raw payloads, excluding fallback parses for edge cases."""
    return plan.count("parseJson(concat([, payload#")


@pytest.mark.parametrize("model", staging.MODELS, ids=lambda model: model.name)
def test_staging_scans_and_parses_once_in_jvm(spark, small_tables, plan_of, model):
    plan = plan_of(model.stage(scan_snapshots(spark, small_tables)))
    assert set(extract_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }
    assert extract_operators(plan).count("Scan") == count_payload_parses(plan) == 1
    if model.feed.source != feeds.NESO:
        assert f"EqualTo(endpoint,{model.feed.endpoint})" in plan


@pytest.fixture(scope="module")
def several_files(tmp_path_factory) -> str:
    """Create raw tables with two files each, so they get the same plans as larger tables."""
    raw_dir = tmp_path_factory.mktemp("several")
    for first_id in (1, 1000):
        samples.add_responses(raw_dir, awkward.RESPONSES, first_id)
    return str(raw_dir)


@pytest.fixture
def all_plans(spark, several_files, plan_of, monkeypatch):
    """Return a function that collects the plans of a query's result, checkpoints and writes."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(method):
        def wrapper(df):
            with capture_lock:
                plans.append(plan_of(df))
            return method(df)

        return wrapper

    capture_lock = threading.Lock()
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    return lambda name: plan_of(
        get_named_queries()[name](spark, several_files)
    ) + "".join(plans)


def test_only_single_split_scans_are_repartitioned(
    spark, small_tables, several_files, plan_of
):
    assert "Exchange" in extract_operators(plan_of(read_snapshots(spark, small_tables)))
    assert "Exchange" not in extract_operators(
        plan_of(read_snapshots(spark, several_files))
    )


def test_latest_values_are_reduced_map_side_before_single_shuffle(
    spark, several_files, plan_of
):
    operators = extract_operators(
        plan_of(revisions.latest_regional_generation(spark, several_files))
    )
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith(
        ("Aggregate", "WindowGroupLimit")
    )


@pytest.mark.parametrize(
    "name",
    """latest_imbalance settled_demand half_hour_fact greenest_vs_cheapest demand_forecast_accuracy
    imbalance_revision_history utc_settlement local_settlement check_suite check_not_null
    snapshot_changes payload_shape_drift feed_freshness json_typed_fields publication_latency
    off_calendar_rows approx_refetch_redundancy sweep_coverage forecast_inputs_as_known""".split(),
)
def test_queries_never_shuffle_payloads(all_plans, name):
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", all_plans(name), re.MULTILINE
    )
    assert shuffle_inputs
    assert not any(
        "payload#" in columns or "_document#" in columns for columns in shuffle_inputs
    )


def test_all_checks_share_one_parse_per_feed(all_plans):
    assert (
        count_payload_parses(all_plans("check_suite"))
        == len(feeds.FEEDS)
        < len(staging.MODELS)
    )


def test_model_broadcasts_only_its_own_feeds_bloom_filter(
    spark, several_files, plan_of
):
    flagged_df = expectations.flag_possible_duplicates(
        scan_snapshots(spark, several_files)
    )
    for model in (staging.REGIONAL, staging.PORTAL_DEMAND):
        plan = plan_of(model.stage(flagged_df, keep=["may_repeat"]))
        assert re.findall(r"_group#\d+ = (\d+)", plan) == [
            str(feeds.FEEDS.index(model.feed))
        ]
        assert [op for op in extract_operators(plan) if "Exchange" in op] == [
            "BroadcastExchange"
        ]


def test_report_parses_only_required_feeds(spark, small_tables, plan_of):
    assert (
        count_payload_parses(plan_of(marts.greenest_vs_cheapest(spark, small_tables)))
        == 2
    )


def test_missed_polls_prunes_payload_column(spark, small_tables, plan_of):
    assert "payload#" not in plan_of(audits.missed_polls(spark, small_tables))


def test_staging_from_log_prunes_other_feeds_partitions(
    spark, lake, awkward_tables, plan_of, capsys
):
    lake.log.append(scan_snapshots(spark, awkward_tables), "test")
    streaming_df = staging.IMBALANCE.stage(lake.log.stream())
    with scoped_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        query = create_checkpointed_writer(
            streaming_df, f"{lake.path}/checkpoint", None
        ).start(format="noop")
        await_all([query])
        query.explain()
    for plan in (
        capsys.readouterr().out,
        plan_of(staging.IMBALANCE.stage(lake.log.read())),
    ):
        partition_filters = re.findall(r"PartitionFilters: .*", plan)
        assert partition_filters
        endpoint_pattern = (
            r"endpoint#\d+ = imbalance|(?<!NOT )StartsWith\(endpoint#\d+, 0-"
        )
        assert all(
            re.search(endpoint_pattern, predicate) for predicate in partition_filters
        )
