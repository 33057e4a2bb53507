"""Tests for filtering the log by feed and time range and replaying it. Responses are synthetic."""

from pathlib import Path

import pytest

from halfhourly import feeds
from halfhourly.cli import main
from halfhourly.jobs.lake import Lake
from halfhourly.plans import staging
from halfhourly.sources.snapshot_log import BY_DATE, BY_MONTH, Receipts
from halfhourly.storage.folder import Folder
from halfhourly.storage.table import Table
from tests import samples
from tests.samples import at, data, rows

START = "2025-07-02T12:00Z"
END = "2025-07-04T13:00+01:00"
TIMES_BEFORE_RANGE = ["2025-07-01T12:00Z", "2025-07-02T11:59:59.999999Z"]
TIMES_IN_RANGE = [START, "2025-07-03T00:00Z", "2025-07-04T11:59:59.999999Z"]
TIMES_AFTER_RANGE = ["2025-07-04T12:00Z", "2025-08-05T00:00Z"]
REPLAY_FILTER = Receipts(feeds.REGIONAL, at(START), at(END))


def make_snapshots(spark, times, wind=1):
    regional = data(samples.regions(START, samples.region(1, wind=wind)))
    bodies = {feeds.REGIONAL: regional, feeds.NATIONAL: data(samples.intensity(START))}
    return samples.snapshots(
        spark, *((f, t, body) for t in times for f, body in bodies.items())
    )


@pytest.fixture
def listed(monkeypatch):
    """Record which date partition directories are listed."""
    listed_dirs, original_names = set(), Folder.names

    def record_listing(self, within="."):
        listed_dirs.update(
            [within.strip("./").partition("/segment")[0]] * ("ingest_" in within)
        )
        return original_names(self, within)

    monkeypatch.setattr(Folder, "names", record_listing)
    return listed_dirs


@pytest.mark.parametrize(
    "filed, days", [(BY_DATE, ["07-02", "07-03", "07-04"]), (BY_MONTH, ["07-01"])]
)
def test_filtered_read_and_compaction_access_only_matching_partitions(
    spark, tmp_path, listed, filed, days
):
    log = Lake(spark, str(tmp_path), filed).log
    for _ in range(2):
        log.append(
            make_snapshots(
                spark, TIMES_BEFORE_RANGE + TIMES_IN_RANGE + TIMES_AFTER_RANGE
            ),
            "test",
        )
    expected_partitions = {
        f"source_name=carbon_intensity/endpoint=regional/{filed}=2025-{day}"
        for day in days
    }
    for file in Path(log.path).rglob("*.parquet"):
        if not any(partition in str(file) for partition in expected_partitions):
            file.write_text("damaged for the test, so that reading it would fail")

    expected = [("regional", at(time)) for time in TIMES_IN_RANGE for _ in range(2)]
    assert rows(log.read(REPLAY_FILTER), "endpoint", "ingested_at") == expected
    assert (
        log.compact(receipts=REPLAY_FILTER)
        == len(log.superseded(REPLAY_FILTER))
        == 2 * len(days)
    )
    assert rows(log.read(REPLAY_FILTER), "endpoint", "ingested_at") == expected
    assert len(log.read(REPLAY_FILTER).inputFiles()) == len(days)
    assert listed == expected_partitions


def test_range_ending_at_midnight_excludes_next_date():
    snapshot_filter = Receipts(
        start=at("2025-07-02T00:30+01:00"), end=at("2025-07-03T00:00Z")
    )
    days = ["2025-06-30", "2025-07-01", "2025-07-02", "2025-07-03"]
    assert [snapshot_filter.touches(day, BY_DATE) for day in days] == [
        False,
        True,
        True,
        False,
    ]
    with pytest.raises(ValueError, match="time zone"):
        Receipts(start=at("2025-07-02T00:00"))
    with pytest.raises(ValueError, match="before it starts"):
        Receipts(start=snapshot_filter.end, end=snapshot_filter.start)


def test_filter_matches_endpoints_that_are_not_path_safe(spark, lake):
    edge_cases = [
        feeds.Feed("elexon", name) for name in ("Imbalance", "a b/50%", "", "imbalance")
    ]
    lake.log.append(
        samples.snapshots(spark, *((feed, START, "{}") for feed in edge_cases)), "test"
    )
    for feed in edge_cases:
        assert rows(lake.log.read(Receipts(feed)), "endpoint") == [(feed.endpoint,)]


def test_replay_repairs_only_selected_range_after_interruption(
    spark, lake, monkeypatch
):
    all_times = TIMES_BEFORE_RANGE + TIMES_IN_RANGE + TIMES_AFTER_RANGE
    warehouse = lake.warehouse
    lake.log.append(
        make_snapshots(spark, [t for t in all_times if t != TIMES_IN_RANGE[1]], wind=2),
        "test",
    )
    lake.log.append(
        make_snapshots(spark, [TIMES_BEFORE_RANGE[1], START], wind="?"), "test"
    )
    # Stage incorrect data: the values differ from the log, and one date is not in the log at all.
    warehouse.stage(
        make_snapshots(spark, all_times).union(
            make_snapshots(spark, TIMES_IN_RANGE[2:], wind="old")
        )
    )

    def list_partitions():
        tables = {
            m.name: Table(spark, f"{warehouse.path}/{m.name}") for m in staging.MODELS
        }
        return {
            (name, *entry)
            for name, table in tables.items()
            for entry in table.parts().items()
        }

    def fail_regional_publish(table, *args):
        if table.path.endswith(staging.REGIONAL.name):
            raise InterruptedError
        original_publish(table, *args)

    partitions_before = list_partitions()
    original_publish = Table._publish
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", fail_regional_publish)
        warehouse.replay(lake.log, REPLAY_FILTER)
    retry_command = (
        f"replay --lake {lake.path} --feed regional --from {START} --to {END}"
    )
    assert main(retry_command.split(), spark) == 0

    expected = sorted(
        [
            *((at(t), 1) for t in TIMES_BEFORE_RANGE + TIMES_AFTER_RANGE),
            (at(START), 2),
            (at(TIMES_IN_RANGE[2]), 2),
        ]
    )
    generation_model = staging.REGIONAL_GENERATION
    assert (
        rows(warehouse.staged(generation_model), "ingested_at", "fuel_perc") == expected
    )
    rejected = rows(warehouse.rejected(generation_model), "ingested_at", "unreadable")
    assert rejected == [(at(START), '{"perc":"?"}')]
    ingestion_times = sorted(row[:1] for row in expected + rejected)
    assert rows(warehouse.staged(staging.REGIONAL), "ingested_at") == ingestion_times
    rewritten = {
        (model, partition[-2:])
        for model, partition, _ in partitions_before ^ list_partitions()
    }
    model_names = staging.REGIONAL.name, generation_model.name
    assert rewritten == {
        (model, day) for model in model_names for day in ("02", "03", "04")
    }
    with pytest.raises(ValueError, match="no staging model"):
        warehouse.replay(lake.log, Receipts(feeds.Feed("elexon", "weather")))
