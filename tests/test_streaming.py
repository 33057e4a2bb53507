"""Test that streaming matches batch output regardless of arrival order, batch size and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from halfhourly import feeds
from halfhourly.jobs.landing import get_quarantine_table
from halfhourly.plans import latest, marts, staging
from halfhourly.plans.audits.snapshots import feed_health
from halfhourly.plans.envelopes import (
    accepted_snapshots,
    rejected_envelopes,
    validate_envelopes,
)
from halfhourly.plans.latest import make_latest_resolver
from halfhourly.sources.raw import scan_snapshots, stream_snapshots
from halfhourly.sources.tables import read_table, stream_table
from halfhourly.storage.seen_keys import SeenKeys
from halfhourly.storage.segments import AppendOnlyTable
from halfhourly.streaming import landing
from halfhourly.streaming.control import (
    await_all,
    for_each_batch,
    create_checkpointed_writer,
)
from halfhourly.streaming.marts import start_latest, start_marts
from halfhourly.streaming.staging import (
    compact_staged,
    read_rejected,
    read_staged,
    start_staging,
)
from tests import awkward, samples
from tests.comparison import assert_same_rows
from tests.samples import data, rows


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "lake" / "output")


def delete_last_commits(root: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in root.rglob("commits"):
        last_batch_id = max(
            int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
        )
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


def deliver_batches_with_crash(inbox: str, start_queries) -> None:
    """Deliver shuffled edge-case responses in three batches, simulating a crash after the first."""
    shuffled = random.Random(0).sample(awkward.RESPONSES, len(awkward.RESPONSES))
    samples.add_responses(inbox, shuffled[:25], first_id=100)
    await_all(start_queries())
    delete_last_commits(Path(inbox).parent)
    samples.add_responses(inbox, shuffled[20:40], first_id=200)
    samples.add_responses(inbox, shuffled[40:], first_id=300)
    await_all(start_queries())


def stream(spark, inbox, *sources):
    return stream_snapshots(spark, inbox, *sources, files_per_batch=1)


def test_streaming_latest_values_match_batch(spark, inbox, lake):
    deliver_batches_with_crash(
        inbox,
        lambda: start_latest(stream(spark, inbox), lake.marts.path, latest.IMBALANCE),
    )
    expected_df = make_latest_resolver(scan_snapshots(spark, inbox))(latest.IMBALANCE)
    assert_same_rows(lake.marts.latest(latest.IMBALANCE), expected_df)


def test_streaming_marts_match_batch(spark, inbox, lake):
    streamed_marts = [marts.GREENEST_VS_CHEAPEST, marts.FORECAST_ERRORS]
    deliver_batches_with_crash(
        inbox,
        lambda: start_marts(stream(spark, inbox), lake.marts.path, streamed_marts),
    )
    for mart in streamed_marts:
        expected_df = mart.derive(make_latest_resolver(scan_snapshots(spark, inbox)))
        assert_same_rows(lake.marts.read(mart), expected_df)


def test_streaming_staging_matches_batch(spark, inbox, path):
    deliver_batches_with_crash(
        inbox,
        lambda: start_staging(
            {source: stream(spark, inbox, source) for source in feeds.SOURCES}, path
        ),
    )
    assert compact_staged(spark, path) > 0
    snapshots_df = scan_snapshots(spark, inbox)
    staged_by_model = read_staged(spark, path)
    for model in staging.MODELS:
        assert_same_rows(staged_by_model[model.name], model.stage(snapshots_df))
    rejected_df = staging.NATIONAL.rejects(snapshots_df)
    assert_same_rows(read_rejected(spark, path, staging.NATIONAL), rejected_df)


def test_staging_reads_each_snapshot_once_for_all_models(spark, inbox, path):
    samples.add_responses(inbox, awkward.RESPONSES)
    queries = start_staging(
        {source: stream(spark, inbox, source) for source in feeds.SOURCES}, path
    )
    await_all(queries)
    n_input_rows = sum(
        progress.numInputRows for query in queries for progress in query.recentProgress
    )
    assert n_input_rows == len(awkward.RESPONSES)


def test_staging_does_not_cache_payloads_or_leave_temporary_batch_files(
    spark, inbox, path, monkeypatch
):
    original_append = AppendOnlyTable.append
    plans = []

    def spy_append(table, df, name):
        plans.append(df._jdf.queryExecution().withCachedData().toString())
        original_append(table, df, name)

    monkeypatch.setattr(AppendOnlyTable, "append", spy_append)
    received_at = "2025-07-01T00:00Z"
    samples.add_responses(
        inbox, [(feeds.NATIONAL, received_at, data(samples.intensity(received_at)))]
    )
    await_all(
        start_staging(
            {source: stream(spark, inbox, source) for source in feeds.SOURCES}, path
        )
    )
    assert plans and not any("InMemoryRelation" in plan for plan in plans)
    assert read_staged(spark, path)[staging.NATIONAL.name].count() == 1
    assert list(Path(path).glob("batches/*")) == []


def test_streaming_feed_health_matches_batch(spark, inbox, path):
    deliver_batches_with_crash(
        inbox, lambda: landing.start_feed_health(stream(spark, inbox), path)
    )
    expected_df = feed_health(scan_snapshots(spark, inbox))
    assert_same_rows(landing.read_feed_health(spark, path), expected_df)


def test_streaming_snapshot_deduplication_matches_batch(spark, inbox, path):
    deliver_batches_with_crash(
        inbox, lambda: landing.start_distinct_snapshots(stream(spark, inbox), path)
    )
    snapshots_df = scan_snapshots(spark, inbox)
    distinct_df = landing.read_distinct_snapshots(spark, path)
    dedup_columns = ["source_name", "endpoint", "payload"]
    assert_same_rows(
        distinct_df.select(dedup_columns), snapshots_df.select(dedup_columns).distinct()
    )
    assert distinct_df.select(snapshots_df.columns).exceptAll(snapshots_df).isEmpty()


def test_snapshot_deduplication_does_not_read_previously_stored_payloads(
    spark, inbox, path
):
    def ingest_and_list_files(*responses):
        samples.add_responses(inbox, responses)
        await_all(
            landing.start_distinct_snapshots(stream_snapshots(spark, inbox), path)
        )
        return set(Path(path).glob("table/*/*.parquet"))

    initial_files = ingest_and_list_files(*awkward.RESPONSES)
    for file in initial_files:
        file.write_text("damaged for the test, so that reading it would fail")
    assert (
        initial_files and ingest_and_list_files(awkward.RESPONSES[0]) == initial_files
    )
    assert (
        ingest_and_list_files(
            awkward.RESPONSES[0], (feeds.NATIONAL, awkward.LATE, "new")
        )
        > initial_files
    )


def test_crash_before_saving_digests_does_not_duplicate_snapshots(
    spark, inbox, path, monkeypatch
):
    def resume_stream():
        await_all(
            landing.start_distinct_snapshots(stream_snapshots(spark, inbox), path)
        )

    def simulate_crash(*_):
        raise InterruptedError("stopped")

    samples.add_responses(inbox, awkward.RESPONSES[:25])
    resume_stream()
    samples.add_responses(inbox, awkward.RESPONSES[20:], first_id=100)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(SeenKeys, "add", simulate_crash)
        resume_stream()
    assert landing.distinct_snapshots_table(spark, path).compact() > 0
    samples.add_responses(inbox, awkward.RESPONSES, first_id=200)
    resume_stream()
    dedup_columns = ["source_name", "endpoint", "payload"]
    distinct_df = landing.read_distinct_snapshots(spark, path)
    assert_same_rows(
        distinct_df[dedup_columns],
        scan_snapshots(spark, inbox)[dedup_columns].distinct(),
    )


def test_streaming_landing_matches_batch(spark, inbox, lake):
    for envelope_batch in (awkward.ENVELOPES[1::2], awkward.ENVELOPES[::2]):
        delete_last_commits(Path(lake.path))
        samples.add_file(inbox, "fetch_envelopes", envelope_batch)
        await_all(
            landing.start_landing(
                stream_table(spark, inbox, "fetch_envelopes"), lake.log
            )
        )

    validated_df = validate_envelopes(read_table(spark, inbox, "fetch_envelopes"))
    accepted_df = accepted_snapshots(validated_df).drop("id")
    assert_same_rows(lake.log.read().select(accepted_df.columns), accepted_df)
    quarantined_df = get_quarantine_table(lake.log).read().drop("segment")
    assert_same_rows(quarantined_df, rejected_envelopes(validated_df))


def test_log_stream_reads_later_batch_and_streaming_appends(spark, inbox, lake):
    def resume_stream():
        await_all(start_latest(lake.log.stream(), lake.marts.path, latest.MARKET_INDEX))

    resume_stream()
    batch_payload, stream_payload = (
        data(samples.trade(start, 1)) for start in (awkward.T0, awkward.T1)
    )
    lake.log.append(
        samples.snapshots(spark, (feeds.MARKET_INDEX, awkward.LATE, batch_payload)),
        "test",
    )
    resume_stream()
    envelope = (awkward.LATE, "elexon", "market-index", samples.text_of(stream_payload))
    samples.add_file(inbox, "fetch_envelopes", [envelope])
    await_all(
        landing.start_landing(stream_table(spark, inbox, "fetch_envelopes"), lake.log)
    )
    resume_stream()
    assert rows(lake.marts.latest(latest.MARKET_INDEX), "price") == [(1,), (1,)]


def test_query_failure_stops_other_queries(spark, inbox, path):
    def fail_batch(_batch_df):
        raise ValueError("broken")

    samples.add_responses(inbox, awkward.RESPONSES)
    long_running_query = create_checkpointed_writer(
        stream(spark, inbox), f"{path}/a", "1 second"
    ).start(format="noop")
    failing_query = for_each_batch(
        create_checkpointed_writer(stream(spark, inbox), f"{path}/b", None), fail_batch
    )
    with pytest.raises(StreamingQueryException, match="broken"):
        await_all([long_running_query, failing_query])
    assert not long_running_query.isActive
