"""Tests for the snapshot log, dumps and the run log. The malformed inputs are synthetic."""

import gzip
import json
from pathlib import Path

import pytest

from halfhourly import feeds
from halfhourly.jobs.landing import land_envelopes, get_quarantine_table
from halfhourly.operators.frames import literal_table
from halfhourly.plans.audits.timeliness import summarise_runs
from halfhourly.sources import dump, run_log
from halfhourly.sources.raw import SNAPSHOT_COLUMNS, read_feed_history, scan_snapshots
from halfhourly.sources.snapshot_log import BY_MONTH, SnapshotLog
from halfhourly.sources.tables import SCHEMAS
from halfhourly.storage.table import Table
from tests import awkward, samples
from tests.comparison import assert_same_rows
from tests.samples import at, rows

LATE_EVENING = "2025-07-02T00:30+01:00"


def read_stored_files(log) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(log.path).rglob("*.parquet")}


def test_repeated_append_duplicates_rows_and_preserves_existing_files(
    spark, lake, any_zone
):
    snapshot_df = samples.snapshots(
        spark, (feeds.IMBALANCE, LATE_EVENING, " not json\n")
    )
    assert lake.log.read().isEmpty()
    lake.log.append(snapshot_df, "test")
    initial_files = read_stored_files(lake.log)
    lake.log.append(snapshot_df, "test")

    assert [path.parts[-5:-2] for path in initial_files] == [
        ("source_name=elexon", "endpoint=imbalance", "ingest_date=2025-07-01")
    ]
    assert initial_files.items() < read_stored_files(lake.log).items()
    assert rows(lake.log.read(), *SNAPSHOT_COLUMNS) == 2 * rows(snapshot_df)


def test_log_can_be_partitioned_by_month(spark, tmp_path):
    log = SnapshotLog(spark, str(tmp_path), BY_MONTH)
    timestamps = ("2025-07-01T00:00Z", "2025-08-01T00:30+01:00")
    log.append(
        samples.snapshots(spark, *((feeds.IMBALANCE, t, "{}") for t in timestamps)),
        "test",
    )
    assert [path.parts[-3] for path in read_stored_files(log)] == [
        "ingest_month=2025-07-01"
    ]
    assert log.read().count() == 2


def test_invalid_envelopes_are_quarantined_with_reason(spark, lake):
    valid = (LATE_EVENING, "neso", None, "{}")
    invalid = [
        ("2025-07-02T00:30", "neso", None, "{}", "unreadable_time"),
        (LATE_EVENING, "ELEXON", "imbalance", "{}", "unknown_source"),
        (LATE_EVENING, "elexon", None, "{}", "missing_endpoint"),
        (LATE_EVENING, "neso", None, None, "not_json"),
    ]
    envelopes = [valid, valid, *(envelope[:-1] for envelope in invalid)]
    land_envelopes(
        literal_table(spark, envelopes, SCHEMAS["fetch_envelopes"]), lake.log
    )

    assert rows(get_quarantine_table(lake.log).read().drop("segment")) == invalid
    log_df = lake.log.read()
    assert rows(log_df, "endpoint", "ingested_at") == 2 * [("demand", at(LATE_EVENING))]
    assert log_df.select("id").dropna().distinct().count() == 2


def test_read_feed_history_filters_by_feed_and_rejects_unknown_source(
    spark, awkward_tables
):
    history = read_feed_history(spark, awkward_tables, feeds.NESO, "demand")
    assert history.count() == sum(
        feed == feeds.PORTAL_DEMAND for feed, *_ in awkward.RESPONSES
    )
    with pytest.raises(ValueError, match="unknown source"):
        read_feed_history(spark, awkward_tables, "weather", "demand")


def test_dump_writes_compressed_json_lines(spark, tmp_path):
    timestamp = "2025-07-01T00:00Z"
    payload = samples.text_of(
        samples.data(*(samples.trade(timestamp, n) for n in range(200)))
    )
    samples.add_responses(
        tmp_path / "raw", [(feeds.MARKET_INDEX, timestamp, payload)] * 20
    )
    dump.dump_raw(spark, str(tmp_path / "raw"), str(tmp_path / "dump"))
    files = [file.read_bytes() for file in tmp_path.glob("dump/*/part-*")]
    assert sum(map(len, files)) < 20 * len(payload) / 5
    lines = [line for file in files for line in gzip.decompress(file).splitlines()]
    assert [json.loads(line)["payload"] for line in lines] == [[payload]] * 20


def test_dump_round_trips_and_verification_detects_mismatch(spark, tmp_path):
    source_dir, dump_dir, restored_dir, modified_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    payloads = ["", " padded\t", 'a "quote" and \\ \r\n\x00\u2028', "Tŵr 🌬", "null"]
    payloads += ["é🌬" * 7_000_001, "price 12"]
    ingested_at = "2024-10-27T01:00:00.000001Z"
    samples.add_responses(
        source_dir, [(feeds.IMBALANCE, ingested_at, text) for text in payloads]
    )

    dump.dump_raw(spark, source_dir, dump_dir, compression="gzip")
    dump.restore_raw(spark, dump_dir, restored_dir)
    assert_same_rows(
        scan_snapshots(spark, restored_dir), scan_snapshots(spark, source_dir)
    )
    assert dump.verify_restore(spark, source_dir, restored_dir).count() == len(payloads)

    modified = [*payloads[:-1], "price 13"]
    samples.add_responses(
        modified_dir, [(feeds.IMBALANCE, ingested_at, text) for text in modified]
    )
    with pytest.raises(dump.RestoreMismatchError):
        dump.verify_restore(spark, source_dir, modified_dir)


def test_run_log_is_loaded_from_text_and_summarised(spark, tmp_path):
    # These log lines are synthetic, including the malformed and truncated ones.
    (tmp_path / "log").write_text(
        "2026-07-07T18:00Z,neso,ok,1.0,\n"
        "2026-07-07T18:10Z,neso,ok,3,\n"
        '2026-07-07T20:00Z,neso,error,30.4,Timeout("host, port")\n'
        "2026-07-07T20:00Z,neso,OK,1,\n"
        "2026-07-07T20\n"
    )
    lines = run_log.read_lines(spark, str(tmp_path / "log"))
    runs = run_log.load_run_log(lines, str(tmp_path))

    assert rows(runs, "duration_seconds", "error_text") == [
        (1.0, None),
        (3.0, None),
        (30.4, 'Timeout("host, port")'),
    ]
    assert rows(Table(spark, str(tmp_path / "run_log_quarantine")).read()) == [
        ("2026-07-07T20", "missing_fields"),
        ("2026-07-07T20:00Z,neso,OK,1,", "unknown_status"),
    ]
    assert rows(summarise_runs(runs)) == [
        ("neso", 3, 1, 2.0, 2.0, pytest.approx(2.9), 3.0, 3)
    ]
