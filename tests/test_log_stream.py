"""Tests for streaming selected partitions of the snapshot log, using synthetic responses."""

import os
from datetime import date, timedelta
from fnmatch import fnmatchcase
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfhourly import feeds
from halfhourly.cli import main
from halfhourly.jobs.lake import Lake
from halfhourly.plans import latest
from halfhourly.sources.snapshot_log import BY_DATE, BY_MONTH, build_date_glob_from
from halfhourly.streaming.control import (
    await_all,
    for_each_batch,
    create_checkpointed_writer,
)
from tests import samples
from tests.samples import data, rows

DAYS = ["2025-06-30", "2025-07-08", "2025-07-09", "2025-07-10", "2026-01-01"]
SINCE = date(2025, 7, 9)
SPECIAL_CHARS_FEED = feeds.Feed("elexon", "a*{b}")


def append(log, days, feed=feeds.NATIONAL):
    timestamps = [f"{day}T12:00Z" for day in days]
    responses = [
        (feed, timestamp, data(samples.intensity(timestamp)))
        for timestamp in timestamps
    ]
    log.append(samples.snapshots(log.spark, *responses), "test")


def resume_stream(log, **filters) -> list[tuple[str, str]]:
    """Resume the stream from its checkpoint and return each new snapshot's endpoint and date."""
    new_rows = []

    def collect_batch(batch_df):
        new_rows.extend(rows(batch_df, "endpoint", "ingested_at"))

    writer = create_checkpointed_writer(
        log.stream(**filters), f"{log.path}/checkpoint", None
    )
    await_all([for_each_batch(writer, collect_batch)])
    return [(endpoint, str(ingested_at.date())) for endpoint, ingested_at in new_rows]


@given(st.dates(date(1990, 1, 1), date(2110, 1, 1)), st.integers(-40_000, 40_000))
def test_date_glob_matches_only_dates_on_or_after_start(start_date, offset_days):
    candidate = str(start_date + timedelta(offset_days))
    patterns = build_date_glob_from(start_date).strip("{}").split(",")
    assert sum(fnmatchcase(candidate, pattern) for pattern in patterns) == (
        offset_days >= 0
    )


@pytest.mark.parametrize("filed, n_earlier", [(BY_DATE, 2), (BY_MONTH, 1)])
def test_skipped_partitions_are_read_once_after_filter_is_removed(
    spark, tmp_path, filed, n_earlier
):
    log = Lake(spark, str(tmp_path), filed).log
    national_rows = [("national", day) for day in DAYS]
    assert resume_stream(log, since=SINCE) == []
    append(log, DAYS[:1])
    for file in Path(log.path).rglob("*.parquet"):
        os.utime(file, (1e9, 1e9))
    append(log, DAYS[1:])
    append(log, DAYS[-1:], SPECIAL_CHARS_FEED)

    assert resume_stream(log, feed=SPECIAL_CHARS_FEED) == [
        (SPECIAL_CHARS_FEED.endpoint, DAYS[-1])
    ]
    assert resume_stream(log, since=SINCE) == national_rows[n_earlier:]
    assert resume_stream(log) == national_rows[:n_earlier]
    assert resume_stream(log, since=SINCE) == []


def test_refresh_since_date_prunes_earlier_partitions(spark, lake):
    append(lake.log, DAYS)
    for file in Path(lake.log.path).rglob(f"{BY_DATE}={DAYS[1]}/*/*.parquet"):
        file.write_text("damaged for the test, so that reading it would fail")
    assert main(f"refresh --lake {lake.path} --since {SINCE}".split(), spark) == 0
    start_times = rows(lake.marts.latest(latest.NATIONAL), "start_time")
    assert [str(start.date()) for (start,) in start_times] == DAYS[2:]
