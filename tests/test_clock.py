"""Tests for UTC and London settlement periods, the calendar and time ranges."""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from halfhourly.functions import clock
from halfhourly.operators.frames import literal_table
from halfhourly.operators.ranges import chunk_ranges, expand_dates
from halfhourly.plans import crosswalk
from halfhourly.plans.calendar import CALENDAR, Calendar
from tests.samples import HALF_HOUR, at, rows

LONDON = ZoneInfo(clock.LONDON)


def test_crosswalk_maps_every_half_hour_to_utc_and_local_periods(spark, any_zone):
    def build_expected_row(start):
        local_date = start.astimezone(LONDON).date()
        midnight = datetime.combine(local_date, time(), LONDON).astimezone(UTC)
        utc_key = (start.date(), start.hour * 2 + start.minute // 30 + 1)
        return (
            start,
            start + HALF_HOUR,
            *utc_key,
            local_date,
            (start - midnight) // HALF_HOUR + 1,
        )

    expected = [
        build_expected_row(at("2024-01-01T00:00Z") + i * HALF_HOUR)
        for i in range(70_128)
    ]
    crosswalk_df = crosswalk.from_instants(CALENDAR.spine(spark))
    assert rows(crosswalk_df) == expected
    assert (
        rows(
            crosswalk.from_local_periods(
                crosswalk_df.select("local_date", "local_period")
            )
        )
        == expected
    )


def test_converts_local_periods_to_utc_across_dst_transitions(spark):
    spring = date(2025, 3, 30)
    summer = date(2025, 7, 1)
    autumn = date(2025, 10, 26)
    expected = [
        (spring, 3, at("2025-03-30T01:00Z")),
        (spring, 46, at("2025-03-30T22:30Z")),
        (spring, 47, at("2025-03-30T23:00Z")),
        (summer, 0, at("2025-06-30T22:30Z")),
        (summer, 1, at("2025-06-30T23:00Z")),
        (autumn, 5, at("2025-10-26T01:00Z")),
        (autumn, 50, at("2025-10-26T23:30Z")),
    ]
    periods_df = literal_table(
        spark, [row[:2] for row in expected], "local_date date, local_period int"
    )
    converted_df = crosswalk.from_local_periods(periods_df)
    assert rows(converted_df, "local_date", "local_period", "start_time") == expected


def test_seconds_between_floors_and_format_minute_truncates(spark, any_zone):
    earlier = F.lit(at("2025-01-01T09:05Z"))
    later = F.lit(at("2025-01-01T09:05:59.5Z"))
    result_df = spark.range(1).select(
        clock.seconds_between(earlier, later),
        clock.seconds_between(later, earlier),
        clock.format_minute(later),
    )
    assert tuple(result_df.first()) == (59, -60, "2025-01-01T09:05Z")


def test_calendar_contains_only_aligned_half_hours_in_range(spark):
    calendar = Calendar(date(2025, 1, 1), date(2025, 1, 1))
    valid = [at("2025-01-01T00:00Z"), at("2025-01-01T23:30Z")]
    invalid = [
        valid[0] - HALF_HOUR,
        valid[1] + HALF_HOUR,
        valid[0] + timedelta(microseconds=1),
    ]
    starts_df = literal_table(spark, zip(valid + invalid), "start_time timestamp")
    assert rows(starts_df.where(calendar.has())) == list(zip(valid))
    assert calendar.spine(spark).count() == 48


def collect_chunks(spark, start, end, chunk_days):
    ranges_df = literal_table(spark, [(start, end)], "low timestamp, high timestamp")
    return rows(
        chunk_ranges(ranges_df, "low", "high", F.lit(chunk_days)),
        "chunk_start",
        "chunk_end",
    )


@pytest.mark.parametrize(
    "length, count",
    [
        (timedelta(0), 0),
        (timedelta(3), 1),
        (timedelta(14), 2),
        (timedelta(14, 0, 1), 3),
    ],
)
def test_chunks_cover_range_contiguously_across_dst_transition(
    spark, any_zone, length, count
):
    start = at("2025-10-22T12:30Z")
    week = timedelta(7)
    bounds = [start + week * i for i in range(count)] + [start + length]
    assert collect_chunks(spark, start, start + length, 7) == list(
        zip(bounds, bounds[1:])
    )


def test_expand_dates_includes_both_bounds(spark):
    ranges_df = literal_table(
        spark, [(date(2024, 2, 28), date(2024, 3, 1))], "low date, high date"
    )
    assert rows(expand_dates(ranges_df, "low", "high"), "day_no", "day") == [
        (1, date(2024, 2, 28)),
        (2, date(2024, 2, 29)),
        (3, date(2024, 3, 1)),
    ]
    with pytest.raises(SparkRuntimeException, match="reversed range"):
        expand_dates(ranges_df, "high", "low").collect()


def test_chunk_ranges_rejects_reversed_range(spark):
    with pytest.raises(SparkRuntimeException, match="reversed range"):
        collect_chunks(spark, at("2024-01-02T00:00Z"), at("2024-01-01T00:00Z"), 14)
