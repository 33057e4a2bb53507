"""Tests for the generic operators against brute-force results on skewed data with a hot key."""

import random
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from halfhourly.operators import series
from halfhourly.operators.as_of import as_of_match
from halfhourly.operators.frames import literal_table
from halfhourly.operators.gaps import missing_runs
from halfhourly.operators.lookup import salted_lookup
from halfhourly.operators.percentiles import exact_percentiles
from halfhourly.operators.revisions import latest, latest_as_of, revisions
from tests.comparison import assert_same_rows
from tests.samples import at, rows

SCHEMA = "key string, time int, value int"
SKEWED_KEYS = ["hot"] * 6 + ["a", "b", "z"]


def skewed_rows(keys=SKEWED_KEYS, n_rows=600, seed=0):
    rng = random.Random(seed)
    return [
        (rng.choice(keys), time, rng.choice([None, 1, 1, 2])) for time in range(n_rows)
    ]


def nulls_lowest(row):
    return [(value is not None, value) for value in row]


def test_scans_match_window_functions(spark, any_size):
    df = literal_table(spark, skewed_rows([*SKEWED_KEYS, None, None, None]), SCHEMA)
    value, time = F.col("value"), F.col("time")
    ordered = series.OrderedSeries.of(df, ["key"], ["time"])
    scanned = ordered.scan(
        best=series.max_before(value * time),
        following=series.min_after(time),
        before=series.sum_before(value),
        after=series.sum_after(value),
    )
    window = Window.partitionBy("key").orderBy("time")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected = df.withColumns(
        {
            "best": F.max(value * time).over(preceding_window),
            "following": F.lead(time).over(window),
            "before": F.zeroifnull(F.sum(value).over(preceding_window)),
            "after": F.zeroifnull(F.sum(value).over(following_window)),
        }
    )
    assert_same_rows(scanned.rows, expected)


def test_long_series_is_split_into_balanced_blocks(spark, many_blocks):
    df = literal_table(spark, skewed_rows(["hot"]), SCHEMA)
    blocks = series.OrderedSeries.of(df, ["key"], ["time"]).blocks
    assert (
        max(row["count"] for row in blocks.groupBy("_block").count().collect())
        < 600 / 4
    )


def test_as_of_match_returns_effective_version(spark, any_size):
    rng = random.Random(1)
    versions = [(rng.choice(SKEWED_KEYS), rng.randrange(2, 9), n) for n in range(200)]
    lookups = [
        (rng.choice([*SKEWED_KEYS, None]), rng.randrange(9), n) for n in range(300)
    ]

    def get_effective_version(key, time):
        eligible = [
            version[1:]
            for version in versions
            if version[0] == key and version[1] <= time
        ]
        return max(eligible)[1] if eligible else None

    matched_df = as_of_match(
        literal_table(spark, lookups, "key string, asked int, question int"),
        literal_table(spark, versions, "key string, since int, version int"),
        key="key",
        asked_at="asked",
        valid_from="since",
        version="version",
    )
    expected = [
        (lookup_id, get_effective_version(key, time))
        for key, time, lookup_id in lookups
    ]
    assert rows(matched_df, "question", "version") == expected


def test_salted_lookup_matches_left_join_and_distributes_hot_key(spark, many_blocks):
    df = literal_table(spark, skewed_rows([*SKEWED_KEYS, None]), SCHEMA)
    lookup_df = literal_table(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "key string, wide int"
    )
    joined_df = salted_lookup(df, lookup_df, "key", rows_per_share=10)
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    partitions = (
        joined_df.where("key = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        max(row["count"] for row in partitions)
        < sum(row["count"] for row in partitions) / 3
    )


SMALL_NULLABLE_INTS = st.none() | st.integers(0, 2)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("ab"), SMALL_NULLABLE_INTS, SMALL_NULLABLE_INTS),
        max_size=12,
    ),
    st.integers(0, 12),
)
def test_latest_merges_overlapping_batches(spark, records, split_index):
    def deduplicate(df):
        return latest(df, ["key"], ["time", "value"])

    first_batch = deduplicate(literal_table(spark, records[split_index:], SCHEMA))
    merged_df = deduplicate(
        first_batch.union(literal_table(spark, records[: split_index + 1], SCHEMA))
    )
    latest_by_key = {row[0]: row for row in sorted(records, key=nulls_lowest)}
    assert rows(merged_df) == list(latest_by_key.values())


def test_latest_as_of_ignores_rows_ingested_later(spark):
    noon = at("2025-01-01T12:00Z")
    hour = timedelta(hours=1)
    df = literal_table(
        spark,
        [
            ("a", 2, noon),
            ("a", 1, noon + hour),
            ("a", 3, noon + 3 * hour),
            ("b", 1, noon + hour),
        ],
        "key string, issue int, ingested_at timestamp",
    )
    as_of_times = [noon + 2 * hour, noon, noon - hour, noon]
    as_of_df = latest_as_of(df, ["key"], ["issue", "ingested_at"], as_of_times)
    assert rows(as_of_df, "as_of", "key", "issue") == [
        (noon, "a", 2),
        (noon + 2 * hour, "a", 2),
        (noon + 2 * hour, "b", 1),
    ]
    with pytest.raises(ValueError, match="time zone"):
        latest_as_of(df, ["key"], ["ingested_at"], [noon.replace(tzinfo=None)])


def test_revisions_drop_consecutive_duplicates_and_count_reverts(spark, any_size):
    versions = skewed_rows()
    expected = []
    for key, key_versions in groupby(sorted(versions), lambda row: row[0]):
        changes = [next(run) for _, run in groupby(key_versions, lambda row: row[2])]
        end_times = [change[1] for change in changes[1:]] + [None]
        for revision, ((_, time, value), end_time) in enumerate(
            zip(changes, end_times), start=1
        ):
            expected.append((key, revision, time, end_time, value))
    history = revisions(
        literal_table(spark, versions, SCHEMA), ["key"], "time", ["value"]
    )
    assert rows(history.drop("replaced")) == expected


def test_percentiles_are_exact(spark, any_size):
    rng = random.Random(2)
    samples = {
        "hot": [round(rng.expovariate(1), 2) for _ in range(1001)],
        "pair": [1.0, 3.0],
        "same": [2.0] * 5,
        "single": [7.0],
    }
    records = [
        (key, value) for key, values in samples.items() for value in [*values, None]
    ]
    fractions = {"least": 0.0, "median": 0.5, "tail": 0.9537, "most": 1.0}
    df = literal_table(spark, records, "key string, value double")
    actual = rows(exact_percentiles(df, ["key"], "value", fractions))
    assert [key for key, *_ in actual] == list(samples)
    for key, *percentiles in actual:
        assert percentiles == pytest.approx(
            np.quantile(samples[key], list(fractions.values()))
        )


def test_missing_runs_finds_gaps_between_observed_slots(spark):
    observed_slots = [("a", 1), ("a", 1), ("a", 2), ("a", 30), ("a", 49), ("b", 3)]
    df = literal_table(spark, observed_slots, "series string, slot bigint")
    assert rows(missing_runs(df, ["series"], "slot")) == [
        ("a", 3, 30, 27),
        ("a", 31, 49, 18),
    ]
