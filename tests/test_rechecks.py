"""Tests for validating a stored time range and finding failing rows. Responses are synthetic."""

from pathlib import Path

import pytest

from halfhourly import feeds
from halfhourly.cli import main
from halfhourly.operators import checks
from halfhourly.plans import expectations, staging
from halfhourly.sources.snapshot_log import Receipts
from tests import samples
from tests.comparison import assert_same_rows
from tests.samples import at, data, intensity, rows

T0, T1 = "2025-07-01T00:00Z", "2025-07-01T00:30Z"
BEFORE, START, LATER, END = (f"2025-07-0{day}T12:00Z" for day in (1, 2, 3, 4))
MODEL = staging.NATIONAL.name

IN_RANGE_RESPONSES = [
    (feeds.NATIONAL, START, data(intensity(T0), intensity(T1, forecast=1000))),
    (feeds.NATIONAL, START, data(intensity(T0))),
    (feeds.NATIONAL, LATER, data(intensity(T0))),
]
OUT_OF_RANGE_RESPONSES = [
    (feeds.NATIONAL, time, data(intensity(T0, forecast=-1))) for time in (BEFORE, END)
]


@pytest.fixture
def warehouse(spark, lake):
    snapshots = samples.snapshots(spark, *IN_RANGE_RESPONSES, *OUT_OF_RANGE_RESPONSES)
    lake.warehouse.stage(expectations.flag_possible_duplicates(snapshots))
    return lake.warehouse


def test_time_range_is_checked_in_isolation_and_prunes_other_dates(spark, warehouse):
    earlier_files = [
        file
        for file in Path(warehouse.path).rglob("*.parquet")
        if BEFORE[:10] in str(file)
    ]
    assert earlier_files
    for file in earlier_files:
        file.write_text("damaged for the test, so that reading it would fail")
    report = warehouse.check(Receipts(feeds.NATIONAL, at(START), at(END))).rows

    in_range_tables = {
        MODEL: staging.NATIONAL.stage(samples.snapshots(spark, *IN_RANGE_RESPONSES))
    }
    model_checks = [
        check for check in expectations.all_checks() if check.model == MODEL
    ]
    assert_same_rows(
        report, checks.evaluate(in_range_tables, model_checks).select(report.columns)
    )
    failed_checks = rows(report.where("failures > 0"), "check_name", "failures")
    assert failed_checks == [("accepted_range", 1), ("unique_combination", 1)]


def test_check_command_writes_failing_rows_and_detects_empty_feed(
    spark, lake, warehouse, tmp_path, capsys
):
    def run_check(options: str) -> int:
        return main(
            f"check --lake {lake.path} --feed national {options}".split(), spark
        )

    assert run_check(f"--from {LATER} --to {END}") == 0
    assert run_check("--from 2025-08-01T00:00Z") == 1
    assert capsys.readouterr().out == f"error {MODEL}.at_least_one.ingested_at: 1\n"

    assert run_check(f"--from {START} --to {END} --offenders {tmp_path}/faults") == 1
    failing_df = spark.read.parquet(f"{tmp_path}/faults/{MODEL}")
    assert rows(failing_df, "check_name", "id", "start_time") == [
        ("accepted_range", 1, at(T1)),
        ("unique_combination", 1, at(T0)),
        ("unique_combination", 2, at(T0)),
    ]


def test_rows_reported_once_per_failed_check_and_nulls_duplicate_only_in_composite_keys(
    spark,
):
    records = [(1, None, "a"), (2, None, "a"), (3, 5, "z"), (4, 5, "a"), (5, 1, None)]
    df = spark.createDataFrame(records, "id int, n int, label string")
    model_checks = [
        checks.AtLeastOne("t", "n"),
        checks.NotNull("t", "n", severity=checks.WARN),
        checks.AcceptedRange("t", "n", 0, 4),
        checks.AcceptedValues("t", "label", ("a",)),
        checks.Unique("t", "n"),
        checks.UniqueCombination("t", "grain", ("n", "label")),
    ]
    assert rows(
        checks.get_failing_rows(df, model_checks), "check_name", "severity", "id"
    ) == [
        ("accepted_range", "error", 3),
        ("accepted_range", "error", 4),
        ("accepted_values", "error", 3),
        ("not_null", "warn", 1),
        ("not_null", "warn", 2),
        ("unique", "error", 3),
        ("unique", "error", 4),
        ("unique_combination", "error", 1),
        ("unique_combination", "error", 2),
    ]
    assert checks.get_failing_rows(df, model_checks[:1]).isEmpty()
    assert checks.get_failing_rows(df.limit(0), model_checks).isEmpty()
