"""End-to-end tests for the CLI commands."""

import pytest

from halfhourly.cli import main
from halfhourly.plans.marts import HALF_HOUR_FACT
from tests.samples import rows


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> tuple[int, str]:
        exit_code = main(command.split(), spark)
        return exit_code, capsys.readouterr().out

    return run_command


def test_lists_and_runs_queries(spark, run, awkward_tables, tmp_path):
    assert "greenest_vs_cheapest" in run("list")[1]
    assert (
        run(f"query dim_region --data {awkward_tables} --output {tmp_path}/out")[0] == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_loads_validates_and_refreshes_lake(run, lake, awkward_tables):
    lake_args = f"--lake {lake.path}"
    replay_args = f"{lake_args} --replay {awkward_tables}"
    assert run(f"import {lake_args} --data {awkward_tables}")[0] == 0

    exit_code, output = run(f"ingest neso_backfill {replay_args} --years 2025 2024")
    assert exit_code == 1
    assert "landed 1 of 2" in output and "demand/2024: refused" in output
    assert run(f"rerun {replay_args}") == (1, "landed 1 responses; 1 runs still fail\n")
    assert run(f"ingest elexon_backfill {replay_args} --from yesterday") == (
        1,
        "elexon_backfill was not started: unreadable_bound\n",
    )

    exit_code, output = run(
        f"build {lake_args} --warn-only stg_neso.not_null.forecast_actual_indicator"
    )
    assert exit_code == 1
    assert "warn  stg_neso.not_null.forecast_actual_indicator" in output

    assert run(f"import {lake_args} --data {awkward_tables}")[0] == 0
    n_compacted = int(run(f"compact {lake_args}")[1].split()[1])
    assert run(f"refresh {lake_args}")[0] == 0
    assert len(run(f"superseded {lake_args}")[1].splitlines()) == n_compacted > 0
    new_year_df = lake.marts.read(HALF_HOUR_FACT).where(
        "start_time = '2025-01-01 00:00:00Z'"
    )
    assert rows(new_year_df, "embedded_wind_generation") == [(900,)]


def test_landing_envelopes_is_idempotent(run, lake, awkward_tables):
    counts = []
    for _ in range(2):
        assert run(f"land --lake {lake.path} --data {awkward_tables}")[0] == 0
        counts.append(lake.log.read().count())
    assert counts == [13, 13]


def test_summarises_run_log(run, lake, tmp_path):
    (tmp_path / "log").write_text("2026-07-07T18:00Z,neso,ok,1.25,\n")
    exit_code, summary = run(f"run-log --lake {lake.path} --logs {tmp_path}/log")
    assert exit_code == 0 and "1.25" in summary


def test_dumps_and_restores_raw_layer(run, awkward_tables, tmp_path):
    assert run(f"dump --data {awkward_tables} --dump {tmp_path}/text")[0] == 0
    restore_command = f"restore --dump {tmp_path}/text --data {tmp_path}/new"
    assert run(f"{restore_command} --verify-against {awkward_tables}")[0] == 0
