"""Tests that each query matches its SQL definition on generated and edge-case tables."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from halfhourly.cli import get_named_queries
from halfhourly.queries import audits, ingestion, marts
from halfhourly.queries.definitions import (
    get_definition,
    is_defined,
    inline_dependencies,
)
from tests.comparison import assert_same_rows, connect

DEFINED_QUERIES = {
    name: query for name, query in get_named_queries().items() if is_defined(name)
}


@pytest.fixture(scope="module", params=["awkward_tables", "small_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries run concurrently as each barely uses one core."""
    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    query_names = dict.fromkeys(
        params["query_name"] for params in test_params if "query_name" in params
    )

    def run_query(name: str):
        return DEFINED_QUERIES[name](spark, data_dir).drop("content_hash").toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def database(data_dir):
    with connect(data_dir) as connection:
        yield connection


def add_snapshots(database, snapshots_sql: str) -> None:
    database.sql(f"CREATE TABLE added AS {inline_dependencies(snapshots_sql)}")
    for source in ("carbon_intensity", "elexon", "neso"):
        columns = "ingested_at, payload" + ("" if source == "neso" else ", endpoint")
        database.sql(
            f"INSERT INTO {source}_raw BY NAME "
            f"SELECT {columns} FROM added WHERE source_name = '{source}'"
        )


@pytest.mark.parametrize("query_name", DEFINED_QUERIES)
def test_query_matches_sql_definition(results, database, query_name):
    expected = database.sql(get_definition(query_name)).to_arrow_table()
    assert_same_rows(results[query_name].result(), expected)


def test_refreshed_fact_matches_full_rebuild_with_envelopes(spark, data_dir, database):
    add_snapshots(database, "SELECT * FROM accepted_envelopes")
    expected = database.sql(get_definition("half_hour_fact")).to_arrow_table()
    assert_same_rows(marts.half_hour_fact_refresh(spark, data_dir), expected)


def test_end_to_end_fact_matches_full_rebuild_with_landed_responses(
    spark, data_dir, database
):
    add_snapshots(
        database,
        "SELECT *, started_at AS ingested_at FROM request_outcomes WHERE outcome = 'landed'",
    )
    expected = database.sql(get_definition("half_hour_fact")).to_arrow_table()
    assert_same_rows(ingestion.elt_end_to_end(spark, data_dir), expected)


def test_approx_error_quantiles_are_within_rank_tolerance(spark, data_dir, database):
    errors_expr = "list_sort(list(abs(forecast - actual)::DOUBLE))"
    errors_sql = (
        f"SELECT lead_hours, {errors_expr} FROM scored_publications GROUP BY lead_hours"
    )
    errors_by_lead = dict(database.sql(inline_dependencies(errors_sql)).fetchall())
    estimates = marts.approx_forecast_error_quantiles(spark, data_dir).collect()
    assert {row.lead_hours: row.n for row in estimates} == {
        k: len(v) for k, v in errors_by_lead.items()
    }
    for row in estimates:
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.001) * row.n), 1)
            max_rank = math.ceil((quantile + 0.001) * row.n)
            assert estimate in errors_by_lead[row.lead_hours][min_rank - 1 : max_rank]


def test_approx_redundancy_is_within_tolerance_of_exact_counts(
    spark, data_dir, database
):
    occurrences_sql = (
        "SELECT * EXCLUDE (ingested_at), count(*) AS n FROM staged_rows GROUP BY ALL"
    )
    counts_sql = (
        f"SELECT model, (sum(n), count(*)) FROM ({occurrences_sql}) GROUP BY model"
    )
    exact_counts = dict(database.sql(inline_dependencies(counts_sql)).fetchall())
    estimates = audits.approx_refetch_redundancy(spark, data_dir).collect()
    assert {row.model for row in estimates} == set(exact_counts)
    for row in estimates:
        n_rows, distinct_rows = exact_counts[row.model]
        assert row.n_rows == n_rows
        assert row.distinct_rows == pytest.approx(distinct_rows, rel=0.02)
        assert row.redundancy == pytest.approx(1 - row.distinct_rows / n_rows)
