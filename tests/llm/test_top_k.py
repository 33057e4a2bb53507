import math
import random
import re

import duckdb
import pytest

from halfhourly.llm import queries, top_k
from halfhourly.llm.vectors import quantise
from halfhourly.operators.frames import literal_table
from halfhourly.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import sorted_rows, sample_rows

SMALL_BLOCK_SETTINGS = top_k.Settings(n_bins=16, few_enough=2, block_bytes=2000)


def vectors(spark, rows):
    schema = "vec_id long, vector array<long>, score string, row string"
    return literal_table(spark, [(*row, "a", "b") for row in rows], schema)


def brute_force(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def test_nearest_vectors_match_reference_sql_and_brute_force(spark, medium_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(medium_tables, "embeddings")).create_view(
            "embeddings"
        )
        expected = conn.sql(queries.NEAREST_VECTORS_SQL).to_arrow_table()
    actual_df = queries.nearest_vectors(spark, medium_tables)
    assert_same_rows(actual_df, expected)
    embeddings = sample_rows(medium_tables, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    query_rows = [row for row in rows if row[0] % 50 == 0]
    assert sorted_rows(actual_df) == sorted_rows(brute_force(query_rows, rows, 5))


def test_breaks_ties_across_tasks_by_smaller_id_without_shuffling_candidates(
    spark, monkeypatch, capsys
):
    def explain_and_scan(candidates, *args):
        candidates.explain()
        return original_scanned(candidates, *args)

    original_scanned = top_k.scanned
    monkeypatch.setattr(top_k, "scanned", explain_and_scan)
    rng = random.Random(0)
    rows = [(n, [rng.randint(-9, 9) for _ in range(4)]) for n in range(100)]
    rows += [(n, [9, 9, 9, 9]) for n in range(100, 160)] + [(160, [0, 0, 0, 0])]
    actual_df = top_k.top_k(
        vectors(spark, rows[::8]), vectors(spark, rows), 5, SMALL_BLOCK_SETTINGS
    )
    assert sorted_rows(actual_df) == sorted_rows(brute_force(rows[::8], rows, 5))
    plan_nodes = re.findall("FileScan|Exchange", capsys.readouterr().out)
    assert len(plan_nodes) > 3 and set(plan_nodes) == {"FileScan"}


def test_large_vectors_raise_only_when_a_required_score_overflows(spark):
    def collect_top_k(*candidates):
        rows = enumerate([[1.0, 1.0], *candidates])
        raw_df = literal_table(spark, rows, "vec_id long, v array<float>")
        vectors_df = raw_df.select("vec_id", quantise("v", 256).alias("vector"))
        return sorted_rows(top_k.top_k(vectors_df.where("vec_id = 0"), vectors_df, 3))

    actual = collect_top_k([1.0, 0.0], [1e7, 0.0], [1e30, -1e30], [-1e30, 0.0])
    assert actual == [(0, 1, 2, 65536 * 10**7), (0, 2, 1, 65536), (0, 3, 3, 0)]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        collect_top_k([1e30, 0.0])


def test_handles_edge_case_vectors_and_scores_beyond_double_precision(spark):
    large = 10**9
    valid_rows = [
        (1, [large, large - 1]),
        (2, [large - 1, large]),
        (3, [large - 1]),
        (4, []),
        (5, [-1, 2, 3]),
    ]
    valid_rows += [(8, [0, 0, 2**60])]
    invalid_rows = [(6, None), (7, [1, None]), (None, [1, 1])]
    vectors_df = vectors(spark, [*valid_rows, valid_rows[1], *invalid_rows])
    expected = brute_force(valid_rows, [*valid_rows, valid_rows[1]], 10)
    assert sorted_rows(top_k.top_k(vectors_df, vectors_df, 10)) == sorted_rows(expected)


@pytest.mark.parametrize(
    ("asked", "rows"), [([], []), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_without_candidates(spark, asked, rows):
    assert top_k.top_k(vectors(spark, asked), vectors(spark, rows), 3).count() == 0


def test_quantise_rounds_down_and_non_finite_vectors_are_excluded(spark):
    rows = enumerate(
        [[0.5, -0.001], [1.0, 1.0], [math.nan], [math.inf], [-math.inf], [None]]
    )
    df = literal_table(spark, rows, "vec_id long, v array<float>")
    df = df.select("vec_id", quantise("v", 256).alias("vector"))
    assert df.first().vector == [128, -1]
    assert sorted_rows(top_k.top_k(df, df, 9)) == [(0, 1, 1, 32512), (1, 1, 0, 32512)]
