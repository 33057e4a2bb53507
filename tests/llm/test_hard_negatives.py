import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfhourly.llm import queries
from halfhourly.llm.hard_negatives import (
    AnchorBatch,
    VectorBucket,
    MiningSettings,
    _scan,
    mine_hard_negatives,
)
from halfhourly.llm.vectors import OVERFLOW_SENTINEL, Vectors
from halfhourly.operators.frames import literal_table
from tests.llm.corpus import sorted_rows, sample_rows

SMALL_BUCKET_SETTINGS = MiningSettings(bucket_rows=40, block_bytes=12_000)


def brute_force(anchors, rows, config=MiningSettings()):
    for anchor_id, anchor_label, anchor in anchors:
        scored = [
            (
                -sum(x * y for x, y in zip(anchor, vector, strict=False)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        ]
        ranking = [
            (vec_id, -score, same_label) for score, vec_id, same_label in sorted(scored)
        ]
        for positive_id, positive_score, _ in [row for row in ranking if row[2]][
            : config.n_positives
        ]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            band = [
                row for row in ranking if not row[2] and low <= 100 * row[1] <= high
            ]
            for rank, (vec_id, score, _) in enumerate(
                band[: config.n_negatives], start=1
            ):
                yield anchor_id, positive_id, rank, vec_id, positive_score, score


def table(spark, rows):
    vectors_df = literal_table(
        spark, rows, "vec_id long, label int, vector array<long>"
    )
    return vectors_df.selectExpr(
        "*", "0 AS length", "0 AS anchor_id", "0 AS lows"
    ).repartition(3)


def assert_matches_brute_force(spark, anchors, rows, config):
    expected = sorted_rows(brute_force(anchors, rows, config))
    actual_df = mine_hard_negatives(table(spark, anchors), table(spark, rows), config)
    assert sorted_rows(actual_df) == expected != []


def test_sample_embeddings_match_brute_force(spark, medium_tables):
    raw_rows = sample_rows(medium_tables, "embeddings", "vec_id", "label", "embedding")
    rows = [
        (n, label, [math.floor(256 * x) for x in vector])
        for n, label, vector in raw_rows
    ]
    actual_df = queries.build_training_triplets(
        queries.read(spark, medium_tables, "embeddings")
    )
    expected = brute_force([row for row in rows if row[0] % 50 == 0], rows)
    assert sorted_rows(actual_df) == sorted_rows(expected)


def test_vectors_with_skewed_norms_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(900, 4)) * rng.lognormal(4, 1.2, (900, 1))).astype(int)
    rows = [(n, n % 3, vector) for n, vector in enumerate(vectors.tolist())]
    assert_matches_brute_force(spark, rows[::15], rows, SMALL_BUCKET_SETTINGS)


def test_ties_zeros_and_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [
        *rng.integers(-3, 4, (400, 3)).tolist(),
        *[[3, 2, 0]] * 200,
        [0, 0, 0],
        [],
        [4],
    ]
    ids = rng.permutation(len(vectors)).tolist()
    labels = rng.integers(0, 40, len(vectors))
    rows = list(zip(ids, labels.tolist(), vectors, strict=True))
    rows += [rows[5], rows[450], (-1, 0, [1, 1, 1, 9, 9])]
    wide_band_config = MiningSettings(
        n_positives=12, n_negatives=2, high_percent=100, bucket_rows=40
    )
    assert_matches_brute_force(
        spark, [*rows[:600:20], *rows[600:603], rows[-1]], rows, wide_band_config
    )


def test_score_band_is_inclusive_and_large_scores_are_exact(spark):
    unit = 10**16
    scores = [100 * unit, 95 * unit + 1, 95 * unit, 50 * unit, 50 * unit - 1]
    rows = [(n, min(n, 1), [score]) for n, score in enumerate(scores)]
    rows += [(7, 1, [0, 2**62]), (8, 1, [0, -(2**62)])]
    actual_df = mine_hard_negatives(table(spark, [(9, 0, [1, 4])]), table(spark, rows))
    assert sorted_rows(actual_df.select("rank", "negative_id")) == [(1, 2), (2, 3)]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        mine_hard_negatives(table(spark, [(9, 1, [1, 4])]), table(spark, rows))


def test_skips_invalid_rows_and_deduplicates_anchors(spark):
    rows = [
        (0, 0, [1.0, 0.0]),
        (0, 0, [1.0, 0.0]),
        (1, 0, [1.0, 1.0]),
        (2, 1, [0.7, -0.001]),
    ]
    rows += [
        (None, 1, [0.9]),
        (3, None, [0.9]),
        (4, 1, None),
        (50, None, [1.0]),
        (100, 0, None),
    ]
    rows += [
        (5 + n, 1, [0.9, x])
        for n, x in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    embeddings_df = literal_table(
        spark, rows, "vec_id long, label int, embedding array<float>"
    )
    assert sorted_rows(queries.build_training_triplets(embeddings_df)) == [
        (0, 1, 1, 2, 65536, 179 * 256)
    ]


@pytest.mark.parametrize("n_anchors, n_rows", [(0, 0), (0, 2), (2, 0)])
def test_empty_input_returns_no_triplets(spark, n_anchors, n_rows):
    rows = [(1, 0, [2]), (2, 0, [3])]
    assert mine_hard_negatives(
        table(spark, rows[:n_anchors]), table(spark, rows[:n_rows])
    ).isEmpty()


def test_positives_are_found_without_scoring_most_rows_of_other_labels(monkeypatch):
    vectors = np.random.default_rng(4).integers(-50, 50, (1280, 32))
    ids = np.arange(1280)
    rows = pa.table(
        {"vec_id": ids, "label": (ids % 10).astype(str), "vector": vectors.tolist()}
    )
    bands = {
        "lows": [[-OVERFLOW_SENTINEL]] * len(ids),
        "highs": [[OVERFLOW_SENTINEL]] * len(ids),
    }
    anchors = pa.table(
        {"anchor_id": ids, "label": rows["label"], "vector": rows["vector"]} | bands
    )
    pair_counts, original_scores = [], Vectors.scores

    def spy_scores(left, right):
        pair_counts.append(len(left.lengths) * len(right.lengths))
        return original_scores(left, right)

    monkeypatch.setattr(Vectors, "scores", spy_scores)
    (hits,) = _scan(
        rows.to_batches(), anchors, same_label=True, k=1, settings=MiningSettings()
    )
    is_positive = (ids[:, None] % 10 == ids % 10) & (ids[:, None] != ids)
    expected_ids = np.where(
        is_positive, vectors @ vectors.T, -OVERFLOW_SENTINEL
    ).argmax(axis=1)
    assert hits["vec_id"].to_pylist() == expected_ids.tolist()
    # Each batch of anchors verified together spans at most two of the ten labels.
    assert sum(pair_counts) <= len(ids) ** 2 * 2 / 10


def candidates(anchors, members, thresholds):
    anchors, members = (
        Vectors.of(pa.array(list(vectors))) for vectors in (anchors, members)
    )
    candidate_mask = np.zeros((len(thresholds), len(members.lengths)), bool)
    for anchor_indices, is_candidate in VectorBucket(members).candidates(
        AnchorBatch(anchors, 3), np.array(thresholds)
    ):
        candidate_mask[anchor_indices] = is_candidate
    return candidate_mask, anchors.scores(members)


VECTORS = st.lists(
    st.lists(st.integers(-9, 9), min_size=3, max_size=3), min_size=1, max_size=9
)


@settings(max_examples=500, deadline=None)
@given(VECTORS, VECTORS, st.integers(0, 8))
def test_pruning_keeps_all_rows_at_or_above_threshold(anchors, members, member_index):
    thresholds = (np.array(anchors) @ members[member_index % len(members)]).tolist()
    candidate_mask, scores = candidates(anchors, members, thresholds)
    assert candidate_mask[scores >= np.array(thresholds)[:, None]].all()


def test_high_threshold_prunes_most_rows_and_entire_low_norm_bucket():
    directions = np.random.default_rng(3).normal(size=(1050, 8))
    vectors = (
        1000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(int)
    assert 0 < candidates(vectors[:50], vectors[50:], [900_000] * 50)[0].mean() < 0.1
    assert not candidates(vectors[:50], vectors[50:] // 2, [900_000] * 50)[0].any()
