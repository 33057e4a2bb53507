import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from halfhourly.llm import bin_plan, packing, queries
from halfhourly.llm.bin_plan import group_lengths_linearly, plan_bins
from halfhourly.llm.tokens import read_vocabulary
from tests.llm.corpus import make_documents, sorted_rows, generate_text, sample_rows

TOKENIZER = Tokenizer.from_str(read_vocabulary())


def count_valid_bins(placements, capacity):
    """Assert that each bin is filled contiguously within capacity and return the bin count."""
    bin_loads = defaultdict(int)
    for bin_id, offset, length in sorted(placements):
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += length
    assert max(bin_loads.values(), default=0) <= capacity
    assert sorted(bin_loads) == list(range(len(bin_loads)))
    return len(bin_loads)


def planned_placements(histogram, capacity, **options):
    return [
        (
            entry.first_bin + n // entry.per_bin,
            entry.first_offset + n % entry.per_bin * entry.length,
            entry.length,
        )
        for entry in plan_bins(histogram, capacity, **options)
        for n in range(entry.end_rank - entry.first_rank)
    ]


def expected_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece, end in enumerate(ends):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, zlib.crc32(
                ids[start:end].tobytes()
            )


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40)), st.integers(1, 12))
def test_plan_places_every_item_once(histogram, n_groups):
    placements = planned_placements(histogram, 60, n_groups=n_groups)
    assert Counter(length for *_, length in placements) == histogram
    count_valid_bins(placements, 60)


def test_groups_have_equal_cardinality_and_round_up():
    groups = {
        size: list(lengths)
        for size, lengths in group_lengths_linearly({9: 1, 7: 4, 5: 1}, 3).items()
    }
    assert groups == {9: [(9, 1), (7, 1)], 7: [(7, 2), (7, 1), (5, 1)]}


def test_configurations_are_optimal_on_best_fit_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert count_valid_bins(planned_placements(histogram, 100, n_groups=5), 100) == 9000


def test_mixed_lengths_pack_within_half_a_percent_of_lower_bound():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.3, 0.9)) % 1024 + 1 for _ in range(100_000)]
    assert (
        count_valid_bins(planned_placements(Counter(lengths), 1024), 1024)
        <= 1.005 * sum(lengths) / 1024
    )


def test_refit_last_slot_reclaims_rounding_waste_without_tiny_items():
    rng = random.Random(0)
    lengths = [rng.randint(40, 700) for _ in range(30_000)]
    placements = planned_placements(
        Counter(lengths), 1024, n_groups=64, refit_last_slot=True
    )
    n_bins = count_valid_bins(placements, 1024)
    assert n_bins <= 1.005 * sum(lengths) / 1024


def test_best_fit_receives_only_small_items_and_rounding_residuals(monkeypatch):
    seen = Counter()
    original_best_fit = bin_plan._best_fit

    def spy_best_fit(runs, histogram, capacity):
        seen.update(histogram)
        return original_best_fit(runs, histogram, capacity)

    monkeypatch.setattr(bin_plan, "_best_fit", spy_best_fit)
    plan_bins(dict.fromkeys(range(1, 96), 10_000), 96, n_groups=16)
    assert all(seen[length] == 10_000 for length in range(1, 13))
    # Rounding can drop one bin per configuration (16 in all), each with at most seven large items.
    assert sum(seen[length] for length in range(13, 96)) <= 16 * 7


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_small_inputs_pack_within_one_bin_of_brute_force_optimum(lengths):
    @cache
    def find_min_bins(n_placed: int, free_spaces: tuple) -> int:
        if n_placed == len(lengths):
            return len(free_spaces)
        length = lengths[n_placed]
        other_bins = [
            free_spaces[:i] + free_spaces[i + 1 :] for i in range(len(free_spaces) + 1)
        ]
        choices = zip((*free_spaces, 30), other_bins, strict=True)
        next_states = {
            tuple(sorted((*rest, free - length)))
            for free, rest in choices
            if free >= length
        }
        return min(find_min_bins(n_placed + 1, state) for state in next_states)

    assert (
        0
        <= count_valid_bins(planned_placements(Counter(lengths), 30), 30)
        - find_min_bins(0, ())
        <= 1
    )


def test_plan_size_does_not_scale_with_item_count():
    assert (
        len(plan_bins({length: 10**11 + length for length in range(1, 129)}, 128))
        < 2000
    )


def test_sample_corpus_is_fully_chunked_and_packed(spark, medium_tables):
    rows = sample_rows(medium_tables, "documents", "doc_id", "text")
    packed_rows = queries.packed_pieces(spark, medium_tables).collect()
    assert sorted_rows(row[:5] for row in packed_rows) == sorted_rows(
        expected_chunks(rows, 1024)
    )
    n_bins = count_valid_bins(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 1024
    )
    assert n_bins <= 1.02 * sum(row.length for row in packed_rows) / 1024


def test_edge_case_rows_round_trip_through_packed_sequences(spark, any_size):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (4, " a" * 15),
        (5, " a" * 16),
        (6, generate_text(1, 5000)),
    ]
    rows += [(7, "same again")] * 30
    pieces_df = packing.tokenise_into_pieces(
        make_documents(spark, rows, ("length",)), 16, 2
    )
    packed_df = packing.pack(
        pieces_df.withColumns({"_rank": F.lit("x"), "offset": F.lit("y")}), 16
    )
    assert "_rank" in packed_df.columns
    unpacked = [
        (
            entry.doc_id,
            entry.piece,
            zlib.crc32(row.ids[4 * entry.offset : 4 * (entry.offset + entry.length)]),
        )
        for row in packing.assemble_sequences(packed_df).collect()
        for entry in row.pieces
    ]
    expected = [
        (doc_id, piece, crc) for doc_id, piece, _, _, crc in expected_chunks(rows, 16)
    ]
    assert sorted_rows(unpacked) == sorted_rows(expected)


def test_empty_input_returns_no_sequences(spark):
    assert queries.pack_documents(make_documents(spark, []), with_ids=True).count() == 0


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_bins({9: 1}, 8)
