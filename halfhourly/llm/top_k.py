"""Exact top-k search by inner product, with distributed histogram selection.

Each task scores its partition of candidates against a block of queries using matrix multiplication.
The full set of scores is never stored or sorted, and candidates are not shuffled between passes.
Instead, each pass aggregates the per-task counts into one histogram per query and narrows the
query's range to the bin containing its kth score. Once few enough scores remain in that range, or
all are equal, a final pass keeps the candidates at or above its lower bound.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.llm.frames import stored
from halfhourly.llm.vectors import (
    OVERFLOW_SENTINEL,
    Scan,
    Vectors,
    split_into_blocks,
    l2_norm,
    scanned,
    filter_valid_vectors,
    check_score_overflow,
)
from halfhourly.operators.frames import repartition_single_split, union_all

_BINS_SCHEMA = "query_id long, low long, high long, n long"
_HITS_SCHEMA = "query_id long, vec_id long, score long"
_MIN_SCORE_SENTINEL = -OVERFLOW_SENTINEL - 1
_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Settings:
    """Histogram size (``n_bins``) and the score count at which narrowing stops (``few_enough``).

    Queries are processed in blocks that use about ``block_bytes`` of task memory, including bins.
    """

    n_bins: int = 128
    few_enough: int = 16
    block_bytes: int = 32 << 20


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, settings: Settings = Settings()
) -> DataFrame:
    """Return each query's top k matches: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an integer-valued array. A query never matches its
    own ID. Ties go to the smaller ID, and a query with fewer than k candidates returns them all.

    Rows with a null ID or vector, or a null or non-finite component, are dropped. Scores are exact
    at any magnitude, and 64-bit overflow fails the job only if that score is in the top k. Shorter
    vectors are zero-padded. Duplicate candidates are kept. Queries are deduplicated by ID, keeping
    the maximum vector. If either input is empty, so is the result. Other columns are ignored.
    """
    if k < 1 or settings.n_bins < 2:
        raise ValueError("k must be at least 1, and a histogram needs two bins")
    candidates_with_norms = repartition_single_split(
        filter_valid_vectors(candidates), "vec_id"
    ).withColumn("length", l2_norm("vector"))
    candidates = stored(candidates_with_norms, "candidates")
    max_norm = candidates.agg(F.max("length")).first()[0] or 0.0
    # The Cauchy-Schwarz inequality bounds the absolute value of every score.
    score_bound = F.max(l2_norm("vector")) * max_norm * (1 + 1e-9)
    score_bound = F.when(
        score_bound < OVERFLOW_SENTINEL // 2, F.ceil(score_bound)
    ).otherwise(OVERFLOW_SENTINEL)
    range_columns = [
        (-score_bound).alias("low"),
        score_bound.alias("high"),
        F.lit(k).cast("long").alias("wanted"),
    ]
    grouped_queries = filter_valid_vectors(queries).groupBy(
        F.col("vec_id").alias("query_id")
    )
    pending_queries = stored(
        grouped_queries.agg(F.max("vector").alias("vector"), *range_columns), "queries"
    )

    def run_pass(
        pass_queries: DataFrame, scan: Scan, schema: str, combine: Callable
    ) -> DataFrame:
        row_bytes = 8 * (F.size("vector") + settings.n_bins)
        blocks = split_into_blocks(
            pass_queries, "query_id", row_bytes, settings.block_bytes
        )
        return union_all(
            scanned(candidates, block, scan, schema, partial(combine, block))
            for block in blocks
        )

    converged_queries = pending_queries.limit(0)
    histogram_scan = partial(_compute_histograms, n_bins=settings.n_bins)
    while not pending_queries.isEmpty():
        narrowed_queries = run_pass(
            pending_queries, histogram_scan, _BINS_SCHEMA, _narrow_score_ranges
        )
        has_converged = (F.col("n") <= settings.few_enough) | (
            F.col("low") == F.col("high")
        )
        converged_queries = converged_queries.unionByName(
            narrowed_queries.where(has_converged).drop("n")
        )
        pending_queries = narrowed_queries.where(~has_converged).drop("n")
    return run_pass(
        converged_queries,
        _filter_candidates,
        _HITS_SCHEMA,
        lambda _, hits: _select_top_hits(hits, k),
    )


def _narrow_score_ranges(queries: DataFrame, counts: DataFrame) -> DataFrame:
    """Narrow each query to its kth score's bin, and set ``wanted`` to the hits needed from it."""
    bins = counts.groupBy("query_id", "low", "high").agg(F.sum("n").alias("n"))
    descending_window = Window.partitionBy("query_id").orderBy(F.desc("low"))
    n_above = F.sum("n").over(descending_window) - F.col("n")
    top_bins = bins.withColumn("above", n_above).join(
        queries.select("query_id", "wanted"), "query_id"
    )
    top_bins = top_bins.withColumn("wanted", F.col("wanted") - F.col("above")).where(
        "wanted > 0"
    )
    lowest_bin = F.min(F.struct("low", "high", "wanted", "n")).alias("bin")
    selected_bins = (
        top_bins.groupBy("query_id").agg(lowest_bin).select("query_id", "bin.*")
    )
    return queries.select("query_id", "vector").join(selected_bins, "query_id")


def _select_top_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_hits = hits.withColumn("rank", rank).where(F.col("rank") <= k)
    return top_hits.select("query_id", "rank", "vec_id", check_score_overflow("score"))


def _scores(
    batches: Iterable[pa.RecordBatch], queries: pa.Table
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield tuples of query slice, ascending candidate IDs and score matrix.

    Self-matches get a sentinel score below every range.
    """
    query_vectors = Vectors.of(queries["vector"])
    query_ids = queries["query_id"].to_numpy()
    for batch in batches:
        batch = batch.sort_by("vec_id")
        candidate_vectors = Vectors.of(batch["vector"])
        candidate_ids = batch["vec_id"].to_numpy()
        step = max(_SCORES_PER_BATCH // max(len(candidate_ids), 1), 1)
        for query_slice in (
            slice(start, start + step) for start in range(0, len(query_ids), step)
        ):
            scores = query_vectors[query_slice].scores(candidate_vectors)
            scores[query_ids[query_slice, None] == candidate_ids] = _MIN_SCORE_SENTINEL
            yield query_slice, candidate_ids, scores


def _get_score_ranges(queries: pa.Table) -> list[np.ndarray]:
    return [queries[name].to_numpy()[:, None] for name in ("low", "high", "wanted")]


def _compute_histograms(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, n_bins: int
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's score histogram for each query.

    Bins below that of the local kth score are omitted, as they can't contain the global kth score.
    """
    low, high, n_needed = _get_score_ranges(queries)
    # Offsets from the lower bound are unsigned, as they may need all 64 bits.
    spans = (high - low).view(np.uint64)
    widths = spans // n_bins + 1
    counts = np.zeros((len(queries), n_bins), np.int64)
    for query_slice, _, scores in _scores(batches, queries):
        bin_indices = (
            (scores - low[query_slice]).view(np.uint64) // widths[query_slice]
        ).view(np.int64)
        bin_indices += n_bins * np.arange(len(scores))[:, None]
        bin_indices = bin_indices[
            (scores >= low[query_slice]) & (scores <= high[query_slice])
        ]
        counts[query_slice] += np.bincount(
            bin_indices, minlength=n_bins * len(scores)
        ).reshape(-1, n_bins)

    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (n_above < n_needed))
    offsets = bins.astype(np.uint64) * widths[rows, 0]
    bin_low = low[rows, 0] + offsets.view(np.int64)
    bin_high = bin_low + np.minimum(widths[rows, 0] - 1, spans[rows, 0] - offsets).view(
        np.int64
    )
    columns = [
        queries["query_id"].to_numpy()[rows],
        bin_low,
        bin_high,
        counts[rows, bins],
    ]
    yield pa.record_batch(columns, ["query_id", "low", "high", "n"])


def _filter_candidates(
    batches: Iterable[pa.RecordBatch], queries: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield the candidates that score at or above each query's lower bound.

    For ties at the bound, keep only each batch's ``wanted`` smallest IDs, as no others can qualify.
    """
    (low, _, n_needed), query_ids = (
        _get_score_ranges(queries),
        queries["query_id"].to_numpy(),
    )
    for query_slice, candidate_ids, scores in _scores(batches, queries):
        is_tied = scores == low[query_slice]
        wins_tie = is_tied & (
            is_tied.cumsum(axis=1, dtype=np.int32) <= n_needed[query_slice]
        )
        rows, candidate_indices = np.nonzero((scores > low[query_slice]) | wins_tie)
        columns = [
            query_ids[query_slice][rows],
            candidate_ids[candidate_indices],
            scores[rows, candidate_indices],
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])
