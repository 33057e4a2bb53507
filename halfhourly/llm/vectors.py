"""Shared utilities for inner product search: exact scoring and size-bounded query blocks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhourly.llm.arrays import concat_ranges
from halfhourly.llm.frames import stored

# Scores that overflow 64 bits are clamped to this magnitude.
OVERFLOW_SENTINEL = (1 << 63) - 1
_DOUBLE_EXACT_LIMIT = 2.0**52

Scan = Callable[[Iterable[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]]


def quantise(vector: str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component as a double, which stores it exactly at any size."""

    def scale_and_floor(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < _DOUBLE_EXACT_LIMIT, F.floor(scaled)).otherwise(
            scaled
        )

    return F.transform(vector, scale_and_floor)


def filter_valid_vectors(vectors: DataFrame, *extra_columns: Column) -> DataFrame:
    """Keep rows with a non-null ID and only finite components.

    The result has ``vec_id``, ``vector`` and any ``extra_columns``.
    """
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < float("inf"))
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), "vector", *extra_columns
    )
    return typed_vectors.where(F.isnotnull("vec_id") & is_finite)


def l2_norm(vector: str) -> Column:
    """Return the Euclidean norm of a vector column."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def check_score_overflow(score: str) -> Column:
    """Return the output score column, failing the job if a value overflows 64 bits."""
    overflow_error = F.raise_error(
        F.lit("a score that belongs in the result does not fit 64 bits")
    )
    return (
        F.when(F.abs(score) < OVERFLOW_SENTINEL, F.col(score))
        .otherwise(overflow_error)
        .alias(score)
    )


def split_into_blocks(
    queries: DataFrame, key: str, row_bytes: Column, max_bytes: int
) -> Iterator[DataFrame]:
    """Split materialized queries with unique keys into blocks of up to about ``max_bytes``."""
    n_rows, max_row_bytes = queries.agg(F.count("*"), F.max(row_bytes)).first()
    n_blocks = max(-(-n_rows * (max_row_bytes or 0) // max_bytes), 1)
    return (
        queries.where(F.pmod(F.xxhash64(key), n_blocks) == block_id)
        for block_id in range(n_blocks)
    )


def scanned(
    candidates: DataFrame,
    block: DataFrame,
    scan: Scan,
    schema: str,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Scan each candidate partition for one query block and materialize the combined results.

    The block is broadcast to avoid shuffling the candidates. Only the partial results are shuffled,
    and both they and the broadcast are released before the next block.
    """
    broadcast_block = candidates.sparkSession.sparkContext.broadcast(
        block.toArrow().combine_chunks()
    )
    try:
        partial_results = candidates.mapInArrow(
            lambda batches: scan(batches, broadcast_block.value), schema
        )
        return stored(combine(partial_results), "findings")
    finally:
        broadcast_block.destroy()


@dataclass(frozen=True)
class Vectors:
    """Integer-valued vectors stored as matrix rows, with their L2 norms in ``lengths``."""

    components: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, list_array: pa.Array | pa.ChunkedArray, min_width: int = 1
    ) -> "Vectors":
        """Build from an Arrow list array, zero-padding shorter vectors."""
        list_array = (
            list_array.combine_chunks()
            if isinstance(list_array, pa.ChunkedArray)
            else list_array
        )
        sizes = list_array.value_lengths().to_numpy()
        values = list_array.flatten().to_numpy()
        width = int(sizes.max(initial=min_width))
        components = np.zeros((len(list_array), width), values.dtype)
        components.ravel()[
            concat_ranges(np.arange(len(list_array)) * width, sizes)
        ] = values
        scales = np.abs(components, dtype=float).max(axis=1, initial=1)
        return cls(
            components, scales * np.linalg.norm(components / scales[:, None], axis=1)
        )

    def __getitem__(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.components[rows], self.lengths[rows])

    @property
    def width(self) -> int:
        return self.components.shape[1]

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length. Zero vectors are unchanged."""
        return self.components / np.maximum(self.lengths, 1)[:, None]

    def scores(self, other: "Vectors") -> np.ndarray:
        """Return exact pairwise inner products, clamped in magnitude to ``OVERFLOW_SENTINEL``."""
        width = min(self.width, other.width)
        left = self.components[:, :width]
        right = other.components[:, :width]
        with np.errstate(over="ignore", invalid="ignore"):
            scores = (left.astype(float) @ right.astype(float).T).astype(np.int64)
            rows = self.lengths * other.lengths.max(initial=0) >= _DOUBLE_EXACT_LIMIT
            columns = other.lengths * self.lengths.max(initial=0) >= _DOUBLE_EXACT_LIMIT
        if rows.any():
            to_python_int = np.frompyfunc(int, 1, 1)
            exact_scores = to_python_int(left[rows]) @ to_python_int(right[columns]).T
            scores[np.ix_(rows, columns)] = exact_scores.clip(
                -OVERFLOW_SENTINEL, OVERFLOW_SENTINEL
            )
        return scores
