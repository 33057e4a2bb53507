"""Hard negative mining: find rows of a different label that score close to an anchor's positives.

Positives and negatives are both retrieved with LEMP's coordinate-based pruning (Teflioudi, Gemulla
and Mykytiuk, 2015). Each task scans its vectors in descending norm order, in *buckets* of similar
norm, and tracks a per-anchor score threshold that new rows must reach:

1. A bucket's norms convert the threshold to a minimum cosine. If it exceeds 1, the bucket is skipped.
2. The minimum cosine bounds each coordinate of a normalised candidate to a feasible range. The
   range is narrowest in the anchor's largest coordinates, called its *focus* coordinates.
3. A bucket keeps a sorted list per coordinate of its normalised vectors, so each range maps to a
   contiguous slice. Vectors in the slices of all focus coordinates become candidates.
4. Candidates are verified by their exact score, and those that pass raise the threshold.

The search is exact. Pruning depends on the data: it is effective when norms vary or the best
matches are close to the anchor, and weak for uniformly distributed unit vectors.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.llm.arrays import concat_ranges
from halfhourly.llm.frames import stored
from halfhourly.llm.vectors import (
    OVERFLOW_SENTINEL,
    Vectors,
    split_into_blocks,
    l2_norm,
    scanned,
    filter_valid_vectors,
    check_score_overflow,
)
from halfhourly.operators.frames import repartition_single_split, union_all

_HITS_SCHEMA = "anchor_id long, band int, vec_id long, score long"
_HIT_BYTES = 32
# Start with small buckets so anchors have a pruning threshold before many rows are scored.
_FIRST_BUCKET_ROWS = 32
_ANCHOR_BATCH_SIZE = 128
# Tolerance added to bounds. It exceeds both floating-point rounding error and its square root.
_EPSILON = 1e-6


@dataclass(frozen=True)
class MiningSettings:
    """Mining parameters, plus performance settings that do not affect results.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score. A
    bucket ends at ``bucket_rows`` rows, or when norms drop below ``length_ratio`` of its largest.
    Anchors are queried in blocks that use about ``block_bytes`` of task memory, including results.
    """

    n_positives: int = 5
    n_negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    n_focus: int = 4
    bucket_rows: int = 1024
    length_ratio: float = 0.9
    block_bytes: int = 32 << 20

    def __post_init__(self):
        if min(self.n_positives, self.n_negatives, self.n_focus) < 1:
            raise ValueError(
                "at least one positive, negative and focus coordinate is needed"
            )
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the percentages must ascend between 0 and 100")
        if not 0 < self.bucket_rows < 1 << 15:
            raise ValueError("a bucket holds from 1 to 32,767 rows")


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Return the top negatives within the score band of each anchor-positive pair.

    Both inputs have ``vec_id``, ``label`` and ``vector``, an array of integer values. Rows are
    ranked by descending inner product with the anchor, with ties broken by the smaller id. The
    positives are the top rows with the anchor's label, excluding the anchor itself. The output has
    ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. If fewer rows qualify than requested, all are returned. A negative
    ``positive_score`` gives an empty band.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter
    and empty vectors are zero-padded. Candidates are not deduplicated. Anchors are deduplicated by
    id, keeping the maximum (label, vector). If either input is empty, so is the output. Other
    columns are ignored. The job fails if a positive's score overflows 64 bits.
    """
    rows = repartition_single_split(
        _filter_labelled_vectors(candidates), "vec_id"
    ).withColumn("length", l2_norm("vector"))
    index = stored(
        rows.sortWithinPartitions(F.desc("length"), "vec_id").drop("length"), "vectors"
    )
    max_row = F.max(F.struct("label", "vector")).alias("row")
    queries = (
        _filter_labelled_vectors(anchors)
        .groupBy(F.col("vec_id").alias("anchor_id"))
        .agg(max_row)
    )
    queries = stored(queries.select("anchor_id", "row.*"), "anchors")

    unbounded_band = {
        "lows": F.array(F.lit(-OVERFLOW_SENTINEL)),
        "highs": F.array(F.lit(OVERFLOW_SENTINEL)),
    }
    positives = _search_top_k(
        index, queries.withColumns(unbounded_band), True, settings.n_positives, settings
    )
    positives = positives.select(
        "anchor_id",
        (F.col("rank") - 1).alias("band"),
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    banded_queries = stored(
        queries.join(_compute_score_bands(positives, settings), "anchor_id"), "anchors"
    )
    negatives = _search_top_k(
        index, banded_queries, False, settings.n_negatives, settings
    )
    return positives.join(negatives, ["anchor_id", "band"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _filter_labelled_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(vectors, F.col("label").cast("string")).where(
        F.isnotnull("label")
    )


def _compute_score_bands(positives: DataFrame, settings: MiningSettings) -> DataFrame:
    """Compute each anchor's lower and upper score bounds for negatives, one pair per positive."""

    def percent_of_score(percent: int) -> Column:
        return F.col("positive_score").cast("decimal(19,0)") * percent / 100

    low = F.ceil(percent_of_score(settings.low_percent))
    high = F.floor(percent_of_score(settings.high_percent))
    band = F.struct(
        "band", low.cast("long").alias("lows"), high.cast("long").alias("highs")
    )
    bands = positives.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(band)).alias("bands")
    )
    return bands.select("anchor_id", "bands.lows", "bands.highs")


def _search_top_k(
    index: DataFrame,
    anchors: DataFrame,
    same_label: bool,
    k: int,
    settings: MiningSettings,
) -> DataFrame:
    """Return the top k rows, with ``rank``, per ``band`` of an anchor's ``lows`` and ``highs``."""

    def keep_top_k(hits: DataFrame) -> DataFrame:
        window = Window.partitionBy("anchor_id", "band").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked = hits.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= k
        )
        return ranked.withColumn("score", check_score_overflow("score"))

    scan = partial(_scan, same_label=same_label, k=k, settings=settings)
    row_bytes = (
        8 * F.size("vector") + F.octet_length("label") + _HIT_BYTES * k * F.size("lows")
    )
    blocks = split_into_blocks(anchors, "anchor_id", row_bytes, settings.block_bytes)
    return union_all(
        scanned(index, block, scan, _HITS_SCHEMA, keep_top_k) for block in blocks
    )


def _scan(
    batches: Iterable[pa.RecordBatch],
    block: pa.Table,
    same_label: bool,
    k: int,
    settings: MiningSettings,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's top k rows for each anchor and band."""
    if not len(block):
        return
    anchor_ids = block["anchor_id"].to_numpy()
    distinct_labels = block["label"].unique()
    anchor_labels = pc.index_in(block["label"], distinct_labels).to_numpy()
    anchors = AnchorBatch(
        Vectors.of(block["vector"]),
        settings.n_focus,
        anchor_labels if same_label else None,
    )
    top_k = _TopKTracker(
        block["lows"].combine_chunks(), block["highs"].combine_chunks(), k
    )

    for batch in batches:
        vectors = Vectors.of(batch["vector"], anchors.vectors.width)
        batch_ids = batch["vec_id"].to_numpy()
        batch_labels = (
            pc.index_in(batch["label"], distinct_labels).fill_null(-1).to_numpy()
        )
        for member_idx in _bucket_by_length(vectors.lengths, settings):
            bucket = VectorBucket(vectors[member_idx])
            for anchor_idx, is_candidate in bucket.candidates(anchors, top_k.bars()):
                is_candidate &= (
                    anchor_labels[anchor_idx, None] == batch_labels[member_idx]
                ) == same_label
                needs_scoring = is_candidate.any(axis=0)
                candidate_idx = member_idx[needs_scoring]
                is_candidate = is_candidate[:, needs_scoring]
                is_candidate &= anchor_ids[anchor_idx, None] != batch_ids[candidate_idx]
                scores = anchors.vectors[anchor_idx].scores(vectors[candidate_idx])
                top_k.offer(anchor_idx, batch_ids[candidate_idx], scores, is_candidate)
    yield top_k.hits(anchor_ids)


def _bucket_by_length(
    norms: np.ndarray, settings: MiningSettings
) -> Iterator[np.ndarray]:
    """Yield the row indices of each bucket in descending norm order."""
    order = np.argsort(-norms, kind="stable")
    negated_norms, start = -norms[order], 0
    while start < len(order):
        n_similar = (
            np.searchsorted(
                negated_norms, settings.length_ratio * negated_norms[start], "right"
            )
            - start
        )
        size = min(max(min(n_similar, start), _FIRST_BUCKET_ROWS), settings.bucket_rows)
        yield order[start : start + size]
        start += size


class AnchorBatch:
    """Anchor vectors with their ``focus`` coordinates and the corresponding normalised ``values``.

    For same-label searches, pass ``labels`` to verify anchors of the same label together, which
    avoids scoring rows of most other labels.
    """

    def __init__(
        self, vectors: Vectors, n_focus: int, labels: np.ndarray | None = None
    ):
        directions = vectors.directions()
        self.vectors = vectors
        self.focus = np.argsort(-np.abs(directions), axis=1)[:, :n_focus]
        self.values = np.take_along_axis(directions, self.focus, axis=1)
        # Anchors with similar directions tend to share candidates, so verify them together.
        sort_keys = self.values[:, 0], self.focus[:, 0]
        self.order = np.lexsort(sort_keys if labels is None else (*sort_keys, labels))


class VectorBucket:
    """Vectors of similar norm, with lazily built sorted coordinate lists."""

    # Value offset between the concatenated coordinate lists, so one binary search covers them all.
    _SHIFT = 4

    def __init__(self, members: Vectors):
        self._members = members

    def candidates(
        self, anchors: AnchorBatch, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of anchor indices with a mask of members that could reach each threshold."""
        cosines = self._least_cosines(anchors.vectors.lengths, thresholds)
        active_anchors = anchors.order[cosines[anchors.order] <= 1]
        for start in range(0, len(active_anchors), _ANCHOR_BATCH_SIZE):
            anchor_idx = active_anchors[start : start + _ANCHOR_BATCH_SIZE]
            (values, positions), focus = self._lists, anchors.focus[anchor_idx]
            value_bounds = np.array(
                feasible_coordinate_range(
                    anchors.values[anchor_idx], cosines[anchor_idx, None]
                )
            )
            index_bounds = np.searchsorted(values, value_bounds + self._SHIFT * focus)
            first, end = (index_bounds - positions.shape[1] * focus).astype(np.uint16)[
                ..., None
            ]
            # Unsigned subtraction wraps around, so positions before the range also fail this check.
            yield anchor_idx, (positions[focus] - first < end - first).all(axis=1)

    def _least_cosines(
        self, anchor_norms: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return minimum cosines, using the largest norm for positive thresholds, else the smallest."""
        norms = self._members.lengths
        with np.errstate(all="ignore"):
            cosines = thresholds / (
                anchor_norms * np.where(thresholds > 0, norms.max(), norms.min())
            )
        return np.fmax(cosines - _EPSILON, -1)

    @cached_property
    def _lists(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated sorted coordinate lists, and each member's position in each list."""
        coordinates = np.ascontiguousarray(self._members.directions().T)
        order = np.argsort(coordinates, axis=1)
        positions = np.empty(order.shape, np.uint16)
        np.put_along_axis(positions, order, np.arange(order.shape[1]), axis=1)
        offsets = self._SHIFT * np.arange(len(coordinates))[:, None]
        return (
            np.take_along_axis(coordinates, order, axis=1) + offsets
        ).ravel(), positions


def feasible_coordinate_range(
    anchor_value: np.ndarray, cosine: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bound a coordinate over all unit vectors with at least ``cosine`` similarity to the anchor.

    ``anchor_value`` is the normalised anchor's value in that coordinate. The angles that two vectors
    make with the coordinate axis differ by at most the angle between the vectors.
    """
    half_width = np.sqrt(np.maximum((1 - anchor_value**2) * (1 - cosine**2), 0))
    low = np.where(anchor_value <= -cosine, -1, anchor_value * cosine - half_width)
    high = np.where(anchor_value >= cosine, 1, anchor_value * cosine + half_width)
    return low - _EPSILON, high + _EPSILON


class _TopKTracker:
    """Track the top k rows per band, raising a full band's lower bound to its kth score."""

    def __init__(self, lows: pa.Array, highs: pa.Array, k: int):
        n_bands = lows.value_lengths().to_numpy()
        is_band = np.arange(n_bands.max()) < n_bands[:, None]
        self._lows = np.full(is_band.shape, OVERFLOW_SENTINEL)
        self._highs = np.full(is_band.shape, -OVERFLOW_SENTINEL)
        self._lows[is_band], self._highs[is_band] = lows.flatten(), highs.flatten()
        self._n_held = np.zeros(is_band.size, np.int64)
        self._scores, self._ids = (
            np.full((is_band.size, k), OVERFLOW_SENTINEL) for _ in range(2)
        )
        self._k = k

    def bars(self) -> np.ndarray:
        """Return each anchor's pruning threshold: the lowest score any of its bands still accepts."""
        return np.where(self._lows <= self._highs, self._lows, OVERFLOW_SENTINEL).min(
            axis=1
        )

    def offer(
        self,
        anchor_idx: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_candidate: np.ndarray,
    ) -> None:
        """Update the top k with qualifying entries from an anchor-by-candidate score matrix."""
        lows = self._lows[anchor_idx]
        highs = self._highs[anchor_idx]
        in_range = (scores >= lows.min(axis=1)[:, None]) & (
            scores <= highs.max(axis=1)[:, None]
        )
        rows, columns = np.divmod(
            np.flatnonzero(is_candidate & in_range), max(len(ids), 1)
        )
        scores = scores[rows, columns]
        hit_idx, bands = np.nonzero(
            (scores[:, None] >= lows[rows]) & (scores[:, None] <= highs[rows])
        )
        bands = bands + anchor_idx[rows[hit_idx]] * lows.shape[1]
        scores = scores[hit_idx]
        ids = ids[columns[hit_idx]]
        qualifies = (scores > self._lows.ravel()[bands]) | (ids <= self._ids[bands, -1])
        self._merge(bands[qualifies], scores[qualifies], ids[qualifies])

    def hits(self, anchor_ids: np.ndarray) -> pa.RecordBatch:
        bands, scores, ids = self._held(np.arange(len(self._n_held)))
        anchor_idx, bands = np.divmod(bands, self._lows.shape[1])
        columns = [anchor_ids[anchor_idx], bands.astype(np.int32), ids, scores]
        return pa.record_batch(columns, ["anchor_id", "band", "vec_id", "score"])

    def _held(self, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bands, ranks = np.repeat(bands, self._n_held[bands]), concat_ranges(
            0, self._n_held[bands]
        )
        return bands, self._scores[bands, ranks], self._ids[bands, ranks]

    def _merge(self, *new_hits: np.ndarray) -> None:
        updated_bands, n_new = np.unique(new_hits[0], return_counts=True)
        bands, scores, ids = map(
            np.concatenate, zip(self._held(updated_bands), new_hits, strict=True)
        )
        counts = self._n_held[updated_bands] + n_new
        ranks = concat_ranges(0, counts)
        top_idx = np.lexsort((ids, -scores, bands))[ranks < self._k]
        ranks = ranks[ranks < self._k]
        self._scores[bands[top_idx], ranks], self._ids[bands[top_idx], ranks] = (
            scores[top_idx],
            ids[top_idx],
        )
        self._n_held[updated_bands] = np.minimum(counts, self._k)
        full_bands = updated_bands[counts >= self._k]
        self._lows.ravel()[full_bands] = self._scores[full_bands, -1]
