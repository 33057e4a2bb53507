"""Detect exact and near-duplicate benchmark items in a corpus.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence. Each
step emits the current symbol and advances if a random bit, determined by the step and symbol, is
set. Two walks misaligned by an edit soon realign, so a small edit distance maps to a small Hamming
distance. Sampling a few coordinates of the embedding gives a locality-sensitive hash (LSH) key
that near-duplicates often share. Here the symbols are words, and each task processes its own rows:

1. Prefilter every item-sized window. A window with too few benchmark bigrams can't be within the
   edit limit of any item, so this step adds no false negatives.
2. Embed the remaining windows and look up their keys in the item index.
3. Verify each candidate by its exact edit distance.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhourly.llm.arrays import (
    HashSet,
    chain,
    run_start_mask,
    mix64,
    slice_by_bytes,
    concat_ranges,
)
from halfhourly.llm.frames import stored, unique_column_name
from halfhourly.llm.words import Words

_LEAKS_TYPE = "array<struct<item_id: long, distance: int>>"
_LEAKS_ARROW_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))
_BATCH_BYTES = 4 << 20
_EMBEDDING_BATCH_SIZE = 1 << 22
_N_PROBES = 2000
_WALK_BATCH_SIZE = 16


@dataclass(frozen=True)
class DecontaminationSettings:
    """Match threshold and target recall for leak detection.

    A passage leaks an item if their word-level edit distance (insertions, deletions and
    substitutions) is at most ``edit_share`` of the item's word count. Random walks, each sampled at
    ``key_symbols`` coordinates, are added until ``recall`` is reached on synthetic copies with the
    maximum allowed edits. Exact matches are always found, even for items too short to allow an
    edit. The benchmark is sent to the executors in shards of about ``shard_bytes``.
    """

    edit_share: float = 0.2
    recall: float = 0.995
    key_symbols: int = 3
    shard_bytes: int = 8 << 20

    def __post_init__(self):
        if not (0 <= self.edit_share <= 0.25 and 0 < self.recall < 1):
            raise ValueError("edit_share must be in [0, 0.25], and recall in (0, 1)")

    def max_edits(self, length: int) -> int:
        return math.floor(length * self.edit_share + 1e-9)


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add a column listing the benchmark items found in each document's ``text``.

    Each entry in ``output_col`` holds the ``item_id`` and the minimum word-level edit ``distance``.

    ``benchmark`` must have ``item_id`` and ``text``. Case and punctuation are ignored, and scripts
    without spaces are tokenised per character. Every item with at least one word is searched for,
    and texts of any length are scanned in full. Items with identical words are all reported, sorted
    by id, and duplicate items are reported once. Null or empty text, or an empty benchmark, gives
    an empty list. Duplicate rows each get a result, and empty input produces empty output. Other
    columns are preserved, but an existing ``output_col`` is replaced.

    Each benchmark shard costs one scan of the texts. Shards after the first materialise only their
    matches, which are joined back once on ``doc_id`` and a hash of the text.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items = items.where("text != ''").distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_shards = max(-(-n_bytes // settings.shard_bytes), 1)

    def search_shard(shard: int) -> Column:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        ).toArrow()
        shard_items = shard_items.sort_by("text")
        ids = shard_items["item_id"].to_pylist()
        texts = shard_items["text"].combine_chunks()
        return _search_index(ItemIndex(ids, texts, settings))

    annotated = _with_search_results(
        documents.drop(output_col), map(search_shard, range(1, n_shards)), output_col
    )
    return annotated.withColumn(
        output_col, F.sort_array(F.array_union(output_col, search_shard(0)))
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows in which ``with_leaks`` finds a match, preserving the input columns."""
    leaks_col = unique_column_name(documents, "_leaks")
    return (
        with_leaks(documents, benchmark, settings, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_search_results(
    documents: DataFrame, searches: Iterable[Column], output_col: str
) -> DataFrame:
    """Run the searches sequentially and collect each row's matches into one array column."""
    key_col = unique_column_name(documents, "_row")
    join_key = F.struct(
        F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text")
    )
    scans = (
        documents.select(join_key.alias(key_col), F.explode(search).alias("leak"))
        for search in searches
    )
    results = [stored(scan, "leaks") for scan in scans]
    if not results:
        return documents.withColumn(output_col, F.array().cast(_LEAKS_TYPE))
    matches = (
        reduce(DataFrame.union, results)
        .groupBy(key_col)
        .agg(F.collect_set("leak").alias(output_col))
    )
    joined = documents.join(matches, join_key == F.col(key_col), "left")
    return joined.withColumn(output_col, F.coalesce(output_col, F.array())).drop(
        key_col
    )


def _search_index(index: "ItemIndex") -> Column:
    @F.arrow_udf(_LEAKS_TYPE)
    def find_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bigrams = HashSet(index.pairs)
        for texts in batches:
            for row_slice in slice_by_bytes(texts, _BATCH_BYTES):
                yield pa.array(
                    index.leaks(texts[row_slice], bigrams), _LEAKS_ARROW_TYPE
                )

    # Mark as nondeterministic so a filter on the result doesn't make Spark evaluate the UDF twice.
    return find_leaks.asNondeterministic()(F.make_valid_utf8("text"))


class ItemIndex:
    """LSH index over one shard's deduplicated items, with a key table per item length."""

    def __init__(
        self, item_ids: list, texts: pa.Array, settings: DecontaminationSettings
    ):
        self._settings = settings
        self._words = words = Words.without_punctuation(texts)
        by_content = defaultdict(list)
        for item in np.flatnonzero(words.counts).tolist():
            by_content[self._item(item).tobytes()].append(item)
        self._ids = {
            group[0]: [item_ids[item] for item in group]
            for group in by_content.values()
        }
        items = np.array(list(self._ids), np.int64)
        self.n_walks = self._walks_needed(items)

        self._lone_words = words.hashes[words.offsets[items[words.counts[items] == 1]]]
        bigrams = words.grams((0, 1))
        self.pairs = np.unique(
            bigrams[concat_ranges(words.offsets[items], words.counts[items] - 1)]
        )
        # For each bigram, a bitmask of the item lengths (modulo 64) in which it occurs.
        self._pair_lengths = np.zeros(len(self.pairs), np.uint64)
        self._tables = {}
        for length in np.unique(words.counts[items]).tolist():
            items_of_length = items[words.counts[items] == length]
            positions = words.offsets[items_of_length][:, None] + np.arange(length)
            bigram_indices = np.searchsorted(self.pairs, bigrams[positions[:, :-1]])
            self._pair_lengths[bigram_indices] |= np.uint64(1 << length % 64)
            keys = self._keys(words.hashes[positions], range(self.n_walks)).ravel()
            order = np.argsort(keys)
            self._tables[length] = (
                keys[order],
                np.repeat(items_of_length, self.n_walks)[order],
            )

    def leaks(self, texts: pa.Array, bigrams: HashSet) -> list[list[tuple]]:
        """Return the (item id, minimum edit distance) pairs for the items found in each text."""
        words = Words.without_punctuation(texts)
        hits, bigram_indices = bigrams.find(words.grams((0, 1)))
        length_masks = self._pair_lengths[bigram_indices]
        min_distances = {}
        for length in self._tables:
            max_edits = self._settings.max_edits(length)
            hits_for_length = hits[(length_masks & np.uint64(1 << length % 64)) > 0]
            if length == 1:
                starts = np.flatnonzero(np.isin(words.hashes, self._lone_words))
            else:
                starts = _screened(words, hits_for_length, length, max_edits)
            for item, first, last in self._candidates(words, starts, length):
                text_idx = int(words.text_of(first))
                low = max(first - length, words.offsets[text_idx])
                high = min(last + 2 * length, words.offsets[text_idx + 1])
                distance = substring_edit_distance(
                    self._item(item), words.hashes[low:high]
                )
                if distance <= min_distances.get((text_idx, item), max_edits):
                    min_distances[text_idx, item] = distance
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item), distance in min_distances.items():
            leaks[text_idx] += [(item_id, distance) for item_id in self._ids[item]]
        return leaks

    def _item(self, item: int) -> np.ndarray:
        return self._words.hashes[
            self._words.offsets[item] : self._words.offsets[item + 1]
        ]

    def _candidates(
        self, words: Words, starts: np.ndarray, length: int
    ) -> Iterator[tuple]:
        """Yield (item, first start, last start) per run of nearby windows sharing an item's key."""
        sorted_keys, items = self._tables[length]
        batch_size = max(_EMBEDDING_BATCH_SIZE // (length * self.n_walks), 1)
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            text_indices = words.text_of(batch_starts)
            positions = batch_starts[:, None] + np.arange(length)
            in_bounds = positions < words.offsets[text_indices + 1][:, None]
            windows = words.hashes.take(positions, mode="clip") * in_bounds
            keys = self._keys(windows, range(self.n_walks)).ravel()
            low = np.searchsorted(sorted_keys, keys)
            n_items = np.searchsorted(sorted_keys, keys, "right") - low
            window = np.repeat(np.arange(len(keys)) // self.n_walks, n_items)
            collisions = np.unique(
                items[concat_ranges(low, n_items)] * len(batch_starts) + window
            )
            item, window = np.divmod(collisions, len(batch_starts))
            has_gap = np.diff(batch_starts[window], prepend=0) > length
            run_starts = np.flatnonzero(
                run_start_mask(item) | run_start_mask(text_indices[window]) | has_gap
            )
            for first, end in pairwise([*run_starts, len(collisions)]):
                yield int(item[first]), batch_starts[window[first]], batch_starts[
                    window[end - 1]
                ]

    def _keys(self, windows: np.ndarray, walks: range) -> np.ndarray:
        return hash_sampled_embeddings(windows, walks, self._settings.key_symbols)

    def _walks_needed(self, items: np.ndarray) -> int:
        """Estimate the number of walks that reaches the target recall on randomly edited items."""
        rng = np.random.default_rng(0)
        by_length = defaultdict(list)
        for item in rng.choice(items, _N_PROBES) if len(items) else []:
            original = self._item(item)
            edited = _apply_random_edits(
                original, self._settings.max_edits(len(original)), rng
            )
            by_length[len(original)].append([original, edited])
        unmatched = [np.array(probes) for probes in by_length.values()]
        n_walks = 0
        while sum(map(len, unmatched)) > (1 - self._settings.recall) * _N_PROBES:
            walks = range(n_walks, n_walks + _WALK_BATCH_SIZE)
            unmatched = [
                probes[
                    (
                        self._keys(probes[:, 0], walks)
                        != self._keys(probes[:, 1], walks)
                    ).all(1)
                ]
                for probes in unmatched
                if len(probes)
            ]
            n_walks = walks.stop
        return n_walks


def hash_sampled_embeddings(
    windows: np.ndarray, walks: range, n_samples: int
) -> np.ndarray:
    """Hash sampled coordinates of the CGK embedding into one LSH key per window and walk.

    A walk takes two steps per word on average, so only that many coordinates are sampled from.
    Later coordinates are mostly padding, which would make all windows collide.
    """
    n_windows, length = windows.shape
    n_steps = 2 * length
    seeds = mix64(np.array(walks, np.uint64) + np.uint64(length << 32))
    draws = mix64(seeds + np.arange(n_samples + n_steps, dtype=np.uint64)[:, None])
    multipliers = draws[n_samples:] | 1
    sampled_steps = (draws[:n_samples] % n_steps).astype(np.intp)
    is_sampled = np.zeros((n_steps, len(walks)), bool)
    is_sampled[sampled_steps, np.arange(len(walks))] = True

    symbols = np.pad(windows, ((0, 0), (0, length))).ravel()
    positions = np.tile(np.arange(n_windows) * n_steps, (len(walks), 1))
    keys = seeds[:, None].repeat(n_windows, 1)
    for step in range(sampled_steps.max() + 1):
        current = symbols[positions]
        if len(sampled_walks := is_sampled[step].nonzero()[0]):
            keys[sampled_walks] = chain(keys[sampled_walks], current[sampled_walks])
        current *= multipliers[step][:, None]
        positions += current.view(np.int64) < 0
    return keys.T


def substring_edit_distance(pattern: np.ndarray, text: np.ndarray) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Uses Myers' bit-vector algorithm (1999).
    """
    masks = defaultdict(int)
    for position, symbol in enumerate(pattern.tolist()):
        masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text.tolist():
        matches = masks.get(symbol, 0) | vert_neg
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
    return min_distance


def _screened(
    words: Words, hits: np.ndarray, length: int, max_edits: int
) -> np.ndarray:
    """Return window starts with enough bigram ``hits``; each edit breaks at most two bigrams."""
    min_hits = length - 1 - 2 * max_edits
    last = hits[min_hits - 1 :]
    first = hits[: len(last)]
    earliest = last + 2 - length - max_edits
    in_range = np.flatnonzero(earliest <= first)
    first = first[in_range]
    earliest = earliest[in_range]
    earliest = np.maximum(earliest, words.offsets[words.text_of(last[in_range])])
    first, earliest = first[earliest <= first], earliest[earliest <= first]
    earliest[1:] = np.maximum(earliest[1:], first[:-1] + 1)
    return concat_ranges(earliest, first + 1 - earliest)


def _apply_random_edits(
    item: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a randomly edited copy of ``item``, truncated or randomly padded to its length."""
    words = item.tolist()
    random_words = rng.integers(1, 1 << 63, 2 * n_edits).tolist()
    for position, edit_type in rng.random((n_edits, 2)).tolist():
        position = int(position * len(words))
        n_removed, n_added = [(0, 1), (1, 0), (1, 1)][int(3 * edit_type)]
        words[position : position + n_removed] = [random_words.pop()] * n_added
    return np.array([*words, *random_words][: len(item)], np.uint64)
