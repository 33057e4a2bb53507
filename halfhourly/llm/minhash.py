"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes ``r`` independent minhashes per hash table. Tensoring (Andoni and Indyk,
2006) computes a small set of half keys, of ``r / 2`` minhashes each, and builds a table from every
pair of them. So 276 tables of 8 minhashes need 96 minhashes instead of 2,208.

Buckets are never expanded into pairs. Buckets with the same minimum id (the *leader*) form a
*candidate group*, whose texts are shuffled to one task, where a graph search compares only
documents that are not yet connected. A group too large for one task is split into blocks. A large
cluster of near duplicates is then connected through a few members replicated to every block.
Shingle counts prune documents that only share a passage, as well as whole clusters whose similarity
to each other is below the threshold. Only the remaining members are compared against every block.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.llm.arrays import (
    chain,
    run_start_mask,
    deduplicate_per_row,
    rebatch_by_bytes,
    rebatch_by_group,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from halfhourly.llm.components import find_connected_components
from halfhourly.llm.frames import (
    column_named,
    stored,
    unique_column_name,
    to_utf8_bytes,
)
from halfhourly.llm.words import Words
from halfhourly.operators.lookup import salted_lookup

_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, set_sum long, set_mix long, half_keys array<long>"
)
_FINGERPRINT_COLUMNS = ["set_sum", "set_mix"]
_BATCH_BYTES = 1 << 19
# Per-document overhead added to the text size, which also limits the number of rows in a block.
_ROW_BYTES = 2048
_ROWS_PER_PARTITION = 500


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity and recall settings for near-duplicate detection.

    ``miss_rate`` is the false negative rate: the probability that two sets at exactly ``threshold``
    collide in no table. It is far lower for more similar sets. ``block_bytes`` is the amount of
    text held by one verification step.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minhashes_per_half: int = 4
    miss_rate: float = 1e-6
    block_bytes: int = 4 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.miss_rate <= 0:
            raise ValueError("threshold must be in (0, 1] and miss_rate positive")

    @property
    def n_halves(self) -> int:
        """The fewest half keys for a pair at the threshold to share two, within ``miss_rate``."""
        p_match = self.threshold**self.minhashes_per_half
        return next(
            n
            for n in count(2)
            if (1 - p_match) ** (n - 1) * (1 - p_match + n * p_match) <= self.miss_rate
        )


def near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A to Z lowercased. Each text is represented by its set
    of shingles, or by one shingle of all its words if it is too short. Two sets are connected if
    their exact Jaccard similarity is at least the threshold. ``component_id`` is the minimum id in
    the connected component, and ``kept`` is true if that is the row's own id.

    Rows with null or blank text or a null id match nothing and are kept. Duplicate rows each get
    a result. Different texts with the same id may be connected through that id. Texts are never
    truncated. Empty input gives no rows. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    signatures = stored(
        texts.mapInArrow(
            partial(_compute_signatures, settings=settings), _SIGNATURES_SCHEMA
        ),
        "signatures",
    )
    by_fingerprint = signatures.where("set_sum IS NOT NULL").groupBy(
        *_FINGERPRINT_COLUMNS
    )
    distinct_sets = by_fingerprint.agg(
        F.min("doc_id").alias("node"), F.first("half_keys").alias("half_keys")
    )
    distinct_sets = stored(distinct_sets, "sets")
    candidate_groups = _build_candidate_groups(_build_lsh_keys(distinct_sets))
    components = _find_verified_components(
        candidate_groups, texts.withColumnRenamed("doc_id", "node"), settings
    )

    component_lookup = distinct_sets.join(components, "node", "left").select(
        *_FINGERPRINT_COLUMNS, "node", "parent"
    )
    fingerprints = signatures.select("doc_id", "n_shingles", *_FINGERPRINT_COLUMNS)
    component_id = F.coalesce("parent", "node", "doc_id")
    return salted_lookup(
        fingerprints, component_lookup, _FINGERPRINT_COLUMNS, _ROWS_PER_PARTITION
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the full rows that ``near_duplicates`` keeps, deduplicated by id and text."""
    duplicate_ids = (
        near_duplicates(documents, settings).where("NOT kept").select("doc_id")
    )
    retained_docs = documents.join(
        stored(duplicate_ids, "duplicates").hint("merge"), "doc_id", "anti"
    )
    digest_col = unique_column_name(documents, "_digest")
    deduplicated = retained_docs.withColumn(
        digest_col, F.xxhash64("text")
    ).dropDuplicates(["doc_id", digest_col])
    return deduplicated.select(*map(column_named, documents.columns))


def _build_lsh_keys(distinct_sets: DataFrame) -> DataFrame:
    """Return ``node`` and ``key`` for every table in which the node could collide with another.

    A half key unique to one set cannot be part of a shared key, so it is dropped before pairing.
    """
    half_keys = distinct_sets.select("node", F.explode("half_keys").alias("key"))
    shared_keys = (
        _filter_shared_keys(half_keys)
        .groupBy("node")
        .agg(F.collect_set("key").alias("halves"))
    )
    shared_keys = shared_keys.where("size(halves) > 1").withColumn(
        "halves", F.sort_array("halves")
    )
    return (
        stored(shared_keys, "half-keys")
        .selectExpr("node", "halves", "posexplode(halves) AS (place, first)")
        .selectExpr(
            "node", "first", "explode(slice(halves, place + 2, size(halves))) AS second"
        )
        .select("node", F.xxhash64("first", "second").alias("key"))
    )


def _filter_shared_keys(keys: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs more than once, adding its minimum node as ``leader``."""
    buckets = keys.groupBy("key").agg(
        F.min("node").alias("leader"), F.count("*").alias("n_rows")
    )
    buckets = stored(buckets.where("n_rows > 1"), "buckets")
    return salted_lookup(
        keys, buckets.drop("n_rows"), "key", _ROWS_PER_PARTITION, "inner", buckets
    )


def _build_candidate_groups(keys: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``leaders``. Nodes that share a bucket share a leader."""
    candidate_groups = (
        _filter_shared_keys(keys)
        .groupBy("node")
        .agg(F.collect_set("leader").alias("leaders"))
    )
    return stored(candidate_groups, "circles")


def _find_verified_components(
    candidate_groups: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the connected components formed by verified edges within the candidate groups."""
    # Use a sort-merge join: the groups grow with the corpus and are far larger once decompressed.
    candidates = texts.join(candidate_groups.hint("merge"), "node").withColumns(
        {
            "weight": F.length("text").cast("long") + _ROW_BYTES,
            "digest": F.xxhash64("text"),
        }
    )
    candidates = stored(candidates.dropDuplicates(["node", "digest"]), "candidates")
    members = candidates.select(
        "node", "text", "weight", F.explode("leaders").alias("leader")
    )
    group_sizes = members.groupBy("leader").agg(
        F.ceil(F.sum("weight") / settings.block_bytes).alias("n_blocks"),
        F.count("*").alias("n_rows"),
    )
    group_sizes = stored(group_sizes.where("n_blocks > 1"), "large-circles")
    members_with_sizes = salted_lookup(
        members,
        group_sizes.drop("n_rows"),
        "leader",
        _ROWS_PER_PARTITION,
        counts=group_sizes,
    )

    # Replicate a few members to every block of their group to connect large clusters in one pass.
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    is_replicated = (F.col("node") == F.col("leader")) | (
        _assign_block(16 * n_blocks) == 0
    )
    blocks = F.when(is_replicated, _all_blocks(n_blocks)).otherwise(
        F.array(_assign_block(n_blocks))
    )
    edges = _find_edges(
        members_with_sizes.withColumn("label", F.col("node")), blocks, settings
    )
    components = find_connected_components(edges)
    if group_sizes.isEmpty():
        return components

    labelled = members_with_sizes.where("n_blocks > 1").join(components, "node", "left")
    labelled = labelled.withColumn("label", F.coalesce("parent", "node")).drop("parent")
    cross_block_edges = _find_cross_block_edges(
        _drop_isolated_members(labelled, settings), group_sizes, settings
    )
    return (
        components
        if cross_block_edges.isEmpty()
        else find_connected_components(components.union(cross_block_edges))
    )


def _drop_isolated_members(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Drop members with too many unique shingles to reach the threshold with any other member."""
    texts = members.select("node", "text").distinct()
    explode_shingles = partial(_list_shingles, width=settings.shingle_words)
    by_shingle = texts.mapInArrow(
        explode_shingles, "node long, size long, shingle long"
    ).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        F.min("node").alias("node"),
        F.max("node").alias("last"),
        F.max("size").alias("size"),
    )
    unique_counts = shingle_stats.where("node = last").groupBy("node", "size").count()
    isolated_nodes = unique_counts.where(
        F.col("count") > (1 - settings.threshold + 1e-9) * F.col("size")
    )
    return stored(members.join(isolated_nodes, "node", "anti"), "contenders")


def _filter_cross_label_candidates(
    members: DataFrame, group_sizes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Drop members that cannot match any member of their group with a different label.

    The intersection of two such sets can only contain shingles that occur under multiple labels,
    and their union includes all other shingles of both. This bound uses only counts, so it is
    applied before any text is replicated.
    """
    members = members.withColumn("member", F.xxhash64("node", "text"))
    texts = members.select("member", "label", "text").distinct()
    explode_shingles = partial(_list_shingles, width=settings.shingle_words)
    shingles = texts.mapInArrow(
        explode_shingles, "member long, label long, size long, shingle long"
    )
    shingles = stored(shingles, "shingles")
    is_shared = (F.min("label") != F.max("label")).alias("is_shared")
    counts = shingles.groupBy("shingle").agg(is_shared, F.count("*").alias("n_rows"))
    counts = stored(counts.where("is_shared"), "shared-shingles")
    shared_shingles = salted_lookup(
        shingles, counts[["shingle"]], "shingle", how="inner", counts=counts
    )
    overlaps = shared_shingles.groupBy("member", "size").agg(
        F.count("*").alias("n_shared")
    )
    members = members.join(stored(overlaps, "overlaps"), "member")

    min_unshared = members.groupBy("leader", "label").agg(
        F.expr("min(size - n_shared) AS n_own")
    )
    rank = F.row_number().over(Window.partitionBy("leader").orderBy("n_own", "label"))
    lowest_two = (
        min_unshared.withColumn("place", rank).where("place <= 2").groupBy("leader")
    )
    label_bounds = lowest_two.agg(
        F.collect_list(F.struct("n_own", "label")).alias("rivals")
    )
    members = salted_lookup(
        members, label_bounds, "leader", _ROWS_PER_PARTITION, "inner", group_sizes
    )
    other_label_bound = F.array_min(
        F.filter("rivals", lambda bound: bound["label"] != F.col("label"))
    )
    min_union_size = F.col("size") + other_label_bound["n_own"]
    candidates = members.where(
        F.col("n_shared") >= (settings.threshold - 1e-9) * min_union_size
    )
    return stored(candidates.drop("member", "size", "n_shared", "rivals"), "contenders")


def _find_main_components(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each multi-component group's largest component and the block count for the rest."""
    component_sizes = members.groupBy("leader", "label").agg(
        F.sum("weight").alias("weight")
    )
    main_components = component_sizes.groupBy("leader").agg(
        F.max(F.struct("weight", "label"))["label"].alias("main"),
        F.ceil((F.sum("weight") - F.max("weight")) / settings.block_bytes).alias(
            "n_loose"
        ),
    )
    return stored(main_components.where("n_loose > 0"), "main-components")


def _find_cross_block_edges(
    members: DataFrame, group_sizes: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare members outside a group's main component against every block of that group."""
    main_components = _find_main_components(members, settings)
    # One block of such members only doubles the shuffle. More would multiply it, so prune first.
    if not main_components.where("n_loose > 1").isEmpty():
        members = _filter_cross_label_candidates(members, group_sizes, settings)
        main_components = _find_main_components(members, settings)
    members = salted_lookup(
        members, main_components, "leader", _ROWS_PER_PARTITION, "inner", group_sizes
    )
    n_blocks = F.col("n_blocks")
    n_probe_blocks = F.col("n_loose")
    build_blocks = F.transform(
        _all_blocks(n_probe_blocks),
        lambda row: row * n_blocks + _assign_block(n_blocks),
    )
    probe_blocks = F.transform(
        _all_blocks(n_blocks),
        lambda col: _assign_block(n_probe_blocks) * n_blocks + col,
    )
    is_main = F.col("label") == F.col("main")
    blocks = F.when(is_main, build_blocks).otherwise(
        F.array_union(build_blocks, probe_blocks)
    )
    return stored(_find_edges(members, blocks, settings), "links")


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _all_blocks(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)


def _find_edges(
    members: DataFrame, blocks: Column, settings: MinHashSettings
) -> DataFrame:
    """Shuffle each member to its ``blocks`` and find the edges within each block."""
    exploded = members.withColumn("block", F.explode(blocks)).select(
        F.xxhash64("leader", "block").alias("block"), "node", "label", "text"
    )
    partitioned = exploded.repartition("block").sortWithinPartitions("block", "node")
    return partitioned.mapInArrow(
        partial(_verify_candidates, settings=settings), "node long, parent long"
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.between_blanks(texts)
    sizes = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = words.grams(tuple(range(width)))[
        concat_ranges(words.offsets[:-1], sizes)
    ]
    return deduplicate_per_row(mix64(shingles), lengths_to_offsets(sizes))


def _list_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        shingles, offsets = _build_shingle_sets(batch["text"], width)
        sizes = np.diff(offsets)
        doc_metadata = batch.drop_columns("text").append_column("size", pa.array(sizes))
        rows = doc_metadata.take(np.repeat(np.arange(len(batch)), sizes))
        yield rows.append_column("shingle", pa.array(shingles.view(np.int64)))


def _half_keys(
    shingles: np.ndarray, offsets: np.ndarray, settings: MinHashSettings
) -> np.ndarray:
    """Return one row of half keys per set. The keys of an empty set are meaningless."""
    shape = (settings.n_halves, settings.minhashes_per_half)
    seeds = mix64(np.arange(1, math.prod(shape) + 1, dtype=np.uint64)).reshape(shape)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty_rows]
    shingles_u32 = shingles.astype(np.uint32)
    keys = np.zeros((len(offsets) - 1, len(seeds)), np.uint64)
    for key_index, key_seeds in enumerate(seeds):
        key = np.full(len(non_empty_rows), key_seeds[0])
        for multiplier in key_seeds.astype(np.uint32) | 1:
            key = chain(key, np.minimum.reduceat(shingles_u32 * multiplier, starts))
        keys[non_empty_rows, key_index] = key
    return keys


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, half keys and 128-bit fingerprint (null if empty or without an id)."""
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        shingles, offsets = _build_shingle_sets(batch["text"], settings.shingle_words)
        sizes = np.diff(offsets)
        is_unmatchable = (sizes == 0) | batch["doc_id"].is_null().to_numpy(
            zero_copy_only=False
        )
        fingerprint = [
            pa.array(
                np.diff(lengths_to_offsets(hashes.view(np.int64))[offsets]),
                mask=is_unmatchable,
            )
            for hashes in (shingles, mix64(shingles))
        ]
        keys = _half_keys(shingles, offsets, settings).view(np.int64)
        keys = pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )
        columns = [batch["doc_id"], sizes, *fingerprint, keys]
        yield pa.record_batch(
            columns, ["doc_id", "n_shingles", *_FINGERPRINT_COLUMNS, "half_keys"]
        )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "block", "text", _BATCH_BYTES):
        shingle_sets = _ShingleSets(batch["text"], batch["label"].to_numpy(), settings)
        block_bounds = [
            *np.flatnonzero(run_start_mask(batch["block"].to_numpy())),
            len(batch),
        ]
        roots = np.concatenate(
            [shingle_sets.roots(start, end) for start, end in pairwise(block_bounds)]
        )
        nodes = batch["node"].to_numpy()
        has_parent = nodes != nodes[roots]
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
        )


class _ShingleSets:
    """The full shingle sets of a batch. Rows with the same label are known to be connected."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, settings: MinHashSettings):
        shingles, self._offsets = _build_shingle_sets(texts, settings.shingle_words)
        self._sizes = np.diff(self._offsets)
        self._half_keys = _half_keys(shingles, self._offsets, settings)
        distinct_shingles, self._shingles = np.unique(shingles, return_inverse=True)
        self._marks = np.zeros(len(distinct_shingles), bool)
        self._labels = labels
        self._n_shared = self._count_shared()
        self._threshold = (
            Fraction(settings.threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def roots(self, start: int, end: int) -> np.ndarray:
        """For each row of a block, return the index of the first row in its connected component."""
        roots = np.arange(start, end)
        unvisited = roots[self._sizes[start:end] > 0]
        while len(unvisited) > 1:
            root, unvisited = unvisited[0], unvisited[1:]
            frontier = [root]
            while frontier and len(unvisited):
                is_match = self._linked(frontier.pop(), unvisited)
                roots[unvisited[is_match] - start] = root
                frontier.extend(unvisited[is_match])
                unvisited = unvisited[~is_match]
        return roots

    def _count_shared(self) -> np.ndarray:
        """Count each row's shingles that occur under another label, an upper bound on overlap."""
        labels = np.repeat(self._labels, self._sizes)
        label_by_shingle = np.empty(len(self._marks), np.int64)
        is_shared = np.zeros_like(self._marks)
        label_by_shingle[self._shingles] = labels
        is_shared[self._shingles[label_by_shingle[self._shingles] != labels]] = True
        return np.diff(lengths_to_offsets(is_shared[self._shingles])[self._offsets])

    def _is_enough(
        self, overlap: np.ndarray, row: int, other_rows: np.ndarray
    ) -> np.ndarray:
        numerator, denominator = self._threshold
        return denominator * overlap >= numerator * (
            self._sizes[row] + self._sizes[other_rows] - overlap
        )

    def _linked(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return a mask of ``other_rows`` that share a bucket with ``row`` and meet the threshold."""
        max_overlap = np.minimum(self._n_shared[other_rows], self._n_shared[row])
        has_different_label = self._labels[other_rows] != self._labels[row]
        candidate_idx = np.flatnonzero(
            has_different_label & self._is_enough(max_overlap, row, other_rows)
        )
        candidate_idx = candidate_idx[
            (self._half_keys[other_rows[candidate_idx]] == self._half_keys[row]).sum(
                axis=1
            )
            > 1
        ]
        is_match = np.zeros(len(other_rows), bool)
        if len(candidates := other_rows[candidate_idx]):
            row_shingles = self._shingles[self._offsets[row] : self._offsets[row + 1]]
            sizes = self._sizes[candidates]
            self._marks[row_shingles] = True
            hits = self._marks[
                self._shingles[concat_ranges(self._offsets[candidates], sizes)]
            ]
            self._marks[row_shingles] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64
            )
            is_match[candidate_idx] = self._is_enough(overlap, row, candidates)
        return is_match
