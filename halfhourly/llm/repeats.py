"""Exact substring deduplication: find and remove long repeats in a corpus using suffix arrays.

A suffix array of the whole corpus is too large for one task, so suffixes are partitioned such that
equal windows always share a bucket. A window's *anchor* (minimiser) is the minimum hash of its
short substrings and depends only on its content. Consecutive windows usually share an anchor and
are grouped into one *segment*.

1. Split texts into segments. Only their positions and hashes are shuffled.
2. Discard segments whose anchor occurs once, as they contain no repeats. Count copies of the rest.
3. Suffix-sort each anchor's distinct segments together. Adjacent suffixes with a long enough
   common prefix are repeats.
4. Recurse on skewed anchors, which have too much distinct text for one sort, using longer anchors
   to partition their segments further. At the last level an anchor covers a whole window.

Word-level passages are found the same way, with each word encoded as a fixed-width code.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.llm.arrays import (
    HashSet,
    chain,
    run_start_mask,
    uint64_windows,
    flat_bytes,
    rebatch_by_bytes,
    rebatch_by_group,
    mix64,
    concat_ranges,
)
from halfhourly.llm.frames import (
    column_named,
    stored,
    unique_column_name,
    to_utf8_bytes,
)
from halfhourly.llm.suffix_array import build_lcp_array, build_suffix_array
from halfhourly.llm.words import Words, whitespace_token_spans
from halfhourly.operators.lookup import salted_lookup
from halfhourly.session import run_concurrently

Spans = list[tuple[int, int]]
# Encodes texts for comparison, returning the concatenated bytes and each text's start offset.
TextEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Each string has a composite key: the id hash and text hash for a document, or the anchor and
# content hash for a distinct segment.
_STRING_KEY = ["major", "minor"]
_SEGMENT_KEY = ["anchor", "digest"]
_SEGMENTS_SCHEMA = (
    "major long, minor long, start int, size int, anchor long, digest long, weight int"
)
_STRINGS_SCHEMA = (
    "major long, minor long, n_rows long, copies int, crowded boolean, data binary"
)
_SPANS_SCHEMA = "major long, minor long, start int, end int"
_SCAN_BYTES = 1 << 16
_STRETCH_BYTES = 1 << 20
_SEGMENT_BATCH_SIZE = 1 << 13
_SORT_BYTES = 1 << 18
_ROWS_PER_PARTITION = 500
_WORD_CODE_BYTES = 4
_FIRST_WHITESPACE_PATTERN = re.compile(rb"\s")
_LAST_WHITESPACE_PATTERN = re.compile(rb"(?s).*\s")


@dataclass(frozen=True)
class RepeatSettings:
    """The minimum repeat length (``min_bytes``) and per-anchor sort limit (``bucket_bytes``)."""

    min_bytes: int = 400
    bucket_bytes: int = 1 << 19

    def __post_init__(self):
        if self.min_bytes < 8:
            raise ValueError("min_bytes must be at least 8")

    @property
    def anchor_sizes(self) -> list[int]:
        """The anchor length at each level of recursive partitioning."""
        n = self.min_bytes
        return sorted({max(size, 8) for size in (min(n // 4, 48), n - n // 12, n)})


def with_repeats(
    documents: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    spell: TextEncoder = flat_bytes,
) -> DataFrame:
    """Add ``repeats``: the sorted, maximal runs of bytes covered by repeated substrings.

    Each run has a ``start`` and an exclusive ``end`` offset into ``text`` as encoded by ``spell``
    (UTF-8 by default). A substring of ``min_bytes`` is repeated if it also starts anywhere else, in
    the same text or another, even if the two overlap. Every occurrence is marked, so a duplicate
    row is fully covered.

    Null, empty or shorter texts have no runs, and long texts are searched in full. ``doc_id`` may
    be null or duplicated. Empty input gives empty output. Other columns are preserved; an existing
    ``repeats`` column is replaced.
    """
    return _join_runs(
        documents, _find_repeated_runs(documents, settings, spell), "repeats"
    )


def with_repeats_and_passages(
    documents: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    min_words: int = 50,
) -> DataFrame:
    """Add ``repeats`` (see ``with_repeats``) and ``without_passages``, text minus repeated passages.

    Fifty short words can fall below the byte threshold, and rewrapping a copy changes its bytes, so
    passages are also matched at the word level; see ``drop_repeated_passages``.
    All rows are kept, even if no text remains, and a null text stays null.
    """
    searches = [
        (settings, flat_bytes),
        (RepeatSettings(_WORD_CODE_BYTES * min_words), _encode_words),
    ]
    byte_runs, word_runs = run_concurrently(
        lambda search: _find_repeated_runs(documents, *search), searches
    )
    cleaned_text = _remove_spans_from_text(
        partial(_word_runs_to_byte_spans, min_words=min_words), "without_passages"
    ).cast("string")
    annotated = _join_runs(
        _join_runs(documents, byte_runs, "repeats"), word_runs, "without_passages"
    )
    return annotated.withColumn(
        "without_passages", F.when(F.isnotnull("text"), cleaned_text)
    )


def bytes_without_repeats() -> Column:
    """Return the text bytes outside the runs from ``with_repeats``. They may be invalid UTF-8."""
    return _remove_spans_from_text(lambda data, runs: runs)


def drop_repeats(
    documents: DataFrame,
    settings: RepeatSettings = RepeatSettings(),
    min_words: int = 0,
) -> DataFrame:
    """Remove runs of at least ``min_words`` words from ``text``, keeping partly covered words.

    Rows left blank by the removal are dropped. All other rows and columns are preserved.
    """

    def select_spans(data: bytes, runs: Spans) -> Spans:
        long_runs = [
            (start, end)
            for start, end in runs
            if len(data[start:end].split()) >= min_words
        ]
        return [_trim_span(data, start, end) for start, end in long_runs]

    return _remove_repeated_spans(documents, settings, flat_bytes, select_spans)


def drop_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every repeated sequence of ``min_words`` words from ``text``, whatever its byte length.

    Words are split on ASCII whitespace and A to Z are lowercased, so rewrapped or reindented copies
    also match. Words are compared by a 32-bit hash.

    Rows left blank by the removal, such as duplicate rows with enough words, are dropped. Null
    texts and all other rows and columns are preserved.
    """
    select_spans = partial(_word_runs_to_byte_spans, min_words=min_words)
    return _remove_repeated_spans(
        documents,
        RepeatSettings(_WORD_CODE_BYTES * min_words),
        _encode_words,
        select_spans,
    )


def _document_key() -> Column:
    return F.struct(
        F.xxhash64("doc_id").alias("major"), F.xxhash64("text").alias("minor")
    )


def _find_repeated_runs(
    documents: DataFrame, settings: RepeatSettings, spell: TextEncoder
) -> DataFrame:
    """Return the join key (``name``) and repeated ``runs`` of each document that has repeats."""
    texts = documents.select(
        _document_key().alias("name"), to_utf8_bytes("text").alias("data")
    )
    strings = texts.select("name.*", F.lit(1).alias("copies"), "data")
    spans = _find_repeated_spans(strings, settings, settings.anchor_sizes, spell)
    runs = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")
    doc_runs = (
        spans.groupBy(*_STRING_KEY)
        .agg(runs)
        .select(F.struct(*_STRING_KEY).alias("name"), "runs")
    )
    return stored(doc_runs, "repeats")


def _join_runs(documents: DataFrame, doc_runs: DataFrame, runs_col: str) -> DataFrame:
    join_key = unique_column_name(documents, "_name")
    doc_runs = doc_runs.toDF(join_key, runs_col).hint("merge")
    joined = documents.drop(runs_col).join(
        doc_runs, _document_key() == F.col(join_key), "left"
    )
    return joined.withColumn(runs_col, F.coalesce(runs_col, F.array())).drop(join_key)


def _word_runs_to_byte_spans(data: bytes, runs: Spans, min_words: int) -> Spans:
    """Map runs of word codes back to byte spans in the original text."""
    starts, ends = whitespace_token_spans(data)
    word_spans = [
        (-(-start // _WORD_CODE_BYTES), end // _WORD_CODE_BYTES) for start, end in runs
    ]
    return [
        (starts[first], ends[end - 1])
        for first, end in word_spans
        if end - first >= min_words
    ]


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.between_blanks(texts)
    return (
        mix64(words.hashes).astype(f"<u{_WORD_CODE_BYTES}").view(np.uint8),
        _WORD_CODE_BYTES * words.offsets,
    )


def _remove_repeated_spans(
    documents: DataFrame,
    settings: RepeatSettings,
    spell: TextEncoder,
    select_spans: Callable[[bytes, Spans], Spans],
) -> DataFrame:
    """Remove the spans returned by ``select_spans(data, runs)`` from each document."""
    packed = documents.select(
        "doc_id",
        "text",
        F.struct(*_columns_with_text_placeholder(documents)).alias("others"),
    )
    cleaned = with_repeats(packed, settings, spell).withColumn(
        "kept", _remove_spans_from_text(select_spans).cast("string")
    )
    is_modified = F.octet_length("kept") < F.zeroifnull(F.octet_length("text"))
    text = F.when(is_modified, F.col("kept")).otherwise(F.col("text"))
    filtered = cleaned.where(~is_modified | F.col("kept").rlike(r"\S"))
    return filtered.select(F.col("others").withField("text", text).alias("row")).select(
        "row.*"
    )


def _columns_with_text_placeholder(documents: DataFrame) -> list[Column]:
    """Return all columns, with a placeholder for ``text``, which is too large to duplicate."""
    return [
        F.lit("").alias(name) if name == "text" else column_named(name)
        for name in documents.columns
    ]


def _find_repeated_spans(
    strings: DataFrame,
    settings: RepeatSettings,
    anchor_sizes: list[int],
    spell: TextEncoder = flat_bytes,
) -> DataFrame:
    """Return the merged repeated spans of ``strings``, where each row counts ``copies`` times."""
    window, (anchor_size, *remaining_sizes) = settings.min_bytes, anchor_sizes
    if spell is flat_bytes:
        strings = strings.where(F.length("data") >= window)
    split = partial(
        _split_into_segments, window=window, anchor_size=anchor_size, spell=spell
    )
    segments = stored(strings.mapInArrow(split, _SEGMENTS_SCHEMA), "segments")

    anchors = segments.groupBy("anchor").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_rows")
    )
    anchors = stored(anchors.where("weight > 1").drop("weight"), "anchors")
    candidates = salted_lookup(
        segments, anchors, "anchor", _ROWS_PER_PARTITION, "inner", anchors
    )
    max_rows = settings.bucket_bytes // (2 * window)
    is_frequent = F.col("n_rows") > max_rows if remaining_sizes else F.lit(False)
    candidates = stored(
        candidates.withColumn("frequent", is_frequent).drop("n_rows"), "candidates"
    )

    distinct = candidates.groupBy(*_SEGMENT_KEY).agg(
        F.min(F.struct(*_STRING_KEY, "start", "size")).alias("first"),
        F.count("*").alias("n_rows"),
    )
    distinct = distinct.join(
        _find_skewed_anchors(candidates, settings.bucket_bytes), "anchor", "left"
    )
    distinct = distinct.selectExpr(
        *_SEGMENT_KEY, "n_rows", "first.*", "nvl(crowded, false) AS crowded"
    )
    segment_data = stored(
        _with_segment_bytes(distinct, strings, spell), "segment-bytes"
    )

    buckets = (
        segment_data.where("NOT crowded")
        .repartition("major")
        .sortWithinPartitions("major")
    )
    repeats = buckets.mapInArrow(
        partial(_find_repeats_in_buckets, window=window), _SPANS_SCHEMA
    )
    if not segment_data.where("crowded").isEmpty():
        repeats = repeats.union(
            _find_repeated_spans(
                segment_data.where("crowded"), settings, remaining_sizes
            )
        )

    segment_spans = repeats.groupBy(
        F.col("major").alias("anchor"), F.col("minor").alias("digest")
    ).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    occurrences = candidates.select(*_STRING_KEY, *_SEGMENT_KEY, "start")
    counts = segment_data.selectExpr("major AS anchor", "minor AS digest", "n_rows")
    joined = salted_lookup(
        occurrences, segment_spans, _SEGMENT_KEY, _ROWS_PER_PARTITION, "inner", counts
    )
    spans = joined.withColumn("span", F.explode("spans"))
    return _merge_spans(
        spans.selectExpr(
            *_STRING_KEY, "start + span.start AS start", "start + span.end AS end"
        )
    )


def _find_skewed_anchors(candidates: DataFrame, bucket_bytes: int) -> DataFrame:
    """Find anchors with too much text for one sort. Duplicates count once, as only one is sorted.

    Each covers over ``bucket_bytes`` of distinct segments, so there are few enough to broadcast.
    """
    distinct = candidates.where("frequent").select(*_SEGMENT_KEY, "size").distinct()
    anchors = distinct.groupBy("anchor").agg(
        (F.sum("size") > bucket_bytes).alias("crowded")
    )
    return F.broadcast(anchors.where("crowded"))


def _with_segment_bytes(
    segments: DataFrame, strings: DataFrame, spell: TextEncoder
) -> DataFrame:
    """Extract each distinct segment from its first occurrence as a standalone string."""
    segment_list = F.collect_list(
        F.struct(*_SEGMENT_KEY, "n_rows", "crowded", "start", "size")
    )
    segments_by_string = (
        segments.groupBy(*_STRING_KEY).agg(segment_list.alias("wanted")).hint("merge")
    )
    sources = (
        strings.select(*_STRING_KEY, "copies", "data")
        .join(segments_by_string, _STRING_KEY)
        .dropDuplicates(_STRING_KEY)
    )
    return sources.mapInArrow(
        partial(_extract_segment_bytes, spell=spell), _STRINGS_SCHEMA
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each string."""
    window_spec = Window.partitionBy(*_STRING_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(window_spec)).groupBy(
        *_STRING_KEY, "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _widen_window_aggregate(
    values: np.ndarray, current_width: int, width: int, merge: Callable
) -> np.ndarray:
    """Widen a sliding-window aggregate from ``current_width`` to ``width`` by repeated doubling."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _encode_and_chunk(
    batches: Iterable[pa.RecordBatch], window: int, spell: TextEncoder
) -> Iterator[pa.RecordBatch]:
    """Encode and chunk strings so each window is in exactly one chunk, at offset ``base``."""
    for batch in rebatch_by_bytes(batches, "data", _STRETCH_BYTES):
        data, offsets = spell(batch["data"])
        n_chunks = np.maximum((np.diff(offsets) - window) // _STRETCH_BYTES + 1, 0)
        rows = np.repeat(np.arange(len(batch)), n_chunks)
        base_offsets = _STRETCH_BYTES * concat_ranges(0, n_chunks)
        starts = offsets[rows] + base_offsets
        ends = np.minimum(starts + _STRETCH_BYTES + window - 1, offsets[rows + 1])
        metadata = (
            batch.drop_columns("data")
            .take(rows)
            .append_column("base", pa.array(base_offsets))
        )
        yield metadata.append_column("data", _slice_bytes(data, starts, ends))


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    view = memoryview(data)
    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([view[start:end].tobytes() for start, end in bounds], pa.binary())


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], window: int, anchor_size: int, spell: TextEncoder
) -> Iterator[pa.RecordBatch]:
    """Split strings into segments. A segment with ``weight`` > 1 may contain repeats by itself."""
    hashes_per_window = window - anchor_size + 1
    for batch in rebatch_by_bytes(
        _encode_and_chunk(batches, window, spell), "data", _SCAN_BYTES
    ):
        data, offsets = flat_bytes(batch["data"])
        hashes = _widen_window_aggregate(
            mix64(uint64_windows(data).copy()), 8, anchor_size, chain
        )
        anchors = _widen_window_aggregate(hashes, 1, hashes_per_window, np.minimum)

        is_start = run_start_mask(anchors)
        is_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_start)
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(anchors)), offsets[rows + 1] - window + 1
        )
        # The anchor never changes in periodic text, so split every ``hashes_per_window`` windows.
        n_segments = (
            np.maximum(ends - starts + hashes_per_window - 1, 0) // hashes_per_window
        )
        starts = np.repeat(starts, n_segments) + hashes_per_window * concat_ranges(
            0, n_segments
        )
        rows = np.repeat(rows, n_segments)
        ends = (
            np.minimum(np.repeat(ends, n_segments), starts + hashes_per_window)
            + window
            - 1
        )

        # A segment with two equal windows must contain its anchor at least twice.
        n_anchors = _count_occurrences(
            hashes, anchors[starts], starts, ends - anchor_size + 1
        )
        view = memoryview(data)
        bounds = zip(starts.tolist(), ends.tolist(), strict=True)
        digests = [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in bounds]
        yield pa.record_batch(
            {
                "major": batch["major"].take(rows),
                "minor": batch["minor"].take(rows),
                "start": (
                    starts - offsets[rows] + batch["base"].to_numpy()[rows]
                ).astype(np.int32),
                "size": (ends - starts).astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "digest": np.array(digests, np.uint64).view(np.int64),
                "weight": n_anchors * batch["copies"].to_numpy()[rows],
            }
        )


def _count_occurrences(
    hashes: np.ndarray, targets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the occurrences of each target hash in its corresponding range of ``hashes``."""
    unique_targets, target_ids = np.unique(targets, return_inverse=True)
    positions, matched_ids = HashSet(unique_targets).find(hashes)
    sorted_keys = np.sort(matched_ids * len(hashes) + positions)
    lower, upper = np.searchsorted(
        sorted_keys, target_ids * len(hashes) + [starts, ends]
    )
    return (upper - lower).astype(np.int32)


def _extract_segment_bytes(
    batches: Iterable[pa.RecordBatch], spell: TextEncoder
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "data", _STRETCH_BYTES):
        data, offsets = spell(batch["data"])
        all_segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        parent_rows = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
        for i in range(0, len(all_segments), _SEGMENT_BATCH_SIZE):
            segments, rows = (
                values[i : i + _SEGMENT_BATCH_SIZE]
                for values in (all_segments, parent_rows)
            )
            starts = offsets[rows] + segments["start"].to_numpy()
            copies = segments["n_rows"].to_numpy() * batch["copies"].to_numpy()[rows]
            yield pa.record_batch(
                {
                    "major": segments["anchor"],
                    "minor": segments["digest"],
                    "n_rows": segments["n_rows"],
                    "copies": np.minimum(copies, 2).astype(np.int32),
                    "crowded": segments["crowded"],
                    "data": _slice_bytes(
                        data, starts, starts + segments["size"].to_numpy()
                    ),
                }
            )


def _find_repeats_in_buckets(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans of segments, building one suffix array per batch of whole buckets."""
    for batch in rebatch_by_group(batches, "major", "data", _SORT_BYTES):
        data, offsets = flat_bytes(batch["data"])
        suffixes = build_suffix_array(data, window)
        # A suffix is valid only if its window ends within its own segment.
        n_windows = np.diff(offsets) - window + 1
        copies = np.zeros(len(data), np.int8)
        copies[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
            batch["copies"].to_numpy(), n_windows
        )
        suffixes = suffixes[copies[suffixes] > 0]

        matches_previous = build_lcp_array(data, suffixes, window) == window
        is_repeated = np.zeros(len(data), bool)
        is_repeated[suffixes] = (
            matches_previous | np.roll(matches_previous, -1) | (copies[suffixes] > 1)
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "major": batch["major"].take(rows),
                "minor": batch["minor"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "end": (ends + window - 1 - offsets[rows]).astype(np.int32),
            }
        )


def _remove_spans_from_text(
    select_spans: Callable[[bytes, Spans], Spans], runs_col: str = "repeats"
) -> Column:
    """Return the bytes of ``text`` without the spans returned by ``select_spans(data, runs)``."""

    def remove_spans(data: bytes, runs: list[dict]) -> bytes:
        spans = select_spans(data, [(run["start"], run["end"]) for run in runs])
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        return b"".join(
            data[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), repeats.to_pylist(), strict=True)
        return pa.array(
            [data and remove_spans(data, runs) for data, runs in rows], pa.binary()
        )

    # Texts without repeats stay in the JVM. The UDF is marked nondeterministic so a downstream
    # filter does not evaluate it twice.
    text_with_repeats = F.when(F.size(runs_col) > 0, to_utf8_bytes("text"))
    return F.coalesce(
        remove_spans_udf.asNondeterministic()(text_with_repeats, runs_col),
        to_utf8_bytes("text"),
    )


def _trim_span(data: bytes, start: int, end: int) -> tuple[int, int]:
    """Trim a span to word boundaries, or to UTF-8 character boundaries if it has no whitespace."""
    if start > 0 and (
        whitespace := _FIRST_WHITESPACE_PATTERN.search(data, start - 1, end)
    ):
        start = whitespace.end()
    if end < len(data) and (
        whitespace := _LAST_WHITESPACE_PATTERN.match(data, start, end + 1)
    ):
        end = min(whitespace.end(), end)
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
