"""Exact token counts, including for documents too long to encode in one piece.

Long texts are split into overlapping chunks that are encoded in separate tasks. Tokens near a chunk
boundary may be wrong, since the boundary can fall inside a word. Adjacent chunks are therefore
merged at a *split point*: a byte offset in their overlap that is a token boundary in both and is
provably stable (see ``tokens``). If any overlap has no split point, the text is retried with larger
overlaps.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfhourly.llm.arrays import (
    flat_bytes,
    rebatch_by_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from halfhourly.llm.frames import stored, to_utf8_bytes
from halfhourly.llm.tokens import (
    MAX_BATCH_BYTES,
    Encoder,
    has_stable_positions,
    read_vocabulary,
    stable_positions,
)

_TEXT_KEY = ["id_hash", "text_hash"]
_CHUNKS_SCHEMA = "id_hash long, text_hash long, start long, head_end long, tail_start long, data binary"
_BOUNDARIES_SCHEMA = (
    "id_hash long, text_hash long, start long, n_tokens long, "
    "head map<long, long>, tail map<long, long>"
)
_OVERLAP_GROWTH_FACTOR = 8


def count_tokens(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    chunk_bytes: int = 1 << 15,
    overlap_bytes: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``documents``.

    Counts match encoding the whole text at once without adding special tokens. Null text is treated
    as empty, and invalid UTF-8 is encoded as U+FFFD. IDs may be null or duplicated. Empty input
    produces no rows, and other columns are ignored.
    """
    if min(chunk_bytes, overlap_bytes) < 4:
        raise ValueError(
            "a chunk and an overlap must hold at least one character of four bytes"
        )
    vocabulary = read_vocabulary(vocabulary_path)
    supports_chunking = has_stable_positions(vocabulary)
    new_encoder = partial(Encoder, vocabulary, supports_chunking)
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
        F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        F.make_valid_utf8("text").cast("binary").alias("data"),
    )
    should_chunk = (F.col("n_bytes") > chunk_bytes) & F.lit(supports_chunking)
    unchunked_texts = texts.where(~should_chunk).select("doc_id", "n_bytes", "data")
    unchunked_counts = unchunked_texts.mapInArrow(
        partial(_count_unchunked_tokens, new_encoder=new_encoder),
        "doc_id long, n_bytes long, n_tokens long",
    )

    long_texts = pending_texts = texts.where(should_chunk)
    aligned_counts = []
    while True:
        counts = stored(
            _spliced(pending_texts, new_encoder, chunk_bytes, overlap_bytes), "counts"
        )
        aligned_counts.append(counts.where("is_aligned"))
        unaligned_counts = counts.where("NOT is_aligned")
        if unaligned_counts.isEmpty():
            break
        pending_texts = stored(
            pending_texts.join(unaligned_counts, _TEXT_KEY, "semi"), "unaligned"
        )
        overlap_bytes *= _OVERLAP_GROWTH_FACTOR
    chunked_counts = long_texts.drop("data").join(
        reduce(DataFrame.union, aligned_counts), _TEXT_KEY
    )
    return unchunked_counts.union(chunked_counts.select(*unchunked_counts.columns))


def _spliced(
    texts: DataFrame,
    new_encoder: Callable[[], Encoder],
    chunk_bytes: int,
    overlap_bytes: int,
) -> DataFrame:
    """Compute each text's ``n_tokens`` from its chunks. Only valid where ``is_aligned`` is true."""
    # Chunks span at least two overlaps, so their head and tail split points can't cross.
    split_texts = partial(
        _split_into_chunks,
        stride=max(chunk_bytes, 2 * overlap_bytes),
        overlap=overlap_bytes,
    )
    chunks = (
        texts.select(*_TEXT_KEY, "data")
        .mapInArrow(split_texts, _CHUNKS_SCHEMA)
        .dropDuplicates([*_TEXT_KEY, "start"])
    )
    boundaries = chunks.mapInArrow(
        partial(_find_token_boundaries, new_encoder=new_encoder), _BOUNDARIES_SCHEMA
    )

    chunk_window = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    chunk_pairs = boundaries.withColumn("next_head", F.lead("head").over(chunk_window))
    split_point = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    # Before the split point, count this chunk's tokens instead of the next chunk's.
    token_delta = F.try_element_at("tail", split_point) - F.try_element_at(
        "next_head", split_point
    )
    net_tokens = F.when(F.isnull("next_head"), F.col("n_tokens")).otherwise(token_delta)
    return chunk_pairs.groupBy(*_TEXT_KEY).agg(
        F.sum(net_tokens).alias("n_tokens"),
        F.every(net_tokens.isNotNull()).alias("is_aligned"),
    )


def _count_unchunked_tokens(
    batches: Iterable[pa.RecordBatch], new_encoder: Callable[[], Encoder]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in rebatch_by_bytes(batches, "data", MAX_BATCH_BYTES):
        encoder = encoder or new_encoder()
        _, offsets = encoder.encode(batch["data"])
        yield batch.drop_columns("data").append_column(
            "n_tokens", pa.array(np.diff(offsets))
        )


def _split_into_chunks(
    batches: Iterable[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into overlapping chunks on UTF-8 character boundaries.

    Each chunk overlaps the previous one up to ``head_end`` and the next one from ``tail_start``.
    """
    for batch in rebatch_by_bytes(batches, "data", MAX_BATCH_BYTES):
        chunks = []
        for row in batch.to_pylist():
            data = row["data"]
            for offset in range(0, max(len(data) - overlap, 1), stride):
                start, head_end, tail_start, end = (
                    _align_to_character_start(data, offset + delta)
                    for delta in (0, overlap, stride, stride + overlap)
                )
                bounds = {
                    "start": start,
                    "head_end": head_end,
                    "tail_start": tail_start,
                }
                chunks.append(
                    {key: row[key] for key in _TEXT_KEY}
                    | bounds
                    | {"data": data[start:end]}
                )
        yield pa.RecordBatch.from_pylist(chunks)


def _align_to_character_start(data: bytes, position: int) -> int:
    while position < len(data) and data[position] & 0xC0 == 0x80:
        position -= 1
    return min(position, len(data))


def _find_token_boundaries(
    batches: Iterable[pa.RecordBatch], new_encoder: Callable[[], Encoder]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in rebatch_by_bytes(batches, "data", MAX_BATCH_BYTES):
        if encoder is None:
            encoder = new_encoder()
            token_bytes = encoder.token_bytes()
        yield _candidate_split_points(batch, encoder, token_bytes)


def _candidate_split_points(
    chunks: pa.RecordBatch, encoder: Encoder, token_bytes: np.ndarray
) -> pa.RecordBatch:
    """Map the candidate split points in each chunk's overlaps to the number of preceding tokens."""
    data, offsets = flat_bytes(chunks["data"])
    token_ids, token_offsets = encoder.encode(chunks["data"])
    token_starts = lengths_to_offsets(token_bytes[token_ids])
    stable_token_indices = np.flatnonzero(stable_positions(data)[token_starts])
    split_points = token_starts[stable_token_indices]
    shifts = offsets[:-1] - chunks["start"].to_numpy()

    def map_split_points_between(low: np.ndarray, high: np.ndarray) -> pa.Array:
        first = np.searchsorted(split_points, low, "right")
        counts = np.maximum(np.searchsorted(split_points, high) - first, 0)
        indices = concat_ranges(first, counts)
        rows = np.repeat(np.arange(len(chunks)), counts)
        n_tokens_before = stable_token_indices[indices] - token_offsets[rows]
        return pa.MapArray.from_arrays(
            lengths_to_offsets(counts),
            split_points[indices] - shifts[rows],
            n_tokens_before,
        )

    return pa.record_batch(
        {name: chunks[name] for name in (*_TEXT_KEY, "start")}
        | {
            "n_tokens": np.diff(token_offsets),
            "head": map_split_points_between(
                offsets[:-1], chunks["head_end"].to_numpy() + shifts
            ),
            "tail": map_split_points_between(
                chunks["tail_start"].to_numpy() + shifts, offsets[1:]
            ),
        }
    )
