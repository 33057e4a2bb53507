"""Pack documents into fixed-capacity training sequences, splitting as few as possible.

Only the histogram of piece lengths is collected to the driver. ``bin_plan`` turns it into a lookup
table giving the placement of the nth piece of each length, which is joined back to the pieces.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhourly.llm.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from halfhourly.llm.bin_plan import Placement, plan_bins
from halfhourly.llm.frames import with_row_number_by_hash, stored, unique_column_name
from halfhourly.llm.tokens import (
    MAX_BATCH_BYTES,
    Encoder,
    has_stable_positions,
    read_vocabulary,
)
from halfhourly.operators.frames import literal_table

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenise_into_pieces(
    documents: DataFrame, capacity: int, end_id: int, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` (token offset in the
    document), ``length`` and ``ids`` as little-endian uint32. All pieces but the first are full.

    Null or empty text encodes to just ``end_id``. Document ids may be null, and duplicate rows are
    each encoded. Invalid UTF-8 bytes are encoded as U+FFFD. Empty input gives no pieces. Other
    columns are ignored.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    new_encoder = partial(Encoder, vocabulary, has_stable_positions(vocabulary))
    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    encode_batches = partial(
        _encode_pieces, new_encoder=new_encoder, capacity=capacity, end_id=end_id
    )
    return texts.mapInArrow(encode_batches, _PIECES_SCHEMA)


def pack(pieces: DataFrame, capacity: int, n_groups: int = 256) -> DataFrame:
    """Assign each piece a ``sequence_id`` (contiguous from 0) and an ``offset`` in that sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises. Pieces of equal length are interchangeable and are ordered by a hash of ``doc_id`` and
    ``piece``, so the result doesn't depend on partitioning. Existing ``sequence_id`` and ``offset``
    columns are overwritten, and all other columns are preserved.
    """
    pieces = stored(pieces, "pieces")
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    plan = plan_bins(histogram, capacity, n_groups)

    rank_col = unique_column_name(pieces, "_rank")
    placement_col = unique_column_name(pieces, "_place")
    schema = ", ".join(f"{field} long" for field in Placement._fields)
    placements = literal_table(pieces.sparkSession, plan, schema).select(
        F.struct("*").alias(placement_col)
    )
    ranked = with_row_number_by_hash(pieces, "length", ["doc_id", "piece"], rank_col)
    placement = F.col(placement_col)
    relative_rank = F.col(rank_col) - placement["first_rank"]
    join_condition = (
        (F.col("length") == placement["length"])
        & (relative_rank >= 0)
        & (F.col(rank_col) < placement["end_rank"])
    )
    # Safe to broadcast: the plan has a few rows per possible length, regardless of the piece count.
    joined = ranked.join(F.broadcast(placements), join_condition)
    return joined.withColumns(
        {
            "sequence_id": placement["first_bin"]
            + F.call_function("div", relative_rank, placement["per_bin"]),
            "offset": placement["first_offset"]
            + relative_rank % placement["per_bin"] * placement["length"],
        }
    ).drop(rank_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and ``pieces`` metadata."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("members"))
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("members", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _encode_pieces(
    batches: Iterable[pa.RecordBatch],
    new_encoder: Callable[[], Encoder],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in rebatch_by_bytes(batches, "text", MAX_BATCH_BYTES):
        encoder = encoder or new_encoder()
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
        n_full, remainder = np.divmod(np.diff(offsets), capacity)
        row_indices = np.repeat(np.arange(len(batch)), n_full + 1)
        piece_indices = concat_ranges(0, n_full + 1)
        ends = remainder[row_indices] + 1 + capacity * piece_indices
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(token_ids, 4 * lengths_to_offsets(lengths)),
            }
        )
