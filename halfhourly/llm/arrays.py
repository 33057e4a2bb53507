"""NumPy and Arrow helpers for the work inside one task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of two hashes, which depends on their order."""
    joined = first * _GOLDEN_RATIO_64
    joined ^= joined >> 29
    joined += second
    return joined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some adjacent runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def deduplicate_per_row(
    values: np.ndarray, offsets: np.ndarray, copies: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values in order, at most ``copies`` of each, and new offsets. Sorts in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:end].sort()
    is_kept = np.ones(len(values), bool)
    is_kept[copies:] = values[copies:] != values[:-copies]
    is_kept[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), copies))] = True
    kept = np.flatnonzero(is_kept)
    return values[kept], np.searchsorted(kept, offsets)


class HashSet:
    """Sorted, distinct hashes behind a bitmap, which turns away most strangers in one step."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._mask = (1 << min(max(len(hashes).bit_length() + 6, 16), 26)) - 1
        self._present = np.zeros(self._mask + 1, bool)
        self._present[hashes & self._mask] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the wanted hashes that are in the set, and their places in it."""
        likely = np.flatnonzero(self._present[(wanted & self._mask).astype(np.intp)])
        places = np.searchsorted(self.hashes, wanted[likely]).clip(
            max=len(self.hashes) - 1
        )
        found = self.hashes[places] == wanted[likely]
        return likely[found], places[found]


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets. A null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a little-endian number, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut a column into runs of rows of about ``max_bytes``, to bound the working memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // max_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``max_bytes`` of one column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch[column], max_bytes)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like ``in_portions`` for rows sorted by ``key``, but never parting the rows of a key."""
    held = []
    for batch in rebatch_by_bytes(batches, column, max_bytes):
        keys = batch[key].to_numpy()
        continued = (
            int(np.count_nonzero(keys == held[-1][key][-1].as_py()))
            if held
            else len(keys)
        )
        if continued:
            held.append(batch[:continued])
        if continued < len(keys):
            yield pa.concat_batches(held)
            held = [batch[continued:]]
    if held:
        yield pa.concat_batches(held)
