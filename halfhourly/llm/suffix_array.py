"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of a byte array within a single task.

Suffixes are compared on their first ``depth`` bytes only, which is enough to find repeats of that
length. The data is treated as zero-padded at the end.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from halfhourly.llm.arrays import (
    run_start_mask,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
)

_PAIR_BATCH_SIZE = 1 << 12


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the suffixes of ``data`` in sorted order."""
    # Append a zero sentinel to represent the padding. It is the smallest suffix.
    data = np.append(data, np.uint8(0))
    is_s_type = _s_type_mask(data)
    sorted_s_type = _sort_directly(data, np.flatnonzero(is_s_type[:-1]), depth)
    return _induced_sort(data, is_s_type, np.append(len(data) - 1, sorted_s_type))[1:]


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous one, up to ``depth``."""
    lengths = np.zeros(len(suffixes), np.int64)
    pending_pairs = np.arange(1, len(suffixes))
    # Most adjacent suffixes differ within a few bytes, so only the rest are compared at full width.
    for width in (min(16, depth), depth):
        windows = _sliding_windows(data, width)
        for start in range(0, len(pending_pairs), _PAIR_BATCH_SIZE):
            indices = pending_pairs[start : start + _PAIR_BATCH_SIZE]
            differs = windows[suffixes[indices]] != windows[suffixes[indices - 1]]
            first_mismatch = differs.argmax(axis=1)
            lengths[indices] = np.where(
                (first_mismatch > 0) | differs[:, 0], first_mismatch, width
            )
        pending_pairs = np.flatnonzero(lengths == width)
    return lengths


def _sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([data, np.zeros(width, np.uint8)]), width)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, which are smaller than the suffix at the next position.

    A suffix is S-type if its leading run of equal bytes is followed by a larger byte.
    """
    starts = np.flatnonzero(run_start_mask(data))
    is_s_type_run = np.append(data[starts[:-1]] < data[starts[1:]], True)
    return np.repeat(is_s_type_run, np.diff(starts, append=len(data)))


def _sort_directly(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Stage one: sort by the 8-byte prefix as an integer, breaking ties on all ``depth`` bytes."""
    prefixes = uint64_windows(data)[positions].byteswap()
    order = np.argsort(prefixes)
    positions = positions[order]
    is_run_start = run_start_mask(prefixes[order])
    tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    width = max(depth, 8)
    sort_keys = _sliding_windows(data, width)[positions[tied]].view(f"V{width}").ravel()
    positions[tied] = positions[tied][np.argsort(sort_keys, kind="stable")]
    return positions


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Stage two: insert each L-type suffix when the scan reaches its successor.

    Suffixes with the same first byte form a bucket, with the S-type ones at its end. An L-type
    suffix is greater than its successor, so it is always inserted ahead of the scan.
    """
    bucket_bounds = lengths_to_offsets(np.bincount(data, minlength=256))
    n_s_type = np.bincount(data[sorted_s_type], minlength=256)
    suffixes = np.empty(len(data), np.int64)
    suffixes[concat_ranges(bucket_bounds[1:] - n_s_type, n_s_type)] = sorted_s_type
    bucket_heads = bucket_bounds[:-1].copy()

    def scan(start: int, end: int) -> None:
        # Position 0 has no predecessor; index -1 wraps to the sentinel, which counts as S-type.
        predecessors = suffixes[start:end] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        first_bytes = data[predecessors]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[concat_ranges(bucket_heads, counts)] = predecessors[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        cursor = bucket_bounds[byte]
        while cursor < (head := bucket_heads[byte]):
            scan(cursor, head)
            cursor = head
        scan(cursor, bucket_bounds[byte + 1])
    return suffixes
