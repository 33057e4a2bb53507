"""Plan a bin packing from a histogram of item lengths, using linear grouping.

Follows the approximation scheme of Fernandez de la Vega and Lueker (1981):

1. Sort the large items, split them into groups of equal cardinality, and round each length up to
   its group's maximum.
2. Solve the configuration LP over the few remaining sizes to get a bin count per configuration.
3. Replace the rounded size in each slot with an actual length.
4. Pack the small items, and any large items left over from rounding the LP solution, by best fit.

Bins with identical contents are run-length encoded, so time and memory depend on the capacity
rather than on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Relative optimality gap allowed in the configuration LP's bin count.
_TOLERANCE = 2e-4


class Placement(NamedTuple):
    """Bin assignment for the items of one length with ranks in ``[first_rank, end_rank)``.

    The items fill consecutive bins starting at ``first_bin``. Each bin holds ``per_bin`` of them
    contiguously, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    per_bin: int
    first_bin: int
    first_offset: int


class _BinRun(NamedTuple):
    """A run of ``n_bins`` identical bins, with ``contents`` as (length, count) pairs."""

    room: int
    n_bins: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(
    histogram: Mapping[int, int],
    capacity: int,
    n_groups: int = 256,
    small_item_ratio: float = 0.125,
    refit_last_slot: bool = False,
) -> list[Placement]:
    """Assign all items to bins. Lengths up to ``small_item_ratio * capacity`` count as small.

    Rounding wastes about one bin in every ``n_groups``. With few groups, ``refit_last_slot``
    recovers most of that overhead by leaving each configuration's smallest slot to best fit.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    large = {
        n: count
        for n, count in histogram.items()
        if small_item_ratio * capacity < n < capacity
    }
    groups = group_lengths_linearly(large, n_groups)
    sizes = sorted(groups)
    demands = [sum(count for _, count in groups[size]) for size in sizes]
    runs = []
    for configuration, n_bins in _solve_configuration_lp(sizes, demands, capacity):
        slots = configuration[: max(len(configuration) - refit_last_slot, 1)]
        runs += _fill_slots([groups[size] for size in slots], n_bins, capacity)

    remaining = Counter(histogram)
    for run in runs:
        for length, per_bin in run.contents:
            remaining[length] -= per_bin * run.n_bins
    return _build_placements(_best_fit(runs, +remaining, capacity))


def group_lengths_linearly(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque]:
    """Map each rounded size to its original (length, count) pairs, longest first."""
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups, size, free_slots = {}, 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            groups.setdefault(size, deque()).append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _solve_configuration_lp(
    sizes: list[int], demands: list[int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP by column generation and round the solution down."""
    if not sizes:
        return []
    sizes = np.array(sizes)
    demands = np.array(demands)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to keep the simplex method from cycling on degenerate pivots.
    solution = inverse @ (
        demands + np.random.default_rng(0).uniform(1e-4, 1e-3, len(sizes))
    )
    while True:
        column, value = _solve_knapsack(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + _TOLERANCE:
            break
        direction = inverse[:, column > 0] @ column[column > 0]
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        step = solution[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        solution -= step * direction
        inverse -= np.outer(direction, pivot_row)
        basis[leaving], solution[leaving], inverse[leaving] = column, step, pivot_row

    configurations = []
    for column, lp_bins in zip(basis, solution, strict=True):
        n_bins = min(
            int(lp_bins + 0.01), int((demands[column > 0] // column[column > 0]).min())
        )
        if n_bins > 0:
            demands -= n_bins * column
            configurations.append((np.repeat(sizes, column)[::-1].tolist(), n_bins))
    return configurations


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, float]:
    """Solve the unbounded knapsack problem, returning the count per size and the total value."""
    # Negative indexes wrap into the upper half, where -inf marks a size that doesn't fit.
    best = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        feasible = slice(np.searchsorted(sizes, capacities[-1], "right"))
        values = best[capacities[:, None] - sizes[feasible]] + prices[feasible]
        best[capacities] = values.max(axis=1, initial=0)
    column = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while best[remaining_capacity] > 0:
        size_idx = np.argmax(best[remaining_capacity - sizes] + prices)
        column[size_idx] += 1
        remaining_capacity -= sizes[size_idx]
    return column, best[capacity]


def _fill_slots(slots: list[deque], n_bins: int, capacity: int) -> list[_BinRun]:
    """Fill ``n_bins`` bins of one configuration with actual lengths from each slot's group."""
    slot_items = [_pop_items(group, n_bins) for group in slots]
    runs = []
    while slot_items[0]:
        run_size = min(slot[0][1] for slot in slot_items)
        lengths = [_pop_items(slot, run_size)[0][0] for slot in slot_items]
        runs.append(
            _BinRun(capacity - sum(lengths), run_size, tuple(Counter(lengths).items()))
        )
    return runs


def _pop_items(length_counts: deque, n_items: int) -> deque:
    """Pop the first ``n_items`` items from a deque of (length, count) pairs."""
    popped = deque()
    while n_items:
        length, count = length_counts.popleft()
        if count > n_items:
            length_counts.appendleft((length, count - n_items))
        popped.append((length, min(count, n_items)))
        n_items -= popped[-1][1]
    return popped


def _best_fit(
    runs: list[_BinRun], histogram: Mapping[int, int], capacity: int
) -> list[_BinRun]:
    """Pack items by best-fit decreasing, opening a new bin when no existing bin has space."""
    runs = sorted(runs)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            run_idx = bisect_left(runs, (length,))
            run = (
                runs.pop(run_idx)
                if run_idx < len(runs)
                else _BinRun(capacity, count, ())
            )
            # A bin remains the best fit until it has no space for another item of this length.
            per_bin = min(run.room // length, count)
            n_bins = min(run.n_bins, count // per_bin)
            contents = (*run.contents, (length, per_bin))
            insort(runs, _BinRun(run.room - per_bin * length, n_bins, contents))
            if run.contents and n_bins < run.n_bins:
                insort(runs, run._replace(n_bins=run.n_bins - n_bins))
            count -= per_bin * n_bins
    return runs


def _build_placements(runs: list[_BinRun]) -> list[Placement]:
    placements, ranks, first_bin = [], Counter(), 0
    for run in runs:
        offset = 0
        for length, per_bin in run.contents:
            end = ranks[length] + per_bin * run.n_bins
            placements.append(
                Placement(length, ranks[length], end, per_bin, first_bin, offset)
            )
            ranks[length], offset = end, offset + per_bin * length
        first_bin += run.n_bins
    return placements
