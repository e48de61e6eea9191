"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Items of equal length are interchangeable, as are bins with the same contents. All functions operate on their
counts, so the cost scales with bin capacity rather than the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

LARGE_SHARE = 1 / 4
GROUPS = 256
_TOLERANCE = 1e-9


class BinGroup(NamedTuple):
    """A group of ``count`` identical bins, each holding items of the given ``lengths``."""

    lengths: tuple[int, ...]
    count: int


def plan_bins(
    histogram: Mapping[int, int],
    capacity: int,
    large_share: float = LARGE_SHARE,
    groups: int = GROUPS,
) -> list[BinGroup]:
    """Pack ``histogram[length]`` items of each length, approximately minimizing the number of bins.

    Items above ``large_share`` of the capacity are split, longest first, into groups of equal cardinality and rounded
    up to their group's maximum length. A linear program chooses the bin count for each configuration of rounded sizes.
    The actual items then replace the rounded ones, and the remaining items are packed with best-fit decreasing.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    large_items = {
        length: count
        for length, count in histogram.items()
        if large_share * capacity < length < capacity
    }
    runs_by_size = _group_by_rounded_size(large_items, groups)
    demand = {
        size: sum(count for _, count in runs) for size, runs in runs_by_size.items()
    }
    bins = [
        actual
        for rounded in _solve_configuration_lp(demand, capacity)
        for actual in _assign_actual_items(rounded, runs_by_size)
    ]

    unassigned = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_items
        }
    )
    for runs in runs_by_size.values():
        for length, count in runs:
            unassigned[length] += count
    return best_fit_decreasing(unassigned, capacity, bins)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, initial_bins: Iterable[BinGroup] = ()
) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin that fits it, opening a new bin if none does."""

    def get_free_space(bins: BinGroup) -> int:
        return capacity - sum(bins.lengths)

    sorted_bins = sorted(initial_bins, key=get_free_space)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(sorted_bins, length, key=get_free_space)
            best_fit = (
                sorted_bins.pop(index)
                if index < len(sorted_bins)
                else BinGroup((), remaining)
            )
            # A bin remains the best fit until this length no longer fits, so assign several items at once.
            items_per_bin = min(get_free_space(best_fit) // length, remaining)
            bins_used = min(best_fit.count, remaining // items_per_bin)
            insort(
                sorted_bins,
                BinGroup(best_fit.lengths + (length,) * items_per_bin, bins_used),
                key=get_free_space,
            )
            if best_fit.lengths and bins_used < best_fit.count:
                insort(
                    sorted_bins,
                    BinGroup(best_fit.lengths, best_fit.count - bins_used),
                    key=get_free_space,
                )
            remaining -= bins_used * items_per_bin
    return sorted_bins


def _group_by_rounded_size(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[list[int]]]:
    """Map each rounded size to the ``[length, count]`` runs that were rounded up to it, longest first."""
    cardinality = -(-sum(histogram.values()) // groups)
    runs_by_size: dict[int, deque[list[int]]] = {}
    size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            runs_by_size.setdefault(size, deque()).append([length, num_assigned])
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return runs_by_size


def _solve_configuration_lp(demand: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Minimize the bins needed to meet demand by column generation (Gilmore and Gomory), then round counts down."""
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    demand_vector = np.array([demand[size] for size in sizes], float)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands: equal group sizes cause degeneracy, which would stall the simplex method.
    perturbed_demand = (
        demand_vector
        / demand_vector.mean()
        * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    )
    solution = inverse @ perturbed_demand
    while True:
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices[entering].sum() <= 1 + 1e3 * _TOLERANCE:
            break
        direction = inverse[:, entering].sum(axis=1)
        ratios = np.where(
            direction > _TOLERANCE, solution / np.maximum(direction, _TOLERANCE), np.inf
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        is_nonzero = np.abs(direction) > _TOLERANCE
        inverse[is_nonzero] -= np.outer(direction[is_nonzero], pivot_row)
        solution -= ratios[leaving] * direction
        inverse[leaving], solution[leaving] = pivot_row, ratios[leaving]
        basis[leaving] = np.bincount(entering, minlength=len(sizes))
    counts = np.floor(inverse @ demand_vector + 1e-6)
    return [
        BinGroup(tuple(np.repeat(sizes, row).tolist()), int(count))
        for row, count in zip(basis, counts)
        if count > 0
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> list[int]:
    """Solve the unbounded knapsack problem and return indices into ``sizes``, which must be in ascending order."""
    nondominated = np.flatnonzero(
        prices > np.maximum.accumulate(np.concatenate([[0], prices[:-1]])) + _TOLERANCE
    )
    lengths = sizes[nondominated]
    values = prices[nondominated]
    # Pad with -inf so that negative capacities, which index from the end, are infeasible.
    best_values = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    for start in range(lengths[0], capacity + 1, lengths[0]):
        capacities = np.arange(start, min(start + lengths[0], capacity + 1))
        best_values[capacities] = (
            best_values[capacities - lengths[:, None]] + values[:, None]
        ).max(axis=0)
    selected, free_space = [], capacity
    while free_space >= lengths[0]:
        best_index = (best_values[free_space - lengths] + values).argmax()
        selected.append(nondominated[best_index])
        free_space -= lengths[best_index]
    return selected


def _assign_actual_items(
    rounded: BinGroup, runs_by_size: Mapping[int, deque[list[int]]]
) -> Iterator[BinGroup]:
    """Replace rounded sizes with actual items, removing those items from ``runs_by_size`` in place."""
    remaining = rounded.count
    while remaining:
        slot_counts = Counter(size for size in rounded.lengths if runs_by_size[size])
        if not slot_counts:
            return
        count = max(
            min(
                remaining,
                *(
                    runs_by_size[size][0][1] // num_slots
                    for size, num_slots in slot_counts.items()
                ),
            ),
            1,
        )
        lengths = []
        for runs in (
            runs_by_size[size] for size in slot_counts.elements() if runs_by_size[size]
        ):
            lengths.append(runs[0][0])
            runs[0][1] -= count
            if not runs[0][1]:
                runs.popleft()
        yield BinGroup(tuple(lengths), count)
        remaining -= count
