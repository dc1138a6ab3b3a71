"""Plan sequence packing from a histogram of piece lengths, using linear grouping.

Based on the bin packing algorithm of Fernandez de la Vega and Lueker (1981). Large pieces are
sorted by length, split into groups of equal cardinality and rounded up to each group's maximum.
This leaves few enough sizes for a linear programme to find the best mix of configurations. The
actual pieces are then assigned to the rounded slots, and small pieces are packed by best fit.

Sequences with the same layout are planned together, so running time and plan size depend on the
capacity and the number of groups, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 30


class Layout(NamedTuple):
    """A layout shared by `count` sequences, with `parts` as (length, piece count) pairs."""

    free: int
    count: int
    parts: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, num_pieces: int, count: int) -> "Layout":
        return Layout(
            self.free - length * num_pieces, count, (*self.parts, (length, num_pieces))
        )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[Layout]:
    """Return layouts with one slot per piece. Lengths up to `small_fraction * capacity` are small."""
    remaining = Counter(histogram)
    large = {
        n: count
        for n, count in remaining.items()
        if small_fraction * capacity < n < capacity
    }
    rounded = _linear_groups(large, num_groups)
    sizes = np.array(list(rounded), np.int64)
    demands = np.array(list(rounded.values()), np.float64)

    layouts = []
    unassigned = sorted(map(list, large.items()))
    for configuration, count in solve_configurations(sizes, demands, capacity):
        slot_sizes = np.repeat(sizes, configuration).tolist()
        layouts += _fill_slots(
            Layout(capacity, int(count + _TOLERANCE)), slot_sizes, unassigned
        )
    for layout in layouts:
        for length, num_pieces in layout.parts:
            remaining[length] -= num_pieces * layout.count
    return _pack_best_fit_decreasing(layouts, +remaining, capacity)


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Solve the LP relaxation that minimises the number of sequences.

    Returns (pieces per size, fractional sequence count) pairs. Uses the simplex method with column
    generation (Gilmore and Gomory, 1961). Every basis meets the demands exactly, so the result is
    feasible even if the pivot limit is reached before the optimum.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    counts = inverse @ demands
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + 1e-6:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(counts[candidates] / direction[candidates])]
        row = inverse[leaving] / direction[leaving]
        step = counts[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        counts = np.maximum(counts - step * direction, 0)
        basis[:, leaving], inverse[leaving], counts[leaving] = entering, row, step
    return zip(basis.T, counts, strict=True)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack to find the configuration with the highest total price."""
    value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.argsort(sizes):
        size, price = sizes[item], prices[item]
        if price <= value[size] + _TOLERANCE:
            continue
        for start in range(size, capacity + 1, size):
            end = min(start + size, capacity + 1)
            with_item = value[start - size : end - size] + price
            improved = with_item > value[start:end]
            value[start:end][improved], last_item[start:end][improved] = (
                with_item[improved],
                item,
            )
    configuration = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while last_item[remaining] >= 0:
        configuration[last_item[remaining]] += 1
        remaining -= sizes[last_item[remaining]]
    return configuration


def _linear_groups(histogram: Mapping[int, int], num_groups: int) -> dict[int, int]:
    """Count the pieces per rounded-up size, longest first. Groups that share a size are merged."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    demands, size, free_slots = {}, 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        if assigned := min(count, free_slots):
            demands[size] += assigned
            free_slots -= assigned
        if remaining := count - assigned:
            demands[length], size, free_slots = (
                remaining,
                length,
                -remaining % cardinality,
            )
    return demands


def _fill_slots(
    empty_layout: Layout, sizes: list[int], unassigned: list[list[int]]
) -> list[Layout]:
    """Fill each slot with the longest piece that fits, removing it from `unassigned`.

    `unassigned` holds [length, count] pairs in ascending order. The last slot also gets the slack
    that rounding left in the others, which would otherwise be too little for any small piece.
    Greedily taking the longest piece never leaves a later slot worse off.
    """
    layouts = [empty_layout] if empty_layout.count else []
    for slot, size in enumerate(sizes, start=1):
        filled = []
        for layout in layouts:
            remaining = layout.count
            max_length = size if slot < len(sizes) else layout.free
            while remaining and (index := bisect_left(unassigned, [max_length + 1])):
                length, available = unassigned[index - 1]
                num_assigned = min(remaining, available)
                filled.append(layout.adding(length, 1, num_assigned))
                remaining -= num_assigned
                unassigned[index - 1][1] -= num_assigned
                if num_assigned == available:
                    del unassigned[index - 1]
            if remaining:
                filled.append(layout._replace(count=remaining))
        layouts = filled
    return [layout for layout in layouts if layout.parts]


def _pack_best_fit_decreasing(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack each piece, longest first, into the fullest sequence it fits, or into a new one."""
    layouts = sorted(layouts)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(layouts, (length,))
            is_new = index == len(layouts)
            layout = Layout(capacity, remaining) if is_new else layouts.pop(index)
            num_pieces = min(layout.free // length, remaining)
            count = min(layout.count, remaining // num_pieces)
            insort(layouts, layout.adding(length, num_pieces, count))
            if count < layout.count and not is_new:
                insort(layouts, layout._replace(count=layout.count - count))
            remaining -= num_pieces * count
    return layouts
