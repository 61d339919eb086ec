"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), computed on a histogram of piece lengths.

Sequences with the same layout are represented as one pattern with a count. Plan size and planning time therefore
depend on the capacity rather than on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 20
_EPSILON = 1e-9


class Pattern(NamedTuple):
    """A layout of ``(length, copies)`` runs shared by ``count`` sequences, each with ``free`` remaining capacity."""

    free: int
    count: int
    runs: tuple[tuple[int, int], ...] = ()

    def extended(self, count: int, length: int, copies: int) -> "Pattern":
        return self._replace(
            free=self.free - length * copies,
            count=count,
            runs=(*self.runs, (length, copies)),
        )


def find_best_plan(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int,
    small_shares: Sequence[float],
) -> list[Pattern]:
    """Try each small-piece threshold and return the plan with the fewest sequences, preferring the first on ties.

    A lower threshold lets the configuration LP place more pieces, but also rounds more of them up. The best
    trade-off depends on the length distribution.
    """
    plans = (
        plan_sequences(histogram, capacity, groups, small_share)
        for small_share in small_shares
    )
    return min(plans, key=lambda patterns: sum(pattern.count for pattern in patterns))


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int, small_share: float
) -> list[Pattern]:
    """Build a packing plan for ``histogram[length]`` pieces of each length.

    Pieces no longer than ``small_share * capacity`` count as small and are placed by best fit instead of the LP.
    """
    large = {
        length: count
        for length, count in histogram.items()
        if small_share * capacity < length < capacity
    }
    queues = build_linear_groups(large, groups)
    sizes = np.array(list(queues), np.int64)
    demand = np.array(
        [sum(count for _, count in queue) for queue in queues.values()], float
    )

    patterns = []
    for slots, count in solve_configuration_lp(sizes, demand, capacity):
        filled = [Pattern(capacity, count)]
        for size in np.repeat(sizes, slots):
            filled = [
                subpattern
                for pattern in filled
                for subpattern in _fill_slot(pattern, queues[size])
            ]
        patterns += [pattern for pattern in filled if pattern.runs]

    remaining = Counter(
        {length: count for length, count in histogram.items() if length not in large}
    )
    for queue in queues.values():
        for length, count in queue:
            remaining[length] += count
    return pack_best_fit(patterns, remaining, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split pieces, longest first, into groups of equal cardinality and round each up to its group's maximum length.

    Returns a mapping from each rounded size to its original ``(length, count)`` runs.
    """
    group_size = -(-sum(histogram.values()) // groups)
    queues: dict[int, deque[tuple[int, int]]] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                queue = queues.setdefault(length, deque())
                free_slots = group_size
            assigned = min(count, free_slots)
            queue.append((length, assigned))
            count = count - assigned
            free_slots = free_slots - assigned
    return queues


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration LP and return ``(slots per size, sequence count)`` pairs, with counts rounded down.

    Uses the simplex method with column generation: a knapsack subproblem selects the entering configuration, so
    configurations are never enumerated.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / basis.diagonal())
    solution = basis_inverse @ demand
    lower_bound = sizes @ demand / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, solution.sum() / (dual_prices @ entering))
        if solution.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        direction = basis_inverse @ entering
        ratios = np.where(
            direction > _EPSILON, solution / np.maximum(direction, _EPSILON), np.inf
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        solution = np.maximum(solution - ratios[leaving] * direction, 0)
        basis_inverse[leaving], solution[leaving], basis[leaving] = (
            pivot_row,
            ratios[leaving],
            entering,
        )
    return [
        (slots, int(count))
        for slots, count in zip(basis, np.floor(solution + _EPSILON))
        if count
    ]


def pack_best_fit(
    patterns: list[Pattern], histogram: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Add pieces to ``patterns`` using best-fit decreasing, opening a new sequence when none has enough capacity."""
    patterns = sorted(patterns)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, length, key=lambda pattern: pattern.free)
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else Pattern(capacity, remaining)
            )
            copies = min(remaining, best_fit.free // length)
            count = min(best_fit.count, remaining // copies)
            insort(patterns, best_fit.extended(count, length, copies))
            if best_fit.runs and count < best_fit.count:
                insort(patterns, best_fit._replace(count=best_fit.count - count))
            remaining -= count * copies
    return patterns


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack by dynamic programming and return the number of slots per size.

    Capacities that differ by less than the smallest weight are computed in one vectorized step.
    """
    candidates = np.flatnonzero(prices > _EPSILON)
    weights = sizes[candidates]
    values = prices[candidates]
    # Negative capacities index into the second half of the array, where -inf marks them as infeasible.
    best_values = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    min_weight = weights.min()
    for start in range(min_weight, capacity + 1, min_weight):
        capacities = np.arange(start, min(start + min_weight, capacity + 1))
        best_values[capacities] = (
            best_values[capacities[:, None] - weights] + values
        ).max(axis=1)

    slots = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while remaining >= min_weight:
        best_item = (best_values[remaining - weights] + values).argmax()
        slots[candidates[best_item]] += 1
        remaining -= weights[best_item]
    return slots


def _fill_slot(pattern: Pattern, queue: deque[tuple[int, int]]) -> list[Pattern]:
    """Fill one slot in each sequence of ``pattern`` with a piece from ``queue``, at its original length."""
    subpatterns, remaining = [], pattern.count
    while remaining and queue:
        length, count = queue.popleft()
        assigned = min(remaining, count)
        if assigned < count:
            queue.appendleft((length, count - assigned))
        subpatterns.append(pattern.extended(assigned, length, 1))
        remaining -= assigned
    return (
        [*subpatterns, pattern._replace(count=remaining)] if remaining else subpatterns
    )
