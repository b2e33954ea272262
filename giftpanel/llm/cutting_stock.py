"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, Operations Research 1961).

The input is a histogram of item sizes, so the runtime depends only on the bin capacity, not on the number of items.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_

import numpy as np

Pattern = tuple[int, ...]

RELATIVE_GAP = 5e-4
MAX_PRICING_ITERATIONS = 100

_EPSILON = 1e-7


def plan_patterns(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return patterns (item sizes that fit in one bin) and their bin counts, meeting the demand exactly.

    The LP relaxation's solution is rounded down, then rounded up where the remaining demand allows. The few
    leftover items are packed greedily, filling each bin as much as possible.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    remaining = np.array([demand[size] for size in sizes])
    patterns, usage = solve_relaxation(sizes, remaining, capacity)
    integer_part, fractional_part = np.divmod(usage + _EPSILON, 1)
    plan: dict[Pattern, int] = {}

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        in_pattern = pattern > 0
        if (
            n := int(
                min(max_bins, (remaining[in_pattern] // pattern[in_pattern]).min())
            )
        ) > 0:
            remaining[in_pattern] -= n * pattern[in_pattern]
            items = tuple(np.repeat(sizes, pattern)[::-1].tolist())
            plan[items] = plan.get(items, 0) + n

    for pattern, n_bins in zip(patterns, integer_part):
        allocate_bins(pattern, n_bins)
    for idx in np.argsort(-fractional_part, kind="stable")[
        : np.count_nonzero(fractional_part >= 0.5)
    ]:
        allocate_bins(patterns[idx], 1)
    while remaining.any():
        allocate_bins(_find_fullest_pattern(sizes, remaining, capacity), np.inf)
    return list(plan.items())


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise bins in the LP relaxation. Return one pattern per size, as rows of counts, and their fractional usage.

    Uses the revised simplex method. A knapsack pricing step over the duals finds patterns with negative reduced
    cost, which enter the basis. Stops within :data:`RELATIVE_GAP` of a lower bound, or after
    :data:`MAX_PRICING_ITERATIONS` iterations with the best solution so far, which still meets the full demand.
    """
    basis, usage = _build_greedy_basis(sizes, demand, capacity)
    basis_inv = np.linalg.inv(basis.T)
    duals = basis_inv.sum(axis=0)
    lower_bound = sizes @ demand / capacity
    for _ in range(MAX_PRICING_ITERATIONS):
        columns = np.array(list(find_best_patterns(sizes, duals, capacity)), float)
        lower_bound = max(lower_bound, usage.sum() / max((columns @ duals).max(), 1))
        if usage.sum() <= lower_bound * (1 + RELATIVE_GAP):
            break
        for _ in range(len(columns)):
            gains = columns @ duals - 1
            entering = gains.argmax()
            if gains[entering] <= _EPSILON:
                break
            in_pattern = np.flatnonzero(columns[entering])
            direction = basis_inv[:, in_pattern] @ columns[entering, in_pattern]
            candidate_rows = np.flatnonzero(direction > _EPSILON)
            leaving = candidate_rows[
                np.argmin(
                    (usage[candidate_rows] + _EPSILON) / direction[candidate_rows]
                )
            ]
            step = usage[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            usage = np.maximum(usage - step * direction, 0)
            duals = duals - gains[entering] * pivot_row
            basis[leaving], basis_inv[leaving], usage[leaving] = (
                columns[entering],
                pivot_row,
                step,
            )
    return basis, usage


def find_best_patterns(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield the highest-value pattern containing each size, using one unbounded knapsack. Sizes must be ascending."""
    best_value = np.zeros(capacity + 1)
    last_added = [-1] * (capacity + 1)
    for space, n_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    ):
        if n_fitting:
            candidate_values = best_value[space - sizes[:n_fitting]] + duals[:n_fitting]
            if candidate_values[best_idx := int(candidate_values.argmax())] > 0:
                best_value[space], last_added[space] = (
                    candidate_values[best_idx],
                    best_idx,
                )
    for first_idx in range(len(sizes)):
        pattern = np.zeros(len(sizes), np.int64)
        space = capacity
        idx = first_idx
        while idx >= 0:
            pattern[idx] += 1
            space -= sizes[idx]
            idx = last_added[space]
        yield pattern


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial feasible basis. Each pattern exhausts the demand for one size, so the basis is triangular."""
    remaining = demand.astype(float)
    max_counts = capacity // sizes
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    usage = np.zeros(len(sizes))
    for row in range(len(sizes)):
        basis[row] = _find_fullest_pattern(sizes, max_counts, capacity)
        in_pattern = np.flatnonzero(basis[row])
        exhausted_idx = in_pattern[
            np.argmin(remaining[in_pattern] / basis[row, in_pattern])
        ]
        usage[row], max_counts[exhausted_idx] = (
            max(remaining[exhausted_idx] / basis[row, exhausted_idx], 0),
            0,
        )
        remaining -= usage[row] * basis[row]
    return basis, usage


def _find_fullest_pattern(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest pattern that contains the largest available item, preferring larger items."""
    pattern = np.zeros(len(sizes), np.int64)
    pattern[np.flatnonzero(available)[-1]] = 1
    space = int(capacity - pattern @ sizes)
    max_counts = np.minimum(available - pattern, space // sizes)
    candidates = [
        (idx, int(sizes[idx]), int(max_counts[idx]))
        for idx in np.flatnonzero(max_counts)
    ]
    # Subset-sum bitsets: bit ``n`` of ``sums[k]`` is set if items from the first ``k`` candidates can sum to ``n``.
    sums = [1]
    for _, size, max_count in candidates:
        sums.append(
            reduce(or_, (sums[-1] << n * size for n in range(max_count + 1)))
            & (2 << space) - 1
        )
    space = sums.pop().bit_length() - 1
    for (idx, size, max_count), reachable in zip(reversed(candidates), reversed(sums)):
        count = next(
            n
            for n in range(min(max_count, space // size), -1, -1)
            if reachable >> space - n * size & 1
        )
        pattern[idx] += count
        space -= count * size
    return pattern
