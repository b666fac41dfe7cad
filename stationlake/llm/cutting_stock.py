"""Plan sequence packing from a histogram of item lengths.

This is the cutting-stock problem, solved by column generation (Gilmore and Gomory, 1961). Its
size depends on the sequence length, not on the corpus. ``demand[s]`` counts the items of size
``s + 1``, the capacity is ``len(demand)``, and a pattern counts the items of each size in one bin.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-7
_OPTIMALITY_GAP = 1e-3
_SMOOTHING_FACTOR = 0.9


def plan_bins(demand: np.ndarray) -> list[tuple[int, Counter]]:
    """Return (bin count, item sizes per bin) pairs that cover the demand.

    The LP solution is rounded down, and the few remaining items are packed by best-fit decreasing.
    """
    patterns, amounts = solve_relaxation(demand)
    amounts = np.floor(amounts + _TOLERANCE).astype(np.int64)
    plan = [
        (
            int(amount),
            Counter({int(s) + 1: int(pattern[s]) for s in np.flatnonzero(pattern)}),
        )
        for amount, pattern in zip(amounts, patterns)
        if amount > 0
    ]
    residual = np.maximum(demand - amounts @ patterns, 0)
    return plan + [(1, sizes) for sizes in _best_fit_decreasing(residual)]


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and fractional amounts that meet demand in the fewest bins.

    The revised simplex method starts from greedy patterns. A knapsack pricing step finds the most
    valuable patterns at the dual prices, and those with negative reduced cost enter the basis.
    Prices are smoothed toward dual-feasible ones, at which no pattern's value exceeds one bin
    (Wentges, 1997). These also give a lower bound on the optimum, and the result is within
    ``_OPTIMALITY_GAP`` of that bound.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    # Perturb each demand differently to avoid pivot ties, which could make the simplex cycle.
    perturbed = demand[sizes - 1] * np.random.default_rng(0).uniform(
        1, 1 + 1e-7, len(sizes)
    )
    basis = _SimplexBasis(
        np.eye(len(sizes), dtype=np.int64), np.eye(len(sizes)), perturbed.copy()
    )
    for pattern in _generate_greedy_patterns(sizes, perturbed, capacity):
        basis.offer(pattern)

    feasible_prices = sizes / capacity
    while basis.amounts.sum() > (1 + _OPTIMALITY_GAP) * (feasible_prices @ perturbed):
        prices = _SMOOTHING_FACTOR * feasible_prices + (
            1 - _SMOOTHING_FACTOR
        ) * basis.inverse.sum(axis=1)
        if not sum(map(basis.offer, _find_improving_patterns(sizes, prices, capacity))):
            feasible_prices = prices
    patterns = np.zeros((len(sizes), capacity), np.int64)
    patterns[:, sizes - 1] = basis.patterns
    return patterns, np.maximum(demand[sizes - 1] @ basis.inverse, 0)


@dataclass
class _SimplexBasis:
    """The square matrix of basis patterns, its inverse, and the amount of each pattern used."""

    patterns: np.ndarray
    inverse: np.ndarray
    amounts: np.ndarray

    def offer(self, pattern: np.ndarray) -> bool:
        """Pivot the pattern into the basis if its reduced cost is negative; return True if so."""
        nonzero = np.flatnonzero(pattern)
        direction = pattern[nonzero] @ self.inverse[nonzero]
        if direction.sum() <= 1 + _TOLERANCE:
            return False
        blocking = np.flatnonzero(direction > _TOLERANCE)
        leaving = blocking[np.argmin(self.amounts[blocking] / direction[blocking])]
        pivot_update = direction / direction[leaving]
        pivot_update[leaving] -= 1 / direction[leaving]
        self.patterns[leaving] = pattern
        self.amounts -= self.amounts[leaving] * pivot_update
        self.inverse -= np.outer(self.inverse[:, leaving], pivot_update)
        return True


def _generate_greedy_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield largest-first patterns, using each until the demand for one of its sizes is met."""
    residual = demand.copy()
    while residual.any():
        pattern = np.zeros(len(sizes), np.int64)
        free_space = capacity
        for item in np.flatnonzero(residual)[::-1]:
            pattern[item], free_space = divmod(free_space, sizes[item])
        nonzero = np.flatnonzero(pattern)
        bottleneck = nonzero[np.argmin(residual[nonzero] / pattern[nonzero])]
        residual = np.maximum(
            residual - residual[bottleneck] / pattern[bottleneck] * pattern, 0
        )
        residual[bottleneck] = 0
        yield pattern


def _find_improving_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack and return each size's best pattern if its value exceeds 1."""
    best_value = np.zeros(capacity + 1)
    best_pattern = np.zeros((capacity + 1, len(sizes)), np.int64)
    for space in range(sizes[0], capacity + 1):
        n_feasible = sizes.searchsorted(space, side="right")
        candidates = prices[:n_feasible] + best_value[space - sizes[:n_feasible]]
        best = candidates.argmax()
        if candidates[best] > 0:
            best_value[space], best_pattern[space] = (
                candidates[best],
                best_pattern[space - sizes[best]],
            )
            best_pattern[space, best] += 1
    patterns = best_pattern[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)
    values = prices + best_value[capacity - sizes]
    return patterns[np.argsort(-values)[: np.count_nonzero(values > 1 + _TOLERANCE)]]


def _best_fit_decreasing(demand: np.ndarray) -> list[Counter]:
    """Pack items largest first, placing each in the fullest bin that has enough space."""
    capacity = len(demand)
    bins: list[Counter] = []
    bins_by_space: list[list[Counter]] = [[] for _ in range(capacity + 1)]
    for size in range(capacity, 0, -1):
        for _ in range(demand[size - 1]):
            free_space = next(
                (s for s in range(size, capacity) if bins_by_space[s]), capacity
            )
            if free_space == capacity:
                bins.append(Counter())
            target_bin = (
                bins[-1] if free_space == capacity else bins_by_space[free_space].pop()
            )
            target_bin[size] += 1
            bins_by_space[free_space - size].append(target_bin)
    return bins
