"""Column generation solver for the cutting-stock problem over a histogram of lengths.

See Gilmore and Gomory, "A linear programming approach to the cutting-stock problem", 1961. A
pattern is a combination of pieces that fits in one sequence. The linear program (LP) chooses how
often to use each pattern to pack all pieces into as few sequences as possible. It has one
constraint per distinct length, so its size depends on the capacity, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

_EPSILON = 1e-7
_MAX_COLUMNS_PER_PRICING = 48
# Convergence slows near the optimum. Stop once this many iterations save less than one sequence.
_MAX_STALLED_ITERATIONS = 20


def solve_cutting_stock(
    histogram: Mapping[int, int],
    capacity: int,
    tolerance: float = 5e-4,
    max_pricings: int = 200,
) -> dict[tuple[int, ...], int]:
    """Return a usage count for each pattern of lengths, covering ``histogram`` exactly.

    Columns are generated until the LP is within ``tolerance`` of its lower bound or stalls, for at
    most ``max_pricings`` iterations. Stopping early adds padding but never drops a piece.
    """
    if not histogram:
        return {}
    lengths = np.array(sorted(histogram))
    if lengths[0] < 1 or lengths[-1] > capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    remaining = np.array([histogram[length] for length in lengths])
    solver = _SimplexSolver(lengths, remaining, capacity)
    objectives = []
    while len(objectives) < max_pricings and solver.improve(tolerance):
        objectives.append(solver.usage.sum())
        if (
            len(objectives) > _MAX_STALLED_ITERATIONS
            and objectives[-1 - _MAX_STALLED_ITERATIONS] - objectives[-1] < 1
        ):
            break

    plan = Counter()

    def apply_pattern(pattern: np.ndarray, max_count: int) -> None:
        nonzero = np.flatnonzero(pattern)
        if count := min(max_count, int((remaining[nonzero] // pattern[nonzero]).min())):
            remaining[nonzero] -= count * pattern[nonzero]
            plan[
                tuple(np.repeat(lengths[nonzero], pattern[nonzero])[::-1].tolist())
            ] += count

    # Round the LP solution down, then up where demand allows, and pack the rest longest first.
    floored_usage = np.floor(solver.usage + _EPSILON)
    for pattern, count in zip(solver.patterns, floored_usage):
        apply_pattern(pattern, int(count))
    for index in np.argsort(floored_usage - solver.usage, kind="stable"):
        apply_pattern(
            solver.patterns[index],
            int(solver.usage[index] - floored_usage[index] > _EPSILON),
        )
    while remaining.any():
        apply_pattern(
            _build_greedy_pattern(lengths, remaining, capacity), int(remaining.max())
        )
    return dict(plan)


class _SimplexSolver:
    """Revised simplex solver whose basis holds one pattern per distinct length."""

    def __init__(self, lengths: np.ndarray, demand: np.ndarray, capacity: int):
        self._lengths, self._capacity = lengths, capacity
        self._lower_bound = lengths @ demand.astype(float) / capacity
        # Start with one piece per sequence, then pivot in greedy patterns; each exhausts a length.
        self.patterns = np.eye(len(lengths), dtype=np.int64)
        self._inverse = np.eye(len(lengths))
        self.usage = demand.astype(float)
        max_counts = np.full(len(lengths), capacity)
        while max_counts.any():
            max_counts[
                self._bring_in(_build_greedy_pattern(lengths, max_counts, capacity))
            ] = 0

    def improve(self, tolerance: float) -> bool:
        """Run one pricing iteration and pivot in patterns with negative reduced cost.

        Returns False once the solution has converged.
        """
        duals = self._inverse.sum(axis=0)
        columns = list(_generate_best_patterns(self._lengths, duals, self._capacity))
        num_sequences = self.usage.sum()
        self._lower_bound = max(
            self._lower_bound, num_sequences / max(duals @ columns[0], 1)
        )
        if num_sequences <= self._lower_bound * (1 + tolerance + _EPSILON):
            return False
        for pattern in columns:
            if (gain := duals @ pattern - 1) > _EPSILON:
                duals -= gain * self._inverse[self._bring_in(pattern)]
        return True

    def _bring_in(self, pattern: np.ndarray) -> int:
        nonzero = np.flatnonzero(pattern)
        direction = (self._inverse[:, nonzero] * pattern[nonzero]).sum(axis=1)
        candidates = np.flatnonzero(direction > _EPSILON)
        # The small perturbation breaks ties in favor of the largest, most stable pivot.
        leaving = candidates[
            np.argmin((self.usage[candidates] + 1e-9) / direction[candidates])
        ]
        step = self.usage[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.usage = np.maximum(self.usage - step * direction, 0)
        self._inverse[leaving], self.usage[leaving], self.patterns[leaving] = (
            pivot_row,
            step,
            pattern,
        )
        return leaving


def _build_greedy_pattern(
    lengths: np.ndarray, max_counts: np.ndarray, capacity: int
) -> np.ndarray:
    """Fill one sequence greedily, with at most ``max_counts`` pieces of each length."""
    pattern = np.zeros(len(lengths), np.int64)
    while len(
        candidates := np.flatnonzero((lengths <= capacity) & (pattern < max_counts))
    ):
        index = candidates[-1]
        pattern[index] = min(max_counts[index], capacity // lengths[index])
        capacity -= pattern[index] * lengths[index]
    return pattern


def _generate_best_patterns(
    lengths: np.ndarray, duals: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Solve the unbounded knapsack problem and yield patterns in descending order of value.

    Each is the best pattern containing a particular length. The first is the overall optimum.
    """
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    num_feasible = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for remaining in range(lengths[0], capacity + 1):
        values = (
            duals[: num_feasible[remaining]]
            + best_value[remaining - lengths[: num_feasible[remaining]]]
        )
        if values[best := values.argmax()] > 0:
            best_value[remaining], best_item[remaining] = values[best], best
    pattern_values = duals + best_value[capacity - lengths]
    for index in np.argsort(-pattern_values, kind="stable")[:_MAX_COLUMNS_PER_PRICING]:
        pattern = np.zeros(len(lengths), np.int64)
        remaining = capacity
        while index >= 0:
            pattern[index] += 1
            remaining -= lengths[index]
            index = best_item[remaining]
        yield pattern
