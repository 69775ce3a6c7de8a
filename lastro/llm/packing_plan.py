"""Plan sequence packing from a histogram of chunk lengths using linear grouping.

Based on Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + e in linear time"
(1981). Identical sequences are processed together, so time and memory depend on the sequence length
and the number of groups, not on the number of documents.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# A chunk is small if at least this many fit in a sequence. The first value classifies fewer chunks
# as large, which reduces rounding loss. The second leaves fewer to the greedy pass, and is tried
# if the first wastes too much space.
_SMALL_PIECES_PER_SEQUENCE = (4, 16)
_WASTE_TOLERANCE = 0.002
# The LP solver stops at this relative optimality gap or after this many knapsack pricing rounds.
_OPTIMALITY_GAP = 1e-4
_MAX_KNAPSACKS = 400
_PIVOTS_PER_SIZE = 20
_EPSILON = 1e-7


class Pattern(NamedTuple):
    """``count`` sequences with the same (length, multiplicity) pairs and ``room`` free tokens each."""

    room: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, multiplicity: int, count: int) -> "Pattern":
        """Return ``count`` of these sequences, each with ``multiplicity`` more chunks of ``length``."""
        return Pattern(
            self.room - length * multiplicity,
            count,
            (*self.contents, (length, multiplicity)),
        )


class PlacementRun(NamedTuple):
    """Placement of the chunks of one length whose rank is in ``[first_rank, end_rank)``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, n_groups: int
) -> list[Pattern]:
    """Return patterns that pack ``histogram[length]`` chunks of each length from 1 to ``capacity``."""
    lower_bound = math.ceil(
        sum(length * count for length, count in histogram.items()) / capacity
    )
    plans = []
    for n_small in _SMALL_PIECES_PER_SEQUENCE:
        plans.append(
            _plan_with_linear_grouping(
                histogram, capacity, n_groups, capacity // n_small
            )
        )
        if n_sequences(plans[-1]) <= math.ceil(lower_bound * (1 + _WASTE_TOLERANCE)):
            break
    return min(plans, key=n_sequences)


def n_sequences(patterns: list[Pattern]) -> int:
    return sum(pattern.count for pattern in patterns)


def _plan_with_linear_grouping(
    histogram: Mapping[int, int], capacity: int, n_groups: int, max_small_length: int
) -> list[Pattern]:
    """Round large lengths up, solve the LP, restore the actual lengths, and best-fit the rest."""
    remaining = Counter(histogram)
    large_counts = {
        length: remaining[length]
        for length in remaining
        if max_small_length < length < capacity
    }
    groups = build_linear_groups(large_counts, n_groups)
    demands = {
        size: sum(count for _, count in members) for size, members in groups.items()
    }
    patterns = []
    for sizes, count in solve_configuration_lp(demands, capacity):
        patterns += _substitute_actual_lengths(
            [groups[size] for size in sizes], count, capacity
        )
    for pattern in patterns:
        for length, multiplicity in pattern.contents:
            remaining[length] -= multiplicity * pattern.count
    return best_fit_decreasing(patterns, remaining, capacity)


def iter_placement_runs(patterns: list[Pattern]) -> Iterator[PlacementRun]:
    """Assign sequence ids and yield runs that map each length's chunk ranks to their positions."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, multiplicity in pattern.contents:
            end_rank = next_rank[length] + multiplicity * pattern.count
            yield PlacementRun(
                length, next_rank[length], end_rank, sequence_id, multiplicity, offset
            )
            next_rank[length] = end_rank
            offset += multiplicity * length
        sequence_id += pattern.count


def build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque]:
    """Split chunks, longest first, into equal-cardinality groups rounded up to their max length.

    Returns the (length, count) pairs keyed by rounded size.
    """
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups, free_slots, size = {}, 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_assigned = min(free_slots, count)
        if n_assigned:
            groups[size].append((length, n_assigned))
        if count > n_assigned:
            size = length
            groups[size] = deque([(length, count - n_assigned)])
        free_slots = (free_slots - count) % cardinality
    return groups


def solve_configuration_lp(
    demands: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations of rounded sizes and the number of sequences using each, rounded down.

    Solves the configuration LP with the revised simplex method and column generation. A greedy
    packing supplies the initial columns, and a knapsack over the dual prices generates the rest
    (Gilmore and Gomory, 1961).
    """
    if not demands:
        return []
    sizes, demand_counts = (
        np.array(column) for column in zip(*sorted(demands.items()))
    )
    max_copies = capacity // sizes
    basis = np.diag(max_copies)
    basis_inverse = np.diag(1 / max_copies)
    solution = demand_counts / max_copies
    column_pool = _greedy_configurations(sizes, demands, capacity)
    lower_bound = sizes @ demand_counts / capacity
    for _ in range(_MAX_KNAPSACKS):
        prices = basis_inverse.sum(axis=0)
        for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
            entering = column_pool[(column_pool @ prices).argmax()]
            gain = entering @ prices - 1
            if gain <= _EPSILON:
                break
            leaving = _pivot(basis_inverse, solution, entering)
            basis[leaving] = entering
            prices -= gain * basis_inverse[leaving]
        column_pool = _solve_pricing_knapsack(sizes, prices, capacity)
        lower_bound = max(lower_bound, solution.sum() / (column_pool @ prices).max())
        if solution.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
    counts = np.floor(solution + _EPSILON).astype(np.int64).tolist()
    return [
        (np.repeat(sizes, row).tolist(), n) for row, n in zip(basis, counts) if n > 0
    ]


def _pivot(
    basis_inverse: np.ndarray, solution: np.ndarray, entering: np.ndarray
) -> int:
    """Pivot the entering column into the basis in place and return the leaving column's index."""
    nonzero = np.flatnonzero(entering)
    direction = basis_inverse[:, nonzero] @ entering[nonzero]
    candidates = np.flatnonzero(direction > _EPSILON)
    leaving = candidates[(solution[candidates] / direction[candidates]).argmin()]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    step = solution[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
    basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    solution -= step * direction
    basis_inverse[leaving], solution[leaving] = pivot_row, step
    return leaving


def _greedy_configurations(
    sizes: np.ndarray, demands: Mapping[int, int], capacity: int
) -> np.ndarray:
    """Return a pattern-by-size count matrix for a best-fit decreasing packing."""
    patterns = best_fit_decreasing([], demands, capacity)
    configurations = np.zeros((len(patterns), len(sizes)))
    for configuration, pattern in zip(configurations, patterns):
        for size, multiplicity in pattern.contents:
            configuration[np.searchsorted(sizes, size)] += multiplicity
    return configurations


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value configuration containing it, as counts per size."""
    # A choice of len(sizes) is a sentinel for leaving the remaining capacity unused.
    best_value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, len(sizes))
    for start in range(sizes[0], capacity + 1, sizes[0]):
        capacities = np.arange(start, min(start + sizes[0], capacity + 1))
        residual = capacities[:, None] - sizes
        candidate_values = np.where(residual >= 0, best_value[residual] + prices, 0)
        best_value[capacities] = candidate_values.max(axis=1, initial=0)
        choice[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), len(sizes)
        )
    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(unfilled := np.flatnonzero(choice[capacities] < len(sizes))):
        size_indices = choice[capacities[unfilled]]
        configurations[unfilled, size_indices] += 1
        capacities[unfilled] -= sizes[size_indices]
    return configurations


def _substitute_actual_lengths(
    slots: list[deque], count: int, capacity: int
) -> list[Pattern]:
    """Fill each slot of ``count`` identical sequences with actual lengths popped from its group."""
    patterns = [Pattern(capacity, count)]
    for members in slots:
        # Assign the longest chunks to the fullest sequences to concentrate free space in the others.
        pending, patterns = sorted(patterns, reverse=True), []
        while pending and members:
            pattern, (length, available) = pending.pop(), members.popleft()
            n_assigned = min(pattern.count, available)
            patterns.append(pattern.adding(length, 1, n_assigned))
            if n_assigned < pattern.count:
                pending.append(pattern._replace(count=pattern.count - n_assigned))
            if n_assigned < available:
                members.appendleft((length, available - n_assigned))
        patterns += pending
    return [pattern for pattern in patterns if pattern.contents]


def best_fit_decreasing(
    patterns: list[Pattern], histogram: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Place each chunk, longest first, in the fullest sequence it fits, or start a new sequence."""
    patterns = sorted(patterns)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, length, key=lambda pattern: pattern.room)
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else Pattern(capacity, remaining)
            )
            multiplicity = min(best_fit.room // length, remaining)
            count = min(best_fit.count, remaining // multiplicity)
            insort(patterns, best_fit.adding(length, multiplicity, count))
            if best_fit.contents and count < best_fit.count:
                insort(patterns, best_fit._replace(count=best_fit.count - count))
            remaining -= multiplicity * count
    return patterns
