"""Bin packing of a length histogram by linear grouping, following Fernandez de la Vega and Lueker (1981).

Sequences containing the same piece lengths are represented as one *layout* with a count. Time and memory therefore
depend on the capacity and the number of groups, but not on the number of pieces.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# The LP solver stops once the solution is guaranteed to be within this relative gap of the optimum.
_RELATIVE_GAP = 1e-4


class Layout(NamedTuple):
    """A packing pattern: ``slots`` lists its (length, count) pairs and ``sequences`` counts the sequences using it."""

    slots: tuple[tuple[int, int], ...]
    sequences: int

    def plus(self, length: int, slot_count: int, sequences: int) -> "Layout":
        """Return a layout with ``slot_count`` more slots of ``length`` and the given number of ``sequences``."""
        return Layout(
            tuple((Counter(dict(self.slots)) + Counter({length: slot_count})).items()),
            sequences,
        )

    def separates(self, copies: int) -> bool:
        """Return whether ``copies`` pieces of equal length, assigned round-robin, all land in different sequences."""
        return not 0 < self.sequences < copies or all(
            slot_count == 1 for _, slot_count in self.slots
        )


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int,
    small_share: float,
    copies: int = 1,
) -> list[Layout]:
    """Return layouts with exactly one slot per piece in ``histogram``, which maps lengths to piece counts.

    Lengths above ``small_share * capacity`` are rounded up to the maximum of their group, and the few resulting sizes
    are packed near-optimally. Pieces that fill a whole sequence are not grouped. Every layout satisfies
    :meth:`Layout.separates` for ``copies``.
    """
    large_items = sorted(
        (
            item
            for item in histogram.items()
            if capacity * small_share < item[0] < capacity
        ),
        reverse=True,
    )
    length_groups = _group_lengths(large_items, groups)
    sizes = np.array(list(length_groups), np.int64)
    demands = np.array(
        [sum(count for _, count in queue) for queue in length_groups.values()], np.int64
    )

    layouts, unassigned = [], Counter(histogram)
    for configuration, sequences in _solve_configuration_lp(sizes, demands, capacity):
        layouts += _restore_actual_lengths(
            np.repeat(sizes, configuration).tolist(), sequences, length_groups
        )
    layouts = [layout for layout in layouts if layout.separates(copies)]
    for slots, sequences in layouts:
        for length, slot_count in slots:
            unassigned[length] -= slot_count * sequences
    return _pack_best_fit(layouts, unassigned, capacity, copies)


def _take_pieces(queue: deque, limit: int) -> Iterator[tuple[int, int]]:
    """Pop and yield up to ``limit`` pieces from the front of a queue of (length, count) pairs."""
    while limit and queue:
        length, count = queue.popleft()
        if count > limit:
            queue.appendleft((length, count - limit))
        yield length, min(count, limit)
        limit -= min(count, limit)


def _group_lengths(
    descending_items: list[tuple[int, int]], groups: int
) -> dict[int, deque]:
    """Map each rounded length to its actual (length, count) pairs, merging groups that round to the same length."""
    queue = deque(descending_items)
    length_groups = defaultdict(deque)
    group_size = -(-sum(count for _, count in descending_items) // groups)
    while queue:
        length_groups[queue[0][0]].extend(_take_pieces(queue, group_size))
    return length_groups


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each configuration (piece counts per size) with the number of sequences that use it.

    Solves the configuration LP by Gilmore-Gomory column generation and rounds the solution down.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    solution, visited = inverse @ demands, set()
    # A basis can only repeat through rounding error or degenerate cycling, and then no better one will be found.
    while (basis_hash := hash(basis.tobytes())) not in visited:
        visited.add(basis_hash)
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_knapsack(sizes, dual_prices, capacity)
        if (candidates @ dual_prices).max() <= 1 + _RELATIVE_GAP:
            break
        for candidate in candidates[
            np.argsort(-(candidates @ dual_prices), kind="stable")
        ]:
            nonzero_idx = np.flatnonzero(candidate)
            direction = inverse[:, nonzero_idx] @ candidate[nonzero_idx]
            if direction.sum() <= 1 + _TOLERANCE:
                continue
            eligible_idx = np.flatnonzero(direction > _TOLERANCE)
            leaving_idx = eligible_idx[
                np.argmin(solution[eligible_idx] / direction[eligible_idx])
            ]
            step = solution[leaving_idx] / direction[leaving_idx]
            pivot_row = inverse[leaving_idx] / direction[leaving_idx]
            update_idx = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
            inverse[update_idx] -= np.outer(direction[update_idx], pivot_row)
            solution = np.maximum(solution - step * direction, 0)
            basis[leaving_idx], inverse[leaving_idx], solution[leaving_idx] = (
                candidate,
                pivot_row,
                step,
            )

    remaining_demands = demands.copy()
    for configuration, fractional_count in zip(basis, solution):
        nonzero_idx = np.flatnonzero(configuration)
        if sequences := int(
            min(
                fractional_count + _TOLERANCE,
                (remaining_demands[nonzero_idx] // configuration[nonzero_idx]).min(),
            )
        ):
            remaining_demands -= sequences * configuration
            yield configuration, sequences


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each size, return the highest-value configuration containing it, using one unbounded knapsack table."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    min_size = sizes.min()
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity - min_size + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(remaining >= 0, value[remaining] + prices, 0)
        value[capacities] = candidate_values.max(axis=1, initial=0)
        choice[capacities] = np.where(
            value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes), dtype=np.int64)
    capacities = capacity - sizes
    while len(active_idx := np.flatnonzero(choice[capacities] >= 0)):
        size_idx = choice[capacities[active_idx]]
        configurations[active_idx, size_idx] += 1
        capacities[active_idx] -= sizes[size_idx]
    return configurations


def _restore_actual_lengths(
    rounded_sizes: list[int], sequences: int, length_groups: Mapping[int, deque]
) -> list[Layout]:
    """Replace a configuration's rounded sizes with actual lengths, reclaiming the capacity lost to rounding."""
    layouts = [Layout((), sequences)]
    for size in rounded_sizes:
        layouts = [
            layout.plus(length, 1, count)
            for layout in layouts
            for length, count in _take_pieces(length_groups[size], layout.sequences)
        ]
    return layouts


def _pack_best_fit(
    layouts: list[Layout], unassigned: Mapping[int, int], capacity: int, copies: int
) -> list[Layout]:
    """Pack the unassigned pieces by best-fit decreasing, opening a new sequence only if no existing one fits."""
    by_free_space = defaultdict(list)
    for layout in layouts:
        by_free_space[
            capacity - sum(length * slot_count for length, slot_count in layout.slots)
        ].append(layout)
    for length, remaining in sorted(unassigned.items(), reverse=True):
        free_space, skipped = length, []
        while remaining:
            while free_space < capacity and not by_free_space.get(free_space):
                free_space += 1
            layout = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else Layout((), remaining)
            )
            slot_count = (
                min(free_space // length, max(remaining // copies, 1))
                if layout.sequences >= copies
                else 1
            )
            extended = layout.plus(
                length, slot_count, min(layout.sequences, remaining // slot_count)
            )
            unchanged = Layout(layout.slots, layout.sequences - extended.sequences)
            if not (extended.separates(copies) and unchanged.separates(copies)):
                skipped.append((free_space, layout))
                continue
            by_free_space[free_space - length * slot_count].append(extended)
            if unchanged.slots and unchanged.sequences:
                by_free_space[free_space].append(unchanged)
            remaining -= extended.sequences * slot_count
        for free_space, layout in skipped:
            by_free_space[free_space].append(layout)
    return [
        layout
        for free_space in sorted(by_free_space)
        for layout in by_free_space[free_space]
    ]
