"""Forward-backward sums over all segmentations of words into vocabulary pieces, vectorized across words."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from capturelake.llm.batches import (
    bounded_slices,
    sizes_to_bounds,
    byte_lengths,
    concat_binaries,
    run_bounds,
    segment_ids,
    segment_positions,
)

# Longer words are split into runs (chunks) of this many bytes, which limits steps per pass without affecting results.
_RUN_BYTES = 1024
# Represents log(0). Kept finite so that differences are defined.
_LOG_ZERO = -1e30


class PieceTrie:
    """A trie of byte pieces, extended with all single bytes so that every word has a segmentation."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = list(
            dict.fromkeys([*(bytes([byte]) for byte in range(256)), *pieces])
        )
        branches: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = branches.setdefault(node << 8 | byte, len(branches) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(list(branches), np.int64)
        self.piece_at = np.full(len(branches) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        self.longest = max(map(len, self.pieces))

    def descend(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for its next byte, or 0 (also the root's id) if there is none."""
        return self._branches.get_indexer(nodes << 8 | next_bytes) + 1


class Edges(NamedTuple):
    """Lattice edges from different runs with the same start offset and length, so that no two share a node."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray


class Lattice:
    """A segmentation lattice over runs of bytes, with a node per byte offset and an edge per matching piece.

    Nodes are numbered by offset and then by run, longest first, for memory locality within each step. With
    ``start_limit``, pieces may only start in that many leading bytes of a run, but may extend into the rest.
    """

    def __init__(self, runs: pa.Array, trie: PieceTrie, start_limit: int | None = None):
        self.lengths = lengths = byte_lengths(runs)
        order = np.argsort(-lengths, kind="stable")
        node_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        first_node = sizes_to_bounds(node_counts)
        offset = segment_ids(node_counts)
        rank = segment_positions(node_counts)
        self.run_of = order[rank]
        self.first_node = first_node
        self.first = np.argsort(order)
        self.last = first_node[lengths] + self.first

        has_next = offset < lengths[self.run_of]
        next_byte = concat_binaries(runs).take(
            sizes_to_bounds(lengths)[self.run_of] + offset, mode="clip"
        )
        next_node = first_node[offset + 1] + rank
        sources = targets = np.flatnonzero(
            has_next & (offset < (start_limit or len(node_counts)))
        )
        trie_nodes = np.zeros(len(sources), np.int64)
        edges_by_offset = [[] for _ in node_counts]
        while len(sources):
            trie_nodes = trie.descend(trie_nodes, next_byte[targets])
            targets = next_node[targets]
            pieces = trie.piece_at[trie_nodes]
            if len(matched := np.flatnonzero(pieces >= 0)):
                edges = Edges(sources[matched], targets[matched], pieces[matched])
                bounds = run_bounds(offset[edges.sources])
                for start, stop in zip(bounds, bounds[1:]):
                    edges_by_offset[offset[edges.sources[start]]].append(
                        Edges(*(field[start:stop] for field in edges))
                    )
            active = np.flatnonzero((trie_nodes > 0) & has_next[targets])
            sources = sources[active]
            targets = targets[active]
            trie_nodes = trie_nodes[active]
        self.steps = [
            edges for offset_edges in edges_by_offset for edges in offset_edges
        ]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute each run's log-likelihood, marginalized over all segmentations, with the forward algorithm.

        ``log_probabilities`` has one row per piece. If it has one column per model, so does the result.
        """
        return self.sweep(self.first, 0, log_probabilities)[self.last]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count under a single model, using ``weights`` as the run frequencies."""
        forward = self.sweep(self.first, 0, log_probabilities)
        backward = self.sweep(
            self.last,
            np.log(weights) - forward[self.last],
            log_probabilities,
            backwards=True,
        )
        return self.uses(forward, backward, log_probabilities)

    def uses(
        self, forward: np.ndarray, backward: np.ndarray, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Return the total weight of the paths through each piece's edges."""
        sources, targets, pieces = map(np.concatenate, zip(*self.steps))
        weights = np.exp(
            forward[sources] + log_probabilities[pieces] + backward[targets]
        )
        return np.bincount(pieces, weights, len(log_probabilities))

    def sweep(
        self,
        origins: np.ndarray,
        values: np.ndarray | int,
        log_probabilities: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return each node's log total weight over all paths from ``origins``, which are initialized to ``values``."""
        totals = np.full(
            (len(self.run_of), *log_probabilities.shape[1:]),
            _LOG_ZERO,
            log_probabilities.dtype,
        )
        totals[origins] = values
        for *endpoints, pieces in reversed(self.steps) if backwards else self.steps:
            sources, targets = reversed(endpoints) if backwards else endpoints
            incoming = totals.take(sources, axis=0) + log_probabilities.take(
                pieces, axis=0
            )
            totals[targets] = _log_add_exp(totals.take(targets, axis=0), incoming)
        return totals

    def nodes_from(
        self, start_offsets: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an in-bounds mask and the nodes for ``count`` consecutive offsets per run from ``start_offsets``."""
        offsets = start_offsets[:, None] + np.arange(count)
        in_bounds = offsets <= self.lengths[:, None]
        return (
            in_bounds,
            self.first_node[offsets[in_bounds]] + self.first[np.nonzero(in_bounds)[0]],
        )


class _LongWords:
    """Long words split into overlapping runs that preserve every segmentation.

    A segmentation enters a run at its first piece boundary there, which may be several bytes in. Each run has a
    transfer matrix of log-probabilities from its entry points to those of the next run. The matrices are computed for
    many runs at once and then chained to get the forward values.
    """

    def __init__(
        self, words: pa.Array, trie: PieceTrie, log_probabilities: np.ndarray, size: int
    ):
        texts = words.cast(pa.binary()).to_pylist()
        self._trie = trie
        self._size = size
        starts = [range(0, len(text), _RUN_BYTES) for text in texts]
        window_size = _RUN_BYTES + trie.longest
        self._runs = pa.array(
            text[i : i + window_size]
            for text, offsets in zip(texts, starts)
            for i in offsets
        )
        self._bounds = sizes_to_bounds(list(map(len, starts)))
        self._model = log_probabilities
        self._transfers, n_entries = [], 1
        for _, lattice, (_, exits) in self._lattices():
            max_end = np.searchsorted(
                lattice.first_node,
                max(edges.targets[-1] for edges in lattice.steps),
                "right",
            )
            n_entries = max(n_entries, max_end - _RUN_BYTES)
            self._transfers += list(
                np.stack(
                    [
                        self._leaving(lattice, entry, *exits)
                        for entry in range(n_entries)
                    ],
                    1,
                )
            )

    def log_likelihoods(self) -> np.ndarray:
        return np.array(
            [
                self._forward(runs)[-1][0]
                for runs in map(range, self._bounds, self._bounds[1:])
            ]
        )

    def expected_counts(self, weights: np.ndarray) -> np.ndarray:
        entry_alphas = []
        exit_betas = []
        counts = np.zeros(len(self._model))
        for runs, weight in zip(map(range, self._bounds, self._bounds[1:]), weights):
            *alphas, (log_likelihood, *_) = self._forward(runs)
            betas = [self._only_first(np.log(weight) - log_likelihood)]
            for run in runs[:0:-1]:
                betas.append(self._only_first(_LOG_ZERO))
                betas[-1][: len(self._transfers[run])] = np.logaddexp.reduce(
                    self._transfers[run] + betas[-2], 1
                )
            entry_alphas += alphas
            exit_betas += betas[::-1]
        for rows, lattice, ((is_entry, entries), (is_exit, exits)) in self._lattices():
            forward = lattice.sweep(
                entries, np.array(entry_alphas[rows])[is_entry], self._model
            )
            backward = lattice.sweep(
                exits, np.array(exit_betas[rows])[is_exit], self._model, backwards=True
            )
            counts += lattice.uses(forward, backward, self._model)
        return counts

    def _lattices(
        self,
    ) -> Iterator[tuple[slice, Lattice, list[tuple[np.ndarray, np.ndarray]]]]:
        """Yield the row slice, lattice, and entry and exit nodes for each batch of runs."""
        for rows in bounded_slices(self._runs, self._size):
            lattice = Lattice(self._runs[rows], self._trie, _RUN_BYTES)
            boundaries = (
                np.minimum(lattice.lengths, offset) for offset in (0, _RUN_BYTES)
            )
            yield rows, lattice, [
                lattice.nodes_from(offsets, self._trie.longest)
                for offsets in boundaries
            ]

    def _leaving(
        self, lattice: Lattice, entry: int, is_exit: np.ndarray, exits: np.ndarray
    ) -> np.ndarray:
        _, origins = lattice.nodes_from(np.full(len(is_exit), entry), 1)
        weights = np.full(
            (*is_exit.shape, *self._model.shape[1:]), _LOG_ZERO, self._model.dtype
        )
        weights[is_exit] = lattice.sweep(origins, 0, self._model)[exits]
        return weights

    def _forward(self, runs: range) -> list[np.ndarray]:
        """Return the forward values at the entry points of each run of a word, and after its last run."""
        alphas = [self._only_first(0)]
        for transfer in self._transfers[runs.start : runs.stop]:
            alphas.append(
                np.logaddexp.reduce(
                    alphas[-1][: len(transfer), None] + transfer, axis=0
                )
            )
        return alphas

    def _only_first(self, value: float) -> np.ndarray:
        values = np.full((self._trie.longest, *self._model.shape[1:]), _LOG_ZERO)
        values[0] = value
        return values


def word_log_likelihoods(
    words: pa.Array, trie: PieceTrie, log_probabilities: np.ndarray, size: int
) -> np.ndarray:
    """Compute :meth:`Lattice.log_likelihoods` for words of any length, in batches of about ``size`` bytes."""
    totals = np.zeros(
        (len(words), *log_probabilities.shape[1:]), log_probabilities.dtype
    )
    batches, long_rows = _batch_by_length(words, size)
    for rows in batches:
        totals[rows] = Lattice(words.take(rows), trie).log_likelihoods(
            log_probabilities
        )
    if len(long_rows):
        totals[long_rows] = _LongWords(
            words.take(long_rows), trie, log_probabilities, size
        ).log_likelihoods()
    return totals


def expected_piece_counts(
    words: pa.Array,
    weights: np.ndarray,
    trie: PieceTrie,
    log_probabilities: np.ndarray,
    size: int,
) -> np.ndarray:
    """Compute :meth:`Lattice.expected_counts` for words of any length, in batches of about ``size`` bytes."""
    batches, long_rows = _batch_by_length(words, size)
    counts = sum(
        Lattice(words.take(rows), trie).expected_counts(
            log_probabilities, weights[rows]
        )
        for rows in batches
    )
    if len(long_rows):
        counts += _LongWords(
            words.take(long_rows), trie, log_probabilities, size
        ).expected_counts(weights[long_rows])
    return counts


def _batch_by_length(words: pa.Array, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the batched indices of words that fit in one run, and the indices of longer words."""
    short_rows, long_rows = (
        np.flatnonzero((byte_lengths(words) > _RUN_BYTES) == is_long)
        for is_long in (False, True)
    )
    return [
        short_rows[rows] for rows in bounded_slices(words.take(short_rows), size)
    ], long_rows


def _log_add_exp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute ``numpy.logaddexp`` using SIMD-accelerated functions. ``b`` must be finite."""
    return np.maximum(a, b) + np.log(1 + np.exp(-np.minimum(np.abs(a - b), 60)))
