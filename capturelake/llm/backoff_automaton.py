"""A smoothed n-gram model as a weighted automaton with failure arcs, based on Allauzen, Mohri and Roark (2003).

Each state is a history seen in training. It has an arc for each word that followed it, and a failure arc that backs off
to the same history without the oldest word. Smoothing interpolates with the shorter history:

    P(word | history) = (count(history, word) + prior * P(word | shorter history)) / (count(history) + prior)

The prior grows as a power of the history count, as does the number of distinct following words under Heaps' law. The
empty history uses add-one smoothing, with one extra class for out-of-vocabulary words.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

# End-of-text token. It also precedes the first text, so it is the initial history of every text.
BOUNDARY = 0
PRIOR_SCALE, PRIOR_POWER = 8.0, 0.85

_ROOT = 0
_LANE_TOKENS = 128


class NGrams(NamedTuple):
    """The distinct n-grams of one order in a token stream.

    ``numbers`` holds the id of the n-gram ending at each position in ``ends``; ``counts`` holds training counts by id.
    """

    ends: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray


class BackoffAutomaton:
    """An automaton of the states and arcs reachable by a token stream. Weights are log10 probabilities."""

    def __init__(
        self,
        stream: np.ndarray,
        levels: Sequence[NGrams],
        train_tokens: int,
        train_vocab_size: int,
    ):
        self._order = len(levels)
        self._labels = int(stream.max()) + 1
        num_nodes = 1 + sum(len(level.counts) for level in levels)
        node_counts = np.zeros(num_nodes)
        probs = np.zeros(num_nodes)
        self._failure = np.zeros(num_nodes, np.int32)
        target = np.zeros(num_nodes, np.int32)
        arc_keys, arc_nodes = [], []

        # Every n-gram is a node. ``lower_nodes`` holds the node of the (n-1)-gram ending at each position.
        lower_nodes = np.full(len(stream), _ROOT, np.int32)
        node_offset = 1
        for order, (ends, ngram_ids, counts) in enumerate(levels, 1):
            positions = np.empty(len(counts), np.int32)
            positions[ngram_ids] = ends
            seen = np.flatnonzero((counts > 0) | (order == 1))
            nodes = node_offset + seen
            positions = positions[seen]
            word = stream[positions]
            history = lower_nodes[positions - 1]
            suffix = lower_nodes[positions]
            node_counts[nodes], self._failure[nodes] = counts[seen], suffix
            if order == 1:
                probs[nodes] = (node_counts[nodes] + 1) / (
                    train_tokens + train_vocab_size + 1
                )
            else:
                prior = _compute_prior(node_counts[history])
                probs[nodes] = (node_counts[nodes] + prior * probs[suffix]) / (
                    node_counts[history] + prior
                )
            is_state = (
                (node_counts[nodes] > 0)
                & (order < self._order)
                & ((word != BOUNDARY) | (order == 1))
            )
            target[nodes] = np.where(is_state, nodes, target[suffix])
            arc_keys.append(self._key(history, word))
            arc_nodes.append(nodes)
            lower_nodes[ends] = node_offset + ngram_ids
            node_offset += len(counts)

        arcs = np.concatenate(arc_nodes)
        states = np.flatnonzero(target == np.arange(num_nodes))[1:]
        self._arcs = pd.Index(np.concatenate(arc_keys))
        self._arc_weight = np.log10(probs[arcs])
        self._arc_target = target[arcs]
        self._failure_weight = np.zeros(num_nodes)
        self._failure_weight[states] = -np.log10(
            1 + node_counts[states] / _compute_prior(node_counts[states])
        )

    def advance(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, following failure arcs until it matches. Return the new states and weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            current = states[pending]
            arcs = self._arcs.get_indexer(self._key(current, words[pending]))
            failed = arcs < 0
            weights[pending] += np.where(
                failed, self._failure_weight[current], self._arc_weight[arcs]
            )
            states[pending] = np.where(
                failed, self._failure[current], self._arc_target[arcs]
            )
            pending = pending[failed]
        return states, weights

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Return the weight of each token in a left-to-right traversal of the stream.

        The traversal is vectorized across chunks of the stream. A state depends only on the last few tokens, so each
        chunk recovers its exact initial state by replaying the tokens that precede it.
        """
        starts = np.arange(0, len(stream), _LANE_TOKENS)
        states = np.full(len(starts), _ROOT, np.int32)
        weights = np.empty((len(starts), _LANE_TOKENS))
        for step in range(1 - self._order, _LANE_TOKENS):
            states, weights[:, max(step, 0)] = self.advance(
                states, stream.take(starts + step, mode="clip")
            )
        return weights.ravel()[: len(stream)]

    def _key(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._labels + words


def _compute_prior(history_counts: np.ndarray) -> np.ndarray:
    return PRIOR_SCALE * history_counts**PRIOR_POWER
