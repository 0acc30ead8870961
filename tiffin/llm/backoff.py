"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Follows Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models" (2003). Each state represents a history, with an arc for each token seen after it in
training. Any other token takes the failure arc, which applies the backoff weight and leads to the
history that is one token shorter.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_ROOT_STATE = 0
_LANE = 256


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002), which requires only n-gram counts.

    Given the lower-order probability p, the probability of token w after history h is
    ``(1 - floor) * (c(hw) + prior * p) / (c(h) + prior) + floor * p``.
    """

    prior: float = 200.0
    floor: float = 0.3


class Ngrams(NamedTuple):
    """The distinct n-grams of one order in a token stream, with their corpus counts."""

    # The end position of each n-gram occurrence, and the index of that n-gram in ``counts``.
    positions: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray


class BackoffAutomaton:
    """The subset of a model's states and arcs that is reachable from one token stream.

    ``orders`` holds the stream's n-grams by increasing order, starting at 1, and ``unigram_probs``
    holds each token's unigram probability. Weights are base-10 logarithms.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        orders: Iterable[Ngrams],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ):
        self._n_labels = len(unigram_probs)
        self._order = 0
        state_counts = np.zeros(1)
        state_probs = np.ones(1)
        failure = np.array([_ROOT_STATE], np.int32)
        # The state of the previous order's n-gram ending at each position.
        end_states = np.full(len(tokens), _ROOT_STATE, np.int32)
        keys, targets = [], []
        for self._order, (positions, ngram_ids, counts) in enumerate(orders, start=1):
            end_pos = np.empty(len(counts), np.int64)
            end_pos[ngram_ids] = positions
            history = end_states[end_pos - 1]
            suffix = end_states[end_pos]
            label = tokens[end_pos]
            if self._order == 1:
                probs = unigram_probs[label]
                seen = np.arange(len(counts))
            else:
                scale = (1 - smoothing.floor) / (
                    state_counts[history] + smoothing.prior
                )
                probs = (
                    scale * counts
                    + (1 - scale * state_counts[history]) * state_probs[suffix]
                )
                seen = np.flatnonzero(counts)
            keys.append(self._key(history[seen], label[seen]))
            targets.append((len(state_counts) + seen).astype(np.int32))
            end_states[positions] = len(state_counts) + ngram_ids
            state_counts = np.append(state_counts, counts)
            state_probs = np.append(state_probs, probs)
            failure = np.append(failure, suffix)
        keys = np.concatenate(keys)
        sort_order = keys.argsort()
        self._keys = keys[sort_order]
        self._targets = np.concatenate(targets)[sort_order]
        self._weights = np.log10(state_probs[self._targets])
        # Highest-order n-grams are never histories, so their arcs lead directly to their suffixes.
        is_highest_order = self._targets >= len(state_counts) - len(counts)
        self._targets[is_highest_order] = failure[self._targets[is_highest_order]]
        self._failure = failure
        self._failure_weights = np.log10(
            1 - (1 - smoothing.floor) * state_counts / (state_counts + smoothing.prior)
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's log-probability, computed in one stateful left-to-right pass.

        The stream is split into vectorized lanes that advance in lockstep. A state depends only on
        the last ``order - 1`` tokens, so each lane starts that many tokens early to reach the
        correct state before its first token.
        """
        overlap = self._order - 1
        n_lanes = -(-len(tokens) // _LANE)
        padded = np.pad(tokens, (overlap, n_lanes * _LANE - len(tokens)), mode="edge")
        states = np.full(n_lanes, _ROOT_STATE)
        scores = np.zeros((overlap + _LANE, n_lanes))
        for step, score in enumerate(scores):
            labels = padded[step::_LANE]
            pending = np.arange(n_lanes)
            while len(pending):
                state = states[pending]
                lookup_keys = self._key(state, labels[pending])
                arc = np.minimum(
                    self._keys.searchsorted(lookup_keys), len(self._keys) - 1
                )
                found = self._keys[arc] == lookup_keys
                score[pending] += np.where(
                    found, self._weights[arc], self._failure_weights[state]
                )
                states[pending] = np.where(
                    found, self._targets[arc], self._failure[state]
                )
                pending = pending[~found]
        return scores[overlap:].T.ravel()[: len(tokens)]

    def _key(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._n_labels + labels
