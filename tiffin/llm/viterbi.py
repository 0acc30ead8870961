"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

_LANE_LENGTH = 128


def decode_spans(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Return the best paths' spans, in order, as rows ``sequence``, ``start``, ``end``, ``label``.

    ``scores`` is an integer array indexed by [step, label]; sequence ``i`` covers the steps
    ``offsets[i]:offsets[i + 1]``. Backtracking proceeds one span at a time: a span starts just after
    the last step where its label trailed the best label by the full penalty, and that best label
    is assigned to the preceding span.
    """
    sequence_ids = np.flatnonzero(np.diff(offsets))
    if not len(sequence_ids):
        return np.empty((4, 0), np.int64)
    path_scores = _forward_pass(scores, offsets[sequence_ids], penalty)
    steps = np.arange(1, len(scores) + 1, dtype=np.int32)
    span_starts = np.maximum.accumulate((path_scores == -penalty) * steps, axis=1)
    end, spans = offsets[sequence_ids + 1], []
    while len(sequence_ids):
        label = path_scores[:, end - 1].argmax(axis=0)
        start = np.maximum(span_starts[label, end - 1], offsets[sequence_ids])
        spans.append(np.stack([sequence_ids, start, end, label]))
        has_more = start > offsets[sequence_ids]
        sequence_ids = sequence_ids[has_more]
        end = start[has_more]
    spans = np.concatenate(spans, axis=1)
    return spans[:, spans[1].argsort()]


def _forward_pass(
    scores: np.ndarray, sequence_starts: np.ndarray, penalty: int
) -> np.ndarray:
    """Return path scores by [label, step], relative to each step's best and clipped at ``-penalty``.

    Steps are split into fixed-length lanes and vectorized across lanes, regardless of sequence
    length. A lane is recomputed until its initial state matches the previous lane's final state.
    The penalty limits how much a state depends on earlier steps, so few lanes need over two passes.
    """
    num_lanes = -(-len(scores) // _LANE_LENGTH)
    padded = np.pad(scores, ((0, num_lanes * _LANE_LENGTH - len(scores)), (0, 0)))
    emissions = np.ascontiguousarray(
        padded.reshape(num_lanes, _LANE_LENGTH, -1).transpose(1, 2, 0)
    )
    carry_mask = np.ones(num_lanes * _LANE_LENGTH, scores.dtype)
    carry_mask[sequence_starts] = 0
    carry_mask = carry_mask.reshape(num_lanes, _LANE_LENGTH).T
    path_scores = np.empty_like(emissions)
    initial_states = np.zeros_like(emissions[0])
    stale_lanes = np.arange(num_lanes)
    while len(stale_lanes):
        lane_scores = emissions.take(stale_lanes, axis=2)
        state = initial_states.take(stale_lanes, axis=1)
        for step_scores, carry in zip(
            lane_scores, carry_mask.take(stale_lanes, axis=1)
        ):
            step_scores += state * carry
            state = np.maximum(
                step_scores - step_scores.max(axis=0), -penalty, out=step_scores
            )
        path_scores[:, :, stale_lanes] = lane_scores
        stale_lanes = (
            np.flatnonzero(
                (path_scores[-1, :, :-1] != initial_states[:, 1:]).any(axis=0)
            )
            + 1
        )
        initial_states[:, 1:] = path_scores[-1, :, :-1]
    return path_scores.transpose(1, 2, 0).reshape(scores.shape[1], -1)[:, : len(scores)]
