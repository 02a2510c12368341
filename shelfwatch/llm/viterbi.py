"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

# Sequences are concatenated and split into chunks (lanes) of this length, and each step is vectorised across lanes.
LANE_LENGTH = 128


def find_best_spans(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span offsets and labels that maximise the sum of integer ``scores[label, item]`` minus penalties.

    Spans never cross the sequence boundaries in ``offsets``. Ties prefer the current label, then the lowest label.
    """
    n_items = scores.shape[1]
    relative_scores = _forward_pass(scores, offsets, switch_penalty)
    # If a label trails the best by more than the penalty, a path with that label at the next item must have switched.
    is_dominated = (relative_scores < -switch_penalty).ravel()
    switch_points = np.append(
        0, np.flatnonzero(is_dominated[:-1] & ~is_dominated[1:]) + 1
    )

    span_starts = [np.zeros(0, np.int64)]
    span_labels = [np.zeros(0, np.int64)]
    first_indices, ends = offsets[:-1], offsets[1:]
    while (is_active := first_indices < ends).any():
        first_indices = first_indices[is_active]
        last_indices = ends[is_active] - 1
        labels = relative_scores[:, last_indices].argmax(axis=0)
        last_switches = switch_points[
            np.searchsorted(
                switch_points, labels * n_items + last_indices, side="right"
            )
            - 1
        ]
        ends = np.maximum(last_switches - labels * n_items, first_indices)
        span_starts.append(ends)
        span_labels.append(labels)
    starts = np.concatenate(span_starts)
    order = np.argsort(starts)
    return np.append(starts[order], n_items), np.concatenate(span_labels)[order]


def _forward_pass(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: int
) -> np.ndarray:
    """Compute the score of the best path ending at each label and item, relative to the best path at that item.

    Each lane starts from a zero state and is recomputed whenever the previous lane's final state changes. The initial
    state quickly stops affecting the recurrence, so even very long sequences usually converge exactly in two sweeps.
    """
    n_labels, n_items = scores.shape
    n_lanes = n_items // LANE_LENGTH + 1
    is_continuation = np.ones(n_lanes * LANE_LENGTH, bool)
    is_continuation[offsets] = False
    is_continuation = is_continuation.reshape(n_lanes, LANE_LENGTH)
    scores = np.pad(scores, [(0, 0), (0, n_lanes * LANE_LENGTH - n_items)]).reshape(
        n_labels, n_lanes, LANE_LENGTH
    )

    relative_scores = np.empty_like(scores)
    initial_states = np.zeros((n_labels, n_lanes), scores.dtype)
    stale_lanes = np.arange(n_lanes)
    while len(stale_lanes):
        scores_by_step = np.ascontiguousarray(scores[:, stale_lanes].transpose(2, 0, 1))
        state = initial_states[:, stale_lanes]
        for step_scores, continuation_mask in zip(
            scores_by_step, np.ascontiguousarray(is_continuation[stale_lanes].T)
        ):
            step_scores += np.maximum(state, -switch_penalty) * continuation_mask
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        relative_scores[:, stale_lanes] = scores_by_step.transpose(1, 2, 0)
        final_states = relative_scores[:, :-1, -1]
        stale_lanes = (
            np.flatnonzero((final_states != initial_states[:, 1:]).any(axis=0)) + 1
        )
        initial_states[:, 1:] = final_states
    return relative_scores.reshape(n_labels, -1)[:, :n_items]
