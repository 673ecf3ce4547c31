"""Batched Viterbi decoding with a constant penalty for every label change.

A single step of the recurrence is too small to vectorise efficiently, so sequences are split into chunks that advance
in lockstep. Each chunk starts from a speculative state. When the preceding chunk reaches it with the true state, the
speculative states are overwritten until the two agree. This converges quickly because the influence of the initial
state decays. The result is identical to the sequential algorithm's (Maleki, Musuvathi and Mytkowicz, 2014).
"""

from collections.abc import Callable

import numpy as np

_CHUNK_SIZE = 128
_UNSET = np.iinfo(np.int32).max


def _propagate_states(
    states: np.ndarray,
    step: Callable,
    start_positions: np.ndarray,
    is_boundary: np.ndarray,
    direction: int,
) -> None:
    """Fill ``states`` (last axis) with ``step(previous_state, positions)`` from each start until convergence or a boundary."""
    positions = start_positions
    state = states.take(start_positions, axis=-1)
    is_active = ~is_boundary[positions]
    while is_active.any():
        positions = positions[is_active] + direction
        state = step(state.compress(is_active, axis=-1), positions)
        is_active = (state != states.take(positions, axis=-1)).any(
            axis=0
        ) & ~is_boundary[positions]
        states[:, positions] = state


def decode_labels(scores: np.ndarray, is_first: np.ndarray, penalty: int) -> np.ndarray:
    """Return the label path that maximises the sum of integer ``scores`` (label x position) minus transition penalties.

    ``is_first`` marks the first position of each sequence. Ties resolve to the lower label.
    """
    is_chunk_start = np.zeros_like(is_first)
    is_chunk_start[::_CHUNK_SIZE] = True
    is_last = np.roll(is_first, -1)

    def forward(prev_scores: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        # Score each label's best path relative to the overall best. Switching labels caps the deficit at the penalty.
        totals = prev_scores + scores.take(positions, axis=1)
        return np.maximum(totals - totals.max(axis=0), -penalty)

    relative_scores = np.full(scores.shape, _UNSET, np.int32)
    start_positions = np.flatnonzero(is_first | is_chunk_start)
    relative_scores[:, start_positions] = forward(0, start_positions)
    _propagate_states(relative_scores, forward, start_positions, is_last, 1)
    best_labels = relative_scores.argmax(axis=0)

    def backward(next_label: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.where(
            relative_scores[next_label, positions] > -penalty,
            next_label,
            best_labels[positions],
        )

    labels = np.full((1, len(is_first)), _UNSET)
    start_positions = np.flatnonzero(is_last | is_chunk_start)
    labels[:, start_positions] = best_labels[start_positions]
    _propagate_states(labels, backward, start_positions, is_first, -1)
    return labels[0]
