"""Hidden Markov model inference, vectorised across sequences.

Sequences are concatenated into flat arrays, and `positions` gives each row's index within its
sequence. The loops run over positions, so each step handles all sequences in one numpy operation.
"""

import numpy as np

from quotelake.operators.recurrences import group_rows_by_position


def compute_posteriors(
    likelihoods: np.ndarray, positions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward for state posteriors, expected transition counts and log-likelihood."""
    first_rows, *later_rows = group_rows_by_position(positions)
    forward = likelihoods / len(transitions)
    norm = np.empty((len(positions), 1))
    norm[first_rows] = forward[first_rows].sum(axis=1, keepdims=True)
    forward[first_rows] /= norm[first_rows]
    for rows in later_rows:
        joint = (forward[rows - 1] @ transitions) * likelihoods[rows]
        norm[rows] = joint.sum(axis=1, keepdims=True)
        forward[rows] = joint / norm[rows]

    backward = np.ones_like(likelihoods)
    transition_weights = np.zeros_like(transitions)
    for rows in reversed(later_rows):
        evidence = likelihoods[rows] * backward[rows] / norm[rows]
        backward[rows - 1] = evidence @ transitions.T
        transition_weights += forward[rows - 1].T @ evidence
    forward *= backward
    return forward, transition_weights * transitions, float(np.log(norm).sum())


def viterbi_decode(
    likelihoods: np.ndarray, positions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each row's state on the most probable (Viterbi) path through its sequence."""
    _, *later_rows = group_rows_by_position(positions)
    best_scores = np.log(likelihoods)
    log_transitions = np.log(transitions)
    backpointers = np.zeros(
        likelihoods.shape, dtype=np.min_scalar_type(len(transitions))
    )
    for rows in later_rows:
        path_scores = best_scores[rows - 1, :, None] + log_transitions
        backpointers[rows] = path_scores.argmax(axis=1)
        best_scores[rows] += path_scores.max(axis=1)

    states = best_scores.argmax(axis=1)
    for rows in reversed(later_rows):
        states[rows - 1] = backpointers[rows, states[rows]]
    return states
