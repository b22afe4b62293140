"""A linear-chain conditional random field with two states, 0 and 1 (Lafferty, McCallum and Pereira, 2001).

Chains are non-empty groups of feature matrix rows, delimited by offsets. With two states, each forward-backward
message is a single log-odds value, so each step is vectorised across all chains. Long chains are split into
segments that are also processed together, each initialised with its exact incoming message.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from gradeworks.llm.arrays import run_offsets
from gradeworks.llm.trees import sigmoid

_SEGMENT_ROWS = 256


class ChainModel(NamedTuple):
    """CRF parameters: ``weights`` map features to the log odds of state 1; ``transitions[a, b]`` scores a -> b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each row's marginal probability of state 1, given its entire chain."""
        emissions = sum(
            column * weight for column, weight in zip(features.T, self.weights)
        )
        return sigmoid(
            emissions + sum(_compute_messages(emissions, offsets, self.transitions))
        )


def fit_chain_model(
    features: np.ndarray,
    offsets: np.ndarray,
    states: np.ndarray,
    l2: float = 1.0,
    max_steps: int = 60,
) -> ChainModel:
    """Fit a CRF by maximising the L2-regularised likelihood of ``states``. Empty input gives marginals of 0.5."""
    n_features = features.shape[1]
    if not len(states):
        return ChainModel(np.zeros(n_features), np.zeros((2, 2)))
    next_rows = np.delete(np.arange(len(states)), offsets[:-1])
    observed = np.bincount(
        2 * states[next_rows - 1] + states[next_rows], minlength=4
    ).reshape(2, 2)
    # Precondition by decorrelating the features, so the optimiser converges in far fewer steps.
    curvature = np.diag(
        np.append(np.full(n_features, 100 * l2), np.full(4, len(states) / 10))
    )
    curvature[:n_features, :n_features] += features.T @ features
    basis = np.linalg.inv(np.linalg.cholesky(curvature)).T

    def compute_loss_and_gradient(point: np.ndarray) -> tuple[float, np.ndarray]:
        parameters = basis @ point
        emissions = features @ parameters[:n_features]
        transitions = parameters[n_features:].reshape(2, 2)
        forward, backward = _compute_messages(emissions, offsets, transitions)
        prev_logits = (emissions + forward)[next_rows - 1]
        next_logits = (emissions + backward)[next_rows]
        log_partition = np.logaddexp(
            transitions[0, 0], prev_logits + transitions[1, 0]
        ).sum()
        log_partition += np.logaddexp(0, (emissions + forward)[offsets[1:] - 1]).sum()
        pair_scores = transitions.reshape(4, 1) + np.stack(
            [
                np.zeros(len(next_rows)),
                next_logits,
                prev_logits,
                prev_logits + next_logits,
            ]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
        gradient = np.append(
            (sigmoid(emissions + forward + backward) - states) @ features,
            expected - observed.ravel(),
        )
        loss = (
            log_partition
            - emissions @ states
            - (transitions * observed).sum()
            + l2 * parameters @ parameters / 2
        )
        return loss, (gradient + l2 * parameters) @ basis

    solution = basis @ _minimise_lbfgs(
        compute_loss_and_gradient, np.zeros(n_features + 4), max_steps
    )
    return ChainModel(solution[:n_features], solution[n_features:].reshape(2, 2))


def _compute_messages(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the incoming forward and backward messages for each row, as log odds."""
    backward = _forward_pass(
        emissions[::-1], len(emissions) - offsets[::-1], transitions.T
    )[::-1]
    return _forward_pass(emissions, offsets, transitions), backward


def _forward_pass(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    positions = np.arange(len(emissions)) - np.repeat(offsets[:-1], np.diff(offsets))
    segment_offsets = run_offsets(positions % _SEGMENT_ROWS == 0)
    messages = np.zeros(len(emissions))
    if len(split_points := segment_offsets[:-1][positions[segment_offsets[:-1]] > 0]):
        for start, path_scores in zip(
            split_points,
            _compute_segment_transitions(
                emissions, split_points - _SEGMENT_ROWS, transitions
            ),
        ):
            state_scores = np.logaddexp(
                path_scores[0], path_scores[1] + messages[start - _SEGMENT_ROWS]
            )
            messages[start] = state_scores[1] - state_scores[0]

    lengths = np.diff(segment_offsets)
    longest_first = np.argsort(-lengths)
    rows = segment_offsets[longest_first]
    for n_active in np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    ):
        rows = rows[:n_active]
        state_scores = np.logaddexp(
            transitions[0, :, None],
            transitions[1, :, None] + emissions[rows] + messages[rows],
        )
        rows = rows + 1
        messages[rows] = state_scores[1] - state_scores[0]
    return messages


def _compute_segment_transitions(
    emissions: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a log-space transition matrix for each full segment.

    Entry ``[a, b]`` scores all paths from state a in the segment's first row to state b after its last row.
    """
    path_scores = transitions + emissions[starts, None, None] * [[0], [1]]
    for step in range(1, _SEGMENT_ROWS):
        via_state_one = (
            path_scores[:, :, 1:]
            + emissions[starts + step, None, None]
            + transitions[1]
        )
        path_scores = np.logaddexp(
            path_scores[:, :, :1] + transitions[0], via_state_one
        )
    return path_scores


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex ``objective`` that returns (loss, gradient)."""
    loss, gradient = objective(point)
    history = deque(maxlen=12)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        if -gradient @ direction <= 1e-5 * max(loss, 1):
            break
        while (trial := objective(point + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        point, (loss, gradient) = point + direction, trial
    return point
