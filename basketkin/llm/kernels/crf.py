"""A linear-chain conditional random field over bad (0) and good (1) lines (Lafferty et al., 2001).

Forward-backward is a prefix product of 2 x 2 matrices. It is computed with a parallel scan, so all
chains are processed together and a chain of n lines needs log2(n) steps.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from basketkin.llm.kernels.lines import (
    NUM_LEVELS,
    NUM_FEATURES,
    WORD_BUCKETS,
    LineFeatures,
)
from basketkin.llm.kernels.text import segment_sums, owners

# A line's label depends on the features of the previous, current and next lines.
_NEIGHBOUR_OFFSETS = (-1, 0, 1)
_STEP_SHAPE = (len(_NEIGHBOUR_OFFSETS), NUM_FEATURES, NUM_LEVELS)
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class CrfSettings:
    """Training hyperparameters.

    Labels apply to whole texts, so no single text shows a change of quality. To provide such
    transitions, a `spliced` fraction of the texts is appended to the preceding text. Both penalties
    are L2 weights; `neighbour_penalty` is higher so that a line's own features dominate its score.
    """

    spliced: float = 0.5
    penalty: float = 1.0
    neighbour_penalty: float = 10.0
    iterations: int = 60
    seed: int = 0


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, chain_bounds: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return marginals indexed by (previous label, label, line), and log Z summed over chains.

    A labelling's score sums the `scores` of its good lines and the `transitions` between labels.
    For the first line of a chain, both previous labels are equally likely.
    """
    sizes = np.diff(chain_bounds)
    num_before = np.arange(len(scores)) - np.repeat(chain_bounds[:-1], sizes)
    num_after = np.repeat(sizes - 1, sizes) - num_before
    log_norm = np.logaddexp(0, scores)
    potentials = np.exp(
        transitions[..., None] * (num_before > 0)
        + np.stack([-log_norm, scores - log_norm])
    )
    forward = np.roll(_prefix_products(potentials, num_before)[0], 1, axis=1)
    forward[:, num_before == 0] = 1
    backward = _prefix_products(
        potentials.transpose(1, 0, 2)[..., ::-1], num_after[::-1]
    ).sum(axis=0)
    backward = np.roll(backward[:, ::-1], -1, axis=1)
    backward[:, num_after == 0] = 1
    potentials *= (forward / forward.sum(axis=0))[:, None]
    log_z = np.log(potentials.sum(axis=(0, 1))).sum() + log_norm.sum()
    potentials *= backward
    return potentials / potentials.sum(axis=(0, 1)), log_z


def _prefix_products(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute per-chain prefix products, up to scale, given the `positions` within each chain."""
    products, stride = matrices.copy(), 1
    while len(active := np.flatnonzero(positions >= stride)):
        left = products.take(active - stride, axis=2)
        right = products.take(active, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[..., active] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products


class LineCrf:
    """Predicts the probability that each line is good. Untrained, it returns 0.5."""

    def __init__(self) -> None:
        self.parameters = np.zeros(4 + np.prod(_STEP_SHAPE) + WORD_BUCKETS)

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return each line's probability of being good, given all lines of its text."""
        transitions = _split_parameters(self.parameters)[0]
        pair_marginals, _ = forward_backward(
            _emission_scores(self.parameters, lines), transitions, lines.chains
        )
        return pair_marginals[:, 1].sum(axis=0).clip(0, 1)

    def fit(
        self, lines: LineFeatures, labels: np.ndarray, settings: CrfSettings
    ) -> None:
        """Maximise the likelihood that every line has the label of its text."""
        line_labels = np.repeat(labels, np.diff(lines.chains))
        keep_boundary = (
            np.random.default_rng(settings.seed).random(len(lines.chains))
            >= settings.spliced
        )
        keep_boundary[[0, -1]] = True
        spliced = replace(lines, chains=lines.chains[keep_boundary])
        penalties = np.full_like(self.parameters, settings.penalty)
        _split_parameters(penalties)[1][
            np.flatnonzero(_NEIGHBOUR_OFFSETS)
        ] = settings.neighbour_penalty

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = log_loss(parameters, spliced, line_labels)
            return (
                loss + penalties @ parameters**2 / 2,
                gradient + penalties * parameters,
            )

        self.parameters = _minimise_lbfgs(
            objective, self.parameters, settings.iterations
        )


def log_loss(
    parameters: np.ndarray, lines: LineFeatures, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the per-line labels, and its gradient."""
    transitions = _split_parameters(parameters)[0]
    scores = _emission_scores(parameters, lines)
    pair_marginals, log_z = forward_backward(scores, transitions, lines.chains)
    errors = pair_marginals[:, 1].sum(axis=0) - labels
    successors = np.flatnonzero(
        _shift_within_chain(np.ones(len(labels)), lines.chains, -1)
    )
    transition_counts = np.bincount(
        2 * labels[successors - 1] + labels[successors], minlength=4
    ).reshape(2, 2)

    gradient = np.zeros_like(parameters)
    transition_grads, step_grads, word_grads = _split_parameters(gradient)
    transition_grads[:] = (
        pair_marginals[..., successors].sum(axis=2) - transition_counts
    )
    for feature_grads, offset in zip(step_grads, _NEIGHBOUR_OFFSETS):
        shifted_errors = _shift_within_chain(errors, lines.chains, -offset)
        for level_grads, levels in zip(feature_grads, lines.levels.T):
            level_grads[::-1] = np.bincount(levels, shifted_errors, NUM_LEVELS)[
                ::-1
            ].cumsum()
    word_errors = np.repeat(errors * _word_scale(lines), np.diff(lines.word_bounds))
    word_grads[:] = np.bincount(lines.words, word_errors, WORD_BUCKETS)
    return log_z - scores @ labels - (transitions * transition_counts).sum(), gradient


def _split_parameters(
    parameters: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the transition weights, per-level feature step weights and word weights."""
    transitions, step_weights, word_weights = np.split(
        parameters, [4, len(parameters) - WORD_BUCKETS]
    )
    return transitions.reshape(2, 2), step_weights.reshape(_STEP_SHAPE), word_weights


def _emission_scores(parameters: np.ndarray, lines: LineFeatures) -> np.ndarray:
    """Score the good label for each line from word weights and cumulative feature step weights."""
    _, step_weights, word_weights = _split_parameters(parameters)
    scores = segment_sums(word_weights[lines.words], lines.word_bounds) * _word_scale(
        lines
    )
    for feature_weights, offset in zip(step_weights.cumsum(axis=2), _NEIGHBOUR_OFFSETS):
        feature_scores = sum(
            weights[levels] for weights, levels in zip(feature_weights, lines.levels.T)
        )
        scores += _shift_within_chain(feature_scores, lines.chains, offset)
    return scores


def _word_scale(lines: LineFeatures) -> np.ndarray:
    return np.maximum(np.diff(lines.word_bounds), 1) ** -0.5


def _shift_within_chain(
    values: np.ndarray, chain_bounds: np.ndarray, offset: int
) -> np.ndarray:
    """Return the value `offset` lines ahead of each line, or 0 if that is outside its chain."""
    chain_ids = owners(chain_bounds)
    indices = np.arange(len(values)) + offset
    in_chain = (chain_bounds[chain_ids] <= indices) & (
        indices < chain_bounds[chain_ids + 1]
    )
    return values.take(indices, mode="clip") * in_chain


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking (Nocedal, 1980)."""
    (loss, gradient), history = objective(point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        if (grad_norm := np.linalg.norm(gradient)) < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (gradient, gradient * grad_norm)
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (
            not (trial := objective(point + direction))[0]
            <= loss + gradient @ direction / 1e4
        ):
            direction /= 2
        if trial[0] >= loss:
            break
        history.append((direction, trial[1] - gradient))
        point, (loss, gradient) = point + direction, trial
    return point
