"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Sequences are concatenated, and ``is_first`` marks the start of each. Based on Lafferty, McCallum
and Pereira, "Conditional random fields" (ICML 2001).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Probabilities saturate beyond these log-odds; clipping keeps products of odds from overflowing.
MAX_LOG_ODDS = 100.0


def _normalized_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    return product / product.sum(axis=(0, 1))


def _prefix_products(factors: np.ndarray) -> np.ndarray:
    """Compute all prefix products of 2 x 2 matrices, up to scale, in O(log n) passes."""
    count = factors.shape[-1]
    products = factors.copy()
    if count > 1:
        products[..., 1::2] = _prefix_products(
            _normalized_matmul(factors[..., :-1:2], factors[..., 1::2])
        )
        products[..., 2::2] = _normalized_matmul(
            products[..., 1:-1:2], factors[..., 2::2]
        )
    return products


def _forward(
    scores: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the normalized forward probabilities and the log partition function.

    The matrix at a sequence start has equal rows, so the product is independent of prior sequences.
    """
    factors = np.where(is_first, 1.0, np.exp(transitions)[..., None])
    factors[:, 1] *= np.exp(scores)
    alpha = _prefix_products(factors)[0]
    alpha /= alpha.sum(axis=0)
    normalizers = (np.roll(alpha, 1, axis=1) * factors.sum(axis=1)).sum(axis=0)
    return alpha, float(np.log(normalizers).sum())


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int,
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS and a backtracking line search, starting from zero."""
    x = np.zeros(num_params)
    history = deque(maxlen=20)
    loss, gradient = objective(x)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for dx, dgrad in reversed(history):
            alphas.append(dx @ direction / (dx @ dgrad))
            direction = direction - alphas[-1] * dgrad
        if history:
            dx, dgrad = history[-1]
            direction = direction * (dx @ dgrad) / (dgrad @ dgrad)
        for (dx, dgrad), alpha in zip(history, reversed(alphas)):
            direction = direction + (alpha - dgrad @ direction / (dx @ dgrad)) * dx
        step = direction / max(np.abs(direction).max(), 1.0)
        while (trial := objective(x + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        if loss - trial[0] <= 1e-7 * abs(loss):
            break
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x


@dataclass(frozen=True)
class ChainCrf:
    """``weights`` score label 1 against 0; ``transitions[a, b]`` scores label b after label a."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        is_first: np.ndarray,
        l2_penalty: float = 0.1,
        max_iter: int = 150,
    ) -> "ChainCrf":
        """Fit the model by maximizing the L2-regularized conditional log-likelihood."""
        label_pairs = (2 * np.roll(labels, 1) + labels)[~is_first]
        observed = np.concatenate(
            [labels @ features, np.bincount(label_pairs, minlength=4)]
        )

        def unpack(params: np.ndarray) -> "ChainCrf":
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            joint, log_partition = unpack(params).pair_marginals(features, is_first)
            transition_counts = joint.reshape(4, -1) @ ~is_first
            expected = np.concatenate(
                [joint[:, 1].sum(axis=0) @ features, transition_counts]
            )
            loss = log_partition - observed @ params + l2_penalty * params @ params / 2
            return loss, expected - observed + l2_penalty * params

        return unpack(_minimize_lbfgs(objective, len(observed), max_iter))

    def pair_marginals(
        self, features: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Compute pairwise marginals with the forward-backward algorithm.

        Entry ``[a, b, i]`` is the probability that elements i - 1 and i have labels a and b.
        Also returns the log partition function, summed over the sequences.
        """
        scores = features @ self.weights
        clipped = np.clip(scores, -MAX_LOG_ODDS, MAX_LOG_ODDS)
        forward, log_partition = _forward(clipped, self.transitions, is_first)
        backward, _ = _forward(
            clipped[::-1], self.transitions.T, np.roll(is_first, -1)[::-1]
        )
        transition_factors = np.where(
            is_first, 1.0, np.exp(self.transitions)[..., None]
        )
        joint = (
            np.roll(forward, 1, axis=1)[:, None]
            * transition_factors
            * backward[:, ::-1]
        )
        return (
            joint / joint.sum(axis=(0, 1)),
            log_partition + np.maximum(scores - clipped, 0).sum(),
        )

    def marginals(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the probability that each element has label 1, given its whole sequence."""
        return self.pair_marginals(features, is_first)[0][:, 1].sum(axis=0)
