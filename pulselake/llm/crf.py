"""A linear-chain conditional random field (CRF) with binary labels, vectorised over a batch of sequences.

Each element's features are indices into a shared weight vector. The sum of those weights is the score for label 1.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from pulselake.llm.arrays import segment_positions

_MAX_POTENTIAL = 30


def _forward(
    potentials: np.ndarray, transitions: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the forward probabilities P(label | sequence prefix), with one row per label.

    Computed as a prefix scan over 2x2 matrix products. Doubling the span takes log(n) steps for the longest sequence.
    """
    products = np.where(positions > 0, transitions[:, :, None], 1.0) * potentials
    span, active = 1, np.flatnonzero(positions)
    while len(active):
        left = products.take(active - span, axis=2)
        right = products.take(active, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, active] = combined / combined.sum(axis=(0, 1))
        span *= 2
        active = active[positions[active] >= span]
    return products[0] / products[0].sum(axis=0)


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature weights and a transition score matrix indexed by [previous label, next label]."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(label 1) for each element and the expected transition counts, using forward-backward.

        `features` has one column per element, and `lengths` gives the length of each sequence.
        """
        scores = sum(self.weights.take(feature_row) for feature_row in features)
        odds = np.exp(np.clip(scores, -_MAX_POTENTIAL, _MAX_POTENTIAL))
        potentials = np.stack([1 / (1 + odds), odds / (1 + odds)])
        transitions = np.exp(self.transitions)
        positions = segment_positions(lengths)
        forward = _forward(potentials, transitions, positions)
        backward = _forward(
            potentials[:, ::-1], transitions.T, segment_positions(lengths[::-1])
        )[:, ::-1]
        unary = forward * backward / potentials
        next_indices = np.flatnonzero(positions)
        pairwise = (
            forward[:, None, next_indices - 1]
            * transitions[:, :, None]
            * backward[None, :, next_indices]
        )
        return unary[1] / unary.sum(axis=0), (pairwise / pairwise.sum(axis=(0, 1))).sum(
            axis=2
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        n_features: int,
        l2_penalty: float,
        n_iter: int,
    ) -> Self:
        """Fit by maximising the L2-regularised conditional log-likelihood with resilient backpropagation (Rprop)."""
        next_indices = np.flatnonzero(segment_positions(lengths))
        observed = np.bincount(
            2 * labels[next_indices - 1] + labels[next_indices], minlength=4
        )
        params = np.zeros(n_features + 4)
        prev_sign = np.zeros(n_features + 4)
        step_sizes = np.full(n_features + 4, 0.02)
        model = cls(params[:n_features], params[n_features:].reshape(2, 2))
        for _ in range(n_iter):
            probs, expected = model.marginals(features, lengths)
            weight_grad = sum(
                np.bincount(feature_row, labels - probs, n_features)
                for feature_row in features
            )
            grad_sign = np.sign(
                np.concatenate([weight_grad, observed - expected.ravel()])
                - l2_penalty * params
            )
            sign_product = grad_sign * prev_sign
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
                0.5,
            )
            prev_sign = np.where(sign_product < 0, 0, grad_sign)
            params += prev_sign * step_sizes
        return model
