"""A second-order factorization machine on sets of features (Rendle, 2010), with logistic loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyworks.llm.common.arrays import counts_to_offsets, segment_ids, concat_ranges


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for deterministic mini-batch training with proximal AdaGrad.

    ``sparsity`` is the L1 penalty on the weights and ``shrinkage`` the L2 penalty on the factors,
    both in units of one example's loss. They shrink parameters that the data does not support, so
    that noise does not accumulate over the many features of a long text.
    """

    rank: int = 4
    steps: int = 1500
    batch_size: int = 512
    learning_rate: float = 1.0
    sparsity: float = 0.1
    shrinkage: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a bias, per-feature weights and factorized pairwise interactions.

    ``features`` concatenates the distinct feature indices of each example, and ``counts`` gives the
    number of features per example. The interaction term is divided by that count, so it grows no
    faster than the linear term.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def predict(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each example."""
        return self._forward(features, counts)[0]

    def _forward(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        example_idx = segment_ids(counts)
        num_examples = len(counts)
        factors = self.factors[:, features]
        sums = np.stack(
            [np.bincount(example_idx, row, num_examples) for row in factors]
        )
        # The squared sum counts each pair twice and includes self-interactions.
        interactions = (
            (sums**2).sum(axis=0)
            - np.bincount(example_idx, (factors**2).sum(axis=0), num_examples)
        ) / 2
        linear = np.bincount(example_idx, self.weights[features], num_examples)
        logits = self.bias + linear + interactions / np.maximum(counts, 1)
        return (1 + np.tanh(logits / 2)) / 2, sums

    def gradient(
        self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> FactorizationMachine:
        """Return the gradient of the mean logistic loss as a ``FactorizationMachine``."""
        probabilities, sums = self._forward(features, counts)
        example_idx = segment_ids(counts)
        num_features = len(self.weights)
        errors = (probabilities - labels) / len(labels)
        factor_grads = (sums[:, example_idx] - self.factors[:, features]) * (
            errors[example_idx] / counts[example_idx]
        )
        return FactorizationMachine(
            errors.sum(keepdims=True),
            np.bincount(features, errors[example_idx], num_features),
            np.stack(
                [np.bincount(features, row, num_features) for row in factor_grads]
            ),
        )


def fit(
    features: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit a model with ``num_features`` features to 0/1 labels. Requires at least one example."""
    rng = np.random.default_rng(config.seed)
    prior = (labels.sum() + 0.1) / (len(labels) + 0.2)
    model = FactorizationMachine(
        np.log([prior / (1 - prior)]),
        np.zeros(num_features),
        rng.normal(0, 0.1, (config.rank, num_features)),
    )
    learning_rate = config.learning_rate
    offsets = counts_to_offsets(counts)
    bias_optimizer = _AdaGradOptimizer(model.bias, learning_rate)
    weight_optimizer = _AdaGradOptimizer(
        model.weights, learning_rate, l1=config.sparsity / len(labels)
    )
    factor_optimizer = _AdaGradOptimizer(
        model.factors, learning_rate, l2=config.shrinkage / len(labels)
    )
    for _ in range(config.steps):
        batch_idx = rng.choice(
            len(labels), min(config.batch_size, len(labels)), replace=False
        )
        batch_features = features[concat_ranges(offsets[batch_idx], counts[batch_idx])]
        gradient = model.gradient(batch_features, counts[batch_idx], labels[batch_idx])
        bias_optimizer.step(gradient.bias)
        weight_optimizer.step(gradient.weights)
        factor_optimizer.step(gradient.factors)
    return model


class _AdaGradOptimizer:
    """Updates a parameter array in place with per-parameter adaptive step sizes."""

    def __init__(
        self, params: np.ndarray, learning_rate: float, l1: float = 0, l2: float = 0
    ) -> None:
        self._values = params
        self._rate = learning_rate
        self._l1 = l1
        self._l2 = l2
        self._squares = np.full(params.shape, 1e-4)

    def step(self, gradient: np.ndarray) -> None:
        self._squares += gradient**2
        step_sizes = self._rate / np.sqrt(self._squares)
        updated = self._values - step_sizes * gradient
        magnitudes = np.maximum(np.abs(updated) - step_sizes * self._l1, 0) / (
            1 + step_sizes * self._l2
        )
        self._values[:] = np.sign(updated) * magnitudes
