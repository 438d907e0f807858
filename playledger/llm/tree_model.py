"""A conditional random field on trees, with exact marginals by sum-product message passing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class Forest:
    """Multiple trees stored in one ``parents`` array (-1 for roots) and processed level by level."""

    def __init__(self, parents: np.ndarray):
        self.parents = parents
        self.trees = np.cumsum(parents < 0) - 1
        depths: list[int] = []
        for parent in parents.tolist():
            depths.append(depths[parent] + 1 if parent >= 0 else 0)
        order = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(order, np.cumsum(np.bincount(depths))[:-1])

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        totals = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(totals, self.parents[level], totals[level])
        return totals

    def any_above(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are flagged or have a flagged ancestor."""
        flags = flags.copy()
        for level in self.levels:
            flags[level] |= flags[self.parents[level]]
        return flags

    def best_of_tree(self, scores: np.ndarray) -> np.ndarray:
        """Flag the first highest-scoring node of each tree, provided its score is positive."""
        order = np.lexsort((-scores.astype(float), self.trees))
        flags = np.zeros(len(scores), bool)
        flags[order[self.roots]] = True
        return flags & (scores > 0)


@dataclass(frozen=True)
class ForestFeatures:
    """A forest with each node's feature ids and the kind of edge to its parent."""

    forest: Forest
    features: np.ndarray
    edge_kinds: np.ndarray


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: ``node_weights[feature, state]``, ``edge_weights[kind, parent, child]``."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, inputs: ForestFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's unary state marginals and its pairwise (parent, child) marginals."""
        forest = inputs.forest
        n_states = self.node_weights.shape[1]
        potentials = np.exp(self.edge_weights)
        log_beliefs = sum(
            self.node_weights.take(column, axis=0) for column in inputs.features.T
        )
        pairwise = np.zeros((len(log_beliefs), n_states, n_states))
        # Upward pass: each node sends its parent the likelihood of its subtree per parent state.
        for level in reversed(forest.levels):
            scores = (
                potentials[inputs.edge_kinds[level]]
                * _softmax(log_beliefs[level])[:, None, :]
            )
            message = scores.sum(axis=2)
            np.add.at(log_beliefs, forest.parents[level], np.log(message))
            pairwise[level] = scores / message[:, :, None]
        # Downward pass: multiply the child's conditional by the parent's marginal to get the joint.
        unary = _softmax(log_beliefs)
        for level in forest.levels:
            pairwise[level] *= unary[forest.parents[level]][:, :, None]
            unary[level] = pairwise[level].sum(axis=1)
        return unary, pairwise


def _sum_by_key(keys: np.ndarray, values: np.ndarray, n_keys: int) -> np.ndarray:
    columns = values.reshape(len(values), -1).T
    totals = np.stack([np.bincount(keys, column, n_keys) for column in columns], axis=1)
    return totals.reshape(n_keys, *values.shape[1:])


def fit_tree_model(
    inputs: ForestFeatures,
    labels: np.ndarray,
    shape: tuple[int, int, int],
    steps: int = 60,
    l2_penalty: float = 0.5,
) -> TreeModel:
    """Maximize the L2-regularized log-likelihood of ``labels`` using Adam with learning rate decay.

    ``shape`` holds the numbers of features, edge kinds and states. The gradient is the observed
    count of each feature and transition minus its expected count under the model's marginals.
    """
    n_features, n_edge_kinds, n_states = shape
    model = TreeModel(
        np.zeros((n_features, n_states)), np.zeros((n_edge_kinds, n_states, n_states))
    )
    weights = model.node_weights, model.edge_weights
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    observed = np.eye(n_states)[labels]
    observed_pairwise = (
        observed[inputs.forest.parents][:, :, None] * observed[:, None, :]
    )
    observed_pairwise[inputs.forest.roots] = 0
    for step in range(1, steps + 1):
        unary, pairwise = model.marginals(inputs)
        gradients = (
            sum(
                _sum_by_key(column, observed - unary, n_features)
                for column in inputs.features.T
            ),
            _sum_by_key(inputs.edge_kinds, observed_pairwise - pairwise, n_edge_kinds),
        )
        for param, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            gradient = gradient - l2_penalty * param
            m += 0.2 * (gradient - m)
            v += 0.1 * (gradient**2 - v)
            direction = m / (1 - 0.8**step) / (np.sqrt(v / (1 - 0.9**step)) + 1e-8)
            param += 0.3 * (1 - (step - 1) / steps) * direction
    return model
