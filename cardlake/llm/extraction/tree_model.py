"""A conditional random field on page trees, with exact inference by the sum-product algorithm.

Each node has one potential per state, computed from its features, and each edge has one per pair of parent and
child states. A one-word paragraph is therefore kept when its siblings make its parent likely to be content, and
a long comment is dropped when its parent is boilerplate.
"""

from dataclasses import dataclass

import numpy as np

from cardlake.llm.extraction.forest import CONTENT, Forest

N_STATES = 3

_STEPS = 150
_LEARNING_RATE = 0.5
_PENALTY = 0.3


def sum_product(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute node marginals and expected edge counts per state pair from log potentials."""
    edge_potentials = np.exp(pairwise - pairwise.max())
    evidence = unary.copy()
    belief = np.empty_like(unary)
    message = np.empty_like(unary)
    for level in reversed(forest.levels):
        belief[level] = _softmax(evidence[level])
        message[level] = np.einsum("nc,pc->np", belief[level], edge_potentials)
        forest.add_to_parents(evidence, level, np.log(message[level]))

    marginals = np.empty_like(unary)
    edge_counts = np.zeros_like(edge_potentials)
    marginals[forest.roots] = _softmax(evidence[forest.roots])
    for level in forest.levels:
        # The downward message is the parent's marginal with the node's own upward message divided out.
        downward = marginals[forest.parent[level]] / message[level]
        marginals[level] = belief[level] * np.einsum(
            "np,pc->nc", downward, edge_potentials
        )
        edge_counts += edge_potentials * np.einsum("np,nc->pc", downward, belief[level])
    return marginals, edge_counts


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.ascontiguousarray(scores.T)
    weights = np.exp(scores - scores.max(axis=0))
    return (weights / weights.sum(axis=0)).T


@dataclass
class TreeModel:
    """CRF log potentials: `weights` is indexed by (feature, state) and `pairwise` by (parent state, child state)."""

    weights: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(cls, forest: Forest) -> "TreeModel":
        """Maximise the L2-regularised log-likelihood of the labels. Its gradient is observed minus expected counts."""
        features, n_features = forest.features()
        targets = np.eye(N_STATES)[forest.states()]
        children = np.concatenate(forest.levels)
        observed_edge_counts = np.einsum(
            "np,nc->pc", targets[forest.parent[children]], targets[children]
        )
        unique_features, inverse_idx = np.unique(features, axis=0, return_inverse=True)

        parameters = np.zeros((n_features + N_STATES, N_STATES))
        model = cls(parameters[:n_features], parameters[n_features:])
        second_moment = np.ones_like(parameters)
        velocity = np.zeros_like(parameters)
        for step in range(_STEPS):
            marginals, expected_edge_counts = sum_product(
                forest, model._unary(unique_features)[inverse_idx], model.pairwise
            )
            residuals = np.column_stack(
                [np.bincount(inverse_idx, column) for column in (targets - marginals).T]
            )
            gradient = -_PENALTY * parameters
            np.add.at(gradient, unique_features, residuals[:, None])
            gradient[n_features:] += observed_edge_counts - expected_edge_counts
            second_moment = 0.9 * second_moment + 0.1 * gradient**2
            velocity = 0.8 * velocity + 0.2 * gradient / np.sqrt(second_moment)
            parameters += _LEARNING_RATE * (1 - step / _STEPS) * velocity
        return model

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return the probability that each node is main text."""
        return sum_product(forest, self._unary(forest.features()[0]), self.pairwise)[0][
            :, CONTENT
        ]

    def _unary(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(feature_idx, axis=0) for feature_idx in features.T)
