"""A generative label model that learns the accuracies and correlations of labelling functions (LFs).

Given a text's true class, each LF depends on one parent in the tree of strongest conditional dependencies
(Chow and Liu, 1968), so two redundant LFs count roughly once. Expectation maximisation fits the tree and
its probabilities to the vote pattern counts; gold labels, if any, anchor the classes.
"""

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.05
_TOLERANCE = 1e-9


@dataclass
class LabelModel:
    """A tree-augmented naive Bayes model of LF votes.

    `tables[lf, class, parent_vote, vote]` holds the conditional probabilities. The first LF is the root:
    it is stored as its own parent, and that parent vote is ignored.
    """

    prior: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    joint: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit the model by expectation maximisation.

        `votes` has one binary row per vote pattern, observed `counts` times. `labels` are 0, 1 or NaN (unlabelled).
        """
        is_labelled = ~np.isnan(labels)
        allowed_classes = np.column_stack([labels != 1, labels != 0])
        p_toxic = np.where(is_labelled, labels, 1 - 0.5 ** votes.sum(axis=1))
        best_log_likelihood = -np.inf
        while True:
            model = cls._estimate(
                votes, np.column_stack([1 - p_toxic, p_toxic]) * counts[:, None]
            )
            log_joint = np.where(allowed_classes, model._log_joint(votes), -np.inf)
            log_marginal = np.logaddexp(*log_joint.T)
            if log_marginal @ counts <= best_log_likelihood + _TOLERANCE * counts.sum():
                return model
            best_log_likelihood = log_marginal @ counts
            p_toxic = np.exp(log_joint[:, 1] - log_marginal)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes."""
        log_joint = self._log_joint(votes)
        return np.exp(log_joint[:, 1] - np.logaddexp(*log_joint.T))

    def firing_rates(self) -> np.ndarray:
        """Return firing rates indexed by [class, lf]: false-positive rates in row 0 and recalls in row 1."""
        return np.einsum("cvv->cv", self.joint[:, :, 1, :, 1])

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, controlling for the class."""
        rates = self.firing_rates()
        covariance = np.einsum(
            "c,cvw->vw",
            self.prior,
            self.joint[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None],
        )
        std_dev = np.sqrt(np.diag(covariance))
        return covariance / np.outer(std_dev, std_dev)

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        conditional_probs = self.tables[
            np.arange(len(self.parents)), :, votes[:, self.parents], votes
        ]
        return np.log(self.prior) + np.log(conditional_probs).sum(axis=1)

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
        class_counts = weights.sum(axis=0) + 4 * _PSEUDO_COUNT
        pair_counts = (
            np.einsum("bc,bvx,bwy->cvxwy", weights, one_hot, one_hot, optimize=True)
            + _PSEUDO_COUNT
        )
        joint = pair_counts / class_counts.reshape(2, 1, 1, 1, 1)
        prior = class_counts / class_counts.sum()

        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=2, keepdims=True
        )
        parents = _maximum_spanning_tree(
            np.einsum("c,cvxwy->vw", prior, joint * np.log(joint / marginal_product))
        )
        tables = joint[:, parents, :, np.arange(len(parents))]
        tables[0] = tables[0].sum(axis=1, keepdims=True)
        return cls(prior, parents, tables / tables.sum(axis=3, keepdims=True), joint)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), np.int64)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        parent, child = np.unravel_index(
            np.where(np.outer(in_tree, ~in_tree), weights, -np.inf).argmax(),
            weights.shape,
        )
        parents[child], in_tree[child] = parent, True
    return parents
