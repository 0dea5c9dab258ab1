"""A generative model of noisy, correlated labeling functions (LFs) for a latent binary label.

Given the label, each LF depends on at most one other. The dependency tree maximizes mutual
information (Chow and Liu, 1968), so correlated LFs are not double-counted. Expectation
maximization learns the tree and firing rates from vote pattern frequencies, with or without
known labels (Ratner et al., Data Programming, 2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PRESUMED_ACCURACY, _PRESUMED_ROWS = 0.7, 2
_SMOOTHING = 0.1
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. Each labeling function (LF) either fires (1) or abstains (0).

    Attributes:
        prior: Prior probability of label 1.
        parents: Parent of each LF in the dependency tree; the root is its own parent.
        pairs: P(LF i outputs a and LF j outputs b | label), indexed [label, i, j, a, b].
    """

    prior: float
    parents: np.ndarray
    pairs: np.ndarray

    @property
    def rates(self) -> np.ndarray:
        """The firing rate of each LF given label 0 and given label 1."""
        return self.pairs[:, :, 0, 1].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of label 1 when it fires."""
        false_positives, true_positives = self.rates * [[1 - self.prior], [self.prior]]
        return true_positives / (false_positives + true_positives)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes (0 or 1)."""
        lf_indices = np.arange(len(self.parents))
        joint_probs = self.pairs[:, lf_indices, self.parents]
        conditional_probs = joint_probs / joint_probs.sum(axis=2, keepdims=True)
        is_root = self.parents == lf_indices
        conditional_probs[:, is_root] = joint_probs[:, is_root].sum(
            axis=3, keepdims=True
        )
        log_lik_0, log_lik_1 = np.log(
            conditional_probs[:, lf_indices, votes, votes[:, self.parents]]
        ).sum(axis=2)
        return 1 / (1 + np.exp(log_lik_0 - log_lik_1) * (1 - self.prior) / self.prior)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a label model to vote patterns, given their `counts` and `labels` (NaN if unknown).

    The accuracy of an LF that only ever fires alone is not identifiable from the votes. EM is
    therefore initialized with a prior accuracy, which also contributes pseudo-counts worth a few
    labelled rows per LF.
    """
    initial_probs = 1 - (1 - _PRESUMED_ACCURACY) ** votes.sum(axis=1)
    pseudo_counts = (
        _PRESUMED_ROWS * counts * (votes @ (1 / np.maximum(counts @ votes, 1)))
    )
    prior_weights = pseudo_counts * np.stack([1 - initial_probs, initial_probs])
    probs = np.where(np.isnan(labels), initial_probs, labels)
    for _ in range(_MAX_ITERATIONS):
        model = _fit_maximum_likelihood(
            votes, prior_weights + counts * np.stack([1 - probs, probs])
        )
        prev_probs = probs
        probs = np.where(np.isnan(labels), model.posterior(votes), labels)
        if np.allclose(prev_probs, probs, rtol=0, atol=_TOLERANCE):
            break
    return model


def _fit_maximum_likelihood(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Fit the maximum-likelihood model (M-step), with row weights `weights[label]` per label."""
    num_lfs = votes.shape[1]
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * num_lfs)
    cooccurrences = (one_hot.T * weights[:, None, :]) @ one_hot
    class_priors = (weights.sum(axis=1) + _SMOOTHING) / (weights.sum() + 2 * _SMOOTHING)
    # Scale smoothing by the class priors so an LF that never fires cannot penalize the rarer label.
    cooccurrences += _SMOOTHING * class_priors[:, None, None]
    joint_probs = cooccurrences.reshape(2, num_lfs, 2, num_lfs, 2).transpose(
        0, 1, 3, 2, 4
    )
    joint_probs /= joint_probs.sum(axis=(3, 4), keepdims=True)
    marginal_product = joint_probs.sum(axis=4, keepdims=True) * joint_probs.sum(
        axis=3, keepdims=True
    )
    mutual_info = np.tensordot(
        class_priors,
        (joint_probs * np.log(joint_probs / marginal_product)).sum(axis=(3, 4)),
        1,
    )
    return LabelModel(class_priors[1], _maximum_spanning_tree(mutual_info), joint_probs)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at 0 (Prim's algorithm)."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
