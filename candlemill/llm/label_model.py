"""A generative model of noisy, correlated labeling functions (LFs) for weak supervision.

This follows data programming (Ratner et al., 2016). Each LF fires or abstains with a probability
that depends on the latent class and on at most one other LF. The dependency forest is selected by
class-conditional mutual information (Chow and Liu, 1968), so correlated LFs are not double-counted.
The model is fitted to vote pattern counts by expectation maximization. Known labels anchor the
classes, but are optional.
"""

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.05
_ITERATIONS = 50
_VOTE_TRUST, _ANCHORING = 0.3, 0.25


@dataclass(frozen=True)
class LabelModel:
    """The positive class ``prior`` and the class-conditional distributions of LF votes.

    ``joint[c, a, b, i, j]`` is the probability, given class c, that LF i votes a and LF j votes b.
    ``parents[i]`` is the LF that LF i depends on, or i itself if it has no parent.
    """

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @property
    def firing_rates(self) -> np.ndarray:
        """The probability that each LF fires, by class."""
        return np.diagonal(self.joint[:, 1].sum(axis=1), axis1=1, axis2=2)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that it is correct when it fires."""
        false_positives, true_positives = self.firing_rates * [
            [1 - self.prior],
            [self.prior],
        ]
        return true_positives / (true_positives + false_positives)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between LFs after controlling for the class."""
        rates = self.firing_rates
        class_covariances = self.joint[:, 1, 1] - rates[:, :, None] * rates[:, None, :]
        covariance = (1 - self.prior) * class_covariances[
            0
        ] + self.prior * class_covariances[1]
        std_devs = np.sqrt([1 - self.prior, self.prior] @ (rates * (1 - rates)))
        return covariance / np.outer(std_devs, std_devs)

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of binary votes."""
        lf_ids = np.arange(votes.shape[1])
        given_parent = self.joint / self.joint.sum(axis=1, keepdims=True)
        conditional = given_parent[
            :, votes, votes[:, self.parents], lf_ids, self.parents
        ]
        marginal = np.where(
            votes, self.firing_rates[:, None], 1 - self.firing_rates[:, None]
        )
        loglik_neg, loglik_pos = np.log(
            np.where(self.parents == lf_ids, marginal, conditional)
        ).sum(axis=2)
        return logistic(np.log(self.prior / (1 - self.prior)) + loglik_pos - loglik_neg)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a model to vote patterns with their ``counts`` and ``labels`` (0, 1 or NaN if unknown).

    Either class could explain a rare pattern of dependent votes, so posteriors are regularized
    toward the pattern's known labels or, if it has none, an estimate based on its vote count.
    """
    is_unlabeled = np.isnan(labels)
    pattern_ids = np.unique(votes, axis=0, return_inverse=True)[1]
    n_labeled, n_positive = (
        np.bincount(pattern_ids, counts * mask) for mask in (~is_unlabeled, labels == 1)
    )
    vote_prior = 1 - (1 - _VOTE_TRUST) ** votes.sum(axis=1)
    soft_labels = anchors = (n_positive[pattern_ids] + vote_prior) / (
        n_labeled[pattern_ids] + 1
    )
    for _ in range(_ITERATIONS):
        soft_labels = np.where(is_unlabeled, soft_labels, labels)
        model = _maximization_step(
            votes, counts * np.stack([1 - soft_labels, soft_labels])
        )
        soft_labels = _ANCHORING * anchors + (1 - _ANCHORING) * model.posteriors(votes)
    return model


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -logits))


def _maximization_step(votes: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
    """Estimate the model from the expected count of each vote pattern in each class."""
    one_hot = np.stack([1 - votes, votes]).astype(float)
    pair_counts = np.array(
        [
            [[(a.T * counts) @ b for b in one_hot] for a in one_hot]
            for counts in expected_counts
        ]
    )
    class_totals = expected_counts.sum(axis=1)
    prior = (class_totals[1] + 0.5) / (class_totals.sum() + 1)
    # Smooth in proportion to the class priors so that an LF that never fires has no influence.
    pair_counts += (
        _PSEUDO_COUNT * np.array([1 - prior, prior])[:, None, None, None, None]
    )
    joint = pair_counts / pair_counts.sum(axis=(1, 2), keepdims=True)
    marginal_product = joint.sum(axis=2, keepdims=True) * joint.sum(
        axis=1, keepdims=True
    )
    gains = (pair_counts * np.log(joint / marginal_product)).sum(axis=(0, 1, 2))
    # Each dependency adds two parameters, so its log-likelihood gain must exceed the BIC penalty.
    return LabelModel(
        prior, joint, _maximum_spanning_forest(gains - np.log(class_totals.sum() + 1))
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest, using Prim's algorithm."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
