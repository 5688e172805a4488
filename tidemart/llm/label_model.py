"""A generative model of noisy binary labeling functions (LFs), fitted on mostly unlabeled data.

Each document has a latent class. Given the class, the probability that an LF fires may depend on
one other LF, so that correlated LFs are not double-counted. Probabilities are estimated by
expectation-maximisation (EM), and dependencies by a Chow-Liu forest. See Ratner et al., "Data
Programming", 2016, and Friedman et al., "Bayesian Network Classifiers", 1997.

The input is one row per distinct vote pattern, so its size does not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 100
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model.

    `rates[class, LF, parent vote]` is the probability that an LF fires. In `parents`, -1 means
    that the LF has no parent.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        guess: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to vote patterns, given their `counts` and `labels` (NaN if unlabeled).

        `guess` estimates each pattern's class. It only initialises EM and breaks label symmetry.
        """
        probs = np.where(np.isnan(labels), guess, labels)
        for _ in range(_NUM_ITERATIONS):
            model = cls._maximize(
                votes, np.stack([counts * (1 - probs), counts * probs])
            )
            prev_probs = probs
            probs = np.where(np.isnan(labels), model.posterior(votes), labels)
            if np.allclose(prev_probs, probs, atol=1e-4):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each vote pattern."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _get_parent_votes(votes, self.parents)
        ]
        loglik_neg, loglik_pos = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(np.log(self.prior / (1 - self.prior)) + loglik_pos - loglik_neg)

    @classmethod
    def _maximize(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        """Run the M-step: estimate the model from each pattern's weights in the two classes."""
        outcomes = np.stack([~votes, votes]).astype(float)
        # joint_counts[class, LF i, LF j, vote of i, vote of j]
        joint_counts = np.einsum(
            "cp,api,bpj->cijab", weights, outcomes, outcomes, optimize=True
        )
        parents = _fit_dependency_forest(joint_counts, weights.sum())

        parent_one_hot = np.eye(2)[_get_parent_votes(votes, parents)]
        total_counts = np.einsum("cp,piv->civ", weights, parent_one_hot)
        fired_counts = np.einsum("cp,piv,pi->civ", weights, parent_one_hot, outcomes[1])
        prior = (weights[1].sum() + _PSEUDO_COUNT) / (weights.sum() + 2 * _PSEUDO_COUNT)
        # Smooth in proportion to the class priors, so an LF that never fires is uninformative.
        smoothing = 2 * _PSEUDO_COUNT * np.array([1 - prior, prior])[:, None, None]
        rates = (fired_counts + smoothing) / (total_counts + 2 * smoothing)
        correct_counts = weights[1] @ outcomes[1] + weights[0] @ outcomes[0]
        return cls(
            prior,
            parents,
            rates,
            correct_counts / max(weights.sum(), 1),
            _compute_correlations(joint_counts),
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(int)


def _compute_correlations(joint_counts: np.ndarray) -> np.ndarray:
    """Compute the pooled within-class correlation of each pair of LFs."""
    class_totals = np.maximum(joint_counts.sum(axis=(3, 4)), 1e-12)
    determinants = (
        joint_counts[..., 1, 1] * joint_counts[..., 0, 0]
        - joint_counts[..., 1, 0] * joint_counts[..., 0, 1]
    )
    covariances = (determinants / class_totals).sum(axis=0)
    std_devs = np.sqrt(np.maximum(np.diag(covariances), 1e-12))
    return covariances / np.outer(std_devs, std_devs)


def _fit_dependency_forest(joint_counts: np.ndarray, num_docs: float) -> np.ndarray:
    """Return each LF's parent in the forest that maximises complexity-penalised mutual information."""
    joint = joint_counts + 1e-12
    independent = joint.sum(4, keepdims=True) * joint.sum(3, keepdims=True)
    independent /= joint.sum(axis=(3, 4), keepdims=True)
    gains = (joint * np.log(joint / independent)).sum(axis=(0, 3, 4)) - np.log(
        num_docs + 2
    )
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node][improved]
    return parents
