"""Estimate labeller accuracy without ground-truth labels (Dawid and Skene, 1979).

Each labeller has separate accuracies on good and bad documents, and votes are assumed conditionally
independent given the true label. Expectation-maximisation (EM) finds the accuracies that best
explain the observed agreement. It needs only the count of each vote pattern, and there are at most
3^n patterns for n labellers, regardless of corpus size.
"""

import logging
from dataclasses import dataclass

import numpy as np

ACCEPT, ABSTAIN, REJECT = 1, 0, -1

# Each estimate is smoothed by a prior with this pseudo-count. The priors assume that a heuristic
# rarely rejects a good document but detects only some kinds of bad document.
_PRIOR_DOCUMENTS = 4
_PRIOR_GOOD_SHARE = 0.75
_PRIOR_ACCURACY_ON_GOOD = 0.95
_PRIOR_ACCURACY_ON_BAD = 0.5

_TOLERANCE = 1e-8
_MAX_PASSES = 10_000


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good documents and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its row of votes."""
        accept_llr = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        reject_llr = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior + (votes == ACCEPT) @ accept_llr + (votes == REJECT) @ reject_llr
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model with EM, given vote `patterns` and their document `counts`.

    Documents are initially labelled good unless a labeller rejects them. This breaks the symmetry
    between the two latent classes and determines which one represents good documents.
    """
    posterior = 1.0 - (patterns == REJECT).any(axis=1)
    for _ in range(_MAX_PASSES):
        model = _estimate_parameters(
            patterns, counts * posterior, counts * (1 - posterior)
        )
        previous = posterior
        posterior = model.posterior(patterns)
        if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
            return model
    logging.getLogger(__name__).warning("the label model has not converged")
    return model


def _estimate_parameters(
    patterns: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
) -> LabelModel:
    def smoothed_rate(count: np.ndarray, total: np.ndarray, prior: float) -> np.ndarray:
        return (count + prior * _PRIOR_DOCUMENTS) / (total + _PRIOR_DOCUMENTS)

    has_vote = patterns != ABSTAIN
    return LabelModel(
        smoothed_rate(n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD_SHARE),
        smoothed_rate(
            n_good @ (patterns == ACCEPT), n_good @ has_vote, _PRIOR_ACCURACY_ON_GOOD
        ),
        smoothed_rate(
            n_bad @ (patterns == REJECT), n_bad @ has_vote, _PRIOR_ACCURACY_ON_BAD
        ),
    )
