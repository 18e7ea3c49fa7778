"""Weak supervision from labeling function votes (data programming; Ratner et al., 2016).

Both training steps work on pattern counts aggregated by Spark. The number of patterns is bounded.
"""

from typing import NamedTuple

import numpy as np

# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
# Votes alone cannot identify the true class, so assume labeling functions are better than chance.
_ACCURACY_RANGE = 0.55, 0.99
_BALANCE_RANGE = 0.1, 0.9
# Probability assigned to a candidate with no positive votes.
_UNSUPPORTED_PROBABILITY = 0.02
_STEPS = 100


class LabelModel(NamedTuple):
    """Each labeling function's accuracy when not abstaining, and each group's positive rate."""

    accuracies: np.ndarray
    balances: np.ndarray

    def posteriors(self, groups: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes (1, -1, or 0 to abstain)."""
        return _sigmoid(_logit(self.balances)[groups] + votes @ _logit(self.accuracies))

    def soft_labels(self, groups: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posteriors, using a fixed low probability for rows with no positive vote."""
        return np.where(
            (votes > 0).any(axis=1),
            self.posteriors(groups, votes),
            _UNSUPPORTED_PROBABILITY,
        )


def fit_label_model(
    groups: np.ndarray, votes: np.ndarray, counts: np.ndarray, group_count: int
) -> LabelModel:
    """Estimate labeling function accuracies by expectation-maximisation on vote pattern counts."""
    model = LabelModel(
        np.full(votes.shape[1], _PRIOR_ACCURACY), np.full(group_count, 0.5)
    )
    counts = counts * votes.any(axis=1)
    total_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    group_sizes = np.bincount(groups, counts, group_count) + _PRIOR_VOTES
    for _ in range(_STEPS):
        positives = counts * model.posteriors(groups, votes)
        correct_votes = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        accuracies = (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES) / total_votes
        balances = (
            np.bincount(groups, positives, group_count) + _PRIOR_VOTES / 2
        ) / group_sizes
        model = LabelModel(
            accuracies.clip(*_ACCURACY_RANGE), balances.clip(*_BALANCE_RANGE)
        )
    return model


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression weights to count-weighted soft targets using Newton's method.

    Each row of ``features`` lists the indices of its active features.
    """
    design = np.zeros((len(features), len(penalties)))
    np.put_along_axis(design, features, 1.0, axis=1)
    weights = np.zeros(len(penalties))
    for _ in range(_STEPS):
        predicted = _sigmoid(design @ weights)
        gradient = design.T @ (counts * (targets - predicted)) - penalties * weights
        hessian = design.T * (counts * predicted * (1 - predicted)) @ design + np.diag(
            penalties
        )
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
