"""A generative label model for weak supervision, based on data programming (Ratner et al., 2016).

The joint probability of a label and a vote pattern is log-linear. Each voter (labelling function)
has one weight for firing and one for firing with label 1. Voters that use the same evidence are
correlated, and assuming independence would double-count it, so each pair also has a weight. An L1
penalty keeps only the pairs supported by the data (Bach et al., 2017). With few voters, all patterns
can be enumerated, and expectation maximisation fits the weights exactly to pattern counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np

from vendaval.llm.logistic import sigmoid

MAX_VOTERS = 16

_MAX_ROUNDS = 5000
# Fitting stops when the mean log-likelihood per row improves by less than this.
_TOLERANCE = 1e-7
# Prior log odds of label 1, and the prior shift in log odds per vote.
_PRIOR_ODDS, _PRIOR_VOTE = -4.0, 2.0
_PRIOR_PRECISION = 0.25
_PAIR_PENALTY = 0.1

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabelModel:
    """The log odds of label 1 are `bias` plus the `strengths` of the voters that fire.

    `accuracies` holds each voter's probability of being correct when it fires, and `correlations`
    the correlations between voters given the label. Both are NaN for a voter that never fired.
    """

    bias: float
    strengths: np.ndarray
    prior: float
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary `votes`."""
        return sigmoid(self.bias + votes @ self.strengths)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray,
    voter_labels: np.ndarray,
) -> LabelModel:
    """Fit the model to the patterns in `votes`, weighted by their row `counts`.

    `known_labels` holds each pattern's true label, or NaN if unknown. `voter_labels` holds the
    label that each voter votes for.
    """
    active = np.flatnonzero(votes.any(axis=0))
    if len(active) > MAX_VOTERS:
        raise ValueError(f"The label model takes at most {MAX_VOTERS} voters")
    bits = 1 << np.arange(len(active))
    patterns = (np.arange(2 ** len(active))[:, None] & bits > 0).astype(float)
    strengths = _PRIOR_VOTE * (2 * voter_labels - 1)
    label_weights, joint = _fit(
        patterns,
        votes[:, active] @ bits,
        counts,
        known_labels,
        np.r_[_PRIOR_ODDS, strengths[active]],
    )
    strengths[active] = label_weights[1:]

    label_probs = joint.sum(axis=1)
    vote_probs = joint @ patterns
    covariance = (patterns.T * joint.sum(axis=0)) @ patterns - (
        vote_probs.T / label_probs
    ) @ vote_probs
    stddev = np.sqrt(covariance.diagonal())
    accuracies = np.full(len(voter_labels), np.nan)
    correlations = np.full((len(voter_labels),) * 2, np.nan)
    accuracies[active] = np.choose(voter_labels[active], vote_probs) / vote_probs.sum(
        axis=0
    )
    correlations[np.ix_(active, active)] = covariance / np.outer(stddev, stddev)
    return LabelModel(
        label_weights[0], strengths, label_probs[1], accuracies, correlations
    )


def _fit(
    patterns: np.ndarray,
    pattern_ids: np.ndarray,
    counts: np.ndarray,
    known_labels: np.ndarray,
    init_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label-dependent weights, fitted from `init_weights`, and P(label, pattern).

    `pattern_ids` indexes the observed `patterns` and is aligned with `counts` and `known_labels`.
    """
    first, second = np.triu_indices(patterns.shape[1], 1)
    label_factors = np.column_stack([np.ones(len(patterns)), patterns])
    vote_factors = [patterns, patterns[:, first] * patterns[:, second]]
    factors = np.stack(
        [np.hstack([label * label_factors, *vote_factors]) for label in (0, 1)]
    )
    flat_factors = factors.reshape(-1, factors.shape[2])
    observed = factors[:, pattern_ids]

    num_rows = counts.sum()
    label_mask = np.where(known_labels == [[1], [0]], -np.inf, 0)
    prior_mean = np.r_[
        init_weights, np.full(patterns.shape[1], _PRIOR_ODDS), np.zeros(len(first))
    ]
    lasso = (
        _PAIR_PENALTY
        * np.sqrt(num_rows)
        * (np.arange(len(prior_mean)) >= len(prior_mean) - len(first))
    )

    def objective(weights: np.ndarray) -> float:
        log_likelihood = counts @ np.logaddexp(*(observed @ weights + label_mask))
        log_likelihood -= num_rows * np.logaddexp.reduce(flat_factors @ weights)
        penalty = _PRIOR_PRECISION * (
            (weights - prior_mean) ** 2
        ).sum() / 2 + lasso @ abs(weights)
        return log_likelihood - penalty

    weights = prior_mean
    for _ in range(_MAX_ROUNDS):
        joint = _softmax(flat_factors @ weights)
        expected_counts = counts * _softmax(observed @ weights + label_mask)
        centred = flat_factors - joint @ flat_factors
        # Approximate the L1 penalty with a ridge penalty near the current weights.
        ridge = lasso / (abs(weights) + 1e-3)
        gradient = (
            np.tensordot(expected_counts, observed) - num_rows * joint @ flat_factors
        )
        gradient -= _PRIOR_PRECISION * (weights - prior_mean) + ridge * weights
        curvature = num_rows * (centred.T * joint) @ centred + np.diag(
            _PRIOR_PRECISION + ridge
        )
        step = np.linalg.solve(curvature, gradient)
        prev_objective = objective(weights)
        step /= max(abs(step).max(), 1)
        while objective(weights + step) < prev_objective:
            step /= 2
        weights = weights + step
        if objective(weights) - prev_objective <= _TOLERANCE * num_rows:
            break
    else:
        log.warning("The label model had not converged after %d rounds", _MAX_ROUNDS)
    return weights[: len(init_weights)], _softmax(flat_factors @ weights).reshape(2, -1)


def _softmax(log_weights: np.ndarray) -> np.ndarray:
    return np.exp(log_weights - np.logaddexp.reduce(log_weights, axis=0))
