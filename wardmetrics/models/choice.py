"""Conditional logit model (McFadden, 1974) for choosing at most one of several alternatives.

An alternative's odds relative to choosing none are the exponential of its summed feature weights.
"""

import numpy as np

_STEPS = 500
_TOLERANCE = 1e-7
_DECIMALS = 5
# Approximate number of alternatives expanded to dense rows per block.
_BLOCK_SIZE = 2**16


def fit_conditional_logit(
    features: np.ndarray,
    case_ids: np.ndarray,
    chosen: np.ndarray,
    num_features: int,
    l2_penalty: float = 1.0,
) -> np.ndarray:
    """Fit feature weights that maximise the L2-penalised likelihood of the ``chosen`` alternatives.

    Each row of ``features`` holds the feature indices of one alternative. ``case_ids`` identifies
    each alternative's case, in ascending order from 0. A case may have no chosen alternative.
    """

    def evaluate(weights: np.ndarray) -> tuple[np.ndarray, float]:
        scores = weights[features].sum(axis=1)
        log_normalisers = np.zeros(case_ids.max(initial=-1) + 1)
        np.logaddexp.at(log_normalisers, case_ids, scores)
        log_likelihood = (
            scores[chosen].sum()
            - log_normalisers.sum()
            - l2_penalty * weights @ weights / 2
        )
        return np.exp(scores - log_normalisers[case_ids]), log_likelihood

    weights = np.zeros(num_features)
    probabilities, log_likelihood = evaluate(weights)
    for _ in range(_STEPS):
        residuals = np.repeat(chosen - probabilities, features.shape[1])
        gradient = (
            np.bincount(features.ravel(), residuals, num_features)
            - l2_penalty * weights
        )
        information = _information_matrix(
            features, case_ids, probabilities, num_features
        ) + l2_penalty * np.eye(num_features)
        step = np.linalg.solve(information, gradient)
        while (
            np.abs(step).max() > _TOLERANCE
            and evaluate(weights + step)[1] < log_likelihood
        ):
            step /= 2
        if np.abs(step).max() <= _TOLERANCE:
            break
        weights += step
        probabilities, log_likelihood = evaluate(weights)
    return np.round(weights, _DECIMALS)


def _information_matrix(
    features: np.ndarray,
    case_ids: np.ndarray,
    probabilities: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Sum the per-case feature covariance matrices under the given choice probabilities."""
    information = np.zeros((num_features, num_features))
    for block in np.split(
        np.arange(len(case_ids)),
        np.searchsorted(case_ids, case_ids[_BLOCK_SIZE::_BLOCK_SIZE]),
    ):
        dense = np.zeros((len(block), num_features))
        np.put_along_axis(dense, features[block], 1.0, axis=1)
        weighted = dense * probabilities[block, None]
        means = np.add.reduceat(
            weighted, np.flatnonzero(np.diff(case_ids[block], prepend=-1))
        )
        information += dense.T @ weighted - means.T @ means
    return information
