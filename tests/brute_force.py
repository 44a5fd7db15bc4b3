"""Brute-force reference implementations for inputs that fit in memory."""

from fractions import Fraction

import numpy as np

from cardiosift import CARDIAC


def auc(scores, targets):
    scores = np.asarray(scores)
    targets = np.asarray(targets)
    return (
        np.sign(scores[targets == 1][:, None] - scores[targets == 0]).mean() + 1
    ) / 2


def youden_threshold(probs, targets):
    probs, targets = np.asarray(probs), np.asarray(targets)

    def youden_j(threshold):
        rates = (
            Fraction(
                int((probs[targets == t] >= threshold).sum()), int((targets == t).sum())
            )
            for t in (1, 0)
        )
        return next(rates) - next(rates)

    best = max(set(probs), key=lambda threshold: (youden_j(threshold), threshold))
    return min(max(best, 0.15), 0.75) if youden_j(best) > 0 else 0.75


def class_mean_difference(scaled_pdf):
    """Return the class 1 training mean minus the class 0 mean, the linear baseline that every model must match."""
    means = (
        scaled_pdf[scaled_pdf.split == "train"].groupby("target")[CARDIAC.names].mean()
    )
    return (means.loc[1] - means.loc[0]).to_numpy()


def min_expected_auc(scaled_pdf):
    test = scaled_pdf[scaled_pdf.split == "test"]
    return auc(
        test[CARDIAC.names].to_numpy() @ class_mean_difference(scaled_pdf), test.target
    ) - 0.6 / np.sqrt(len(test))


def balanced_weights(targets):
    return len(targets) / (2 * np.bincount(targets)[targets])


def rbf(left, right, gamma):
    return np.exp(
        -gamma * np.array([np.square(right - row).sum(axis=1) for row in left])
    )


def fit_exact_svm(gram, targets, cost):
    """Fit an SVM by sequential minimal optimization. Return signed coefficients, intercept and dual objective."""
    signs = 2.0 * targets - 1
    limits = cost * balanced_weights(targets)
    lower = np.minimum(signs * limits, 0)
    upper = np.maximum(signs * limits, 0)
    coefs = np.zeros(len(signs))
    residuals = signs.copy()
    while True:
        up_residuals = np.where(coefs < upper, residuals, -np.inf)
        low_residuals = np.where(coefs > lower, residuals, np.inf)
        i = up_residuals.argmax()
        violations = np.maximum(up_residuals[i] - low_residuals, 0)
        if violations.max() < 1e-4:
            return (
                coefs,
                (up_residuals[i] + low_residuals.min()) / 2,
                np.abs(coefs).sum() - coefs @ gram @ coefs / 2,
            )
        curvatures = np.maximum(gram[i, i] + gram.diagonal() - 2 * gram[i], 1e-12)
        j = (violations**2 / curvatures).argmax()
        step = min(
            violations[j] / curvatures[j], upper[i] - coefs[i], coefs[j] - lower[j]
        )
        coefs[i] += step
        coefs[j] -= step
        residuals -= step * (gram[i] - gram[j])
