"""Linear models fitted by Newton's method on small samples of bounded size."""

from collections.abc import Callable

import numpy as np

_MAX_STEPS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_svm(
    rows: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss (Keerthi and DeCoste, 2005) and return its weights and bias."""
    rows, signs = (
        np.column_stack([rows, np.ones(len(rows), rows.dtype)]),
        2.0 * labels - 1,
    )
    l2_penalty = np.append(np.ones(rows.shape[1] - 1), 1e-3) / cost

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signs * (rows @ weights.astype(rows.dtype)), 0)

    def loss(weights: np.ndarray) -> float:
        return l2_penalty @ weights**2 + (slack(weights) ** 2).sum()

    def newton_step(weights: np.ndarray) -> np.ndarray:
        is_support = slack(weights) > 0
        support_vectors = rows[is_support]
        targets = signs[is_support].astype(rows.dtype)
        return (
            np.linalg.solve(
                support_vectors.T @ support_vectors + np.diag(l2_penalty),
                targets @ support_vectors,
            )
            - weights
        )

    weights = _minimise_newton(loss, newton_step, rows.shape[1])
    return weights[:-1], float(weights[-1])


def fit_logistic(rows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit logistic weights and bias that map margins to probabilities. Platt's label smoothing keeps them finite."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    l2_penalty = 1e-2

    def loss(weights: np.ndarray) -> float:
        margins = rows @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + l2_penalty / 2 * weights @ weights

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(rows @ weights)
        hessian = (rows.T * (probs * (1 - probs))) @ rows + l2_penalty * np.eye(
            len(weights)
        )
        return np.linalg.solve(hessian, (targets - probs) @ rows - l2_penalty * weights)

    weights = _minimise_newton(loss, newton_step, rows.shape[1])
    return weights[:-1], float(weights[-1])


def _minimise_newton(
    loss: Callable, newton_step: Callable, n_weights: int
) -> np.ndarray:
    """Run Newton's method from zero with backtracking line search, stopping when no step reduces the loss enough."""
    weights = np.zeros(n_weights)
    for _ in range(_MAX_STEPS):
        step, loss_threshold = newton_step(weights), loss(weights) * (1 - 1e-5)
        candidates = (weights + step / 2**n_halvings for n_halvings in range(12))
        if (
            next_weights := next(
                (
                    candidate
                    for candidate in candidates
                    if loss(candidate) < loss_threshold
                ),
                None,
            )
        ) is None:
            break
        weights = next_weights
    return weights
