"""Train a linear model on a sample that fits in memory on a single machine."""

from collections.abc import Sequence

import numpy as np

# A sparse vector as (unique indices, values).
SparseVector = tuple[np.ndarray, np.ndarray]


def fit_hinge(
    vectors: Sequence[SparseVector],
    positive: Sequence[bool],
    dimensions: int,
    cost: float,
    tolerance: float = 0.05,
    most_passes: int = 50,
) -> tuple[np.ndarray, float]:
    """Return the linear SVM weights and bias that minimise |w|^2 / 2 + `cost` * total hinge loss.

    Uses dual coordinate descent (Hsieh et al., 2008): each example's dual variable is optimised in
    turn with the others fixed, until no projected gradient exceeds `tolerance`. The bias is the
    weight of a constant feature.
    """
    signs = [1.0 if label else -1.0 for label in positive]
    hessian_diag = [float(values @ values) + 1.0 for _, values in vectors]
    duals = [0.0] * len(vectors)
    weights = np.zeros(dimensions)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(most_passes):
        max_gradient = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[i]
            gradient = signs[i] * (float(weights.take(indices) @ values) + bias) - 1.0
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[indices] += step * values
                duals[i], bias, max_gradient = (
                    dual,
                    bias + step,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient <= tolerance:
            break
    return weights, bias


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_sigmoid(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate margins into probabilities (Platt, 1999).

    The margins should be out-of-sample predictions. The slope is never negative, so a higher
    margin never gives a lower probability.
    """
    num_pos = int(positive.sum())
    num_neg = int((~positive).sum())
    targets = np.where(positive, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior_log_odds = float(np.log((num_pos + 1) / (num_neg + 1)))

    def loss(params: np.ndarray) -> float:
        logits = inputs @ params
        return float(np.sum(np.logaddexp(0, logits) - targets * logits))

    params = np.array([0.0, prior_log_odds])
    for _ in range(50):
        probs = sigmoid(inputs @ params)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        params = min(
            (params + newton_step / 2**halvings for halvings in range(12)), key=loss
        )
    return (
        (float(params[0]), float(params[1])) if params[0] > 0 else (0.0, prior_log_odds)
    )
