"""Parameter estimation for small probabilistic models on a bounded sample of labels."""

from collections.abc import Callable

import numpy as np

# Maps parameters to each example's probability of label 1 and the Jacobian with respect to the parameters.
Model = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_PROBABILITY_EPSILON = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_map_estimate(
    model: Model, labels: np.ndarray, prior: np.ndarray, stiffness: float
) -> np.ndarray:
    """Compute the MAP estimate by Fisher scoring, under a Gaussian prior with precision ``stiffness``.

    Returns ``prior`` if there are no labels.
    """

    def compute_loss_and_step(params: np.ndarray) -> tuple[float, np.ndarray]:
        probs, jacobian = model(params)
        probs = np.clip(probs, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
        deviation = params - prior
        loss = (
            stiffness / 2 * deviation @ deviation
            - np.log(np.where(labels, probs, 1 - probs)).sum()
        )
        weighted_jacobian = jacobian.T / (probs * (1 - probs))
        information = weighted_jacobian @ jacobian + stiffness * np.eye(len(prior))
        return loss, np.linalg.solve(
            information, weighted_jacobian @ (labels - probs) - stiffness * deviation
        )

    best_params = np.array(prior, float)
    best_loss, step = compute_loss_and_step(best_params)
    for _ in range(60):
        loss, next_step = compute_loss_and_step(best_params + step)
        if abs(best_loss - loss) <= 1e-4 * best_loss:
            break
        best_params, best_loss, step = (
            (best_params + step, loss, next_step)
            if loss < best_loss
            else (best_params, best_loss, step / 2)
        )
    return best_params
