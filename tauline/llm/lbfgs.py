"""L-BFGS minimization of a smooth multivariate function, using its values and gradients."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_BACKTRACKS = 40


def _compute_search_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over recent steps and gradient differences."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def minimize(
    objective: Objective, initial_point: np.ndarray, tolerance: float
) -> np.ndarray:
    """Minimize ``objective`` until the gradient's max norm is within ``tolerance`` or rounding error stalls the line search."""
    point, (value, gradient), history = (
        initial_point,
        objective(initial_point),
        deque(maxlen=_HISTORY_SIZE),
    )
    while np.abs(gradient).max() > tolerance:
        step = _compute_search_direction(gradient, history)
        for _ in range(_MAX_BACKTRACKS):
            new_value, new_gradient = objective(point + step)
            if new_value < value + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        else:
            return point
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point
