"""Numerical helpers for fitting small classifiers to a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimise(
    objective: Objective, initial_params: np.ndarray, max_steps: int = 100
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. ``objective`` returns its value and gradient."""
    params, (value, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        grad_delta = trial[1] - gradient
        improvement = value - trial[0]
        params, (value, gradient) = params + step, trial
        if improvement <= 1e-7 * max(abs(value), 1):
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from recent steps (two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
