"""L-BFGS optimizer. Each objective evaluation is a full pass over the data, so results are reused, not recomputed."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

LBFGS_HISTORY_SIZE = 10
MAX_LINE_SEARCH_TRIALS = 10
SUFFICIENT_DECREASE = 1e-4
SUFFICIENT_FLATTENING = 0.9


class Point(NamedTuple):
    """A weight vector with its loss and gradient."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray


class _Trial(NamedTuple):
    length: float
    slope: float
    point: Point


Objective = Callable[[np.ndarray], Point]


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction from past steps and gradient differences using the two-loop recursion."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def _interpolate_cubic(*endpoints: _Trial) -> float:
    """Return the step size that minimizes the cubic through two trials, clamped away from both endpoints."""
    left, right = sorted(endpoints, key=lambda trial: trial.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.point.loss - left.point.loss) / width
    d2 = math.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = (
        (right.slope + d2 - d1) / denominator
        if (denominator := right.slope - left.slope + 2 * d2)
        else 0.5
    )
    return right.length - width * min(max(fraction, 0.1), 0.9)


def _line_search(
    objective: Objective, start: Point, direction: np.ndarray, step_size: float
) -> Point | None:
    """Return a point along ``direction`` that satisfies the strong Wolfe conditions, or None if the search fails."""
    slope = start.gradient @ direction
    if not slope < 0:
        return None
    low = _Trial(0.0, slope, start)
    high = None
    trials_left = MAX_LINE_SEARCH_TRIALS
    while trials_left:
        point = objective(start.weights + step_size * direction)
        trial = _Trial(step_size, point.gradient @ direction, point)
        was_unbracketed = high is None
        if (
            point.loss > start.loss + SUFFICIENT_DECREASE * step_size * slope
            or point.loss >= low.point.loss
        ):
            high = trial
        elif abs(trial.slope) <= SUFFICIENT_FLATTENING * abs(slope):
            return point
        else:
            has_overshot = (
                trial.slope * (1 if was_unbracketed else high.length - low.length) >= 0
            )
            low, high = trial, low if has_overshot else high
        step_size = _interpolate_cubic(low, high) if high else 1.5 * step_size
        trials_left = (
            MAX_LINE_SEARCH_TRIALS if was_unbracketed and high else trials_left - 1
        )
    return None


def minimize_lbfgs(objective: Objective, point: Point, max_iter: int) -> Point:
    """Run up to ``max_iter`` iterations, stopping early if the gradient is near zero or even steepest descent fails."""
    history, iteration = [], 0
    while iteration < max_iter and np.linalg.norm(point.gradient) > max(
        1e-6 * point.loss, 1e-8
    ):
        direction = _lbfgs_direction(point.gradient, history)
        if next_point := _line_search(
            objective,
            point,
            direction,
            1.0 if iteration else 1 / np.linalg.norm(direction),
        ):
            history.append(
                (
                    next_point.weights - point.weights,
                    next_point.gradient - point.gradient,
                )
            )
            history = history[-LBFGS_HISTORY_SIZE:]
            point = next_point
            iteration = iteration + 1
        elif history:
            history = []
        else:
            break
    return point
