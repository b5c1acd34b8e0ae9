"""Batched Newton optimizer that lets many small fits share each pass over the data."""

from collections.abc import Callable

import numpy as np

# Maps problem indices and one point per problem to their values, gradients and Hessians.
ObjectiveFn = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

_MAX_STEP_SIZE = 2.0
_MAX_ABS_LOG_PARAM = 100.0
_MIN_CURVATURE = 1e-12
_NEGLIGIBLE_GAIN = 1e-10
_CONVERGED_GAIN = 1e-7


def _compute_newton_steps(
    gradients: np.ndarray, hessians: np.ndarray, trust_radius: np.ndarray | float
) -> np.ndarray:
    """Return steps that descend along each eigenvector, even with negative curvature, clipped to ``trust_radius``."""
    eigenvalues, eigenvectors = np.linalg.eigh(hessians)
    step_sizes = -np.einsum("nij,ni->nj", eigenvectors, gradients) / np.maximum(
        np.abs(eigenvalues), _MIN_CURVATURE
    )
    limit = np.reshape(trust_radius, (-1, 1))
    return np.einsum("nij,nj->ni", eigenvectors, np.clip(step_sizes, -limit, limit))


def minimize(
    objective_fn: ObjectiveFn, initial_points: np.ndarray, max_steps: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimize from each row of ``initial_points``, returning the final points, their values and convergence flags.

    Points are in log space. Parameters often tend to zero, where the objective plateaus without a finite minimum,
    so a run stops once the predicted gain is negligible and the step would not notably increase any parameter.
    """
    points = np.array(initial_points, dtype=float)
    values, gradients, hessians = objective_fn(np.arange(len(points)), points)
    trust_radius = np.full(len(points), _MAX_STEP_SIZE)
    for _ in range(max_steps):
        steps = _compute_newton_steps(gradients, hessians, trust_radius)
        gains = -(gradients * steps).sum(axis=1)
        active_idx = np.flatnonzero(
            (gains > _NEGLIGIBLE_GAIN) | (steps.max(axis=1) > 0.25)
        )
        if not len(active_idx):
            break
        trial_points = points[active_idx] + steps[active_idx]
        new_values, new_gradients, new_hessians = objective_fn(active_idx, trial_points)
        is_accepted = (new_values < values[active_idx]) & (
            np.abs(trial_points) < _MAX_ABS_LOG_PARAM
        ).all(axis=1)
        accepted_idx = active_idx[is_accepted]
        rejected_idx = active_idx[~is_accepted]
        points[accepted_idx], values[accepted_idx] = (
            trial_points[is_accepted],
            new_values[is_accepted],
        )
        gradients[accepted_idx], hessians[accepted_idx] = (
            new_gradients[is_accepted],
            new_hessians[is_accepted],
        )
        trust_radius[accepted_idx] = np.minimum(
            2 * trust_radius[accepted_idx], _MAX_STEP_SIZE
        )
        trust_radius[rejected_idx] = np.abs(steps[rejected_idx]).max(axis=1) / 4
    remaining_gains = -(
        gradients * _compute_newton_steps(gradients, hessians, _MAX_STEP_SIZE)
    ).sum(axis=1)
    return points, values, remaining_gains < _CONVERGED_GAIN
