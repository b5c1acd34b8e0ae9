"""K-means initialization on weighted grid cells: greedy k-means++ followed by Lloyd's algorithm."""

import numpy as np

from patronlens.clustering.grid import find_nearest_centres, squared_distances


def _init_greedy_kmeans_pp(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """For each centre, sample candidates in proportion to their cost and keep the one that minimizes total cost."""
    centre_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    min_distances = squared_distances(points[:, centre_indices], points)[0]
    for _ in range(1, k):
        cost = weights * min_distances
        candidates = rng.choice(
            len(weights), size=2 + int(np.log(k)), p=cost / cost.sum()
        )
        candidate_distances = np.minimum(
            min_distances, squared_distances(points[:, candidates], points)
        )
        best = (candidate_distances @ weights).argmin()
        centre_indices.append(candidates[best])
        min_distances = candidate_distances[best]
    return points[:, centre_indices]


def fit_initial_centres(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    max_iter: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run weighted k-means once on the cells and return the centres. Points and centres have shape (n_dims, n)."""
    centres, labels = _init_greedy_kmeans_pp(points, weights, k, rng), None
    for _ in range(max_iter):
        prev_labels, labels = labels, find_nearest_centres(centres, points)[0]
        if np.array_equal(prev_labels, labels):
            break
        sizes = np.bincount(labels, weights, k)
        sums = np.stack([np.bincount(labels, weights * coords, k) for coords in points])
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres
