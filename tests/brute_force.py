"""Brute-force reference implementations of the models and clustering that share no code with the library."""

import math
from itertools import combinations

import numpy as np

_lgamma = np.vectorize(math.lgamma)


def _apply_on_unique(func, x: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(x, return_inverse=True)
    return func(unique_values)[inverse]


def purchase_objective(
    params, customers: np.ndarray, penalizer: float = 0.001
) -> float:
    """Return the penalized mean negative log-likelihood of the BG/NBD model.

    ``customers`` has the columns frequency, recency and tenure.
    """
    r, alpha, a, b = params
    x, recency, tenure = customers.T
    gamma_terms = _apply_on_unique(
        lambda n: _lgamma(r + n) + _lgamma(b + n) - _lgamma(a + b + n), x
    )
    gamma_terms = gamma_terms + math.lgamma(a + b) - math.lgamma(r) - math.lgamma(b)
    log_alive = -(r + x) * np.log(alpha + tenure)
    log_churned = np.where(
        x > 0,
        np.log(a / (b + np.maximum(x - 1, 0))) - (r + x) * np.log(alpha + recency),
        -np.inf,
    )
    log_likelihood = (
        gamma_terms + r * math.log(alpha) + np.logaddexp(log_alive, log_churned)
    )
    return -log_likelihood.mean() + penalizer * (
        r**2 + (alpha / tenure.max()) ** 2 + a**2 + b**2
    )


def spend_objective(params, customers: np.ndarray, penalizer: float = 0.01) -> float:
    """Return the penalized mean negative log-likelihood of the Gamma-Gamma model.

    ``customers`` has the columns frequency and mean spend.
    """
    p, q, v = params
    x, m = customers.T
    gamma_terms = _apply_on_unique(
        lambda n: _lgamma(p * n + q) - _lgamma(p * n), x
    ) - math.lgamma(q)
    log_likelihood = (
        gamma_terms + q * math.log(v) + (p * x - 1) * np.log(m) + p * x * np.log(x)
    )
    return -(log_likelihood - (p * x + q) * np.log(x * m + v)).mean() + penalizer * (
        p**2 + q**2 + v**2
    )


def minimize_with_restarts(
    objective, n_params: int, restarts: int = 4
) -> tuple[float, np.ndarray]:
    """Minimize ``objective`` by Nelder-Mead from random starts, and return the best value and its parameters.

    Runs whose second parameter tends to zero are discarded: they have diverged along the direction in which
    the purchase objective is unbounded, without reaching a minimum.
    """
    rng = np.random.default_rng(0)

    def evaluate(point):
        return objective(np.exp(np.clip(point, -40, 12)))

    best = (math.inf, None)
    for _ in range(restarts):
        simplex = sorted(
            ((evaluate(p), p) for p in rng.normal(0, 1.5, (n_params + 1, n_params))),
            key=lambda item: item[0],
        )
        for _ in range(1500):
            if simplex[-1][0] - simplex[0][0] < 1e-12:
                break
            centroid = np.mean([point for _, point in simplex[:-1]], axis=0)
            candidates = [
                centroid + coefficient * (centroid - simplex[-1][1])
                for coefficient in (1, 2, -0.5)
            ]
            trial = min(
                ((evaluate(p), p) for p in candidates), key=lambda item: item[0]
            )
            if trial[0] < simplex[-1][0]:
                simplex[-1] = trial
            else:
                simplex = [
                    (evaluate(p), p)
                    for p in [(point + simplex[0][1]) / 2 for _, point in simplex]
                ]
            simplex.sort(key=lambda item: item[0])
        if simplex[0][1][1] > -20:
            best = min(best, simplex[0], key=lambda item: item[0])
    return best[0], np.exp(np.clip(best[1], -40, 12))


def expected_purchases(params, customers: np.ndarray, weeks: float) -> np.ndarray:
    r, alpha, a, b = params
    x, recency, tenure = customers.T
    c = a + b + x - 1
    z = weeks / (alpha + tenure + weeks)
    term, series = np.ones(len(x)), np.ones(len(x))
    for j in range(3000):
        term = (
            term
            * z
            * (a + b - 1 - r + j)
            * (a + (j - 1))
            / ((a + b + (x - 1 + j)) * (j + 1))
        )
        series += term
    with np.errstate(over="ignore"):
        churn_odds = (
            (x > 0)
            * a
            / (b + np.maximum(x - 1, 0))
            * ((alpha + tenure) / (alpha + recency)) ** (r + x)
        )
    return c / (a - 1) * (1 - (1 - z) ** (a - 1) * series) / (1 + churn_odds)


def discounted_value(
    purchase_params,
    spend_params,
    customers: np.ndarray,
    mean_spend: np.ndarray,
    months: int,
) -> np.ndarray:
    p, q, v = spend_params
    x = customers[:, 0]
    cumulative_purchases = [
        expected_purchases(purchase_params, customers, 4.345 * month)
        for month in range(months + 1)
    ]
    discounted_purchases = sum(
        (cumulative_purchases[i] - cumulative_purchases[i - 1]) / 1.01**i
        for i in range(1, months + 1)
    )
    return p * (v + x * mean_spend) / (p * x + q - 1) * discounted_purchases


def min_max_scale(values: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    like = values if like is None else like
    data_range = np.ptp(like, axis=0)
    return np.where(
        data_range > 0,
        (values - like.min(axis=0)) / np.where(data_range > 0, data_range, 1),
        0,
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            (left_col[:, None] - right_col) ** 2
            for left_col, right_col in zip(left.T, np.asarray(right).T)
        )
    )


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def lowest_kmeans_cost(points: np.ndarray, k: int, restarts: int = 12) -> float:
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(restarts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            squared_distances = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=squared_distances / squared_distances.sum()
                        )
                    ],
                ]
            )
        for _ in range(40):
            centroids = compute_centroids(
                points, pairwise_distances(points, centroids).argmin(axis=1)
            )
        costs.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unique_labels, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    distance_sums = pairwise_distances(points, points) @ (
        labels[:, None] == unique_labels
    ).astype(float)
    scores = np.zeros(len(points))
    for i, cluster in enumerate(cluster_indices):
        if sizes[cluster] > 1 and len(unique_labels) > 1:
            within = distance_sums[i, cluster] / (sizes[cluster] - 1)
            between = np.delete(distance_sums[i] / sizes, cluster).min()
            scores[i] = (
                (between - within) / max(within, between) if max(within, between) else 0
            )
    return scores


def linkage_distances(points: np.ndarray) -> list[float]:
    """Return the merge distances of average-linkage clustering, starting from singleton clusters."""
    distance_matrix, clusters, merge_distances = (
        pairwise_distances(points, points),
        [[i] for i in range(len(points))],
        [],
    )
    while len(clusters) > 1:
        distance, left, right = min(
            (distance_matrix[np.ix_(a, b)].mean(), a, b)
            for a, b in combinations(clusters, 2)
        )
        clusters = [cluster for cluster in clusters if cluster not in (left, right)] + [
            left + right
        ]
        merge_distances.append(distance)
    return merge_distances
