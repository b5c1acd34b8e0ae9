"""Weighted log-likelihood sums, with first and second derivatives, over one batch of customers.

Each likelihood function returns one flat vector: the value, the gradient and the Hessian in row-major order.
The vectors are additive across batches. The formulas follow Fader, Hardie and Lee (2005), "Counting Your
Customers the Easy Way" and "RFM and CLV: Using Iso-Value Curves for Customer Base Analysis".
"""

import numpy as np

_RECURRENCE_SHIFT = 10


def log_gamma(z: np.ndarray | float) -> np.ndarray:
    """Return log-gamma, digamma and trigamma of positive arguments as three rows.

    Stirling's series is accurate from 10 upward, so it is evaluated at a shifted argument and the gamma
    recurrence relation undoes the shift.
    """
    unique_z, inverse = np.unique(np.atleast_1d(z), return_inverse=True)
    factors = unique_z + np.arange(_RECURRENCE_SHIFT)[:, None]
    shifted_z = unique_z + _RECURRENCE_SHIFT
    u, v = 1 / shifted_z, 1 / shifted_z**2
    value = (shifted_z - 0.5) * np.log(shifted_z) - shifted_z + np.log(2 * np.pi) / 2
    value += u * (1 / 12 - v * (1 / 360 - v * (1 / 1260 - v * (1 / 1680 - v / 1188))))
    digamma = (
        np.log(shifted_z)
        - u / 2
        - v * (1 / 12 - v * (1 / 120 - v * (1 / 252 - v * (1 / 240 - v / 132))))
    )
    trigamma = u + v / 2 + u * v * (1 / 6 - v * (1 / 30 - v * (1 / 42 - v / 30)))
    results = [
        value - np.log(factors).sum(0),
        digamma - (1 / factors).sum(0),
        trigamma + (1 / factors**2).sum(0),
    ]
    return np.stack(results)[:, inverse]


def purchase_sums(
    parameters: np.ndarray, customers: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return the BG/NBD sums at ``r, alpha, a, b``. The rows of ``customers`` are frequency, recency and tenure."""
    r, alpha, a, b = parameters
    x, recency, tenure = customers
    gamma_r, gamma_b, gamma_ab = (
        log_gamma(z + x) - log_gamma(z) for z in (r, b, a + b)
    )
    inv_alpha_tenure = 1 / (alpha + tenure)
    inv_alpha_recency = 1 / (alpha + recency)
    log_time_ratio = np.log1p((tenure - recency) * inv_alpha_recency)

    # Log-odds of dropout after the last purchase. Customers with zero frequency cannot have dropped out.
    posterior_b = b + np.maximum(x - 1, 0)
    log_odds = np.where(
        x > 0, np.log(a / posterior_b) + (r + x) * log_time_ratio, -np.inf
    )
    log_normalizer = np.logaddexp(0, log_odds)
    p_churned = np.exp(log_odds - log_normalizer)
    p_alive = np.exp(-log_normalizer)
    log_odds_gradients = np.stack(
        [
            log_time_ratio,
            (r + x) * (inv_alpha_tenure - inv_alpha_recency),
            np.full_like(x, 1 / a),
            -1 / posterior_b,
        ]
    )

    log_likelihood = (
        gamma_r[0]
        + gamma_b[0]
        - gamma_ab[0]
        + r * np.log(alpha)
        + (r + x) * np.log(inv_alpha_tenure)
        + log_normalizer
    )
    gradients = np.stack(
        [
            gamma_r[1] + np.log(alpha * inv_alpha_tenure),
            r / alpha - (r + x) * inv_alpha_tenure,
            -gamma_ab[1],
            gamma_b[1] - gamma_ab[1],
        ]
    )
    hessian_terms = {
        (0, 0): gamma_r[2],
        (0, 1): 1 / alpha - p_alive * inv_alpha_tenure - p_churned * inv_alpha_recency,
        (1, 1): (r + x)
        * (p_alive * inv_alpha_tenure**2 + p_churned * inv_alpha_recency**2)
        - r / alpha**2,
        (2, 2): -gamma_ab[2] - p_churned / a**2,
        (2, 3): -gamma_ab[2],
        (3, 3): gamma_b[2] - gamma_ab[2] + p_churned / posterior_b**2,
    }
    hessian = (
        _build_symmetric_matrix(hessian_terms, weight)
        + (log_odds_gradients * (p_churned * p_alive * weight)) @ log_odds_gradients.T
    )
    return np.concatenate(
        [
            [log_likelihood @ weight],
            (gradients + p_churned * log_odds_gradients) @ weight,
            hessian.ravel(),
        ]
    )


def spend_sums(
    parameters: np.ndarray, customers: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return the Gamma-Gamma sums at ``p, q, v``. The rows of ``customers`` are frequency and mean spend."""
    p, q, v = parameters
    x, mean_spend = customers
    total_spend = x * mean_spend
    gamma_pq = log_gamma(p * x + q)
    gamma_p = gamma_pq - log_gamma(p * x)
    gamma_q = gamma_pq - log_gamma(q)
    log_ratio_spend = np.log1p(v / total_spend)
    log_ratio_v = np.log1p(total_spend / v)

    log_likelihood = (
        gamma_p[0]
        - log_gamma(q)[0]
        - np.log(mean_spend)
        - p * x * log_ratio_spend
        - q * log_ratio_v
    )
    gradients = np.stack(
        [
            x * (gamma_p[1] - log_ratio_spend),
            gamma_q[1] - log_ratio_v,
            q / v - (p * x + q) / (total_spend + v),
        ]
    )
    hessian_terms = {
        (0, 0): x**2 * gamma_p[2],
        (0, 1): x * gamma_pq[2],
        (0, 2): -x / (total_spend + v),
        (1, 1): gamma_q[2],
        (1, 2): 1 / v - 1 / (total_spend + v),
        (2, 2): (p * x + q) / (total_spend + v) ** 2 - q / v**2,
    }
    return np.concatenate(
        [
            [log_likelihood @ weight],
            gradients @ weight,
            _build_symmetric_matrix(hessian_terms, weight).ravel(),
        ]
    )


def _build_symmetric_matrix(
    upper_triangle: dict[tuple[int, int], np.ndarray], weight: np.ndarray
) -> np.ndarray:
    size = max(upper_triangle)[0] + 1
    matrix = np.zeros((size, size))
    for (row, column), terms in upper_triangle.items():
        matrix[row, column] = matrix[column, row] = terms @ weight
    return matrix
