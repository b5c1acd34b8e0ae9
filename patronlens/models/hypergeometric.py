"""NumPy implementation of the hypergeometric series in the BG/NBD forecast, which Spark has no built-in for."""

import numpy as np

_PRECISION = 1e-16
# A series that has not converged after this many terms has z close to 1, and is evaluated as an integral instead.
_SERIES_TERMS = 1000


def expected_purchases_if_alive(
    parameters: list[float], weeks: float, x: np.ndarray, tenure: np.ndarray
) -> np.ndarray:
    """Return the expected purchases in the next ``weeks`` for active customers with ``x`` purchases so far.

    With c = a + b + x - 1 and z = weeks / (alpha + tenure + weeks) this is

        c / (a - 1) * (1 - (1 - z) ** (a - 1) * 2F1(a + b - 1 - r, a - 1; c; z)).

    The leading 1 of the series is cancelled analytically, which preserves precision for ``a`` near 1 and
    for millions of purchases. Each customer's series is truncated at its own first negligible term, so the
    result does not depend on the other rows in the batch.
    """
    r, alpha, a, b = parameters
    upper_param = a + b - 1 - r
    z = weeks / (alpha + weeks + tenure)
    series = np.ones(len(x))
    active_idx, term = np.arange(len(x)), np.ones(len(x))
    for j in range(1, _SERIES_TERMS):
        term *= (
            z[active_idx]
            * ((upper_param + j) * (a + (j - 1)) / (j + 1))
            / (a + b + (x[active_idx] + (j - 1)))
        )
        series[active_idx] += term
        above_tolerance = np.abs(term) > _PRECISION
        active_idx, term = active_idx[above_tolerance], term[above_tolerance]
        if not len(active_idx):
            break
    log_growth = np.log1p(weeks / (alpha + tenure))
    leading_term = log_growth if a == 1 else np.expm1((1 - a) * log_growth) / (1 - a)
    purchases = (a + b + (x - 1)) * leading_term - np.exp(
        (1 - a) * log_growth
    ) * upper_param * z * series
    purchases[active_idx] = [
        _integrate_over_dropout(a, b + x[i], r + x[i], weeks / (alpha + tenure[i]))
        for i in active_idx
    ]
    return purchases


def _integrate_over_dropout(a: float, b: float, shape: float, time: float) -> float:
    """Return the expectation of ``(1 - (1 + p * time) ** -shape) / p`` for a dropout probability p ~ Beta(a, b).

    The integrand is smooth in the log-odds of p, so the trapezoid rule is accurate to rounding error. The tails beyond
    both ends of the grid decay geometrically, and their sums are added in closed form.
    """
    step = 0.25 / np.sqrt(1 + a)
    log_odds = np.arange(
        -40 - np.log1p(time * (1 + shape) + a + b), 40 + np.log1p(a + b), step
    )
    log_p = -np.logaddexp(0, -log_odds)
    log_weights = a * log_p - b * np.logaddexp(0, log_odds)
    weights = np.exp(log_weights - log_weights.max())
    weights[[0, -1]] /= -np.expm1([-a * step, -b * step])
    p = np.exp(log_p)
    return weights @ (-np.expm1(-shape * np.log1p(p * time)) / p) / weights.sum()
