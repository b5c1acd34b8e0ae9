"""DuckDB reference queries for the scoring jobs, using the published model parameters and textbook formulas."""

from patronlens.plans.forecasting_sql import INVOICE_LIFETIMES, SNAPSHOT_LIFETIMES

_MODEL_PARAMETERS = """
    0.243::DOUBLE AS r, 4.414::DOUBLE AS alpha, 0.793::DOUBLE AS a, 2.426::DOUBLE AS b,
    6.25::DOUBLE AS p, 3.74::DOUBLE AS q, 15.44::DOUBLE AS v, frequency AS x, a + b + x - 1 AS c
"""


def _expected_purchases_sql(weeks: float) -> str:
    z = f"({weeks} / (alpha + tenure_weeks + {weeks}))"
    term_ratio = f"{z} * (a + b - 1 - r + j) * (a - 1 + j) / ((c + j) * (j + 1))"
    hyp2f1 = f"list_reduce(range(200, -1, -1)::DOUBLE[], lambda rest, j: 1 + {term_ratio} * rest, 1::DOUBLE)"
    return f"(probability_alive * c / (a - 1) * (1 - pow(1 - {z}, a - 1) * {hyp2f1}))"


def _cltv_sql(months: int) -> str:
    discounted_purchases = " + ".join(
        f"(by_month_{i} - by_month_{i - 1}) / pow(1.01, {i})"
        for i in range(1, months + 1)
    )
    return f"expected_order_value * ({discounted_purchases})"


def predictions_sql(summary_sql: str) -> str:
    """Build a query that adds all predictions from the published models to a lifetime summary."""
    dropout_odds = (
        "a / (b + x - 1) * pow((alpha + tenure_weeks) / (alpha + recency_weeks), r + x)"
    )
    return f"""
        SELECT *, {_cltv_sql(3)} AS cltv_3m, {_cltv_sql(6)} AS cltv_6m
        FROM (
            SELECT *, {", ".join(f"{_expected_purchases_sql(weeks)} AS expected_purchases_{weeks}w" for weeks in (1, 4, 12, 24))},
                   0 AS by_month_0, {", ".join(f"{_expected_purchases_sql(4.345 * i)} AS by_month_{i}" for i in range(1, 7))}
            FROM (
                SELECT *, 1 / (1 + {dropout_odds}) AS probability_alive,
                       p * (v + x * monetary_avg) / (p * x + q - 1) AS expected_order_value
                FROM (SELECT *, {_MODEL_PARAMETERS} FROM ({summary_sql}))
            )
        )
    """


def _top_k_lists_sql(summary_sql: str, k_by_measure: dict[str, int]) -> str:
    rankings_sql = " UNION ALL ".join(f"""
        SELECT '{measure}' AS measure, row_number() OVER (ORDER BY {measure} DESC, customer_id)::INT AS place,
               customer_id, {measure} AS score
        FROM scores QUALIFY place <= {k}
        """ for measure, k in k_by_measure.items())
    return f"WITH scores AS ({predictions_sql(summary_sql)}) {rankings_sql}"


def _frequency_fit_sql(summary_sql: str) -> str:
    def beta_sql(x: str, y: str) -> str:
        return f"exp(lgamma({x}) + lgamma({y}) - lgamma({x} + {y}))"

    return f"""
        WITH without_dropout AS (
            SELECT *, gamma(r + k) / (gamma(r) * gamma(k + 1)) * pow(alpha / (alpha + tenure_weeks), r)
                      * pow(tenure_weeks / (alpha + tenure_weeks), k) AS n
            FROM (SELECT *, {_MODEL_PARAMETERS}, unnest(range(8)) AS k FROM ({summary_sql}))
        ), chances AS (
            SELECT k, x, 1 + n - sum(n) OVER (PARTITION BY customer_id ORDER BY k) AS reached,
                   if(k = 0, n, ({beta_sql("a", "b + k")} * n + {beta_sql("a + 1", "b + k - 1")} * reached)
                                / {beta_sql("a", "b")}) AS chance
            FROM without_dropout
        )
        SELECT k::INT AS purchases, count(*) FILTER (x = k) AS observed_customers,
               coalesce(sum(chance), 0) AS expected_customers
        FROM range(8) counts(k) LEFT JOIN chances USING (k) GROUP BY k
    """


EXPECTED_PURCHASES = f"""
SELECT customer_id, probability_alive, expected_purchases_1w, expected_purchases_4w, expected_purchases_12w,
       expected_purchases_24w
FROM ({predictions_sql(INVOICE_LIFETIMES)})
"""

TOTAL_PURCHASES = f"""
SELECT unnest([1, 4, 12, 24]) AS weeks, customers, coalesce(unnest(totals), 0) AS expected_purchases
FROM (SELECT count(*) AS customers, [sum(expected_purchases_1w), sum(expected_purchases_4w),
                                     sum(expected_purchases_12w), sum(expected_purchases_24w)] AS totals
      FROM ({EXPECTED_PURCHASES}))
"""

DISCOUNTED_VALUES = f"SELECT customer_id, expected_order_value, cltv_3m, cltv_6m FROM ({predictions_sql(INVOICE_LIFETIMES)})"

TOP_INVOICE_CUSTOMERS = _top_k_lists_sql(
    INVOICE_LIFETIMES,
    {
        "expected_purchases_1w": 10,
        "expected_purchases_4w": 10,
        "expected_order_value": 5,
        "cltv_3m": 50,
    },
)

INVOICE_FREQUENCY_FIT = _frequency_fit_sql(INVOICE_LIFETIMES)

ORDER_VALUE_CORRELATION = f"""
SELECT count(*) AS customers, if(min(m) < max(m) AND min(e) < max(e), corr(e, m), NULL) AS correlation,
       if(min(m) < max(m), regr_slope(e, m), NULL) AS slope,
       if(min(m) < max(m), regr_intercept(e, m), NULL) AS intercept
FROM (SELECT monetary_avg AS m, expected_order_value AS e FROM ({predictions_sql(SNAPSHOT_LIFETIMES)}))
"""
