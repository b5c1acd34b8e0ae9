"""DuckDB reference queries for the cleaning, audit and outlier jobs."""

from patronlens.plans.common_sql import (
    AMOUNT,
    PRICE_OR_NULL,
    ORDERS,
    CLEANING_OUTCOME,
    IS_PAID,
    SNAPSHOT_TOTALS,
    SPEND,
    capped,
    nan_to_null_sql,
    limit,
    summary_stats_sql,
    parse_date_sql,
)

OUTCOME_TOTALS = f"""
SELECT {CLEANING_OUTCOME} AS outcome, count(*) AS line_count, count(DISTINCT customer_id) AS customers,
       coalesce(sum({AMOUNT}), 0)::DOUBLE AS amount
FROM invoice_lines GROUP BY 1
"""

CANCELLED_LINES = f"""
SELECT * REPLACE ({PRICE_OR_NULL} AS price), quantity * {PRICE_OR_NULL} AS total_price
FROM invoice_lines WHERE contains(invoice, 'C')
"""

SNAPSHOT_VIOLATIONS = f"""
WITH customers AS (
    SELECT master_id, {ORDERS} AS orders, {SPEND} AS spend,
           {parse_date_sql("first_order_date")} AS first_order, {parse_date_sql("last_order_date")} AS last_order
    FROM customer_snapshot
)
SELECT master_id, 'missing_total' AS problem FROM customers WHERE orders IS NULL OR spend IS NULL
UNION ALL SELECT master_id, 'negative_spend' FROM customers WHERE spend < 0
UNION ALL SELECT master_id, 'inactive' FROM customers WHERE spend = 0 OR orders = 0
UNION ALL SELECT master_id, 'fractional_orders' FROM customers WHERE orders <> floor(orders)
UNION ALL SELECT master_id, 'bad_date' FROM customers WHERE first_order IS NULL OR last_order IS NULL
UNION ALL SELECT master_id, 'dates_reversed' FROM customers WHERE first_order > last_order
"""

NEGATIVE_SPENDERS = f"""
SELECT * REPLACE ({", ".join(f"{nan_to_null_sql(name)} AS {name}" for name in SNAPSHOT_TOTALS)}),
       {ORDERS} AS order_num_total, {SPEND} AS customer_value_total
FROM customer_snapshot WHERE {SPEND} < 0
"""

OUTLIER_LIMITS = f"""
WITH stacked AS (
    SELECT unnest(['quantity', 'price']) AS column_name, unnest([quantity::DOUBLE, price]) AS v
    FROM invoice_lines WHERE {IS_PAID}
), limits AS (
    SELECT column_name, quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.99) AS p99,
           {limit("v", "low", over="")} AS low_limit, {limit("v", "up", over="")} AS up_limit
    FROM stacked GROUP BY column_name
)
SELECT limits.*, count(*) FILTER (v < low_limit) AS lines_below, count(*) FILTER (v > up_limit) AS lines_above
FROM limits JOIN stacked USING (column_name) GROUP BY ALL
"""

CAPPED_LINES = f"""
SELECT * EXCLUDE (capped), quantity * price AS total_price, capped
FROM (
    SELECT * REPLACE (({capped("quantity")})::BIGINT AS quantity, {capped("price")} AS price),
           quantity < {limit("quantity", "low")} OR quantity > {limit("quantity", "up")}
           OR price < {limit("price", "low")} OR price > {limit("price", "up")} AS capped
    FROM invoice_lines WHERE {IS_PAID}
)
"""

BOX_STATS = f"""
WITH stacked AS (
    SELECT stage, unnest(['quantity', 'price']) AS column_name, unnest([quantity::DOUBLE, price]) AS v
    FROM (SELECT 'before' AS stage, quantity, price FROM invoice_lines WHERE {IS_PAID}
          UNION ALL SELECT 'after', quantity, price FROM ({CAPPED_LINES}))
), boxes AS (
    SELECT stage, column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 8) AS low, round(q3 + 1.5 * (q3 - q1), 8) AS high
    FROM stacked GROUP BY stage, column_name
)
SELECT stage, column_name, q1, q2, q3,
       min(v) FILTER (v BETWEEN low AND high) AS whisker_low, max(v) FILTER (v BETWEEN low AND high) AS whisker_high,
       count(*) FILTER (v < low OR v > high) AS outliers
FROM boxes JOIN stacked USING (stage, column_name) GROUP BY ALL
"""


def _clamp_sql(name: str) -> str:
    lower, upper = (
        f"round_even({limit(name, side, 0.05, 0.95)}, 0)" for side in ("low", "up")
    )
    return f"CASE WHEN NOT isnan({name}) THEN least(greatest({name}, {lower}), {upper}) END AS {name}"


CLAMPED_TOTALS = f"SELECT master_id, {', '.join(map(_clamp_sql, SNAPSHOT_TOTALS))} FROM customer_snapshot"

TOTALS_BEFORE_AND_AFTER_CAPPING = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{name}' AS column_name, count(v) AS value_count, {summary_stats_sql("v")}
    FROM (SELECT {expr} AS v FROM customer_snapshot)
    """
    for name in SNAPSHOT_TOTALS
    for stage, expr in {"before": nan_to_null_sql(name), "after": capped(name)}.items()
)
