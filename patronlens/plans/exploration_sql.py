"""DuckDB SQL equivalents of the profiling and summary jobs."""

from patronlens.plans.clusters_sql import scaled_metrics_sql
from patronlens.plans.common_sql import (
    AMOUNT,
    IS_BOOKED,
    PRICE_OR_NULL,
    LINE_COLUMNS,
    ORDERS,
    IS_PAID,
    SPEND,
    nan_to_null_sql,
    summary_stats_sql,
    whole_days_sql,
)
from patronlens.plans.segmentation_sql import INVOICE_SEGMENTS, SNAPSHOT_SEGMENTS
from patronlens.plans.value_sql import HISTORICAL_VALUES
from patronlens.sources.schemas import CUSTOMER_SNAPSHOT, INVOICE_LINES


def _nullable_value_sql(name: str, data_type: str) -> str:
    return nan_to_null_sql(name) if data_type == "double" else name


INVOICE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count, count(*) - count(v) AS missing_count,
           count(v) AS present_count, count(DISTINCT v) AS distinct_count,
           if(data_type = 'string', if(distinct_count > 20, 'high_cardinality', 'categorical'),
                                    if(distinct_count < 10, 'categorical', 'numeric')) AS column_class
    FROM (SELECT {_nullable_value_sql(name, data_type)} AS v FROM invoice_lines)
    """ for name, data_type in INVOICE_LINES.items())

MISSING_VALUES = f"SELECT column_name, missing_count, missing_count > 0 AS any_missing FROM ({INVOICE_PROFILE})"

SNAPSHOT_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) - count(v) AS missing_count,
           count(v) AS present_count, {summary_stats_sql("v" if data_type == "double" else "NULL::DOUBLE", (25, 50, 75))}
    FROM (SELECT {_nullable_value_sql(name, data_type)} AS v FROM customer_snapshot)
    """ for name, data_type in CUSTOMER_SNAPSHOT.items())

_AMOUNT_EXPRESSIONS = {
    "quantity": "quantity::DOUBLE",
    "price": PRICE_OR_NULL,
    "total_price": f"quantity * {PRICE_OR_NULL}",
}

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{name}' AS column_name, count(v) AS value_count, {summary_stats_sql("v")}
    FROM (SELECT {expr} AS v FROM invoice_lines WHERE {predicate})
    """
    for stage, predicate in {"raw": "true", "clean": IS_PAID}.items()
    for name, expr in _AMOUNT_EXPRESSIONS.items()
)

VALUE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name} AS column_value, count(*) AS line_count
    FROM invoice_lines WHERE {name} IS NOT NULL GROUP BY {name}
    """ for name in ("country", "stock_code", "description"))

FIRST_AND_LAST_LINES = f"""
WITH dated AS (
    SELECT * REPLACE ({PRICE_OR_NULL} AS price) FROM invoice_lines WHERE invoice_date IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY invoice_date, {LINE_COLUMNS}) AS i, count(*) OVER () AS n FROM dated
)
SELECT 'head' AS side, i::INT AS place, {LINE_COLUMNS} FROM numbered WHERE i <= 10
UNION ALL SELECT 'tail', (n + 1 - i)::INT, {LINE_COLUMNS} FROM numbered WHERE i > n - 10
"""

PRODUCT_TOTALS = f"""
SELECT description, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum({PRICE_OR_NULL}::DECIMAL(19, 4)), 0)::DOUBLE AS price_sum,
       count(invoice_date) AS date_count, count(stock_code) AS stock_code_count, count(country) AS country_count
FROM invoice_lines WHERE description IS NOT NULL GROUP BY description
"""

BEST_SELLERS = f"""
SELECT row_number() OVER (ORDER BY total_quantity DESC, description)::INT AS place, description, total_quantity
FROM ({PRODUCT_TOTALS}) QUALIFY place <= 5
"""

RETURN_RATES = f"""
SELECT stock_code, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS sold_units,
       coalesce(sum(-quantity) FILTER (quantity < 0), 0)::BIGINT AS returned_units,
       sum({AMOUNT})::DOUBLE AS net_revenue, returned_units / nullif(sold_units, 0) AS return_rate
FROM invoice_lines
WHERE stock_code IS NOT NULL AND NOT isnan(price)
  AND (quantity > 0 AND NOT contains(invoice, 'C') OR quantity < 0 AND contains(invoice, 'C'))
GROUP BY stock_code
"""

RANKED_INVOICES = f"""
SELECT *, row_number() OVER (ORDER BY total_price DESC, invoice) AS place
FROM (SELECT invoice, count(*) AS line_count, coalesce(sum({AMOUNT}), 0)::DOUBLE AS total_price
      FROM invoice_lines WHERE invoice IS NOT NULL GROUP BY invoice)
"""

LARGEST_LINES = f"""
SELECT row_number() OVER (ORDER BY {AMOUNT} DESC, {LINE_COLUMNS})::INT AS place, *, ({AMOUNT})::DOUBLE AS total_price
FROM invoice_lines WHERE {AMOUNT} IS NOT NULL QUALIFY place <= 5
"""

CHANNEL_TOTALS = f"""
SELECT order_channel, count(*) AS customers, coalesce(sum({ORDERS}), 0) AS total_orders,
       coalesce(sum({SPEND}), 0) AS total_spend, avg({ORDERS}) AS mean_orders, avg({SPEND}) AS mean_spend
FROM customer_snapshot WHERE order_channel IS NOT NULL GROUP BY order_channel
"""

TOP_CUSTOMERS = f"""
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY total DESC, master_id)::INT AS place,
       master_id, order_channel, total
FROM (SELECT *, unnest(['spend', 'orders']) AS measure, round(unnest([{SPEND}, {ORDERS}]), 4) AS total
      FROM customer_snapshot)
WHERE total IS NOT NULL QUALIFY place <= 10
"""

MATCHED_RETURNS = """
WITH events AS (
    SELECT customer_id, stock_code, invoice, contains(invoice, 'C') AS is_return, min(invoice_date) AS moment,
           sum(abs(quantity))::BIGINT AS units
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice IS NOT NULL AND invoice_date IS NOT NULL
      AND if(contains(invoice, 'C'), quantity < 0, quantity > 0)
    GROUP BY customer_id, stock_code, invoice
), matched AS (
    SELECT back.customer_id, back.stock_code, back.invoice, back.moment AS returned_at, back.units AS returned_units,
           sale.invoice AS sale_invoice, sale.moment AS sold_at, sale.units AS sold_units
    FROM (FROM events WHERE is_return) back LEFT JOIN (FROM events WHERE NOT is_return) sale
      ON sale.customer_id = back.customer_id AND sale.stock_code = back.stock_code AND sale.moment <= back.moment
    QUALIFY row_number() OVER (PARTITION BY back.customer_id, back.stock_code, back.invoice
                               ORDER BY sale.moment DESC, sale.invoice) = 1
)
SELECT *, sum(returned_units) OVER (PARTITION BY customer_id, stock_code, sale_invoice) > sold_units AS over_returned
FROM matched
"""

_METRICS = ("recency", "frequency", "monetary")
_VALUE_COLUMNS = "total_transaction total_unit total_price average_order_value purchase_frequency profit_margin customer_value cltv"
_ALL_INVOICE_METRICS = f"""
SELECT {whole_days_sql("max(invoice_date)", "(max(max(invoice_date)) OVER ())::DATE + 2")} AS recency,
       count(DISTINCT invoice) AS frequency, sum({AMOUNT})::DOUBLE AS monetary
FROM invoice_lines WHERE {IS_BOOKED} GROUP BY customer_id
"""

CUSTOMER_METRIC_STATS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, '{measure}' AS measure, count({measure}) AS value_count,
               {summary_stats_sql(f"{measure}::DOUBLE", (25, 50, 75))} FROM ({query})"""
    for source, query, measures in [
        ("invoice_rfm", _ALL_INVOICE_METRICS, _METRICS),
        ("snapshot_rfm", SNAPSHOT_SEGMENTS, _METRICS),
        (
            "invoice_scaled",
            scaled_metrics_sql(INVOICE_SEGMENTS),
            [f"{name}_scaled" for name in _METRICS],
        ),
        (
            "snapshot_scaled",
            scaled_metrics_sql(SNAPSHOT_SEGMENTS),
            [f"{name}_scaled" for name in _METRICS],
        ),
        ("historical_cltv", HISTORICAL_VALUES, _VALUE_COLUMNS.split()),
    ]
    for measure in measures
)
