"""DuckDB SQL equivalents of the final tables produced by the streaming jobs."""

from patronlens.plans.common_sql import (
    AMOUNT,
    PRICE_OR_NULL,
    ORDERS,
    CLEANING_OUTCOME,
    IS_PAID,
    SPEND,
    parse_date_sql,
)
from patronlens.plans.ingest_sql import LATEST_EXPORTS
from patronlens.plans.quality_sql import OUTLIER_LIMITS
from patronlens.plans.scoring_sql import predictions_sql
from patronlens.plans.segmentation_sql import invoice_segments_sql

_DEDUPLICATED_FEED = "(SELECT DISTINCT ON (line_id) * FROM invoice_feed)"

LINES_WITH_OUTCOME = f"SELECT * REPLACE ({PRICE_OR_NULL} AS price), {CLEANING_OUTCOME} AS outcome FROM {_DEDUPLICATED_FEED}"

CUSTOMER_TOTALS = f"""
SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       count(DISTINCT invoice) AS total_transaction, sum(quantity)::BIGINT AS total_unit,
       sum({AMOUNT})::DOUBLE AS total_price
FROM {_DEDUPLICATED_FEED} WHERE {IS_PAID} GROUP BY customer_id
"""

DAILY_REVENUE = f"""
SELECT invoice_date::DATE AS invoice_day, country, count(*) AS line_count,
       coalesce(sum({AMOUNT}) FILTER (NOT contains(invoice, 'C')), 0)::DOUBLE AS sales_amount,
       coalesce(sum({AMOUNT}) FILTER (contains(invoice, 'C')), 0)::DOUBLE AS cancelled_amount,
       count(*) FILTER (posted_at > invoice_date + INTERVAL 24 HOUR) AS late_lines
FROM {_DEDUPLICATED_FEED}
WHERE invoice IS NOT NULL AND invoice_date IS NOT NULL AND country IS NOT NULL AND {AMOUNT} IS NOT NULL
GROUP BY ALL
"""

ASSEMBLED_BASKETS = f"""
SELECT invoice, coalesce(list(description ORDER BY description) FILTER (units > 0), []) AS products,
       sum(lines)::BIGINT AS line_count, max(posted_at) AS last_posted_at
FROM (SELECT invoice, description, sum(quantity) AS units, count(*) AS lines, max(posted_at) AS posted_at
      FROM {_DEDUPLICATED_FEED} WHERE invoice IS NOT NULL AND description IS NOT NULL GROUP BY ALL)
GROUP BY invoice
"""

OUTLIER_ALERTS = f"""
SELECT line_id, column_name, invoice, customer_id, observed,
       round_even(if(observed < low_limit, low_limit, up_limit), 0) AS replacement
FROM (SELECT *, unnest(['quantity', 'price']) AS column_name, unnest([quantity::DOUBLE, price]) AS observed
      FROM {_DEDUPLICATED_FEED} WHERE {IS_PAID})
JOIN ({OUTLIER_LIMITS}) USING (column_name)
WHERE observed < low_limit OR observed > up_limit
"""

_EXPORTED_LIFETIMES = f"""
SELECT master_id, {ORDERS} AS frequency, {SPEND} / nullif(frequency, 0) AS monetary_avg,
       ({parse_date_sql("last_order_date")} - {parse_date_sql("first_order_date")}) / 7 AS recency_weeks,
       (exported_at::DATE - {parse_date_sql("first_order_date")}) / 7 AS tenure_weeks
FROM ({LATEST_EXPORTS})
WHERE frequency > 1 AND frequency = floor(frequency) AND monetary_avg > 0 AND recency_weeks BETWEEN 0 AND tenure_weeks
"""

LATEST_SCORES = f"""
SELECT master_id, exported_at, expected_purchases_12w, cltv_6m
FROM ({LATEST_EXPORTS}) LEFT JOIN ({predictions_sql(_EXPORTED_LIFETIMES)}) USING (master_id)
"""

REACTIVATED_CUSTOMERS = f"""
SELECT customer_id, segment, min(invoice_date) AS returned_at, count(DISTINCT invoice) AS invoices,
       sum({AMOUNT})::DOUBLE AS spend
FROM {_DEDUPLICATED_FEED} JOIN ({invoice_segments_sql()}) USING (customer_id)
WHERE {IS_PAID} AND invoice_date > last_purchase
  AND segment IN ('hibernating', 'at_risk', 'cant_loose_them', 'about_to_sleep')
GROUP BY ALL
"""
