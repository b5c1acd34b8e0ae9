"""DuckDB reference queries for the lifetime summaries. Model fitting has no SQL equivalent."""

from patronlens.plans.common_sql import (
    ORDERS,
    SNAPSHOT_TOTALS,
    SPEND,
    capped,
    parse_date_sql,
    whole_days_sql,
)
from patronlens.plans.quality_sql import CAPPED_LINES

INVOICE_LIFETIMES = f"""
SELECT customer_id, {whole_days_sql("first_purchase", "last_purchase")} / 7 AS recency_weeks,
       {whole_days_sql("first_purchase", "(max(last_purchase) OVER ())::DATE + 2")} / 7 AS tenure_weeks,
       frequency, spend / frequency AS monetary_avg
FROM (SELECT customer_id, min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
             count(DISTINCT invoice) AS frequency, fsum(total_price) AS spend
      FROM ({CAPPED_LINES}) GROUP BY customer_id)
QUALIFY frequency > 1
"""

SNAPSHOT_LIFETIMES = f"""
WITH capped AS (
    SELECT master_id, {", ".join(f"{capped(name)} AS {name}" for name in SNAPSHOT_TOTALS)},
           {parse_date_sql("first_order_date")} AS first_order, {parse_date_sql("last_order_date")} AS last_order,
           max(last_order) OVER () + 2 AS today
    FROM customer_snapshot
)
SELECT master_id AS customer_id, (last_order - first_order) / 7 AS recency_weeks,
       (today - first_order) / 7 AS tenure_weeks, {ORDERS}::BIGINT AS frequency, {SPEND} / {ORDERS} AS monetary_avg
FROM capped WHERE {ORDERS} > 1 AND {ORDERS} = floor({ORDERS}) AND {SPEND} > 0 AND first_order <= last_order
"""
