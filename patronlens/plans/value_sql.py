"""DuckDB reference queries for the historical customer lifetime value jobs."""

from patronlens.plans.common_sql import AMOUNT, IS_PAID, quantile_bin_sql
from patronlens.plans.scoring_sql import EXPECTED_PURCHASES
from patronlens.plans.segmentation_sql import INVOICE_SEGMENTS

_CUSTOMER_TOTALS = f"""
SELECT customer_id, count(DISTINCT invoice) AS total_transaction, sum(quantity)::BIGINT AS total_unit,
       sum({AMOUNT})::DOUBLE AS total_price
FROM invoice_lines WHERE {IS_PAID} GROUP BY customer_id
"""

HISTORICAL_VALUES = f"""
SELECT * EXCLUDE (customers, churn), total_price / total_transaction AS average_order_value,
       total_transaction / customers AS purchase_frequency, 0.10 * total_price AS profit_margin,
       average_order_value * purchase_frequency AS customer_value,
       customer_value / nullif(churn, 0) * profit_margin AS cltv,
       if(churn > 0, ['D', 'C', 'B', 'A'][{quantile_bin_sql("total_price", 4)}], NULL) AS segment
FROM (SELECT *, count(*) OVER () AS customers, avg((total_transaction = 1)::INT) OVER () AS churn
      FROM ({_CUSTOMER_TOTALS}))
"""

TIER_TOTALS = f"""
SELECT segment, measure, avg(v) AS mean, count(v) AS customers, sum(v) AS total
FROM (SELECT segment, COLUMNS(* EXCLUDE (customer_id, segment))::DOUBLE FROM ({HISTORICAL_VALUES}))
UNPIVOT (v FOR measure IN (COLUMNS(* EXCLUDE (segment))))
WHERE segment IS NOT NULL GROUP BY segment, measure
"""

REPEAT_RATES = f"""
SELECT count(*) AS customers, count(*) FILTER (total_transaction > 1) AS repeat_customers,
       repeat_customers / nullif(customers, 0) AS repeat_rate, 1 - repeat_rate AS churn_rate
FROM ({_CUSTOMER_TOTALS})
"""

SEGMENTS_BY_TIER = f"""
SELECT coalesce(segments.segment, 'none') AS segment, coalesce(tiers.segment, 'none') AS tier, count(*) AS customers,
       coalesce(sum(monetary), 0) AS total_monetary, coalesce(sum(cltv), 0) AS total_cltv
FROM ({INVOICE_SEGMENTS}) segments FULL JOIN ({HISTORICAL_VALUES}) tiers USING (customer_id) GROUP BY ALL
"""

WIN_BACK_CALLS = f"""
SELECT customer_id, segments.segment, tiers.segment AS tier, recency, cltv, probability_alive,
       row_number() OVER (ORDER BY total_price DESC, customer_id) AS place
FROM ({INVOICE_SEGMENTS}) segments JOIN ({HISTORICAL_VALUES}) tiers USING (customer_id)
LEFT JOIN ({EXPECTED_PURCHASES}) USING (customer_id)
WHERE segments.segment IN ('at_risk', 'cant_loose_them', 'need_attention') AND tiers.segment IN ('A', 'B')
"""

COHORTS_BY_MONTH = f"""
WITH lines AS (
    SELECT customer_id, {AMOUNT} AS amount, date_trunc('month', invoice_date)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM invoice_lines WHERE {IS_PAID}
), calendar AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM lines)) + 1))::INT AS months_since
    FROM lines GROUP BY cohort_month
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       (sum(sum(amount)) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
           AS value_per_customer
FROM calendar LEFT JOIN (SELECT *, date_diff('month', cohort_month, month) AS months_since FROM lines)
USING (cohort_month, months_since) GROUP BY cohort_month, months_since, cohort_size
"""
