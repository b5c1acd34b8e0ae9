"""DuckDB reference queries for the segmentation jobs."""

from patronlens.plans.common_sql import (
    AMOUNT,
    IS_BOOKED,
    LINE_COLUMNS,
    ORDERS,
    SPEND,
    quantile_bin_sql,
    parse_date_sql,
    whole_days_sql,
)

_RFM_COLUMNS = """
    customer_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score,
    rf_score, rfm_score, segment
"""


def _rfm_labels_sql(metrics_sql: str) -> str:
    """Return SQL that adds RFM scores, codes and segments to a metrics query, partitioned by ``run``."""
    return f"""
        SELECT *, concat(recency_score, frequency_score) AS rf_score, concat(rf_score, monetary_score) AS rfm_score,
               CASE WHEN rf_score ~ '[12][12]' THEN 'hibernating' WHEN rf_score ~ '[12][34]' THEN 'at_risk'
                    WHEN rf_score ~ '[12]5' THEN 'cant_loose_them' WHEN rf_score ~ '3[12]' THEN 'about_to_sleep'
                    WHEN rf_score = '33' THEN 'need_attention' WHEN rf_score ~ '[34][45]' THEN 'loyal_customers'
                    WHEN rf_score = '41' THEN 'promising' WHEN rf_score = '51' THEN 'new_customers'
                    WHEN rf_score ~ '[45][23]' THEN 'potential_loyalists' ELSE 'champions' END AS segment
        FROM (
            SELECT *, 6 - {quantile_bin_sql("recency", 5, "PARTITION BY run")} AS recency_score,
                   {quantile_bin_sql("place", 5, "PARTITION BY run")} AS frequency_score,
                   {quantile_bin_sql("monetary", 5, "PARTITION BY run")} AS monetary_score
            FROM (SELECT *, row_number() OVER (PARTITION BY run ORDER BY frequency, customer_id) AS place
                  FROM ({metrics_sql}))
        )
    """


def invoice_segments_sql(
    lines_table: str = "invoice_lines",
    run: str = "0",
    dated_by: str = "PARTITION BY run",
) -> str:
    """Return SQL for invoice customer segments, with ``run`` and ``last_purchase``. Each run is scored separately."""
    return _rfm_labels_sql(f"""
        SELECT *, {whole_days_sql("last_purchase", f"(max(last_purchase) OVER ({dated_by}))::DATE + 2")} AS recency
        FROM (SELECT {run} AS run, customer_id, max(invoice_date) AS last_purchase,
                     count(DISTINCT invoice) AS frequency, sum({AMOUNT})::DOUBLE AS monetary
              FROM {lines_table} WHERE {IS_BOOKED} GROUP BY ALL)
        QUALIFY monetary > 0
    """)


def snapshot_segments_sql(snapshot_table: str = "customer_snapshot") -> str:
    """Return SQL for snapshot customer segments, including the original snapshot columns."""
    return _rfm_labels_sql(f"""
        SELECT *, 0 AS run, master_id AS customer_id, max(last_order) OVER () + 2 - last_order AS recency,
               {ORDERS} AS frequency, round({SPEND}, 4) AS monetary
        FROM (SELECT *, {parse_date_sql("last_order_date::VARCHAR")} AS last_order FROM {snapshot_table})
        QUALIFY recency IS NOT NULL AND frequency IS NOT NULL AND monetary IS NOT NULL
    """)


INVOICE_SEGMENTS = f"SELECT {_RFM_COLUMNS} FROM ({invoice_segments_sql()})"

SNAPSHOT_SEGMENTS = f"SELECT {_RFM_COLUMNS} FROM ({snapshot_segments_sql()})"

BEST_AND_WORST_CODES = (
    f"SELECT * FROM ({INVOICE_SEGMENTS}) WHERE rf_score IN ('55', '11')"
)

ID_LIST_CUSTOMERS = f"""
SELECT customer_id, segment FROM ({invoice_segments_sql("(FROM invoice_lines WHERE price > 0)")})
WHERE segment IN ('new_customers', 'cant_loose_them', 'need_attention')
"""

COUNTRY_SEGMENTS = f"""
SELECT run AS country, customer_id, recency, frequency, monetary, rfm_score, segment
FROM ({invoice_segments_sql(run="country", dated_by="")})
"""

TRADING_YEAR_SEGMENTS = f"""
SELECT run AS year_start, customer_id, recency, frequency, monetary, rfm_score, segment
FROM ({invoice_segments_sql(run="(date_trunc('year', invoice_date + INTERVAL 1 MONTH) - INTERVAL 1 MONTH)::DATE")})
"""

_HISTORY_AND_FEED = f"(FROM invoice_lines UNION ALL SELECT {LINE_COLUMNS} FROM (SELECT DISTINCT * FROM invoice_feed))"

REFRESHED_SEGMENTS = f"""
SELECT customer_id, later.recency, later.frequency, later.monetary, later.segment, earlier.segment AS previous_segment
FROM ({invoice_segments_sql(_HISTORY_AND_FEED)}) later LEFT JOIN ({INVOICE_SEGMENTS}) earlier USING (customer_id)
"""

_RUN_MONTHS = f"SELECT DISTINCT date_trunc('month', invoice_date)::DATE AS run_month FROM invoice_lines WHERE {IS_BOOKED}"
_LINES_UP_TO_MONTH = f"(FROM invoice_lines JOIN ({_RUN_MONTHS}) ON date_trunc('month', invoice_date) <= run_month)"

MONTHLY_SEGMENTS = f"""
SELECT run AS run_month, customer_id, recency, frequency, monetary, segment
FROM ({invoice_segments_sql(_LINES_UP_TO_MONTH, run="run_month")})
"""

SEGMENT_TRANSITIONS = f"""
WITH history AS ({MONTHLY_SEGMENTS}), runs AS (
    SELECT run_month, lag(run_month) OVER (ORDER BY run_month) AS earlier_month
    FROM ({_RUN_MONTHS}) QUALIFY earlier_month IS NOT NULL
), earlier AS (
    SELECT runs.run_month, customer_id, segment FROM history JOIN runs ON history.run_month = earlier_month
), later AS (
    SELECT run_month, customer_id, segment FROM history JOIN runs USING (run_month)
), moves AS (
    SELECT run_month, coalesce(earlier.segment, 'none') AS from_segment, coalesce(later.segment, 'none') AS to_segment,
           count(*) AS customers
    FROM earlier FULL JOIN later USING (run_month, customer_id) GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY run_month, from_segment) AS share FROM moves
"""

SEGMENT_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, segment, count(*) AS customers, avg(recency) AS mean_recency,
           avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
    FROM ({segments_sql}) GROUP BY segment
    """
    for source, segments_sql in {
        "invoices": INVOICE_SEGMENTS,
        "snapshot": SNAPSHOT_SEGMENTS,
    }.items()
)

TOP_PRODUCTS_BY_SEGMENT = f"""
WITH segments AS (
    SELECT *, count(*) OVER (PARTITION BY segment) AS members, count(*) OVER () AS everyone FROM ({INVOICE_SEGMENTS})
), bought AS (
    SELECT segment, members, everyone, description, count(DISTINCT customer_id) AS buyers
    FROM invoice_lines JOIN segments USING (customer_id) WHERE {IS_BOOKED} AND quantity > 0 GROUP BY ALL
)
SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY buyers DESC, description)::INT AS place,
       description, buyers, buyers / members AS reach,
       reach / (sum(buyers) OVER (PARTITION BY description) / everyone) AS lift
FROM bought QUALIFY place <= 10
"""

SCORE_GRID = f"""
SELECT rf_score, segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share,
       avg(monetary) AS mean_monetary
FROM ({SNAPSHOT_SEGMENTS}) GROUP BY rf_score, segment
"""


def _histograms_sql(segments_sql: str) -> str:
    return f"""
        WITH stacked AS (
            SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
                   (unnest([recency::DOUBLE, frequency, monetary])::DECIMAL(24, 4) * 10000)::HUGEINT AS v
            FROM ({segments_sql})
        ), bins AS (
            SELECT metric, low, high, unnest(generate_series(1, if(low = high, 1, 20)))::INT AS bin
            FROM (SELECT metric, min(v) AS low, max(v) AS high FROM stacked GROUP BY metric)
        )
        SELECT metric, bin, (20 * low + (high - low) * (bin - 1)) / 200000 AS lower_edge,
               (20 * low + (high - low) * bin) / 200000 AS upper_edge,
               count(*) FILTER (bin = least(20, 1 + 20 * (v - low) // greatest(high - low, 1))) AS customers
        FROM bins JOIN stacked USING (metric) GROUP BY ALL
    """


SNAPSHOT_HISTOGRAMS = _histograms_sql(SNAPSHOT_SEGMENTS)

INVOICE_HISTOGRAMS = _histograms_sql(INVOICE_SEGMENTS)
