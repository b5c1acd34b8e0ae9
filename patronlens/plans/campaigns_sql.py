"""DuckDB reference queries for the campaign audience jobs."""

from patronlens.plans.common_sql import ORDERS, SPEND
from patronlens.plans.ingest_sql import ACCEPTED_CUSTOMERS, UPDATED_SNAPSHOT
from patronlens.plans.segmentation_sql import snapshot_segments_sql


def _audience_flags_sql(snapshot: str = "customer_snapshot") -> str:
    return f"""
        SELECT customer_id, rfm_score, segment,
               (segment IN ('champions', 'loyal_customers')
                AND interested_in_categories_12 LIKE '%KADIN%') IS TRUE AS new_brand,
               (segment IN ('cant_loose_them', 'hibernating', 'new_customers')
                AND regexp_matches(interested_in_categories_12, 'ERKEK|COCUK')) IS TRUE AS discount
        FROM ({snapshot_segments_sql(snapshot)})
    """


NEW_BRAND_MEMBERS = (
    f"SELECT customer_id, segment FROM ({_audience_flags_sql()}) WHERE new_brand"
)

DISCOUNT_MEMBERS = (
    f"SELECT customer_id, segment FROM ({_audience_flags_sql()}) WHERE discount"
)

FILE_CUSTOMER_AUDIENCE_FLAGS = _audience_flags_sql(f"({ACCEPTED_CUSTOMERS})")

SEGMENTS_WITH_INTERESTS = f"""
SELECT customer_id, rfm_score, segment, order_channel, interested_in_categories_12 FROM ({snapshot_segments_sql()})
"""

CAMPAIGN_MEMBERS = f"""
SELECT campaign_id, customer_id, segment, average_spend
FROM (SELECT *, if(frequency > 0, monetary / frequency, NULL) AS average_spend FROM ({snapshot_segments_sql()}))
JOIN campaigns ON segments IS NULL OR list_contains(segments, segment)
WHERE (interests IS NULL OR len([i FOR i IN interests IF contains(interested_in_categories_12, i)]) > 0)
  AND (min_average_spend IS NULL OR isnan(min_average_spend) OR average_spend > min_average_spend)
"""

MEMBERSHIP_CHANGES = f"""
SELECT audience, customer_id, if(is_member, 'added', 'removed') AS change_type, old_segment, new_segment
FROM (
    SELECT unnest(['new_brand', 'discount']) AS audience, customer_id,
           unnest([earlier.new_brand, earlier.discount]) IS TRUE AS was_member,
           unnest([later.new_brand, later.discount]) IS TRUE AS is_member,
           earlier.segment AS old_segment, later.segment AS new_segment
    FROM ({_audience_flags_sql()}) earlier FULL JOIN ({_audience_flags_sql(f"({UPDATED_SNAPSHOT})")}) later USING (customer_id)
)
WHERE was_member <> is_member
"""

CAMPAIGN_RESPONSES = f"""
WITH customers AS (
    SELECT customer_id, (orders > frequency AND spend IS NOT NULL) IS TRUE AS bought,
           round(spend, 4)::DECIMAL(30, 4) - monetary::DECIMAL(30, 4) AS added
    FROM ({snapshot_segments_sql()})
    JOIN (SELECT master_id AS customer_id, {ORDERS} AS orders, {SPEND} AS spend FROM ({UPDATED_SNAPSHOT}))
    USING (customer_id)
), sorted AS (
    SELECT campaign_id, members.segment IS NOT NULL AS in_audience, bought, added
    FROM (FROM customers, campaigns) LEFT JOIN ({CAMPAIGN_MEMBERS}) members USING (campaign_id, customer_id)
)
SELECT campaign_id, in_audience, count(bought) AS customers, count(*) FILTER (bought) AS buyers,
       coalesce(sum(added) FILTER (bought), 0)::DOUBLE AS added_spend,
       buyers / nullif(count(bought), 0) AS response_rate, added_spend / nullif(count(bought), 0) AS spend_per_customer
FROM (SELECT campaign_id, unnest([true, false]) AS in_audience FROM campaigns)
LEFT JOIN sorted USING (campaign_id, in_audience) GROUP BY campaign_id, in_audience
"""
