"""DuckDB reference queries for the market basket jobs."""

_NET_UNITS_BY_ITEM = """
SELECT country, invoice, description, sum(quantity) AS units,
       count(DISTINCT invoice) OVER (PARTITION BY country) AS all_baskets
FROM invoice_lines WHERE country IS NOT NULL AND invoice IS NOT NULL AND description IS NOT NULL
GROUP BY country, invoice, description
"""

HOME_MARKET_BASKETS = f"""
SELECT invoice, coalesce(list(description ORDER BY description) FILTER (units > 0), []) AS products,
       len(products)::INT AS product_count
FROM ({_NET_UNITS_BY_ITEM}) WHERE country = 'United Kingdom' GROUP BY invoice
"""

_ITEMSET_COUNTS = f"""
WITH RECURSIVE items AS (
    SELECT invoice, description, all_baskets FROM ({_NET_UNITS_BY_ITEM}) WHERE country = 'United Kingdom' AND units > 0
    QUALIFY 50 * count(*) OVER (PARTITION BY description) >= all_baskets
), held AS (
    SELECT invoice, [description] AS itemset, all_baskets FROM items
    UNION ALL
    SELECT invoice, list_append(itemset, description), items.all_baskets
    FROM held JOIN items USING (invoice) WHERE description > itemset[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY itemset, description) >= items.all_baskets
)
SELECT itemset, count(*) AS baskets, all_baskets, baskets / all_baskets AS support
FROM held GROUP BY itemset, all_baskets
"""

FREQUENT_ITEMSETS = f"SELECT itemset, len(itemset)::INT AS item_count, baskets, support FROM ({_ITEMSET_COUNTS})"

ASSOCIATION_RULES = f"""
WITH itemsets AS ({_ITEMSET_COUNTS})
SELECT a.itemset AS antecedent, c.itemset AS consequent, a.support AS antecedent_support,
       c.support AS consequent_support, whole.support, whole.baskets / a.baskets AS confidence,
       confidence / c.support AS lift, whole.support - a.support * c.support AS leverage,
       (1 - c.support) / nullif(1 - confidence, 0) AS conviction
FROM itemsets whole
JOIN itemsets a ON list_has_all(whole.itemset, a.itemset)
JOIN itemsets c ON c.itemset = [item FOR item IN whole.itemset IF NOT list_contains(a.itemset, item)]
WHERE whole.baskets * whole.all_baskets >= a.baskets * c.baskets
"""

COUNTRY_PAIR_RULES = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY country, description) AS held FROM ({_NET_UNITS_BY_ITEM}) WHERE units > 0
)
SELECT country, a.description AS antecedent, c.description AS consequent, count(*) AS baskets,
       baskets / all_baskets AS support, baskets / a.held AS confidence, confidence / (c.held / all_baskets) AS lift
FROM items a JOIN items c USING (country, invoice, all_baskets) WHERE a.description <> c.description
GROUP BY country, a.description, c.description, all_baskets, a.held, c.held
HAVING baskets >= 5 AND 50 * baskets >= all_baskets AND baskets * all_baskets >= a.held * c.held
"""

RECOMMENDATIONS = f"""
WITH owners AS (
    SELECT customer_id, list(description) AS owned
    FROM (SELECT customer_id, description FROM invoice_lines
          WHERE customer_id IS NOT NULL AND description IS NOT NULL GROUP BY ALL HAVING sum(quantity) > 0)
    GROUP BY customer_id
), candidates AS (
    SELECT customer_id, consequent[1] AS description, max(confidence) AS confidence
    FROM owners JOIN ({ASSOCIATION_RULES}) ON list_has_all(owned, antecedent)
    WHERE len(consequent) = 1 AND NOT list_has_any(owned, consequent) GROUP BY ALL
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, description)::INT AS place,
       description, confidence
FROM candidates QUALIFY place <= 3
"""
