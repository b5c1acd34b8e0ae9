"""DuckDB reference queries for the ingest jobs."""

from collections.abc import Iterable

from patronlens.plans.common_sql import (
    PRICE_OR_NULL,
    ORDERS,
    SNAPSHOT_DATES,
    SNAPSHOT_TOTALS,
    SPEND,
    nan_to_null_sql,
    parse_date_sql,
)
from patronlens.plans.segmentation_sql import invoice_segments_sql
from patronlens.sources.schemas import CUSTOMER_SNAPSHOT, INVOICE_LINES


def _split_records_sql(table: str, fields: Iterable[str]) -> str:
    """Build a query that splits CSV lines into unquoted string fields, skipping headers and malformed lines."""
    pattern = ",".join('("(?:[^"]|"")*"|(?:[^",][^,]*)?)' for _ in fields)
    unquoted_columns = ", ".join(
        f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '') AS {name}"""
        for name in fields
    )
    return f"""
        SELECT file_name, line_no, {unquoted_columns}
        FROM (SELECT *, regexp_extract(raw_line, '^{pattern}$', {list(fields)}) AS f FROM {table})
        WHERE line_no <> 1 AND regexp_full_match(raw_line, '{pattern}')
    """


def _parse_number_sql(column: str) -> str:
    is_numeric = f"regexp_full_match({column}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"


def _accepted_records_sql(records_sql: str, cast_exprs: dict[str, str]) -> str:
    return f"""
        SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in cast_exprs.items())})
        FROM ({records_sql})
        WHERE {" AND ".join(f"({name} IS NULL OR {expr} IS NOT NULL)" for name, expr in cast_exprs.items())}
    """


_TYPED_INVOICE_FIELDS = {
    "quantity": "try_cast(regexp_extract(quantity, '^[+-]?[0-9]+$') AS BIGINT)",
    "invoice_date": """
        CASE WHEN strftime(try_cast(invoice_date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = invoice_date
              AND invoice_date BETWEEN '0001' AND '9999-13' THEN try_cast(invoice_date AS TIMESTAMP) END
    """,
    "price": _parse_number_sql("price"),
    "customer_id": "try_cast(regexp_extract(customer_id, '^([+-]?[0-9]+)([.]0)?$', 1) AS BIGINT)",
}
_TYPED_CUSTOMER_FIELDS = {name: parse_date_sql(name) for name in SNAPSHOT_DATES} | {
    name: _parse_number_sql(name) for name in SNAPSHOT_TOTALS
}

ACCEPTED_INVOICE_LINES = f"""
SELECT * EXCLUDE (line_no) FROM ({_accepted_records_sql(_split_records_sql("invoice_files", INVOICE_LINES), _TYPED_INVOICE_FIELDS)})
"""

ACCEPTED_CUSTOMERS = f"""
SELECT * EXCLUDE (file_name, line_no)
FROM ({_accepted_records_sql(_split_records_sql("snapshot_files", CUSTOMER_SNAPSHOT), _TYPED_CUSTOMER_FIELDS)})
WHERE master_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY file_name DESC, line_no DESC) = 1
"""

TRADING_YEAR_LINES = f"""
SELECT * REPLACE ({PRICE_OR_NULL} AS price), quantity * {PRICE_OR_NULL} AS total_price
FROM invoice_lines
WHERE invoice_date >= TIMESTAMP '2010-12-01' AND invoice_date < TIMESTAMP '2011-12-10'
"""

PREPARED_SNAPSHOT = f"""
SELECT * REPLACE ({", ".join(f"{parse_date_sql(name)} AS {name}" for name in SNAPSHOT_DATES)},
                  {", ".join(f"{nan_to_null_sql(name)} AS {name}" for name in SNAPSHOT_TOTALS)}),
       {ORDERS} AS order_num_total, {SPEND} AS customer_value_total,
       {" + ".join(f"({name} IS NOT NULL AND {parse_date_sql(name)} IS NULL)::INT" for name in SNAPSHOT_DATES)} AS bad_dates
FROM customer_snapshot
"""

LATEST_EXPORTS = """
SELECT * FROM snapshot_updates QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY exported_at DESC) = 1
"""

UPDATED_SNAPSHOT = f"""
SELECT *, if(master_id IN (SELECT master_id FROM customer_snapshot), 'updated', 'inserted') AS change_type
FROM ({LATEST_EXPORTS})
UNION ALL
SELECT *, NULL, 'kept' FROM customer_snapshot WHERE master_id NOT IN (SELECT master_id FROM snapshot_updates)
"""

RELOADED_LINES = f"""
WITH loaded AS (
    SELECT nullif(invoice, '') AS invoice, nullif(stock_code, '') AS stock_code, nullif(description, '') AS description,
           quantity, invoice_date, {PRICE_OR_NULL} AS price, customer_id, nullif(country, '') AS country
    FROM invoice_lines
)
SELECT loaded.*, segment FROM loaded LEFT JOIN ({invoice_segments_sql("loaded")}) USING (customer_id)
"""
