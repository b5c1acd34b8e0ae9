"""Input table schemas, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from patronlens.functions.sql import quoted

Schema = Mapping[str, str]

INVOICE_LINES: Schema = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "price": "double",
    "customer_id": "bigint",
    "country": "string",
}

CUSTOMER_SNAPSHOT: Schema = {
    "master_id": "string",
    "order_channel": "string",
    "last_order_channel": "string",
    "first_order_date": "string",
    "last_order_date": "string",
    "last_order_date_online": "string",
    "last_order_date_offline": "string",
    "order_num_total_ever_online": "double",
    "order_num_total_ever_offline": "double",
    "customer_value_total_ever_offline": "double",
    "customer_value_total_ever_online": "double",
    "interested_in_categories_12": "string",
}

INVOICE_FEED: Schema = {
    "line_id": "bigint",
    **INVOICE_LINES,
    "posted_at": "timestamp_ntz",
}

SNAPSHOT_UPDATES: Schema = {**CUSTOMER_SNAPSHOT, "exported_at": "timestamp_ntz"}

TEXT_LINES: Schema = {"file_name": "string", "line_no": "bigint", "raw_line": "string"}

CAMPAIGNS: Schema = {
    "campaign_id": "bigint",
    "title": "string",
    "segments": "array<string>",
    "interests": "array<string>",
    "min_average_spend": "double",
}

TABLES: Mapping[str, Schema] = {
    "invoice_lines": INVOICE_LINES,
    "invoice_feed": INVOICE_FEED,
    "invoice_files": TEXT_LINES,
    "customer_snapshot": CUSTOMER_SNAPSHOT,
    "snapshot_updates": SNAPSHOT_UPDATES,
    "snapshot_files": TEXT_LINES,
    "campaigns": CAMPAIGNS,
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for ``spark.read.schema``."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )
